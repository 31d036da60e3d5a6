"""Full table exports to external systems, written in parallel."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from seriesmill.sinks.datasets import replace_dataset

FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def replace_copy(
    rows: DataFrame,
    destination: str,
    name: str,
    data_format: str,
    options: Mapping[str, str],
) -> int:
    """Overwrite the table `name` at `destination` and return the row count.

    `destination` is a folder for file formats, a namespace in one of the session's catalogs for 'catalog',
    or a schema in the database given by the `url` option for 'jdbc'. For other connectors it is the
    table name qualifier they expect, such as a warehouse dataset.
    """
    if data_format in FILE_FORMATS:
        return replace_dataset(rows, f"{destination}/{name}", data_format, **options)
    table = f"{destination}.{name}"
    writer = rows.write.mode("overwrite")
    if data_format == "catalog":
        writer.options(**options).saveAsTable(table)
    elif data_format == "jdbc":
        # Truncate to preserve the table's grants and dependent views.
        writer.format("jdbc").option("truncate", True).options(
            **options, dbtable=table
        ).save()
    else:
        writer.format(data_format).options(**options).save(table)
    return rows.count()
