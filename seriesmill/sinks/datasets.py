"""Plain Parquet datasets for downstream tools. These copies can be rebuilt by rerunning the job."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_date, lit, year
from pyspark.sql.types import StructType

from seriesmill.filesystem import list_names
from seriesmill.operators.rows import estimate_num_partitions
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.session import size_capped

# Spark sizes tasks by compressed shuffle bytes, but sorting narrow rows needs about ten times that much memory.
SHUFFLED_BYTES_PER_SORT = 16 << 20


def with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ref_year", year("ref_date"))


def cluster_for_write(
    rows: DataFrame, partition_by: str, order: Sequence[str], rebalance: bool = True
) -> DataFrame:
    """Sort within partitions. `rebalance` first coalesces small partitions and splits large ones to size files."""
    return (
        rows.hint("rebalance", partition_by) if rebalance else rows
    ).sortWithinPartitions(partition_by, *order)


def limit_sort_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the advisory partition size. Use when writing `cluster_for_write` output of unknown size."""
    return size_capped(
        spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        SHUFFLED_BYTES_PER_SORT,
    )


def replace_dataset(
    rows: DataFrame,
    path: str,
    data_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> int:
    """Overwrite the dataset at `path`, including all existing partitions, and return the row count.

    To prevent data loss from a mistyped path, fail if it contains anything but part files or partition folders.
    """
    allowed_prefixes = ("part-", *(f"{column}=" for column in partition_by))
    if unexpected := [
        name
        for name in list_names(rows.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, so it is no dataset that may be replaced"
        )
    metrics = Observation()
    writer = (
        rows.observe(metrics, count(lit(1)).alias("n_rows"))
        .write.format(data_format)
        .options(**options)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).save(path)
    return metrics.get["n_rows"]


def replace_by_year(observations: DataFrame, path: str) -> int:
    """Write observations as a dataset partitioned by `ref_year`, the layout that `read_interval` expects.

    Range partitioning bounds the sort size per task, regardless of skew across years or input partitions.
    """
    n_partitions = estimate_num_partitions(
        observations.sparkSession, observations.count()
    )
    repartitioned = with_year(observations).repartitionByRange(
        n_partitions, "ref_year", *OBSERVATION_KEY
    )
    rows = cluster_for_write(
        repartitioned, "ref_year", OBSERVATION_KEY, rebalance=False
    )
    return replace_dataset(rows, path, partition_by=["ref_year"])


def read_interval(
    spark: SparkSession,
    path: str,
    start: date,
    end: date | None = None,
    series_code: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read observations from a year-partitioned dataset between `start` and `end` (default today), inclusive.

    A date filter alone does not trigger partition pruning, so a `ref_year` filter is added. Files are sorted
    by series, so filtering on `series_code` also skips row groups.
    """
    end_date = lit(end) if end else current_date()
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    rows = rows.filter(
        col("ref_year").between(start.year, year(end_date))
        & col("ref_date").between(start, end_date)
    )
    return (
        rows if series_code is None else rows.filter(col("series_code") == series_code)
    )
