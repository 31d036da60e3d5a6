"""Daily payloads: batches containing each series' code (as a string) and its latest observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer

from seriesmill.functions.json_records import DATE_FIELD, VALUE_FIELD
from seriesmill.functions.parsing import validate_value, parse_code, parse_iso_date
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.sources.records import is_valid

PAYLOAD_ORDER = ["run_at", "batch_id", "entry_no", "record_no"]


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate redelivered batches by `batch_id`."""
    return batches.dropDuplicates(["batch_id"])


def flatten_payloads(batches: DataFrame, value_type: str) -> DataFrame:
    """Flatten payloads to one typed row per record. Invalid codes, dates and values become null.

    An entry without records yields a row with a null `record_no`. A batch without entries yields a row
    where `entry_no` is also null.
    """
    entries = batches.select(
        "batch_id", "run_at", posexplode_outer("payload").alias("entry_no", "entry")
    )
    parsed = with_columns_no_pushdown(
        entries, series_code=parse_code(col("entry.series_key"))
    )
    records = parsed.select(
        "*", posexplode_outer("entry.records").alias("record_no", "record")
    ).drop("entry")
    return with_columns_no_pushdown(
        records,
        ref_date=parse_iso_date(col("record")[DATE_FIELD]),
        obs_value=validate_value(col("record")[VALUE_FIELD], value_type),
    ).drop("record")


def is_loadable() -> Column:
    """Return a predicate matching flattened rows with a valid series code, date and value."""
    return col("series_code").isNotNull() & is_valid()
