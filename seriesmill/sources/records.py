"""Cast and validate raw text records, and deduplicate the archive of past fetches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode_outer, struct, when

from seriesmill.functions.json_records import DATE_FIELD, VALUE_FIELD
from seriesmill.functions.parsing import (
    DOUBLE_TYPE,
    is_blank,
    parse_source_date,
    parse_value,
)
from seriesmill.operators.rows import (
    with_columns_no_pushdown,
    last_per_key,
    latest_n_per_series,
)
from seriesmill.registry import OBSERVATION_KEY

FETCH_ORDER = ["fetched_at", "fetch_id", "record_no"]


def explode_records(df: DataFrame) -> DataFrame:
    """Explode the `records` column into rows with `record_no`, `date_text` and `value_text`.

    A null or empty array yields one row with a null `record_no`, so the input row can still be reported.
    """
    exploded = df.select("*", posexplode_outer("records").alias("record_no", "record"))
    text_cols = {
        "date_text": col("record")[DATE_FIELD],
        "value_text": col("record")[VALUE_FIELD],
    }
    return exploded.withColumns(text_cols).drop("records", "record")


def cast_records(
    records: DataFrame,
    value_type: str,
    parse_date: Callable[[Column], Column] = parse_source_date,
) -> DataFrame:
    """Parse the text columns into `ref_date` and `obs_value`. Invalid input becomes null."""
    return with_columns_no_pushdown(
        records,
        ref_date=parse_date(col("date_text")),
        obs_value=parse_value(col("value_text"), value_type),
    )


def is_valid() -> Column:
    return col("ref_date").isNotNull() & col("obs_value").isNotNull()


def rejection_reason() -> Column:
    """Return the first validation error of a typed record, or null if it is valid."""
    return (
        when(is_blank(col("date_text")), "missing_date")
        .when(col("ref_date").isNull(), "bad_date")
        .when(is_blank(col("value_text")), "missing_value")
        .when(col("obs_value").isNull(), "bad_value")
    )


def valid_records(archive: DataFrame, value_type: str) -> DataFrame:
    """Return the archive's valid records, typed and without the raw text columns."""
    return (
        cast_records(archive, value_type)
        .filter(is_valid())
        .drop("date_text", "value_text")
    )


def get_malformed_records(archive: DataFrame) -> DataFrame:
    """Return the archive's malformed records with their raw text columns and a rejection `reason`."""
    malformed = cast_records(archive, DOUBLE_TYPE).filter(~is_valid())
    return malformed.withColumn("reason", rejection_reason()).drop(
        "ref_date", "obs_value"
    )


def get_first_fetched(archive: DataFrame) -> DataFrame:
    """Return the first fetched value, its fetch time and the distinct valid record count per series and date."""
    records = valid_records(archive, DOUBLE_TYPE).distinct()
    observations = records.groupBy(*OBSERVATION_KEY).agg(
        F.min(struct(*FETCH_ORDER, "obs_value")).alias("first"),
        count("*").alias("n_records"),
    )
    return observations.select(
        *OBSERVATION_KEY,
        "first.obs_value",
        col("first.fetched_at").alias("first_fetched_at"),
        "n_records"
    )


def get_last_fetched(archive: DataFrame, value_type: str) -> DataFrame:
    """Return the most recently fetched value per series and date."""
    latest = last_per_key(
        valid_records(archive, value_type), OBSERVATION_KEY, FETCH_ORDER
    )
    return latest.select(*OBSERVATION_KEY, "obs_value")


def get_latest_observations(archive: DataFrame, n_latest: int) -> DataFrame:
    """Return the last `n_latest` dates of each series, each with its most recently fetched value."""
    latest = latest_n_per_series(get_last_fetched(archive, DOUBLE_TYPE), n_latest)
    return latest.select("series_code", "recency", "ref_date", "obs_value")
