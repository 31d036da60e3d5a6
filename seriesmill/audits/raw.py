"""Audits of raw data: landing files, responses and archived records."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    inline,
    lit,
    max_by,
    stack,
    struct,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from seriesmill.functions.json_records import parse_records
from seriesmill.functions.parsing import DECIMAL_TYPE, parse_iso_date, parse_source_date
from seriesmill.operators.rows import with_columns_no_pushdown, union_all
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.sources.landing import history_path, classify_files
from seriesmill.sources.record_lists import extract_valid_observations, typed
from seriesmill.sources.records import valid_records
from seriesmill.sources.responses import (
    DAILY_REQUEST_KEY,
    RESPONSE_ORDER,
    parse_successful_responses,
    latest_responses,
    filter_range_responses,
)


def _valid_dates(
    records: Column, parse_date: Callable[[Column], Column] = parse_source_date
) -> Column:
    return extract_valid_observations(typed(records, parse_date))["ref_date"]


def audit_landing_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each file's status and record counts, adding a 'missing' row for each absent history file."""
    is_unrecognised = col("file_kind") == "stray"
    parsed = with_columns_no_pushdown(
        classify_files(files),
        records=when(~is_unrecognised, parse_records(col("file_text"))),
    )
    n_records = array_size("records")
    status = (
        when(is_unrecognised, "stray")
        .when(n_records.isNull(), "unreadable")
        .when(n_records == 0, "empty")
    )
    present = with_columns_no_pushdown(
        parsed, dates=_valid_dates(col("records"), parse_iso_date)
    ).select(
        "file_path",
        "series_code",
        status.otherwise("ok").alias("file_status"),
        n_records.cast("bigint").alias("n_records"),
        array_size("dates").cast("bigint").alias("n_valid"),
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
    )
    expected = registry.select(
        history_path(col("series_code")).alias("file_path"), "series_code"
    )
    missing = expected.join(files, "file_path", "left_anti").withColumn(
        "file_status", lit("missing")
    )
    return union_all([present, missing])


def summarise_extractions(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the registered series with successful, empty and failed extractions for each run date."""
    n_valid = when(
        col("http_status") == 200,
        array_size(_valid_dates(parse_records(col("body_text")))),
    )
    success_order = when(col("n_valid").isNotNull(), struct(*RESPONSE_ORDER))
    n_valid_registered = when(col("is_registered"), col("n_valid"))
    n_expected = registry.agg(count("*")).scalar()
    return (
        with_columns_no_pushdown(latest_responses(responses), n_valid=n_valid)
        .groupBy(*DAILY_REQUEST_KEY)
        .agg(max_by("n_valid", success_order).alias("n_valid"))
        .join(
            registry.select("series_code", lit(True).alias("is_registered")),
            "series_code",
            "left",
        )
        .groupBy("run_date")
        .agg(
            count_if(n_valid_registered > 0).alias("n_ok"),
            count_if(n_valid_registered == 0).alias("n_empty"),
            coalesce(F.sum(n_valid_registered), lit(0)).alias("n_records"),
        )
        .withColumn("n_expected", n_expected)
        .withColumn("n_failed", col("n_expected") - col("n_ok") - col("n_empty"))
        .select("run_date", "n_expected", "n_ok", "n_empty", "n_failed", "n_records")
    )


def _explode_window_bounds(windows: DataFrame) -> DataFrame:
    """Explode each window into two rows: the `day` before its start (`sign` -1) and its last day (`sign` 1)."""
    bounds = stack(lit(2), col("window_start") - 1, lit(-1), "window_end", lit(1))
    return windows.select("*", bounds.alias("day", "sign"))


def _count_rows_as_of(history: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Count each series' history rows on or before each `day`."""
    cutoffs = as_of_dates.select(
        "series_code", "day", lit(False).alias("is_stored")
    ).distinct()
    n_rows = count_if("is_stored").over(
        Window.partitionBy("series_code").orderBy("day")
    )
    combined = cutoffs.union(history.select(*OBSERVATION_KEY, lit(True)))
    return combined.withColumn("n_rows", n_rows).filter(~col("is_stored"))


def audit_range_coverage(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each successful range response with the stored history for its window.

    Counts dates returned, dates outside the window, rows stored in the window and stored rows missing from
    the response. Stored rows are counted as a difference of running counts, which avoids the fan-out that a
    range join would cause for overlapping windows.
    """
    request_cols = ["response_id", "series_code", "window_start", "window_end"]
    range_responses = filter_range_responses(responses).dropna(
        subset=["window_start", "window_end"]
    )
    parsed = parse_successful_responses(range_responses).select(
        *request_cols, array_distinct(_valid_dates(col("records"))).alias("dates")
    )
    in_window = col("ref_date").between(col("window_start"), col("window_end"))
    response_counts = (
        parsed.dropDuplicates(["response_id"])
        .select(*request_cols, explode_outer("dates").alias("ref_date"))
        .join(
            history.select(*OBSERVATION_KEY, lit(True).alias("is_stored")),
            OBSERVATION_KEY,
            "left",
        )
        .groupBy(*request_cols)
        .agg(
            count("ref_date").alias("n_returned"),
            count_if(~in_window).alias("n_outside"),
            count_if(in_window & col("is_stored")).alias("n_confirmed"),
        )
    )
    return (
        _explode_window_bounds(response_counts)
        .join(
            _count_rows_as_of(history, _explode_window_bounds(range_responses)),
            ["series_code", "day"],
        )
        .groupBy(*response_counts.columns)
        .agg(greatest(F.sum(col("sign") * col("n_rows")), lit(0)).alias("n_stored"))
        .withColumn("n_lost", col("n_stored") - col("n_confirmed"))
        .select(
            "response_id",
            "series_code",
            "n_returned",
            "n_outside",
            "n_stored",
            "n_lost",
        )
    )


def _profile_column_nulls(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, StringType):
        is_blank = trim(column) == ""
    elif isinstance(field.dataType, ArrayType):
        is_blank = array_size(column) == 0
    else:
        is_blank = lit(False)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(column.isNull()).alias("n_null"),
        count_if(is_blank).alias("n_blank"),
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and blank values in every top-level column, using one scan per table."""
    profiles = (
        df.agg(array(*map(_profile_column_nulls, df.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )
    return union_all(profiles).withColumn("passed", col("n_null") == 0)


def find_duplicate_dates(archive: DataFrame) -> DataFrame:
    """Find dates duplicated within a single fetch and flag those with conflicting values."""
    return (
        valid_records(archive, DECIMAL_TYPE)
        .groupBy("fetch_id", *OBSERVATION_KEY)
        .agg(
            count_distinct("record_no").alias("n_records"),
            F.min("obs_value").alias("min_value"),
            F.max("obs_value").alias("max_value"),
        )
        .filter(col("n_records") > 1)
        .withColumn("is_conflict", col("min_value") != col("max_value"))
    )


def find_unregistered_codes(
    tables: Mapping[str, DataFrame], registry: DataFrame
) -> DataFrame:
    """Find each table's unregistered series codes and count the rows that the models would drop."""
    codes = union_all(
        df.select(lit(name).alias("table_name"), "series_code")
        for name, df in tables.items()
    )
    counts = codes.groupBy("table_name", "series_code").agg(count("*").alias("n_rows"))
    return counts.join(registry, "series_code", "left_anti").select(*counts.columns)
