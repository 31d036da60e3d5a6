"""Queries for planning requests, extracting responses and parsing fetched records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from seriesmill.functions.parsing import DOUBLE_TYPE
from seriesmill.models.marts import find_missing_from_history, union_stores
from seriesmill.plans.compaction import compact_daily_files
from seriesmill.plans.daily_extraction import extract_daily
from seriesmill.plans.history_extraction import extract_history
from seriesmill.queries.workspace import (
    TODAY,
    log,
    create_scratch_landing_root,
    create_scratch_warehouse,
    restore_landing,
)
from seriesmill.sources.fetch_windows import find_pending_windows, plan_windows
from seriesmill.sources.landing import daily_files, parse_file_records, classify_files
from seriesmill.sources.landing_folder import read_landing
from seriesmill.sources.payloads import deduplicate_batches, flatten_payloads
from seriesmill.sources.records import (
    get_first_fetched,
    is_valid,
    get_latest_observations,
    get_malformed_records,
    valid_records,
)
from seriesmill.sources.series_requests import resolve_requests, get_invalid_requests
from seriesmill.sources.tables import read_table, read_tables
from seriesmill.warehouse import ARCHIVE_QUARANTINE, DAILY_LANDING


def _read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Read valid records from a new landing zone. It holds only extraction output, so any series code is accepted."""
    files = classify_files(read_landing(spark, root), code_pattern=r"-?\d+")
    return parse_file_records(files, DOUBLE_TYPE).filter(is_valid())


def plan_fetch_windows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Split each series' history into request windows of at most ten years."""
    return plan_windows(read_table(spark, data_dir, "series_registry"), today)


def pending_fetch_windows(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the windows that an interrupted history extraction still needs to request."""
    return find_pending_windows(
        *read_tables(spark, data_dir, "series_registry", "api_responses"), today
    )


def history_extract(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write a history file for every fully fetched series and read the files back."""
    root = create_scratch_landing_root(spark)
    log.info(
        extract_history(
            *read_tables(spark, data_dir, "series_registry", "api_responses"),
            today,
            root
        )
    )
    return _read_landed_records(spark, root).select(
        "series_code", "ref_date", "obs_value"
    )


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit files for every run date and read them back."""
    root = create_scratch_landing_root(spark)
    log.info(
        extract_daily(
            *read_tables(spark, data_dir, "series_registry", "api_responses"), root
        )
    )
    return _read_landed_records(spark, root).select(
        "run_date", "series_code", "record_no", "ref_date", "obs_value"
    )


def compact_daily_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily audit files into Parquet partitioned by run date and read the result back."""
    warehouse = create_scratch_warehouse(spark)
    root = restore_landing(daily_files(read_table(spark, data_dir, "landing_files")))
    log.info(compact_daily_files(root, warehouse))
    return warehouse.read(DAILY_LANDING)


def parse_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's valid records into typed observations."""
    records = valid_records(read_table(spark, data_dir, "api_records"), DOUBLE_TYPE)
    iso_date = col("ref_date").cast("string").alias("iso_date")
    return records.select(
        "fetch_id", "record_no", "series_code", "ref_date", iso_date, "obs_value"
    )


def quarantine_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the archive's malformed records with their rejection reasons and read them back."""
    quarantine = create_scratch_warehouse(spark).table(ARCHIVE_QUARANTINE)
    quarantine.replace(
        get_malformed_records(read_table(spark, data_dir, "api_records"))
    )
    return quarantine.read().select(
        "fetch_id", "record_no", "series_code", "date_text", "value_text", "reason"
    )


def first_seen_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping fetches, keeping the first observation fetched for each series and date."""
    return get_first_fetched(read_table(spark, data_dir, "api_records"))


def latest_five_observations(
    spark: SparkSession, data_dir: str, count: int = 5, series_code: int | None = None
) -> DataFrame:
    """Return the latest `count` observations per series with their most recently fetched values."""
    archive = read_table(spark, data_dir, "api_records")
    if series_code is not None:
        archive = archive.filter(col("series_code") == series_code)
    return get_latest_observations(archive, count)


def answer_series_requests(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Resolve every logged date-range or latest-values request against the history and daily stores."""
    responses, history, daily = read_tables(
        spark, data_dir, "api_responses", "history_store", "daily_store"
    )
    requests = responses.select(
        col("response_id").alias("request_id"),
        "series_code",
        col("fetched_at").cast("date").alias("today"),
        "request_kind",
        "window_start",
        "window_end",
        lit(count).alias("n_latest"),
    )
    for reason, n_requests in (
        get_invalid_requests(requests).groupBy("reason").count().collect()
    ):
        log.warning("%d requests are invalid: %s", n_requests, reason)
    observations = union_stores(history, find_missing_from_history(history, daily))
    return resolve_requests(requests, observations).withColumnRenamed(
        "request_id", "response_id"
    )


def flatten_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the daily payloads into typed rows. A failed series has a `record_no` of -1."""
    flattened = flatten_payloads(
        deduplicate_batches(read_table(spark, data_dir, "daily_batches")), DOUBLE_TYPE
    )
    entries = flattened.filter(isnotnull("entry_no")).fillna({"record_no": -1})
    return entries.select(
        "batch_id", "entry_no", "record_no", "series_code", "ref_date", "obs_value"
    )
