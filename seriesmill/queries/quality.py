"""Data quality audits of the raw sources and stored series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.audits import raw, series
from seriesmill.operators.rows import union_all
from seriesmill.queries.workspace import read_history
from seriesmill.sources.tables import read_table, read_tables

# The day after the daily store snapshot was taken.
FRESHNESS_CHECK_DATE = date(2026, 6, 1)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each landing file and list missing history files."""
    return raw.audit_landing_files(
        *read_tables(spark, data_dir, "landing_files", "series_registry")
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily run, count the expected series that returned data and the records extracted."""
    return raw.summarise_extractions(
        *read_tables(spark, data_dir, "api_responses", "series_registry")
    )


def range_response_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each range response with the stored history, counting missing and out-of-window dates."""
    return raw.audit_range_coverage(
        *read_tables(spark, data_dir, "api_responses", "history_store")
    )


def source_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every column of the raw sources."""
    return raw.profile_nulls(
        _read_tables_by_name(
            spark, data_dir, "api_records", "api_responses", "daily_batches"
        )
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates within a single fetch."""
    return raw.find_duplicate_dates(read_table(spark, data_dir, "api_records"))


def unregistered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series codes that occur in the data but not in the registry."""
    tables = _read_tables_by_name(
        spark, data_dir, "api_records", "api_responses", "daily_store", "history_store"
    )
    return raw.find_unregistered_codes(
        tables, read_table(spark, data_dir, "series_registry")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily store with the history per series to find missed loads and unapplied revisions."""
    return series.reconcile_stores(
        *read_tables(spark, data_dir, "daily_store", "history_store")
    )


def series_freshness(
    spark: SparkSession, data_dir: str, check_date: date = FRESHNESS_CHECK_DATE
) -> DataFrame:
    """Report the freshness of each registered series and the start date for its next fetch."""
    observations = union_all(
        read_tables(spark, data_dir, "history_store", "daily_store")
    )
    return series.freshness(
        observations, read_table(spark, data_dir, "series_registry"), check_date
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, where periods are missing between consecutive observations."""
    return series.find_gaps(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer holidays from weekdays on which most daily series have no data, so they are not mistaken for gaps."""
    return series.infer_holidays(read_history(spark, data_dir))


def repair_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges to backfill where a series is missing observations, excluding holidays."""
    return series.find_backfill_windows(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def frequency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and observed frequencies; a wrong label makes the 30-day average span 30 months."""
    return series.audit_frequencies(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect observations whose change from the previous value is an outlier for their series."""
    return series.detect_spikes(read_table(spark, data_dir, "history_store"))


def constant_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant values, which indicate periods between rate decisions or stale feeds."""
    return series.find_constant_runs(read_table(spark, data_dir, "history_store"))
