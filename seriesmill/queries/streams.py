"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.queries.workspace import (
    create_scratch_warehouse,
    read_daily_store,
    create_warehouse_with_daily_store,
)
from seriesmill.sources.tables import read_table, stream_table
from seriesmill.streaming import observations, source_health


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily files as they land and return the updated daily store."""
    warehouse = create_warehouse_with_daily_store(spark, data_dir)
    observations.ingest_landed_files(
        stream_table(spark, data_dir, "landing_files"), warehouse
    ).awaitTermination()
    return read_daily_store(warehouse)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling feature table incrementally from the daily store."""
    warehouse = create_scratch_warehouse(spark)
    registry = read_table(spark, data_dir, "series_registry")
    observations.maintain_features(
        stream_table(spark, data_dir, "daily_store"), registry, warehouse
    ).awaitTermination()
    features = warehouse.table(observations.LIVE_FEATURES).read()
    return features.select(
        "series_code", "ref_date", "obs_value", "pct_change", "rolling_mean_30"
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily payloads and return the latest value and change for each series."""
    warehouse = create_scratch_warehouse(spark)
    observations.maintain_latest_values(
        stream_table(spark, data_dir, "daily_batches"), warehouse
    ).awaitTermination()
    return warehouse.table(observations.LATEST_VALUES).read().drop("newest_records")


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean, min, max and count incrementally from overlapping source records."""
    warehouse = create_scratch_warehouse(spark)
    observations.maintain_monthly_figures(
        stream_table(spark, data_dir, "api_records"), warehouse
    ).awaitTermination()
    return warehouse.table(observations.LIVE_MONTHLY).read().drop("ref_year")


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each fetched value that differs from the stored history."""
    warehouse = create_scratch_warehouse(spark)
    history = read_table(spark, data_dir, "history_store")
    archive = stream_table(spark, data_dir, "api_records")
    observations.raise_revision_alerts(archive, history, warehouse).awaitTermination()
    return warehouse.table(observations.REVISION_ALERTS).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of API responses, timeouts, errors and retries."""
    warehouse = create_scratch_warehouse(spark)
    source_health.monitor_fetch_health(
        stream_table(spark, data_dir, "api_responses"), warehouse
    ).awaitTermination()
    return warehouse.table(source_health.HOURLY_HEALTH).read()


def stream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series' failed fetches into outages."""
    warehouse = create_scratch_warehouse(spark)
    source_health.track_outages(
        stream_table(spark, data_dir, "api_responses"), warehouse
    ).awaitTermination()
    return warehouse.table(source_health.OUTAGES).read().drop("end_day")
