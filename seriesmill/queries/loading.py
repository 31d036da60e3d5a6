"""Queries that load the history and daily stores: daily loads, backfills, full reloads and merges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seriesmill.operators.features import history_rows
from seriesmill.operators.rows import union_all
from seriesmill.plans.backfill import attempt_reload, preview_reload, run_backfill
from seriesmill.plans.daily_load import load_batches
from seriesmill.plans.merges import merge_daily_rows, merge_revisions
from seriesmill.queries.workspace import (
    log,
    create_scratch_warehouse,
    restore_landing,
    read_daily_store,
    create_warehouse_with_daily_store,
)
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import create_scratch_folder
from seriesmill.sinks.datasets import read_interval, replace_by_year, with_year
from seriesmill.sinks.table import Table
from seriesmill.sources.landing import (
    history_files,
    parse_history_observations,
    parse_raw_history_records,
)
from seriesmill.sources.tables import read_table, read_tables
from seriesmill.warehouse import HISTORY, LOAD_LOG, OBSERVATIONS

# First fetch date not covered by the stored history.
FIRST_DAY_AFTER_RELOAD = date(2026, 4, 1)
# Date of the simulated interruption of the daily load.
INTERRUPTION_DAY = date(2026, 6, 12)


def _copy_history_table(spark: SparkSession, data_dir: str) -> Table:
    table = create_scratch_warehouse(spark).table(OBSERVATIONS)
    table.replace(with_year(read_table(spark, data_dir, "history_store")))
    return table


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all payloads into the daily store and return its contents."""
    warehouse = create_warehouse_with_daily_store(spark, data_dir)
    log.info(load_batches(read_table(spark, data_dir, "daily_batches"), warehouse))
    return read_daily_store(warehouse)


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, restart it with all payloads and return the load log."""
    warehouse = create_warehouse_with_daily_store(spark, data_dir)
    batches = read_table(spark, data_dir, "daily_batches")
    log.info(
        load_batches(
            batches.filter(col("run_at") < lit(INTERRUPTION_DAY).cast("timestamp_ntz")),
            warehouse,
        )
    )
    log.info(load_batches(batches, warehouse))
    return warehouse.read(LOAD_LOG).drop("run_at")


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history table from the landing files and return it with its features."""
    files, registry = read_tables(spark, data_dir, "landing_files", "series_registry")
    warehouse = create_scratch_warehouse(spark)
    log.info(run_backfill(restore_landing(history_files(files)), registry, warehouse))
    value = col("unrounded_value").alias("obs_value")
    return warehouse.read(HISTORY).select(
        *OBSERVATION_KEY, value, "rolling_mean_30", "pct_change", "ref_year"
    )


def history_reload_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt two full reloads with constraints enforced, using raw and then cleaned records; return both outcomes."""
    table = _copy_history_table(spark, data_dir)
    files = read_table(spark, data_dir, "landing_files")
    return union_all(
        attempt_reload(table, candidates).select(
            lit(attempt_no).alias("attempt_no"), "*"
        )
        for attempt_no, candidates in enumerate(
            [parse_raw_history_records(files), parse_history_observations(files)], 1
        )
    )


def reload_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a full reload from the landing files would add, revise or remove."""
    return preview_reload(
        *read_tables(spark, data_dir, "history_store", "landing_files")
    )


def history_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2019, 3, 15),
    end: date = date(2025, 10, 1),
    series_code: int | None = None,
) -> DataFrame:
    """Write the history partitioned by year and read back a date range using partition pruning."""
    history = read_table(spark, data_dir, "history_store")
    path = create_scratch_folder(spark, "history").path
    replace_by_year(history, path)
    return read_interval(
        spark, path, start, end, series_code, schema=with_year(history).schema
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily store into the feature table and return the inserted or updated rows."""
    history, daily, registry = read_tables(
        spark, data_dir, "history_store", "daily_store", "series_registry"
    )
    table = create_scratch_warehouse(spark).table(HISTORY)
    table.replace(history_rows(history, registry))
    merged = merge_daily_rows(table, daily, registry)
    return merged.select(
        *OBSERVATION_KEY, "obs_value", "pct_change", "rolling_mean_30", "is_new"
    )


def revision_upsert(
    spark: SparkSession, data_dir: str, since: date = FIRST_DAY_AFTER_RELOAD
) -> DataFrame:
    """Upsert the values fetched since the last reload and return every history row with its `change_kind`."""
    table = _copy_history_table(spark, data_dir)
    revisions = merge_revisions(
        table, read_table(spark, data_dir, "api_records"), since
    )
    changes = revisions.select(*OBSERVATION_KEY, "old_value", "change_kind")
    return (
        table.read()
        .drop("ref_year")
        .join(changes, OBSERVATION_KEY, "left")
        .fillna({"change_kind": "unchanged"})
    )
