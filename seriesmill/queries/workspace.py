"""Shared query helpers for reading inputs and creating scratch warehouses and landing zones."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.filesystem import make_folder
from seriesmill.plans.daily_load import import_daily_store
from seriesmill.registry import OBSERVATION_KEY, filter_by_registry_labels
from seriesmill.scratch import create_scratch_folder
from seriesmill.sinks.landing import write_files
from seriesmill.sources.landing import HISTORY_FOLDER
from seriesmill.sources.tables import read_table
from seriesmill.warehouse import DAILY_STORE, Warehouse

# Last date covered by the input tables.
TODAY = date(2026, 6, 30)

log = logging.getLogger("seriesmill")


def read_history(spark: SparkSession, data_dir: str, **labels: str) -> DataFrame:
    """Read the history store, optionally filtered by registry labels such as frequency="daily"."""
    history = read_table(spark, data_dir, "history_store")
    return (
        filter_by_registry_labels(
            history, read_table(spark, data_dir, "series_registry"), **labels
        )
        if labels
        else history
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def create_warehouse_with_daily_store(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    import_daily_store(read_table(spark, data_dir, "daily_store"), warehouse)
    return warehouse


def read_daily_store(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DAILY_STORE).select(
        *OBSERVATION_KEY, "obs_value", "loaded_at"
    )


def create_scratch_landing_root(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "landing").path


def restore_landing(files: DataFrame) -> str:
    """Restore archived files to a scratch landing zone and return its root, for jobs that read from a folder."""
    root = create_scratch_landing_root(files.sparkSession)
    make_folder(files.sparkSession, f"{root}/{HISTORY_FOLDER}")
    write_files(files, root)
    return root
