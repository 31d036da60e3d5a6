"""Deliver the raw history and daily tables to an external store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seriesmill.concurrency import run_concurrently
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.sinks.datasets import with_year
from seriesmill.sinks.table import InsertCounts, TableSpec
from seriesmill.warehouse import Warehouse

_DELIVERY_BASE_SCHEMA = """series_code bigint not null, ref_date date not null, obs_value decimal(18,6) not null,
    delivery_no int not null"""
DELIVERED_HISTORY = TableSpec(
    "history",
    f"{_DELIVERY_BASE_SCHEMA}, ref_year int",
    OBSERVATION_KEY,
    partition_by="ref_year",
    enforce_key=True,
)
DELIVERED_DAILY = TableSpec(
    "daily",
    f"{_DELIVERY_BASE_SCHEMA}, loaded_at timestamp_ntz not null, ref_year int",
    OBSERVATION_KEY,
    partition_by="ref_year",
    dated_by="ref_date",
)


def deliver_raw_tables(
    history: DataFrame, daily: DataFrame, destination: str, delivery_no: int
) -> dict[str, InsertCounts]:
    """Overwrite the destination's history table and insert missing keys into its daily table.

    Missing tables are created, and every written row is tagged with `delivery_no`. Each table write is atomic
    and a constraint violation leaves that table unchanged, so a delivery is safe to retry. Returns the written
    and ignored row counts for each table.
    """
    target_warehouse = Warehouse(history.sparkSession, destination)
    history_table = target_warehouse.table(DELIVERED_HISTORY)
    daily_table = target_warehouse.table(DELIVERED_DAILY)

    def with_delivery_columns(df: DataFrame) -> DataFrame:
        return with_year(df).withColumn("delivery_no", lit(delivery_no))

    return run_concurrently(
        target_warehouse.spark,
        history=lambda: InsertCounts(
            history_table.replace(with_delivery_columns(history)).n_rows, 0
        ),
        daily=lambda: daily_table.insert_absent(
            with_delivery_columns(daily), ["loaded_at", "obs_value"]
        ),
    )
