"""Load daily observations into the append-only store. New keys are inserted; existing rows are never updated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from seriesmill.functions.parsing import DECIMAL_TYPE, parse_value
from seriesmill.operators.joins import isin_large_list
from seriesmill.registry import OBSERVATION_KEY, join_registry
from seriesmill.scratch import staged
from seriesmill.sinks.datasets import with_year
from seriesmill.sinks.table import InsertCounts
from seriesmill.sources.payloads import (
    PAYLOAD_ORDER,
    deduplicate_batches,
    flatten_payloads,
    is_loadable,
)
from seriesmill.sources.records import is_valid
from seriesmill.sources.responses import RESPONSE_ORDER
from seriesmill.warehouse import DAILY_STORE, LOAD_LOG, Warehouse


@dataclass(frozen=True)
class LoadReport:
    """Totals for the batches processed in one call. Per-batch counts are in the load log."""

    n_loaded_batches: int
    n_rejected_batches: int
    n_inserted: int
    n_ignored: int


def to_store_rows(observations: DataFrame, loaded_at_col: str) -> DataFrame:
    """Add the daily store's partition and audit columns. `batch_id` is null if the input has no such column."""
    batch_id = (
        col("batch_id")
        if "batch_id" in observations.columns
        else lit(None).cast("bigint")
    )
    return with_year(observations).withColumns(
        {"loaded_at": col(loaded_at_col), "batch_id": batch_id}
    )


def import_daily_store(df: DataFrame, warehouse: Warehouse) -> int:
    """Initialize the daily store from the rows of an existing store and return the row count."""
    return warehouse.table(DAILY_STORE).replace(to_store_rows(df, "loaded_at")).n_rows


def _build_load_log_entries(records: DataFrame, stored_rows: DataFrame) -> DataFrame:
    insert_counts = (
        stored_rows.filter(col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(count("*").alias("n_inserted"))
    )
    is_rejected = col("is_rejected")
    return (
        records.groupBy("batch_id", "run_at", "is_rejected")
        .agg(count("record_no").alias("n_records"))
        .join(insert_counts, "batch_id", "left")
        .fillna({"n_inserted": 0})
        .withColumn("load_status", when(is_rejected, "rejected").otherwise("loaded"))
        .withColumn(
            "n_ignored",
            when(is_rejected, 0).otherwise(col("n_records") - col("n_inserted")),
        )
    )


def load_batches(batches: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Load the batches not yet in the load log, as if they were processed sequentially in `run_at` order.

    A batch with any invalid record is rejected entirely. The remaining records are deduplicated by key,
    keeping the first, so all batches can be loaded in a single job.

    Rows are written with their `batch_id` before the log is updated. Log counts come from the stored rows rather
    than this call's inserts, so they are correct even if an earlier call failed between the two writes.
    """
    store = warehouse.table(DAILY_STORE)
    load_log = warehouse.table(LOAD_LOG)
    is_record = col("record_no").isNotNull()
    is_rejected = bool_or(is_record & ~is_loadable()).over(
        Window.partitionBy("batch_id")
    )
    pending_batches = deduplicate_batches(batches).join(
        load_log.read(), "batch_id", "left_anti"
    )
    with staged(
        flatten_payloads(pending_batches, DECIMAL_TYPE).withColumn(
            "is_rejected", is_rejected
        )
    ) as records:
        candidates = to_store_rows(
            records.filter(is_record & ~col("is_rejected")), "run_at"
        )
        store.insert_absent(candidates, PAYLOAD_ORDER)
        metrics = Observation()
        ref_dates = [
            row.ref_date for row in candidates.select("ref_date").distinct().collect()
        ]
        stored_rows = store.read({day.year for day in ref_dates}).filter(
            isin_large_list("ref_date", ref_dates)
        )
        log_entries = _build_load_log_entries(records, stored_rows).observe(
            metrics,
            count_if(~col("is_rejected")).alias("n_loaded_batches"),
            count_if("is_rejected").alias("n_rejected_batches"),
            *(
                coalesce(F.sum(col_name), lit(0)).alias(col_name)
                for col_name in ("n_inserted", "n_ignored")
            ),
        )
        load_log.append(log_entries)
    return LoadReport(**metrics.get)


def load_responses(
    parsed_responses: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> InsertCounts:
    """Load valid records from `parse_daily_responses` for registered series, keeping the first value fetched.

    Responses are deduplicated by `response_id`. A series may be polled many times a day, so its records are
    aggregated to one row per date before the registry join.
    """
    first_fetched = min_by(
        struct("obs_value", "fetched_at"), struct(*RESPONSE_ORDER, "record_no")
    )
    observations = (
        parsed_responses.dropDuplicates(["response_id"])
        .select("series_code", *RESPONSE_ORDER, inline("typed"))
        .filter(is_valid())
        .withColumn("obs_value", parse_value(col("value_text"), DECIMAL_TYPE))
        .groupBy(*OBSERVATION_KEY)
        .agg(first_fetched.alias("first"), count("*").alias("n_records"))
        .select(*OBSERVATION_KEY, "first.*", "n_records")
    )
    with staged(join_registry(observations, registry)) as candidates:
        n_inserted, _ = warehouse.table(DAILY_STORE).insert_absent(
            to_store_rows(candidates, "fetched_at"), ["fetched_at"]
        )
        n_records = candidates.agg(F.sum("n_records")).first()[0] or 0
    return InsertCounts(n_inserted, n_records - n_inserted)
