"""Streaming jobs for observations: daily store, features, latest values, monthly aggregates and revision alerts."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from seriesmill.concurrency import run_concurrently
from seriesmill.functions.arithmetic import percent_change
from seriesmill.functions.calendar import format_month, month_number
from seriesmill.functions.parsing import DECIMAL_TYPE, DOUBLE_TYPE
from seriesmill.operators.features import compute_incremental_features
from seriesmill.operators.increments import at_keys_of, in_months_of
from seriesmill.operators.joins import broadcast_if_small
from seriesmill.operators.monthly import summary_aggregates
from seriesmill.operators.rows import first_per_key, latest_n_per_series
from seriesmill.plans.daily_load import to_store_rows
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import staged
from seriesmill.sinks.datasets import with_year
from seriesmill.sinks.quarantine import drop_raw_text_if_valid, find_file_errors
from seriesmill.sinks.table import Table, TableSpec
from seriesmill.sources.landing import daily_files, parse_file_records
from seriesmill.sources.payloads import PAYLOAD_ORDER, flatten_payloads, is_loadable
from seriesmill.sources.records import FETCH_ORDER, is_valid, valid_records
from seriesmill.streaming.runner import start_merge_stream
from seriesmill.warehouse import DAILY_FILE_QUARANTINE, DAILY_STORE, HISTORY, Warehouse

LIVE_FEATURES = replace(HISTORY, name="live/features", enforce_key=False)
LATEST_VALUES = TableSpec(
    "live/latest_values",
    """series_code bigint not null, ref_date date not null, obs_value double not null,
    prev_date date, prev_value double, pct_change double,
    newest_records array<struct<
        ref_date: date, obs_value: double, run_at: timestamp_ntz, batch_id: bigint, entry_no: int, record_no: int>>""",
    ["series_code"],
)
# Append-only: a date gets an additional row when an earlier-fetched record arrives out of order.
FIRST_FETCHES = TableSpec(
    "live/first_fetches",
    """series_code bigint not null, ref_date date not null, obs_value decimal(18,6) not null,
    fetched_at timestamp_ntz not null, fetch_id bigint not null, record_no int not null, ref_year int""",
    [*OBSERVATION_KEY, *FETCH_ORDER],
    partition_by="ref_year",
)
LIVE_MONTHLY = TableSpec(
    "live/monthly",
    """series_code bigint not null, year_month string not null, n_obs bigint not null,
    mean_value decimal(18,4), min_value decimal(18,4), max_value decimal(18,4), ref_year int""",
    ["series_code", "year_month"],
    partition_by="ref_year",
)
REVISION_ALERTS = TableSpec(
    "live/revision_alerts",
    """series_code bigint not null, ref_date date not null, fetched_value decimal(18,6) not null,
    stored_value decimal(18,6) not null, difference decimal(19,6) not null""",
    [*OBSERVATION_KEY, "fetched_value"],
)


def _merge_file_records(batch: DataFrame, warehouse: Warehouse) -> None:
    with staged(batch) as records:
        valid_df = to_store_rows(records.filter(is_valid()), "written_at")
        errors_df = find_file_errors(records)
        run_concurrently(
            warehouse.spark,
            store=lambda: warehouse.table(DAILY_STORE).insert_absent(
                valid_df, ["written_at", "file_path", "record_no"]
            ),
            quarantine=lambda: warehouse.table(DAILY_FILE_QUARANTINE).insert_absent(
                errors_df, ["written_at"]
            ),
        )


def ingest_landed_files(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert valid records from incoming daily files into the daily store and quarantine the rest."""
    records = drop_raw_text_if_valid(
        parse_file_records(daily_files(files), DECIMAL_TYPE)
    )
    return start_merge_stream(
        records, _merge_file_records, warehouse, "landed_files", interval
    )


def _merge_loaded_rows(
    batch: DataFrame, warehouse: Warehouse, registry: DataFrame
) -> None:
    features = warehouse.table(LIVE_FEATURES)
    with staged(first_per_key(batch, OBSERVATION_KEY, ["loaded_at"])) as incoming:
        features.upsert(
            compute_incremental_features(features.read(), incoming, registry)
        )


def maintain_features(
    loaded_rows: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain percent change and moving average of loaded rows, recomputing the 29 rows after a late-arriving date."""
    rows = loaded_rows.select(*OBSERVATION_KEY, "obs_value", "loaded_at")
    return start_merge_stream(
        rows,
        partial(_merge_loaded_rows, registry=registry),
        warehouse,
        "features",
        interval,
    )


def _get_changed_latest_values(batch: DataFrame, latest_values: DataFrame) -> DataFrame:
    """Return the updated latest-value row for each series that the batch changes.

    Only the two latest dates per series are needed as state, since an older date can never re-enter the top two.
    """
    batch_series = broadcast_if_small(batch.select("series_code").distinct())
    stored = latest_values.join(batch_series, "series_code", "left_semi").select(
        "series_code", inline("newest_records")
    )
    candidates = batch.withColumn("is_new", lit(True)).unionByName(
        stored.withColumn("is_new", lit(False))
    )
    latest_two = latest_n_per_series(
        first_per_key(candidates, OBSERVATION_KEY, [*PAYLOAD_ORDER, "is_new"]), 2
    )
    records = sort_array(
        collect_list(struct("ref_date", "obs_value", *PAYLOAD_ORDER)), asc=False
    )
    latest = get("newest_records", 0)
    previous = get("newest_records", 1)
    return (
        latest_two.groupBy("series_code")
        .agg(records.alias("newest_records"), bool_or("is_new").alias("is_changed"))
        .filter("is_changed")
        .withColumns(
            {
                "ref_date": latest["ref_date"],
                "obs_value": latest["obs_value"],
                "prev_date": previous["ref_date"],
                "prev_value": previous["obs_value"],
                "pct_change": percent_change(
                    latest["obs_value"], previous["obs_value"]
                ),
            }
        )
    )


def _merge_payload_records(batch: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.table(LATEST_VALUES)
    with staged(batch) as records:
        table.upsert(_get_changed_latest_values(records, table.read()))


def maintain_latest_values(
    batches: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest value and percent change per series, keeping the first record for duplicate dates."""
    records = flatten_payloads(batches, DOUBLE_TYPE).filter(is_loadable())
    return start_merge_stream(
        records, _merge_payload_records, warehouse, "latest_values", interval
    )


def _stage_first_fetches(
    incoming: DataFrame, fetches: Table
) -> AbstractContextManager[DataFrame]:
    """Stage the earliest fetch per series and date in the affected months; `is_new` flags rows from `incoming`."""
    month = month_number("ref_date")
    new_rows = incoming.withColumns({"month_no": month, "is_new": lit(True)})
    if fetches.is_empty():
        return nullcontext(new_rows)
    months = new_rows.select("series_code", "month_no").distinct()
    stored = in_months_of(fetches.read(), incoming).withColumns(
        {"month_no": month, "is_new": lit(False)}
    )
    candidates = new_rows.unionByName(stored.join(months, months.columns, "left_semi"))
    return staged(first_per_key(candidates, OBSERVATION_KEY, [*FETCH_ORDER, "is_new"]))


def _merge_fetched_records(batch: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the changed monthly aggregates, then append the new first fetches.

    This write order makes retries safe: until the fetches are stored, a replayed batch detects the same new rows.
    """
    fetches = warehouse.table(FIRST_FETCHES)
    monthly = warehouse.table(LIVE_MONTHLY)
    with (
        staged(
            with_year(first_per_key(batch, OBSERVATION_KEY, FETCH_ORDER))
        ) as incoming,
        _stage_first_fetches(incoming, fetches) as first_fetches,
    ):
        by_month = first_fetches.groupBy("series_code", "month_no", "ref_year")
        changed = by_month.agg(
            *summary_aggregates(), bool_or("is_new").alias("is_changed")
        ).filter("is_changed")
        monthly.upsert(changed.withColumn("year_month", format_month(col("month_no"))))
        fetches.append(first_fetches.filter("is_new"))


def maintain_monthly_figures(
    archive: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly aggregates of each date's first fetched value, regardless of arrival order."""
    return start_merge_stream(
        valid_records(archive, DECIMAL_TYPE),
        _merge_fetched_records,
        warehouse,
        "monthly_figures",
        interval,
    )


def _merge_value_conflicts(
    batch: DataFrame, warehouse: Warehouse, history: DataFrame
) -> None:
    alerts = warehouse.table(REVISION_ALERTS)
    with staged(batch.distinct()) as fetched:
        stored = at_keys_of(history, fetched).select(
            *OBSERVATION_KEY, col("obs_value").alias("stored_value")
        )
        alerts.append(
            fetched.join(stored, OBSERVATION_KEY)
            .filter(col("fetched_value") != col("stored_value"))
            .join(
                at_keys_of(alerts.read(), fetched),
                list(REVISION_ALERTS.key),
                "left_anti",
            )
            .withColumn("difference", col("fetched_value") - col("stored_value"))
        )


def raise_revision_alerts(
    archive: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per fetched value that differs from the history. The daily load ignores such revisions."""
    fetched = valid_records(archive, DECIMAL_TYPE).select(
        *OBSERVATION_KEY, col("obs_value").alias("fetched_value")
    )
    merge_fn = partial(_merge_value_conflicts, history=history)
    return start_merge_stream(fetched, merge_fn, warehouse, "revision_alerts", interval)
