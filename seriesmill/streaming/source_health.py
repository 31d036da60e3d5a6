"""Streaming jobs for API responses: hourly source health metrics and outages per series.

Each job inserts new responses, without their bodies, into a ledger table partitioned by day. It then
re-aggregates the affected range of the ledger, so duplicate deliveries are never double-counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import StreamingQuery

from seriesmill.functions.calendar import wall_clock_seconds, hour_start
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.scratch import staged
from seriesmill.sinks.table import TableSpec
from seriesmill.sources.responses import outcome
from seriesmill.streaming.runner import start_merge_stream
from seriesmill.warehouse import Warehouse

# Maximum gap between consecutive failures in the same outage.
OUTAGE_GAP_MINUTES = 30

_LEDGER_SCHEMA = """response_id bigint not null, series_code bigint, request_kind string,
    fetched_at timestamp_ntz not null, attempt_no int, outcome string not null, fetch_day date"""
RESPONSE_LEDGER = TableSpec(
    "live/responses", _LEDGER_SCHEMA, ["response_id"], partition_by="fetch_day"
)
FAILURE_LEDGER = TableSpec(
    "live/failures", _LEDGER_SCHEMA, ["response_id"], partition_by="fetch_day"
)
HOURLY_HEALTH = TableSpec(
    "live/hourly_health",
    """hour_start timestamp_ntz not null, request_kind string not null, n_responses bigint, n_good bigint,
    n_unreadable bigint, n_timeouts bigint, n_errors bigint, n_retries bigint""",
    ["hour_start", "request_kind"],
)
OUTAGES = TableSpec(
    "live/outages",
    """series_code bigint not null, started_at timestamp_ntz not null, ended_at timestamp_ntz not null,
    n_failures bigint, n_timeouts bigint, end_day date""",
    ["series_code", "started_at"],
    partition_by="end_day",
)


def _to_ledger_rows(responses: DataFrame) -> DataFrame:
    rows = with_columns_no_pushdown(responses, outcome=outcome())
    fetch_day = col("fetched_at").cast("date").alias("fetch_day")
    return rows.select(
        "response_id",
        "series_code",
        "request_kind",
        "fetched_at",
        "attempt_no",
        "outcome",
        fetch_day,
    )


def _count_outcome(kind: str) -> Column:
    return count_if(col("outcome") == kind)


def _merge_responses(batch: DataFrame, warehouse: Warehouse) -> None:
    ledger = warehouse.table(RESPONSE_LEDGER)
    with staged(batch) as responses:
        ledger.insert_absent(responses, ["fetched_at"])
        partitions = ledger.partitions_of(responses)
    by_hour = ledger.read(partitions).groupBy(
        hour_start(col("fetched_at")).alias("hour_start"), "request_kind"
    )
    metrics = by_hour.agg(
        count("*").alias("n_responses"),
        _count_outcome("good").alias("n_good"),
        _count_outcome("unreadable").alias("n_unreadable"),
        _count_outcome("timeout").alias("n_timeouts"),
        _count_outcome("error").alias("n_errors"),
        count_if(col("attempt_no") > 1).alias("n_retries"),
    )
    warehouse.table(HOURLY_HEALTH).upsert(metrics)


def monitor_fetch_health(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of good, unreadable, timeout, error and retry responses per hour and request kind."""
    return start_merge_stream(
        _to_ledger_rows(responses),
        _merge_responses,
        warehouse,
        "fetch_health",
        interval,
    )


def _outage_gap() -> Column:
    return make_dt_interval(mins=lit(OUTAGE_GAP_MINUTES))


def _aggregate_failure_slots(failures: DataFrame) -> DataFrame:
    """Pre-aggregate failures per series into tumbling windows (slots) the length of the outage gap.

    Failures in one slot always belong to the same outage. Downstream steps process at most 48 rows
    per series and day, regardless of polling frequency.
    """
    slot = floor(
        wall_clock_seconds(col("fetched_at")) / (OUTAGE_GAP_MINUTES * 60)
    ).alias("slot")
    return failures.groupBy("series_code", col("fetch_day").alias("end_day"), slot).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("n_failures"),
        _count_outcome("timeout").alias("n_timeouts"),
    )


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    """Sessionize slots per series, starting a new outage when the time between failures exceeds the outage gap."""
    series_window = Window.partitionBy("series_code").orderBy("started_at")
    is_outage_start = (
        col("started_at") > lag("ended_at").over(series_window) + _outage_gap()
    )
    return (
        slots.withColumn("opens_episode", is_outage_start)
        .withColumn("episode_no", count_if("opens_episode").over(series_window))
        .groupBy("series_code", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_failures").alias("n_failures"),
            F.sum("n_timeouts").alias("n_timeouts"),
            F.max("end_day").alias("end_day"),
        )
    )


def _filter_ending_at_or_after(
    intervals: DataFrame, lower_bounds: DataFrame
) -> DataFrame:
    """Return slots or outages ending at or after their series' `bound`. The minimum bound prunes day partitions."""
    min_day = lower_bounds.agg(F.min("bound").cast("date")).first()[0]
    recent = intervals.filter(col("end_day") >= lit(min_day)).join(
        lower_bounds, "series_code"
    )
    return recent.filter(col("ended_at") >= col("bound")).drop("bound")


def _merge_failures(batch: DataFrame, warehouse: Warehouse) -> None:
    """Insert new failures, find the outages they could extend or merge, and re-sessionize the ledger from there."""
    ledger = warehouse.table(FAILURE_LEDGER)
    outages = warehouse.table(OUTAGES)
    with staged(batch) as failures:
        ledger.insert_absent(failures, ["fetched_at"])
        lookback_bounds = failures.groupBy("series_code").agg(
            (F.min("fetched_at") - _outage_gap()).alias("bound")
        )
        affected = _filter_ending_at_or_after(outages.read(), lookback_bounds)
        start_times = affected.select("series_code", "started_at").union(
            failures.select("series_code", "fetched_at")
        )
        recompute_bounds = start_times.groupBy("series_code").agg(
            F.min("started_at").alias("bound")
        )
        outages.upsert(
            _sessionize_slots(
                _filter_ending_at_or_after(
                    _aggregate_failure_slots(ledger.read()), recompute_bounds
                )
            ),
            obsolete=affected,
        )


def track_outages(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per series and outage, including ongoing ones. A late-arriving failure may merge two outages."""
    failures = _to_ledger_rows(responses).filter(col("outcome") != "good")
    return start_merge_stream(failures, _merge_failures, warehouse, "outages", interval)
