"""Joins against small lookup tables that avoid shuffling the large side."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    sequence,
    when,
)

from seriesmill.scratch import materialize

# Lookup tables have only a few short columns, so this many rows take at most tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def is_small(n_rows: int) -> bool:
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small; larger tables fall back to a shuffle join."""
    return broadcast(lookup) if is_small(lookup.count()) else lookup


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow table and apply `broadcast_if_small`.

    Materializing also helps when the table is too large to broadcast: it lets Spark split skewed keys on
    the other side of the join, which it does not do when the join directly follows an aggregation.
    """
    return broadcast_if_small(materialize(lookup))


def isin_large_list(column: str, periods: Sequence[int | date]) -> Column:
    """Build an `isin` predicate for a long list, passing it to Spark as one SQL string instead of value by value."""
    literals = ", ".join(
        f"date'{period}'" if isinstance(period, date) else str(period)
        for period in periods
    )
    return expr(f"{column} in ({literals})" if periods else "false")


def prefilter_for_join(
    rows: DataFrame,
    join_keys: DataFrame,
    period_col: str,
    pushdown_filter: Callable[[Sequence], Column] | None = None,
) -> DataFrame:
    """Filter a large table to a superset of the rows that match `join_keys`, without shuffling it.

    `join_keys` is a narrow table that includes `period_col`: a year, month or day. Updates touch nearly
    every series in recent periods but only a few in older ones. Periods with few keys are therefore filtered
    by a size-limited broadcast semi join, periods with many keys are kept in full, and the rest are skipped.

    A filter on a derived period cannot be pushed down to the scan; `pushdown_filter` adds a broader one that can.
    """
    key_counts = sorted(
        join_keys.dropna().groupBy(period_col).count().collect(),
        key=itemgetter("count"),
    )
    n_sparse = sum(map(is_small, accumulate(row["count"] for row in key_counts)))
    periods = [row[period_col] for row in key_counts]
    sparse_periods = periods[:n_sparse]
    dense_periods = periods[n_sparse:]

    def filter_by_periods(selected: Sequence) -> DataFrame:
        return (
            rows.filter(pushdown_filter(selected))
            if pushdown_filter and selected
            else rows
        ).filter(isin_large_list(period_col, selected))

    sparse_matches = filter_by_periods(sparse_periods).join(
        broadcast(join_keys.filter(isin_large_list(period_col, sparse_periods))),
        join_keys.columns,
        "left_semi",
    )
    return filter_by_periods(dense_periods).unionByName(sparse_matches)


def join_as_of(
    rows: DataFrame, row_time: Column, lookup: DataFrame, lookup_time: Column
) -> DataFrame:
    """Left join each row to the latest `lookup` record at or before its time, with nulls if there is none.

    Times are integer days or months, and `lookup` must be a single series with at most one record per
    period. It is forward-filled up to its last record, which turns the as-of join into an equi-join against
    a table whose size depends on the date range rather than on the number of rows.
    """
    records = materialize(lookup.withColumn("step_time", lookup_time))
    next_time = lead("step_time").over(
        Window.partitionBy("series_code").orderBy("step_time")
    )
    forward_filled = records.withColumn(
        "last_tick", coalesce(next_time - 1, col("step_time"))
    ).select(
        explode(sequence("step_time", "last_tick")).alias("tick"),
        *lookup.drop("series_code").columns,
    )
    join_key = when(
        row_time.isNotNull(), least(row_time, records.agg(F.max("step_time")).scalar())
    )
    return (
        rows.withColumn("tick", join_key)
        .join(broadcast_if_small(forward_filled), "tick", "left")
        .drop("tick")
    )
