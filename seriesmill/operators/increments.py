"""Prune a stored table to the rows that an incremental update needs to read."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from seriesmill.functions.calendar import month_number
from seriesmill.operators.joins import (
    broadcast_if_small,
    isin_large_list,
    prefilter_for_join,
)
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import materialize

# Beyond this many ranges, planning and evaluating the predicate costs more than the pruning saves.
_MAX_DATE_RANGES = 4


def _month_pruning_predicate(stored: DataFrame, months: Sequence[int]) -> Column:
    """Build a predicate covering `months` that skips row groups by `ref_date` and prunes partitions by `ref_year`."""

    def month_start_sql(month: int) -> str:
        return f"make_date({month // 12}, {month % 12 + 1}, 1)"

    gaps = [
        (prev_month + 1, next_month)
        for prev_month, next_month in pairwise(sorted(months))
        if next_month > prev_month + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    bounds = [
        month_start_sql(month)
        for month in sorted([min(months), *chain(*largest_gaps), max(months) + 1])
    ]
    in_ranges = expr(
        " or ".join(
            f"ref_date >= {start} and ref_date < {end}"
            for start, end in batched(bounds, 2)
        )
    )
    years = sorted({month // 12 for month in months})
    return (
        in_ranges & isin_large_list("ref_year", years)
        if "ref_year" in stored.columns
        else in_ranges
    )


def _prune_by_month(
    stored: DataFrame, arrivals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    month = month_number("ref_date").alias("month_no")
    join_keys = arrivals.select(*key_cols, month).distinct()
    return prefilter_for_join(
        stored.select("*", month),
        join_keys,
        "month_no",
        partial(_month_pruning_predicate, stored),
    ).select(*stored.columns)


def at_keys_of(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return a superset of the stored rows that match `arrivals` on series and date."""
    return _prune_by_month(stored, arrivals, OBSERVATION_KEY)


def in_months_of(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return a superset of the stored observations that match `arrivals` on series and month."""
    return _prune_by_month(stored, arrivals, ["series_code"])


def prune_to_changed_ranges(
    stored: DataFrame, changes: DataFrame, series_col: str, lookback_rows: int
) -> DataFrame:
    """Return at least each changed series' stored rows from its first change on, plus `lookback_rows` before it.

    Both tables must have a `ref_year`. Counting rows per series and year reads a single column and gives
    the year in which the lookback starts. The first count covers the years a monthly series would need;
    older years are scanned only for series that still have too few lookback rows.
    """
    first_changes = changes.groupBy(series_col).agg(
        F.min("ref_year").alias("changed_year")
    )
    earliest_year = changes.agg(F.min("ref_year")).first()[0]
    if earliest_year is None or (
        stored.filter(col("ref_year") >= earliest_year - 1).isEmpty()
        and stored.isEmpty()
    ):
        return stored.limit(0)

    def count_rows_by_year(year_filter: Column, changed_series: DataFrame) -> DataFrame:
        rows = stored.filter(year_filter).join(
            broadcast_if_small(changed_series), series_col
        )
        return materialize(rows.groupBy(series_col, "changed_year", "ref_year").count())

    is_recent = col("ref_year") >= earliest_year - math.ceil(lookback_rows / 12)
    n_prior_rows = F.sum(when(col("ref_year") < col("changed_year"), col("count")))
    counts = count_rows_by_year(is_recent, first_changes)
    sufficient_lookback = (
        counts.groupBy(series_col)
        .agg(n_prior_rows.alias("n"))
        .filter(col("n") >= lookback_rows)
    )
    insufficient_lookback = first_changes.join(
        sufficient_lookback, series_col, "left_anti"
    )
    if not insufficient_lookback.isEmpty():
        counts = counts.union(count_rows_by_year(~is_recent, insufficient_lookback))
    later_years_window = (
        Window.partitionBy(series_col)
        .orderBy(desc("ref_year"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_years = counts.withColumn(
        "is_wanted",
        coalesce(n_prior_rows.over(later_years_window), lit(0)) < lookback_rows,
    )
    return prefilter_for_join(
        stored,
        flagged_years.filter("is_wanted").select(series_col, "ref_year"),
        "ref_year",
    )
