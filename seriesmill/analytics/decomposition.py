"""Monthly time series decomposition: seasonal adjustment, trend-cycle filtering and regime detection.

The last two are sequential recurrences over a series. Spark aggregates each series to its monthly means, and
pandas UDFs process these short arrays in batches.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    isnotnull,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from seriesmill.functions.calendar import format_month
from seriesmill.operators.monthly import series_month_window, monthly_means

MIN_MONTHS = 24
# The conventional Hodrick-Prescott smoothing parameter for monthly data.
MONTHLY_SMOOTHING = 14400.0


def adjust_seasonally(observations: DataFrame) -> DataFrame:
    """Apply classical additive seasonal adjustment using a centred twelve-month moving average.

    A series is included only if every calendar month has at least one complete 13-month window centred on it.
    """

    def rolling_sum(start: int, end: int) -> Column:
        return F.sum("mean_value").over(series_month_window().rangeBetween(start, end))

    has_full_window = count("*").over(series_month_window().rangeBetween(-6, 6)) == 13
    detrended = when(
        has_full_window,
        col("mean_value") - (rolling_sum(-6, 5) + rolling_sum(-5, 6)) / 24,
    )
    calendar_month = col("month_no") % 12
    series_window = series_month_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    averages = array(
        *(
            avg(when(calendar_month == n, col("off_trend"))).over(series_window)
            for n in range(12)
        )
    )
    seasonal_effect = (
        get("averages", calendar_month)
        - sum(col("averages")[month] for month in range(12)) / 12
    )
    return (
        monthly_means(observations)
        .withColumn("off_trend", detrended)
        .withColumn("averages", averages)
        .select(
            "series_code",
            format_month(col("month_no")).alias("year_month"),
            "mean_value",
            seasonal_effect.alias("seasonal_effect"),
            (col("mean_value") - seasonal_effect).alias("adjusted_value"),
        )
        .where(isnotnull("seasonal_effect"))
    )


def _collect_monthly_means(observations: DataFrame) -> DataFrame:
    """Collect time-ordered `months` and `means` arrays for each series with at least `MIN_MONTHS` months."""
    sorted_means = sort_array(collect_list(struct("month_no", "mean_value")))
    series = (
        monthly_means(observations)
        .groupBy("series_code")
        .agg(sorted_means.alias("path"))
    )
    return series.where(array_size("path") >= MIN_MONTHS).select(
        "series_code",
        col("path.month_no").alias("months"),
        col("path.mean_value").alias("means"),
    )


def compute_hp_cycles(
    batch: Sequence[np.ndarray], smoothing: float
) -> list[np.ndarray]:
    """Compute the Hodrick-Prescott cycle D'(I/smoothing + DD')^-1 D y of each series in the batch.

    D is the second-difference operator. DD' is pentadiagonal (1, -4, 6, -4, 1), so an LDL' factorization with
    forward and back substitution solves the system in linear time. The factors of a shorter series are a prefix
    of those of a longer one, so all series are solved together, one per column.
    """
    lengths = np.array([len(series) for series in batch])
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(valid_mask.shape)
    padded[valid_mask] = np.concatenate(batch)
    # Pad each end with two rows of zeros to avoid boundary checks in both passes.
    rows = np.pad(np.diff(padded, 2).T, [(2, 2), (0, 0)])
    inner_indices = range(2, len(rows) - 2)
    pivots = np.full(len(rows), math.inf)
    subdiagonal = np.zeros(len(rows))
    for n in inner_indices:
        subdiagonal[n] = (-4 - subdiagonal[n - 1]) / pivots[n - 1]
        pivots[n] = (
            6
            + 1 / smoothing
            - subdiagonal[n] * (-4 - subdiagonal[n - 1])
            - 1 / pivots[n - 2]
        )
        rows[n] -= subdiagonal[n] * rows[n - 1] + rows[n - 2] / pivots[n - 2]
    rows[:-2] *= valid_mask.T
    for n in reversed(inner_indices):
        rows[n] = (rows[n] - rows[n + 2]) / pivots[n] - subdiagonal[n + 1] * rows[n + 1]
    return np.split(np.diff(rows.T, 2)[valid_mask], np.cumsum(lengths)[:-1])


def split_trend_and_cycle(
    observations: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Decompose monthly means into a Hodrick-Prescott trend and cycle; gaps between months are ignored."""

    @pandas_udf("array<double>")
    def compute_cycles_udf(batch: pd.Series) -> pd.Series:
        return pd.Series(compute_hp_cycles(batch.tolist(), smoothing))

    return (
        _collect_monthly_means(observations)
        .withColumn("cycles", compute_cycles_udf("means"))
        .select("series_code", inline(arrays_zip("months", "means", "cycles")))
        .select(
            "series_code",
            format_month(col("months")).alias("year_month"),
            col("means").alias("mean_value"),
            (col("means") - col("cycles")).alias("trend_value"),
            col("cycles").alias("cycle_value"),
        )
    )


def find_optimal_segments(
    means: np.ndarray, min_length: int, penalty_weight: float
) -> list[dict]:
    """Find the segmentation that minimizes squared error plus a penalty per change point, by dynamic programming.

    Iterates backwards so that ties resolve to the fewest segments, then to the earliest next change point.
    """
    n = len(means)
    centred = means - np.median(means)
    prefix_sums = np.concatenate([[0.0], np.cumsum(centred)])
    penalty = penalty_weight * math.log(n) * centred.var()
    tolerance = 1e-12 * float(centred @ centred)
    # The sum of squared values is the same for every segmentation, so it is omitted from the cost.
    cost = np.full(n + 1, np.inf)
    n_segments = np.zeros(n + 1, int)
    next_start = np.full(n + 1, n)
    cost[n] = 0.0
    for start in [*range(n - min_length, min_length - 1, -1), 0]:
        ends = np.arange(min(start + min_length, n), n + 1)
        candidate_costs = (
            cost[ends]
            + penalty
            - (prefix_sums[ends] - prefix_sums[start]) ** 2 / (ends - start)
        )
        tied = np.flatnonzero(candidate_costs <= candidate_costs.min() + tolerance)
        best = tied[n_segments[ends[tied]].argmin()]
        cost[start], next_start[start], n_segments[start] = (
            candidate_costs[best],
            ends[best],
            n_segments[ends[best]] + 1,
        )
    segments, start = [], 0
    while start < n:
        end = int(next_start[start])
        segments.append(
            {
                "start": start,
                "length": end - start,
                "mean": float(means[start:end].mean()),
            }
        )
        start = end
    return segments


def find_regimes(
    observations: DataFrame, min_length: int = 12, penalty_weight: float = 3.0
) -> DataFrame:
    """Split each series at level shifts into segments of at least `min_length` months.

    A change point must reduce the squared error by more than `penalty_weight` times log(n) times the variance
    of the n monthly means.
    """

    @pandas_udf("array<struct<start: int, length: int, mean: double>>")
    def find_segments_udf(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda means: find_optimal_segments(means, min_length, penalty_weight)
        )

    start = col("segment.start")
    length = col("segment.length")
    return (
        _collect_monthly_means(observations)
        .select(
            "series_code",
            "months",
            posexplode(find_segments_udf("means")).alias("position", "segment"),
        )
        .select(
            "series_code",
            (col("position") + 1).alias("segment_no"),
            format_month(get("months", start)).alias("first_month"),
            format_month(get("months", start + length - 1)).alias("last_month"),
            length.alias("n_months"),
            col("segment.mean").alias("segment_mean"),
        )
    )
