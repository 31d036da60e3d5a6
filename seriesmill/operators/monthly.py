"""Monthly aggregates per series. Each series has at most twelve rows per year, so window partitions stay small."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    first,
    lag,
    min_by,
    when,
)

from seriesmill.functions.arithmetic import (
    exact_mean,
    round_for_reporting,
    reported_mean,
    reported_percent_change,
)
from seriesmill.functions.calendar import month_number

# Divisible by every possible day count within a month, so a mean scaled by it is an exact decimal.
MEAN_SCALE = math.lcm(*range(1, 32))


def series_month_window() -> WindowSpec:
    return Window.partitionBy("series_code").orderBy("month_no")


def lag_calendar_months(value_col: str, n_months: int) -> Column:
    """Return the value from exactly `n_months` calendar months earlier, or null if the series lacks that month."""
    return first(value_col).over(
        series_month_window().rangeBetween(-n_months, -n_months)
    )


def aggregate_by_series_and_month(
    observations: DataFrame, *aggregates: Column
) -> DataFrame:
    return observations.groupBy(
        "series_code", month_number("ref_date").alias("month_no")
    ).agg(*aggregates)


def summary_aggregates() -> list[Column]:
    """Return the `obs_value` aggregates reported in the marts, computed exactly and rounded to four decimal places."""
    return [
        reported_mean(F.sum("obs_value"), count("obs_value")).alias("mean_value"),
        round_for_reporting(F.min("obs_value")).alias("min_value"),
        round_for_reporting(F.max("obs_value")).alias("max_value"),
        count("*").alias("n_obs"),
    ]


def with_month_over_month(
    monthly_stats: DataFrame, series_cols: Sequence[str], month_col: str
) -> DataFrame:
    """Add `prev_mean_value` and `mom_pct` relative to the series' previous month with data, skipping any gaps."""
    prev_mean = lag("mean_value").over(
        Window.partitionBy(*series_cols).orderBy(asc_nulls_last(month_col))
    )
    pct_change = reported_percent_change(col("mean_value"), col("prev_mean_value"))
    return monthly_stats.withColumn("prev_mean_value", prev_mean).withColumn(
        "mom_pct", pct_change
    )


def unscale_mean(scaled_mean: Column) -> Column:
    return scaled_mean.cast("double") / MEAN_SCALE


def monthly_means(observations: DataFrame) -> DataFrame:
    """Compute the unrounded `mean_value` and `scaled_mean` (the mean times `MEAN_SCALE`) per series and `month_no`.

    Both are derived from exact sums, so a constant series has identical means regardless of month length
    and downstream statistics see no spurious variance.
    """
    totals = aggregate_by_series_and_month(
        observations,
        F.sum("obs_value").cast("decimal(20,6)").alias("total"),
        count("*").alias("n_obs"),
    )
    scale_factor = expr(f"{MEAN_SCALE} div n_obs").cast("decimal(14,0)")
    return totals.select(
        "series_code",
        "month_no",
        exact_mean(col("total"), col("n_obs")).cast("double").alias("mean_value"),
        (col("total") * scale_factor).alias("scaled_mean"),
    )


def monthly_deviations(observations: DataFrame) -> DataFrame:
    """Split each monthly mean into a per-series baseline `level` and a `deviation`, using exact decimal subtraction.

    This preserves the precision of small changes in a series with large values. The baseline is the mean
    closest to zero, so other series lose no precision either.
    """
    baseline = min_by("scaled_mean", F.abs("scaled_mean")).over(
        Window.partitionBy("series_code")
    )
    with_baseline = monthly_means(observations).withColumn("level", baseline)
    deviation = unscale_mean(col("scaled_mean") - col("level")).alias("deviation")
    return with_baseline.select(
        "series_code", "month_no", unscale_mean(col("level")).alias("level"), deviation
    )


def monthly_changes(observations: DataFrame) -> DataFrame:
    """Compute the `change` and exact `scaled_change` in the mean between consecutive calendar months, if both exist."""
    is_consecutive = lag("month_no").over(series_month_window()) == col("month_no") - 1
    difference = col("scaled_mean") - lag("scaled_mean").over(series_month_window())
    return (
        monthly_means(observations)
        .select(
            "series_code",
            "month_no",
            when(is_consecutive, difference).alias("scaled_change"),
        )
        .filter(col("scaled_change").isNotNull())
        .withColumn("change", unscale_mean(col("scaled_change")))
    )
