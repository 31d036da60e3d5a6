"""Approximate aggregations that use mergeable sketches to avoid a full sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    xxhash64,
    year,
)

from seriesmill.functions.calendar import format_month, month_number
from seriesmill.functions.parsing import DOUBLE_TYPE
from seriesmill.operators.features import pct_change_from_previous_row
from seriesmill.registry import OBSERVATION_KEY, join_registry
from seriesmill.sources.records import valid_records

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Tracking this many series limits the error of each count to 0.1 percent of the total row count.
_MAX_TRACKED_SERIES = 3000
# Pre-merge per-task sketches into this many groups so no single task has to merge all of them.
_MERGE_GROUPS = 256


def estimate_change_quantiles(
    observations: DataFrame,
    registry: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of row-to-row percent changes across all series, per frequency and year."""
    changes = observations.withColumn(
        "change", pct_change_from_previous_row("obs_value")
    ).filter(isnotnull("change"))
    estimates = percentile_approx(
        "change", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        join_registry(changes, registry, "frequency")
        .groupBy("frequency", year("ref_date").alias("ref_year"))
        .agg(count("*").alias("n_changes"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("position", "change_estimate"))
        .withColumn("percentile_no", get(lit(list(percentiles)), "position"))
        .select(
            "frequency", "ref_year", "percentile_no", "n_changes", "change_estimate"
        )
    )


def estimate_distinct_observations(archive: DataFrame) -> DataFrame:
    """Count valid records per fetch month and estimate monthly and cumulative distinct observations.

    The cumulative estimate unions the monthly HyperLogLog sketches over a window with only one row per month.
    """
    monthly_sketches = (
        valid_records(archive, DOUBLE_TYPE)
        .groupBy(month_number("fetched_at").alias("month_no"))
        .agg(
            count("*").alias("n_records"),
            hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _HLL_PRECISION).alias("sketch"),
        )
    )
    return monthly_sketches.select(
        format_month(col("month_no")).alias("fetch_month"),
        "n_records",
        hll_sketch_estimate("sketch").alias("distinct_in_month"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(Window.orderBy("month_no"))
        ).alias("distinct_so_far"),
    )


def find_heavy_hitter_series(archive: DataFrame) -> DataFrame:
    """Find the series that account for roughly one percent or more of archived records, in a single pass.

    The threshold is 0.75 percent, so sketch error can neither exclude a series with one percent of the
    records nor include one with less than half a percent.
    """
    min_share = 0.0075
    partial_sketches = (
        archive.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(series_code, {_MAX_TRACKED_SERIES}) as sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_SERIES}), {round(2 / min_share)})"
    )
    return (
        # Group by a constant so an empty archive yields no rows; a global aggregate would fail on zero sketches.
        partial_sketches.groupBy(lit(True))
        .agg(top_k.alias("leaders"), F.sum("n_rows").alias("n_total"))
        .select(inline("leaders").alias("series_code", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= col("n_total") * min_share)
    )
