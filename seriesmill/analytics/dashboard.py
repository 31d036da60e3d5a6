"""Metrics for the overview and drill-down dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    quarter,
    struct,
    substring_index,
    when,
)

from seriesmill.functions.arithmetic import (
    percent_change,
    reported_mean,
    reported_percent_change,
)
from seriesmill.functions.calendar import format_month
from seriesmill.operators.features import series_date_window
from seriesmill.operators.monthly import (
    aggregate_by_series_and_month,
    lag_calendar_months,
    summary_aggregates,
    with_month_over_month,
)
from seriesmill.operators.rows import latest_n_per_series, top_n_per_key
from seriesmill.registry import join_registry


def build_series_overview(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the date range, latest value and change, and min and max of each registered series with data.

    The min and max are dated by first occurrence. Both sides of the join reduce to one or two rows per series
    on the map side, so the raw observations are never shuffled.
    """
    series_stats = observations.groupBy("series_code").agg(
        count("*").alias("n_obs"),
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        F.min(struct("obs_value", "ref_date")).alias("lowest"),
        F.min(struct((-col("obs_value")).alias("negated"), "ref_date")).alias(
            "highest"
        ),
    )
    latest, previous = (
        F.max(when(col("recency") == n, col("obs_value"))) for n in (1, 2)
    )
    latest_stats = (
        latest_n_per_series(observations, 2)
        .groupBy("series_code")
        .agg(
            latest.alias("latest_value"),
            percent_change(latest, previous).alias("latest_pct_change"),
        )
    )
    return join_registry(
        series_stats.join(latest_stats, "series_code"), registry, "indicator_name"
    ).select(
        "series_code",
        "indicator_name",
        "n_obs",
        "first_date",
        "last_date",
        "latest_value",
        "latest_pct_change",
        col("lowest.obs_value").alias("min_value"),
        col("lowest.ref_date").alias("min_date"),
        (-col("highest.negated")).alias("max_value"),
        col("highest.ref_date").alias("max_date"),
    )


def rollup_periods(observations: DataFrame) -> DataFrame:
    """Return the count, open, close, min, max and mean of each series by quarter, by year and overall.

    Yearly and overall rows are rolled up from exact quarterly sums, so the observations are aggregated once.
    """
    quarterly_stats = observations.groupBy(
        "series_code",
        F.year("ref_date").alias("ref_year"),
        quarter("ref_date").alias("ref_quarter"),
    ).agg(
        count("*").alias("n_obs"),
        F.min("ref_date").alias("first_date"),
        min_by("obs_value", "ref_date").alias("open_value"),
        max_by("obs_value", "ref_date").alias("close_value"),
        F.min("obs_value").alias("min_value"),
        F.max("obs_value").alias("max_value"),
        F.sum("obs_value").alias("total"),
    )
    year = substring_index(col("first_date").cast("string"), "-", 1)
    period_labels = array(concat_ws("-Q", year, "ref_quarter"), year, lit("all"))
    return (
        quarterly_stats.withColumn("period_label", explode(period_labels))
        .groupBy("series_code", "period_label")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            min_by("open_value", "first_date").alias("open_value"),
            max_by("close_value", "first_date").alias("close_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            reported_mean(F.sum("total"), F.sum("n_obs")).alias("mean_value"),
        )
    )


def compare_year_over_year(observations: DataFrame) -> DataFrame:
    """Compare each monthly mean with the same month a year earlier; the change is null if that month is missing."""
    monthly_stats = aggregate_by_series_and_month(observations, *summary_aggregates())
    return monthly_stats.withColumn(
        "year_ago_value", lag_calendar_months("mean_value", 12)
    ).select(
        "series_code",
        format_month(col("month_no")).alias("year_month"),
        "mean_value",
        "year_ago_value",
        reported_percent_change(col("mean_value"), col("year_ago_value")).alias(
            "yoy_pct"
        ),
    )


def find_top_movers(
    observations: DataFrame, registry: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's largest percentage increases and decreases.

    Changes from a non-positive base are excluded because their sign is not meaningful.
    """
    monthly_stats = with_month_over_month(
        aggregate_by_series_and_month(observations, *summary_aggregates()),
        ["series_code"],
        "month_no",
    )
    changes = join_registry(
        monthly_stats.filter("prev_mean_value > 0 and mom_pct <> 0"),
        registry,
        "indicator_name",
    )
    with_direction = changes.withColumn(
        "direction", when(col("mom_pct") > 0, "up").otherwise("down")
    )
    ranked = top_n_per_key(
        with_direction,
        ["month_no", "direction"],
        [F.abs("mom_pct").desc(), asc("series_code")],
        top_n,
        "rank_no",
    )
    year_month = format_month(col("month_no")).alias("year_month")
    return ranked.select(
        year_month, "direction", "rank_no", "series_code", "indicator_name", "mom_pct"
    )


def compute_max_drawdowns(levels: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown and its recovery date, breaking ties by earliest peak.

    Only positive peaks are considered. `recovery_date` is null while the series is still below the peak.
    """
    running_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak_date = F.max(
        when(col("obs_value") == col("peak_value"), col("ref_date"))
    ).over(running_window)
    drawdowns = (
        levels.withColumn("peak_value", F.max("obs_value").over(running_window))
        .withColumn("peak_date", peak_date)
        .groupBy("series_code", "peak_date", "peak_value")
        .agg(F.min(struct("obs_value", "ref_date")).alias("trough"))
        .select(
            "series_code",
            "peak_date",
            "peak_value",
            col("trough.ref_date").alias("trough_date"),
            col("trough.obs_value").alias("trough_value"),
            percent_change(col("trough.obs_value"), col("peak_value")).alias(
                "drawdown_pct"
            ),
            lead("peak_date")
            .over(Window.partitionBy("series_code").orderBy("peak_date"))
            .alias("recovery_date"),
        )
        .filter((col("peak_value") > 0) & (col("drawdown_pct") < 0))
    )
    return top_n_per_key(
        drawdowns, ["series_code"], [asc("drawdown_pct"), asc("peak_date")], 1, "rank"
    ).drop("rank")
