"""Audits of the stored series: store reconciliation, freshness, gaps, frequency and anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    sequence,
    transform,
    try_multiply,
    unix_date,
    when,
    year,
)

from seriesmill.functions.arithmetic import from_millionths, to_millionths
from seriesmill.functions.calendar import (
    is_weekday,
    month_number,
    month_start,
    weekdays_between,
)
from seriesmill.operators.features import series_date_window
from seriesmill.operators.joins import materialize_lookup
from seriesmill.operators.rows import union_all
from seriesmill.registry import OBSERVATION_KEY, join_registry

# A series is stale once its newest observation is older than this many days.
DAILY_STALE_AFTER_DAYS = 7
OTHER_STALE_AFTER_DAYS = 100
# A series missing more consecutive weekdays than this is inactive, so the gap is excluded from holiday inference.
MAX_CLOSED_WEEKDAYS = 4


def reconcile_stores(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the two stores per series. `n_missed` counts history-only dates within the daily store's date range."""
    in_daily = isnotnull("daily_value")
    in_history = isnotnull("history_value")
    abs_diff = F.abs(col("daily_value") - col("history_value"))
    daily_date = when(in_daily, col("ref_date"))
    series_window = Window.partitionBy("series_code")
    in_daily_range = col("ref_date").between(
        F.min(daily_date).over(series_window), F.max(daily_date).over(series_window)
    )
    combined = union_all(
        [
            daily.select(*OBSERVATION_KEY, col("obs_value").alias("daily_value")),
            history.select(*OBSERVATION_KEY, col("obs_value").alias("history_value")),
        ]
    )
    return (
        # Repartition by series so both aggregations and the window share a single shuffle.
        combined.repartition("series_code")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.max("daily_value").alias("daily_value"),
            F.max("history_value").alias("history_value"),
        )
        .withColumn("in_span", in_daily_range)
        .groupBy("series_code")
        .agg(
            count_if(abs_diff == 0).alias("n_equal"),
            count_if(abs_diff > 0).alias("n_different"),
            F.max(abs_diff).alias("max_abs_diff"),
            count_if(~in_history).alias("n_daily_only"),
            count_if(~in_daily).alias("n_history_only"),
            count_if(~in_daily & col("in_span")).alias("n_missed"),
        )
    )


def freshness(
    observations: DataFrame, registry: DataFrame, check_date: date
) -> DataFrame:
    """Report each registered series' freshness as of `check_date` and the date to resume fetching from."""
    observations_to_date = observations.filter(col("ref_date") <= check_date)
    latest_dates = observations_to_date.groupBy("series_code").agg(
        F.max("ref_date").alias("last_date")
    )
    age = datediff(lit(check_date), "last_date")
    max_age = when(col("frequency") == "daily", DAILY_STALE_AFTER_DAYS).otherwise(
        OTHER_STALE_AFTER_DAYS
    )
    return registry.join(latest_dates, "series_code", "left").select(
        "series_code",
        "last_date",
        age.alias("age_days"),
        when(age.isNull(), "empty")
        .when(age > max_age, "stale")
        .otherwise("fresh")
        .alias("freshness"),
        coalesce(date_add("last_date", 1), "start_date").alias("fetch_from"),
    )


def _pair_consecutive_dates(observations: DataFrame) -> DataFrame:
    prev_date = lag("ref_date").over(series_date_window())
    return observations.select(
        "series_code", prev_date.alias("prev_date"), col("ref_date").alias("next_date")
    )


def find_gaps(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Find gaps of at least one month in monthly series or, to allow for single holidays, two weekdays in daily ones."""
    n_weekdays = weekdays_between(col("prev_date"), col("next_date"))
    n_months = month_number("next_date") - month_number("prev_date") - 1
    n_missing = when(
        (col("frequency") == "daily") & (n_weekdays >= 2), n_weekdays
    ).when((col("frequency") == "monthly") & (n_months >= 1), n_months)
    date_pairs = join_registry(
        _pair_consecutive_dates(observations), registry, "frequency"
    )
    return date_pairs.select(
        "series_code", "prev_date", "next_date", n_missing.alias("n_missing")
    ).dropna()


def _infer_frequency(median_gap_days: Column) -> Column:
    return when(median_gap_days <= 4, "daily").when(
        median_gap_days.between(28, 31), "monthly"
    )


def _date_pairs_with_frequency(observations: DataFrame) -> DataFrame:
    """Extend `_pair_consecutive_dates` with each series' `observed` frequency, ignoring its declared frequency."""
    median_gap_sql = "percentile_disc(0.5) within group (order by datediff(next_date, prev_date)) over (partition by series_code)"
    return _pair_consecutive_dates(observations).withColumn(
        "observed", _infer_frequency(expr(median_gap_sql))
    )


def infer_holidays(observations: DataFrame) -> DataFrame:
    """Infer holidays as the weekdays missing from more than half of the active daily series.

    These dates are holidays or source outages rather than gaps in individual series. A series counts only
    if its observed frequency is daily, and only while it is active. At least two series must be missing the
    date, so a gap in a single series is never classified as a holiday.
    """
    daily_pairs = (
        _date_pairs_with_frequency(observations)
        .withColumnRenamed("observed", "frequency")
        .filter(col("frequency") == "daily")
    )
    is_active = (
        weekdays_between(col("prev_date"), col("next_date")) <= MAX_CLOSED_WEEKDAYS
    )
    missing_dates = coalesce(when(is_active, _expected_dates()), array())
    n_missing = col("n_running") - col("n_observed")
    return (
        daily_pairs.withColumn(
            "ref_date", explode(array_append(missing_dates, col("next_date")))
        )
        .groupBy("ref_date")
        .agg(
            count("*").alias("n_running"),
            count_if(col("ref_date") == col("next_date")).alias("n_observed"),
        )
        .filter((n_missing >= 2) & (n_missing > col("n_observed")))
    )


def _expected_dates() -> Column:
    """Return the dates expected between two consecutive observations, given the series' `frequency`."""
    prev_date = col("prev_date")
    next_date = col("next_date")
    days = transform(
        sequence(unix_date(prev_date) + 1, unix_date(next_date) - 1),
        date_from_unix_date,
    )
    first_month = month_number(prev_date) + 1
    last_month = month_number(next_date) - 1
    months = transform(sequence(first_month, last_month), month_start)
    has_daily_gap = (col("frequency") == "daily") & (
        weekdays_between(prev_date, next_date) > 0
    )
    has_monthly_gap = (col("frequency") == "monthly") & (first_month <= last_month)
    return when(has_daily_gap, F.filter(days, is_weekday)).when(has_monthly_gap, months)


def find_backfill_windows(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the request windows needed to backfill the gaps in each series.

    Unlike `find_gaps`, this excludes the dates from `infer_holidays`. Gaps are split at decade boundaries so the
    source can serve each window in one request. The observed frequency takes precedence over the declared one
    when determining which dates are expected.
    """
    holidays = materialize_lookup(
        infer_holidays(observations).select("ref_date", lit("daily").alias("frequency"))
    )
    return (
        join_registry(_date_pairs_with_frequency(observations), registry, "frequency")
        .withColumn("frequency", coalesce("observed", "frequency"))
        .withColumn("ref_date", explode(_expected_dates()))
        .join(holidays, holidays.columns, "left_anti")
        .groupBy(
            "series_code", "prev_date", floor(year("ref_date") / 10).alias("decade")
        )
        .agg(
            F.min("ref_date").alias("window_start"),
            F.max("ref_date").alias("window_end"),
            count("*").alias("n_missing"),
        )
        .drop("prev_date", "decade")
    )


def audit_frequencies(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each registered series' declared frequency with the one inferred from its median date gap."""
    lower_median = expr(
        "percentile_disc(0.5) within group (order by datediff(next_date, prev_date))"
    )
    gap_stats = (
        _pair_consecutive_dates(observations)
        .groupBy("series_code")
        .agg(
            count("*").alias("n_obs"), lower_median.cast("int").alias("median_gap_days")
        )
    )
    median_gap = col("median_gap_days")
    observed = when(median_gap.isNull(), "unknown").otherwise(
        coalesce(_infer_frequency(median_gap), lit("other"))
    )
    return registry.join(gap_stats, "series_code", "left").select(
        "series_code",
        coalesce("n_obs", lit(0)).alias("n_obs"),
        median_gap,
        observed.alias("observed_frequency"),
        (median_gap.isNotNull() & (observed != col("frequency"))).alias("is_mismatch"),
    )


def _with_lower_median(df: DataFrame, value_col: str, median_col: str) -> DataFrame:
    """Add a column's exact lower median per series. Spark's percentile functions would cast the values to double."""
    ordered_window = Window.partitionBy("series_code").orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_median = row_number().over(ordered_window) == floor(
        (count("*").over(full_window) + 1) / 2
    )
    return df.withColumn(median_col, when(is_median, col(value_col))).withColumn(
        median_col, F.max(median_col).over(full_window)
    )


def detect_spikes(observations: DataFrame, n_deviations: int = 10) -> DataFrame:
    """Find rows whose change is more than `n_deviations` median absolute deviations from the series' median change."""
    change = col("millionths") - lag("millionths").over(series_date_window())
    changes = (
        observations.withColumn("millionths", to_millionths(col("obs_value")))
        .withColumn("value_change", change)
        .filter(isnotnull("value_change"))
    )
    deviations = _with_lower_median(
        changes, "value_change", "median_change"
    ).withColumn("deviation", F.abs(col("value_change") - col("median_change")))
    # On overflow the threshold is null, which correctly matches no rows.
    threshold = try_multiply("median_deviation", lit(n_deviations))
    metric_cols = (
        from_millionths(col(name)).cast("decimal(20,6)").alias(name)
        for name in ("value_change", "median_change", "median_deviation")
    )
    return (
        _with_lower_median(deviations, "deviation", "median_deviation")
        .filter((col("median_deviation") > 0) & (col("deviation") > threshold))
        .select(*OBSERVATION_KEY, "obs_value", *metric_cols)
    )


def find_constant_runs(observations: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least `min_rows` consecutive equal values, along with the change that started each run."""
    change = col("obs_value") - lag("obs_value").over(series_date_window())
    running_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        observations.withColumns(
            {
                "step": change,
                "is_last": lead("ref_date").over(series_date_window()).isNull(),
            }
        )
        .withColumn("run_no", count_if(col("step") != 0).over(running_window))
        .groupBy("series_code", "run_no")
        .agg(
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
            count("*").alias("n_obs"),
            F.max("obs_value").alias("obs_value"),
            min_by("step", "ref_date").alias("step_size"),
            bool_or("is_last").alias("is_current"),
        )
        .filter(col("n_obs") >= min_rows)
        .drop("run_no")
    )
