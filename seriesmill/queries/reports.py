"""Report queries that compute exact metrics for dashboards and analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriesmill.analytics import dashboard, rates, smoothing, vintages
from seriesmill.operators.features import history_rows
from seriesmill.operators.long_series import with_long_series_features
from seriesmill.queries.workspace import read_history, create_scratch_warehouse
from seriesmill.registry import join_registry
from seriesmill.sources.tables import read_table, read_tables
from seriesmill.warehouse import VERSIONS


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent change for all registered series and the 30-row moving average for daily series."""
    return history_rows(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    ).drop("unrounded_value")


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percent change and the 30-row moving average per event type, each too large for a single task."""
    events = read_table(spark, data_dir, "events").withColumnRenamed(
        "value", "obs_value"
    )
    valid_events = events.dropna(subset=["event_type", "ts"]).filter(
        F.abs("obs_value") < float("inf")
    )
    features = with_long_series_features(
        valid_events, ["event_type"], ["ts", "event_id", "obs_value"], "obs_value"
    )
    return features.select(
        "event_type",
        "seq_no",
        "event_id",
        "obs_value",
        "prev_value",
        "pct_change",
        "rolling_mean_30",
    )


def calendar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average over 30 calendar days."""
    return smoothing.compute_rolling_mean(read_history(spark, data_dir))


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of each daily series with a span of 30."""
    return smoothing.compute_ewma(read_history(spark, data_dir, frequency="daily"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility of each daily series over a rolling 30-row window."""
    return smoothing.volatility(read_history(spark, data_dir, frequency="daily"))


def weekday_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily and monthly series onto a common weekday calendar."""
    return smoothing.forward_fill_weekdays(read_history(spark, data_dir))


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each indicator: latest value, latest change, date range, minimum and maximum."""
    return dashboard.build_series_overview(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by quarter, by year and overall."""
    return dashboard.rollup_periods(read_history(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly mean with the same month a year earlier."""
    return dashboard.compare_year_over_year(read_history(spark, data_dir))


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's ten largest increases and ten largest decreases across all indicators."""
    return dashboard.find_top_movers(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def deepest_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery date for each currency or index series."""
    history, registry = read_tables(spark, data_dir, "history_store", "series_registry")
    levels = join_registry(
        history, registry.filter(col("unit_kind").isin("currency", "index"))
    )
    return dashboard.compute_max_drawdowns(levels)


def rate_versus_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate, policy rate, inflation and real interest rate for each month."""
    return rates.compute_real_interest_rates(read_history(spark, data_dir))


def rate_decision_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each daily series in the week after a policy rate hike, cut or hold."""
    return rates.run_rate_event_study(
        read_history(spark, data_dir, frequency="daily"), read_history(spark, data_dir)
    )


def compounded_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound rates over the month, the year to date and the trailing twelve months."""
    return rates.compound_rates(read_history(spark, data_dir, unit_kind="percent"))


def currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monetary series to foreign currency using the exchange rate as of each date."""
    return rates.convert_currency(
        read_history(spark, data_dir, unit_kind="currency"),
        read_history(spark, data_dir),
    )


def inflation_adjusted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust monetary series for inflation, using the latest inflation month as the base period."""
    return rates.deflate(
        read_history(spark, data_dir, unit_kind="currency"),
        read_history(spark, data_dir),
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each observation with its validity interval (SCD Type 2) and read the table back."""
    table = create_scratch_warehouse(spark).table(VERSIONS)
    table.replace(
        vintages.observation_versions(read_table(spark, data_dir, "api_records"))
    )
    return table.read()


def point_in_time_values(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2024-02",
    last_month: str = "2026-07",
) -> DataFrame:
    """Return the latest known observation of each series as of the start of each month."""
    return vintages.build_month_start_snapshots(
        read_table(spark, data_dir, "api_records"), first_month, last_month
    )


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication lag of each series in days, to help determine when a value is overdue."""
    return vintages.compute_publication_lags(read_table(spark, data_dir, "api_records"))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revision frequency and magnitude per series, to show how reliable its initial values are."""
    return vintages.summarise_revisions(read_table(spark, data_dir, "api_records"))
