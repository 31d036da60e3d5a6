"""Queries for approximate aggregates, time series decomposition, similarity and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from seriesmill.analytics import (
    comovement,
    decomposition,
    forecast,
    nowcast,
    regression,
    sketches,
)
from seriesmill.queries.workspace import read_history, log
from seriesmill.scratch import create_scratch_folder
from seriesmill.sources.tables import read_table, read_tables

# Monthly changes are compared over the last two complete years, so the preceding December is also needed.
FIRST_PROFILE_MONTH = "2023-12"
LAST_PROFILE_MONTH = "2025-12"
FIRST_TEST_MONTH = "2025-01"


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of percent changes by year and frequency, for setting alert thresholds."""
    return sketches.estimate_change_quantiles(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct observations fetched each month to measure duplication."""
    return sketches.estimate_distinct_observations(
        read_table(spark, data_dir, "api_records")
    )


def approx_busiest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: series that account for a large share of all fetched records."""
    return sketches.find_heavy_hitter_series(read_table(spark, data_dir, "api_records"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonally adjusted monthly means."""
    return decomposition.adjust_seasonally(read_history(spark, data_dir))


def trend_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly means into a smooth long-run trend and a cyclical component."""
    return decomposition.split_trend_and_cycle(read_history(spark, data_dir))


def structural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each interest rate or inflation series into regimes at its structural breaks."""
    return decomposition.find_regimes(
        read_history(spark, data_dir, unit_kind="percent")
    )


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series with inflation at leads and lags of up to 12 months."""
    return regression.correlate_at_lags(read_history(spark, data_dir))


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 monthly means with one autoregressive model per series."""
    return regression.forecast_autoregressive(read_history(spark, data_dir))


def core_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' sensitivity to changes in the exchange rate, policy rate and inflation."""
    return regression.regress_on_core_series(read_history(spark, data_dir))


def similar_series_pairs(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_PROFILE_MONTH,
    last_month: str = LAST_PROFILE_MONTH,
) -> DataFrame:
    """Find pairs of series with highly correlated monthly changes."""
    return comovement.find_correlated_pairs(
        read_history(spark, data_dir), first_month, last_month
    )


def similar_series_groups(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_PROFILE_MONTH,
    last_month: str = LAST_PROFILE_MONTH,
) -> DataFrame:
    """Find connected components of highly correlated series so that reports count each indicator once."""
    return comovement.find_correlated_groups(
        read_history(spark, data_dir), first_month, last_month
    )


def common_factors(
    spark: SparkSession,
    data_dir: str,
    first_month: str = FIRST_PROFILE_MONTH,
    last_month: str = LAST_PROFILE_MONTH,
) -> DataFrame:
    """Compute the top three principal components of monthly changes across all series."""
    return comovement.compute_principal_components(
        read_history(spark, data_dir), first_month, last_month
    )


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group monthly series into four clusters by seasonal profile."""
    return comovement.cluster_by_seasonality(
        read_history(spark, data_dir, frequency="monthly")
    )


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model for all monthly rates, then compare it with a naive baseline on holdout months."""
    monthly_rates = read_history(
        spark, data_dir, frequency="monthly", unit_kind="percent"
    )
    forecasts, metrics = forecast.train_and_evaluate(
        monthly_rates, FIRST_TEST_MONTH, create_scratch_folder(spark, "forecast").path
    )
    log.info(metrics)
    return forecasts


def monthly_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily nowcasts of unpublished monthly values, with 80% prediction intervals."""
    return nowcast.nowcast(
        *read_tables(spark, data_dir, "api_records", "series_registry")
    )


def nowcast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' nowcasts and prediction intervals against the values published later."""
    return nowcast.backtest(
        *read_tables(spark, data_dir, "api_records", "series_registry")
    )
