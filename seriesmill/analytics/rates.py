"""Interest, inflation and exchange rate analytics: compounding, currency conversion, deflation and event studies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    product,
    unix_date,
    when,
)

from seriesmill.functions.arithmetic import (
    factor_to_percent,
    growth_factor,
    safe_divide,
)
from seriesmill.functions.calendar import format_month, month_number, year_of_month
from seriesmill.operators.features import series_date_window
from seriesmill.operators.joins import join_as_of, materialize_lookup
from seriesmill.operators.monthly import (
    aggregate_by_series_and_month,
    series_month_window,
)
from seriesmill.registry import (
    CORE_SERIES,
    EXCHANGE_RATE,
    INFLATION,
    OBSERVATION_KEY,
    POLICY_RATE,
)


def _monthly_growth_factors(rates: DataFrame) -> DataFrame:
    # Use a direct product because a sum of logarithms fails for rates of -100% and below.
    return aggregate_by_series_and_month(
        rates, product(growth_factor(col("obs_value"))).alias("factor")
    )


def compute_real_interest_rates(observations: DataFrame) -> DataFrame:
    """Compute the mean exchange rate, compounded policy rate and inflation, and real interest rate per month."""

    def series_value(series_code: int) -> Column:
        return when(col("series_code") == series_code, col("obs_value"))

    monthly_rates = (
        observations.filter(col("series_code").isin(*CORE_SERIES))
        .groupBy(month_number("ref_date").alias("month_no"))
        .agg(
            safe_divide(
                F.sum(series_value(EXCHANGE_RATE)), count(series_value(EXCHANGE_RATE))
            ).alias("exchange_rate_mean"),
            product(growth_factor(series_value(POLICY_RATE))).alias("interest"),
            product(growth_factor(series_value(INFLATION))).alias("prices"),
        )
    )
    return monthly_rates.select(
        format_month(col("month_no")).alias("year_month"),
        "exchange_rate_mean",
        factor_to_percent(col("interest")).alias("policy_rate_pct"),
        factor_to_percent(col("prices")).alias("inflation_pct"),
        factor_to_percent(safe_divide(col("interest"), col("prices"))).alias(
            "real_rate_pct"
        ),
    )


def compound_rates(rates: DataFrame) -> DataFrame:
    """Compound each rate series over the month, the year to date and, if complete, the trailing twelve months."""
    ytd_window = Window.partitionBy(
        "series_code", year_of_month(col("month_no"))
    ).orderBy("month_no")
    twelve_month_window = series_month_window().rangeBetween(-11, 0)
    twelve_month_factor = when(
        count("*").over(twelve_month_window) == 12,
        product("factor").over(twelve_month_window),
    )
    factors = _monthly_growth_factors(rates).withColumn(
        "twelve_months", twelve_month_factor
    )
    return factors.select(
        "series_code",
        format_month(col("month_no")).alias("year_month"),
        factor_to_percent(col("factor")).alias("month_pct"),
        factor_to_percent(product("factor").over(ytd_window)).alias("ytd_pct"),
        factor_to_percent(col("twelve_months")).alias("twelve_month_pct"),
    )


def convert_currency(
    amounts: DataFrame, history: DataFrame, rate_series: int = EXCHANGE_RATE
) -> DataFrame:
    """Divide monetary series by the latest exchange rate as of each date, with no limit on the rate's age."""
    is_rate = col("series_code") == rate_series
    quotes = history.filter(is_rate).selectExpr(
        "series_code", "ref_date as rate_date", "obs_value as exchange_rate"
    )
    converted = safe_divide(col("obs_value"), col("exchange_rate")).alias(
        "converted_value"
    )
    with_rates = join_as_of(
        amounts.filter(~is_rate), unix_date("ref_date"), quotes, unix_date("rate_date")
    )
    return with_rates.select(*OBSERVATION_KEY, "rate_date", "exchange_rate", converted)


def deflate(
    amounts: DataFrame, history: DataFrame, price_series: int = INFLATION
) -> DataFrame:
    """Restate monetary series in the latest inflation month's prices by compounding all later months' inflation."""
    newest_first = Window.partitionBy("series_code").orderBy(desc("month_no"))
    price_factors = _monthly_growth_factors(
        history.filter(col("series_code") == price_series)
    ).select(
        "series_code",
        "month_no",
        product("factor").over(newest_first).alias("price_factor"),
    )
    # Negate the time keys so the as-of join looks forward, matching the first inflation month after the row's month.
    with_factors = join_as_of(
        amounts, -(month_number("ref_date") + 1), price_factors, -col("month_no")
    )
    factor = coalesce("price_factor", lit(1.0))
    real_value = col("obs_value").cast("double") * factor
    return with_factors.select(
        *OBSERVATION_KEY,
        "obs_value",
        factor.alias("price_factor"),
        real_value.alias("real_value")
    )


def run_rate_event_study(
    observations: DataFrame,
    history: DataFrame,
    rate_series: int = POLICY_RATE,
    n_rows: int = 5,
) -> DataFrame:
    """Summarise each series' percent change over the `n_rows` rows starting at each rate quote date.

    Each date's `decision` is 'hike', 'cut' or 'hold' relative to the previous quote; holds serve as the
    baseline. Changes are measured from the series' last value before the event date.
    """
    is_rate = col("series_code") == rate_series
    prev_value = lag("obs_value").over(series_date_window())
    rate_change = col("obs_value") - prev_value
    decision = (
        when(rate_change > 0, "hike")
        .when(rate_change < 0, "cut")
        .when(rate_change == 0, "hold")
    )
    decisions = materialize_lookup(
        history.filter(is_rate).select("ref_date", decision.alias("decision")).dropna()
    )
    move_pct = (
        safe_divide(
            lead("obs_value", n_rows - 1).over(series_date_window()) - prev_value,
            F.abs(prev_value),
        )
        * 100
    )
    return (
        observations.filter(~is_rate)
        .select(*OBSERVATION_KEY, move_pct.alias("move_pct"))
        .dropna()
        .join(decisions, "ref_date")
        .groupBy("series_code", "decision")
        .agg(
            count("*").alias("n_days"),
            count_if(col("move_pct") > 0).alias("n_rises"),
            avg("move_pct").alias("mean_move_pct"),
        )
    )
