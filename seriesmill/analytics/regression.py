"""Small least-squares models, one per series, solved in closed form from aggregated moments."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from seriesmill.functions.calendar import format_month
from seriesmill.operators.joins import materialize_lookup
from seriesmill.operators.monthly import (
    monthly_changes,
    monthly_deviations,
    lag_calendar_months,
)
from seriesmill.registry import CORE_SERIES, EXCHANGE_RATE, INFLATION, POLICY_RATE

MIN_SAMPLES = 24
_REGRESSORS = {"exchange": EXCHANGE_RATE, "policy": POLICY_RATE, "inflation": INFLATION}
# Regressors are numerically collinear when the determinant of their correlation matrix is below this value.
_COLLINEARITY_TOLERANCE = 1e-13


def correlate_at_lags(
    observations: DataFrame, reference_series: int = INFLATION, max_lag: int = 12
) -> DataFrame:
    """Cross-correlate each series' monthly mean with `reference_series`; a positive lag means it leads the reference."""
    reference = monthly_deviations(
        observations.filter(col("series_code") == reference_series)
    )
    reference = materialize_lookup(
        reference.selectExpr("month_no as other_month", "deviation as other_deviation")
    )
    stddev_product = stddev_pop("deviation") * stddev_pop("other_deviation")
    return (
        # The deviations are already partitioned by series, so the exploded lag rows are not shuffled.
        monthly_deviations(observations)
        .withColumn("lag_months", explode(lit(list(range(-max_lag, max_lag + 1)))))
        .withColumn("other_month", col("month_no") + col("lag_months"))
        .join(reference, "other_month")
        .groupBy("series_code", "lag_months")
        .agg(
            count("*").alias("n_pairs"),
            try_divide(covar_pop("deviation", "other_deviation"), stddev_product).alias(
                "correlation"
            ),
        )
        .filter(col("n_pairs") >= MIN_SAMPLES)
    )


def forecast_autoregressive(observations: DataFrame, n_months: int = 12) -> DataFrame:
    """Fit an AR(1) model to each series' monthly means and forecast `n_months` beyond its last month."""
    models = (
        monthly_deviations(observations)
        .withColumn("previous", lag_calendar_months("deviation", 1))
        .groupBy("series_code", "level")
        .agg(
            count("previous").alias("n_pairs"),
            regr_intercept("deviation", "previous").alias("offset"),
            regr_slope("deviation", "previous").alias("slope"),
            F.max("month_no").alias("last_month"),
            max_by("deviation", "month_no").alias("last_deviation"),
        )
        .filter((col("n_pairs") >= MIN_SAMPLES) & isnotnull("slope"))
    )
    level = col("level")
    offset = col("offset")
    slope = col("slope")
    deviation = aggregate(
        sequence(lit(1), "horizon"),
        "last_deviation",
        lambda acc, _: offset + slope * acc,
    )
    return models.withColumn(
        "horizon", explode(lit(list(range(1, n_months + 1))))
    ).select(
        "series_code",
        "horizon",
        format_month(col("last_month") + col("horizon")).alias("year_month"),
        "n_pairs",
        (offset + level * (1 - slope)).alias("intercept"),
        slope,
        (level + deviation).alias("forecast_value"),
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def regress_on_core_series(observations: DataFrame) -> DataFrame:
    """Regress each non-core series' monthly change on the changes in exchange rate, policy rate and inflation."""
    is_core = col("series_code").isin(*CORE_SERIES)
    regressors = (
        F.max(when(col("series_code") == code, col("change"))).alias(name)
        for name, code in _REGRESSORS.items()
    )
    core_by_month = monthly_changes(observations.filter(is_core)).groupBy("month_no")
    core_changes = materialize_lookup(core_by_month.agg(*regressors).dropna())
    variables = sorted([*_REGRESSORS, "change"])
    moments = (
        monthly_changes(observations.filter(~is_core))
        .join(core_changes, "month_no")
        .groupBy("series_code")
        .agg(
            count("*").alias("n_months"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
    )

    def cov(a: str, b: str) -> Column:
        return col(f"cov_{min(a, b)}_{max(a, b)}")

    def determinant(replaced: str | None = None) -> Column:
        """Return the covariance determinant for Cramer's rule, using the target's covariances in row `replaced`."""
        return _determinant(
            [
                [cov("change" if a == replaced else a, b) for b in _REGRESSORS]
                for a in _REGRESSORS
            ]
        )

    betas = {x: col(f"{x}_beta") for x in _REGRESSORS}
    exchange_variance, policy_variance, inflation_variance = (
        cov(x, x) for x in _REGRESSORS
    )
    is_solvable = (
        determinant()
        > exchange_variance
        * policy_variance
        * inflation_variance
        * _COLLINEARITY_TOLERANCE
    )
    explained_variance = sum(beta * cov(x, "change") for x, beta in betas.items())
    return (
        moments.filter((col("n_months") >= MIN_SAMPLES) & is_solvable)
        .withColumns(
            {
                f"{x}_beta": try_divide(determinant(x), determinant())
                for x in _REGRESSORS
            }
        )
        .select(
            "series_code",
            "n_months",
            (
                col("mean_change")
                - sum(beta * col(f"mean_{x}") for x, beta in betas.items())
            ).alias("intercept"),
            *betas.values(),
            try_divide(explained_variance, cov("change", "change")).alias("r_squared"),
        )
    )
