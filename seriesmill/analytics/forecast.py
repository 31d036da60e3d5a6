"""A global forecasting model that predicts each series' next monthly mean from the previous twelve.

Series differ in level and scale and contain outliers. Each sample is therefore centred on the median of
its twelve lags, scaled by their median absolute deviation (MAD), and clipped. On that common scale a single
linear model learns persistence and seasonality.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    isnotnull,
    lit,
    transform,
    try_divide,
    when,
)

from seriesmill.filesystem import exists, publish_text
from seriesmill.functions.arithmetic import clip
from seriesmill.functions.arrays import array_median
from seriesmill.functions.calendar import format_month, parse_month_number
from seriesmill.operators.monthly import (
    series_month_window,
    monthly_means,
    lag_calendar_months,
)
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.scratch import materialize

N_LAGS = 12
_MAX_Z_SCORE = 3.0


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors on the test set; None if the test set is empty."""

    n_cases: int
    model_error: float | None
    naive_error: float | None


def build_forecast_samples(observations: DataFrame) -> DataFrame:
    """Build one sample per series and month with all twelve lagged means available; `actual_value` may be null."""
    lags = collect_list("mean_value").over(
        series_month_window().rangeBetween(1 - N_LAGS, 0)
    )
    next_mean = lag_calendar_months("mean_value", -1)
    samples = (
        monthly_means(observations)
        .select(
            "series_code",
            "month_no",
            lags.alias("lags"),
            next_mean.alias("actual_value"),
        )
        .filter(array_size("lags") == N_LAGS)
        .withColumns(
            {"month_no": col("month_no") + 1, "naive_value": element_at("lags", -1)}
        )
    )
    samples = with_columns_no_pushdown(samples, level=array_median(col("lags")))
    return with_columns_no_pushdown(
        samples,
        scale=array_median(transform("lags", lambda mean: F.abs(mean - col("level")))),
    )


def _standardise(value: Column) -> Column:
    return clip(
        coalesce(try_divide(value - col("level"), "scale"), lit(0.0)), _MAX_Z_SCORE
    )


def _with_features(samples: DataFrame) -> DataFrame:
    return samples.withColumn(
        "features", array_to_vector(transform("lags", _standardise))
    )


def _predict(samples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Predict each sample, falling back to the naive forecast if there is no model or the lags have zero MAD."""
    predicted = col("naive_value")
    if model:
        samples = model.transform(_with_features(samples))
        rescaled = col("level") + col("scale") * col("prediction")
        predicted = when(col("scale") > 0, rescaled).otherwise(predicted)
    year_month = format_month(col("month_no")).alias("year_month")
    return samples.select(
        "series_code",
        year_month,
        "actual_value",
        "naive_value",
        predicted.alias("predicted_value"),
    )


def train_and_evaluate(
    observations: DataFrame, first_test_month: str, model_dir: str
) -> tuple[DataFrame, ForecastErrors]:
    """Train on the months before `first_test_month` and return forecasts and errors for the remaining months.

    The model and errors are saved to `model_dir`, which must be a new directory, for later use by `score`.
    """
    samples = materialize(
        build_forecast_samples(observations).filter(isnotnull("actual_value"))
    )
    is_test = col("month_no") >= parse_month_number(first_test_month)
    train_samples = samples.filter(~is_test & (col("scale") > 0))
    model = None
    if not train_samples.isEmpty():
        labelled = _with_features(train_samples).withColumn(
            "label", _standardise(col("actual_value"))
        )
        model = LinearRegression(solver="normal", regParam=0.001).fit(labelled)
        model.save(f"{model_dir}/model")
    forecasts = _predict(samples.filter(is_test), model)
    mae_exprs = (
        avg(F.abs(col(name) - col("actual_value")))
        for name in ("predicted_value", "naive_value")
    )
    errors = ForecastErrors(*forecasts.agg(count("*"), *mae_exprs).first())
    publish_text(
        observations.sparkSession, model_dir, "errors.json", json.dumps(asdict(errors))
    )
    return forecasts, errors


def score(observations: DataFrame, first_month: str, model_dir: str) -> DataFrame:
    """Forecast from `first_month` through each series' next month using the model saved in `model_dir`."""
    spark = observations.sparkSession
    if not exists(spark, f"{model_dir}/errors.json"):
        raise FileNotFoundError(f"No training has finished in {model_dir}")
    model = (
        LinearRegressionModel.load(f"{model_dir}/model")
        if exists(spark, f"{model_dir}/model")
        else None
    )
    return _predict(
        build_forecast_samples(observations).filter(
            col("month_no") >= parse_month_number(first_month)
        ),
        model,
    )
