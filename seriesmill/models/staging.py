"""Staging models: one non-materialized view per headline series, with series-specific column names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from seriesmill.operators.features import with_features
from seriesmill.registry import EXCHANGE_RATE, INFLATION, POLICY_RATE


@dataclass(frozen=True)
class StagingModel:
    series_code: int
    value_column: str
    is_daily: bool

    @property
    def name(self) -> str:
        return f"stg_{self.series_code}"

    def over(self, history: DataFrame) -> DataFrame:
        """Select this model's rows from `history`, computing the feature columns if they are missing."""
        series_df = history.filter(col("series_code") == self.series_code)
        if "pct_change" not in history.columns:
            series_df = with_features(series_df, lit(self.is_daily))
        return series_df.select(
            "ref_date",
            col("obs_value").alias(self.value_column),
            "rolling_mean_30",
            "pct_change",
            year("ref_date").alias("ref_year"),
        )


STAGING_MODELS = (
    StagingModel(EXCHANGE_RATE, "exchange_rate", is_daily=True),
    StagingModel(POLICY_RATE, "policy_rate_pct", is_daily=True),
    StagingModel(INFLATION, "inflation_pct", is_daily=False),
)


def build_staging_models(history: DataFrame) -> dict[str, DataFrame]:
    """Return the staging models keyed by name, with each value column renamed to `obs_value` for the checks."""
    return {
        model.name: model.over(history).withColumnRenamed(
            model.value_column, "obs_value"
        )
        for model in STAGING_MODELS
    }


def register_staging_views(history: DataFrame) -> list[str]:
    """Register the staging models as temporary views and return the view names."""
    for model in STAGING_MODELS:
        model.over(history).createOrReplaceTempView(model.name)
    return [model.name for model in STAGING_MODELS]
