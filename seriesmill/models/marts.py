"""Build the star schema from observations: unified layer, date dimension, fact table and monthly mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, quarter

from seriesmill.functions.calendar import (
    day_of_week,
    format_month,
    year_month,
    year_of_month,
)
from seriesmill.operators.increments import in_months_of
from seriesmill.operators.joins import broadcast_if_small
from seriesmill.operators.monthly import (
    aggregate_by_series_and_month,
    summary_aggregates,
    with_month_over_month,
)
from seriesmill.operators.rows import union_all
from seriesmill.registry import OBSERVATION_KEY, join_registry

LABEL_COLUMNS = ["indicator_name", "frequency"]
_DATE_PARTS = [
    "ref_year",
    "ref_month",
    "ref_quarter",
    "month_name",
    "year_month",
    "day_of_week",
]


def find_missing_from_history(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Return daily observations whose series and date are not in `history`. Only its overlapping months are shuffled."""
    overlap = in_months_of(history, daily)
    return daily.select(*OBSERVATION_KEY, "obs_value").join(
        overlap, OBSERVATION_KEY, "left_anti"
    )


def union_stores(history: DataFrame, daily_only: DataFrame) -> DataFrame:
    """Union the history with the daily rows from `find_missing_from_history`, tagging each row with its `origin`."""
    stores = {"history": history, "daily": daily_only}
    return union_all(
        df.select(*OBSERVATION_KEY, "obs_value", lit(origin).alias("origin"))
        for origin, df in stores.items()
    )


def build_unified_indicators(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a labelled, long-format table of all registered series. One join replaces a union of per-series views."""
    return join_registry(observations, registry, *LABEL_COLUMNS).withColumn(
        "ref_year", F.year("ref_date")
    )


def _date_attributes() -> dict[str, Column]:
    ref_date = col("ref_date")
    return {
        "ref_month": F.month(ref_date),
        "ref_quarter": quarter(ref_date),
        "day_of_week": day_of_week(ref_date),
        "month_name": date_format(ref_date, "MMMM"),
        "year_month": year_month(ref_date),
    }


def build_date_dimension(indicators: DataFrame) -> DataFrame:
    """Return the calendar attributes of each distinct observation date."""
    dates = indicators.select("ref_date").distinct()
    return dates.withColumns({"ref_year": F.year("ref_date"), **_date_attributes()})


def fact(indicators: DataFrame, dim_date: DataFrame | None = None) -> DataFrame:
    """Build the fact table by adding date attributes to every unified row.

    Attributes are joined from `dim_date` if provided. Otherwise they are derived per row, which gives the
    same values without a second pass over the observations.
    """
    if dim_date is None:
        facts = indicators.withColumns(_date_attributes())
    else:
        facts = indicators.join(
            broadcast_if_small(dim_date.drop("ref_year")), "ref_date", "left"
        )
    return facts.select("ref_date", *LABEL_COLUMNS, "obs_value", *_DATE_PARTS)


def with_monthly_change(summary: DataFrame) -> DataFrame:
    return with_month_over_month(summary, ["indicator_name"], "year_month")


def build_monthly_mart(facts: DataFrame) -> DataFrame:
    """Compute mean, min, max and count per indicator and month, plus the change from the previous month with data."""
    monthly_groups = facts.groupBy(
        "indicator_name", "year_month", "frequency", "ref_year"
    )
    return with_monthly_change(monthly_groups.agg(*summary_aggregates()))


def _with_indicator_labels(summary: DataFrame, registry: DataFrame) -> DataFrame:
    month = col("month_no")
    metrics = summary.drop("series_code", "month_no").columns
    label = format_month(month).alias("year_month")
    year = year_of_month(month).alias("ref_year")
    return join_registry(summary, registry, *LABEL_COLUMNS).select(
        "indicator_name", label, "frequency", year, *metrics
    )


def build_monthly_summary(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the monthly mart's aggregates without the month-over-month change."""
    return _with_indicator_labels(
        aggregate_by_series_and_month(observations, *summary_aggregates()), registry
    )


def build_monthly_mart_from_observations(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Build the monthly mart without a stored fact table. Labels are joined last, so only numeric data is shuffled."""
    summary = aggregate_by_series_and_month(observations, *summary_aggregates())
    return _with_indicator_labels(
        with_month_over_month(summary, ["series_code"], "month_no"), registry
    )


def build_mart_models(indicators: DataFrame) -> dict[str, DataFrame]:
    """Return the three marts as unmaterialized DataFrames, keyed by name."""
    facts = fact(indicators)
    return {
        "dim_date": build_date_dimension(indicators),
        "fact": facts,
        "monthly": build_monthly_mart(facts),
    }
