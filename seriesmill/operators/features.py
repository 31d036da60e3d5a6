"""Compute percent change and the 30-row moving average of a series, in full or incrementally.

These windows expect one row per series and day, so the date range bounds the partition size (17,000 rows
since 1980) regardless of table size. Use `long_series` for series with arbitrarily many rows per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lead, lit, when, year

from seriesmill.functions.arithmetic import percent_change
from seriesmill.operators.increments import prune_to_changed_ranges
from seriesmill.registry import OBSERVATION_KEY, join_registry

ROLLING_ROWS = 30


def series_date_window() -> WindowSpec:
    return Window.partitionBy("series_code").orderBy("ref_date")


def trailing_window(order: WindowSpec, n_rows: int = ROLLING_ROWS) -> WindowSpec:
    """Return a row-based window over the current and up to `n_rows` - 1 preceding rows. Date gaps are not filled."""
    return order.rowsBetween(1 - n_rows, Window.currentRow)


def pct_change_from_previous_row(value_column: str) -> Column:
    return percent_change(
        col(value_column), lag(value_column).over(series_date_window())
    )


def with_features(
    observations: DataFrame, is_daily: Column, value_column: str = "obs_value"
) -> DataFrame:
    """Add `pct_change` and `rolling_mean_30`. The mean is null for non-daily series, where it would span years."""
    rolling_mean = avg(col(value_column).cast("double")).over(
        trailing_window(series_date_window())
    )
    return observations.withColumns(
        {
            "pct_change": pct_change_from_previous_row(value_column),
            "rolling_mean_30": when(is_daily, rolling_mean),
        }
    )


def _ensure_unrounded_value(observations: DataFrame) -> DataFrame:
    """Select the key and value columns, defaulting `unrounded_value` to `obs_value` for decimal-only observations."""
    column = (
        "unrounded_value" if "unrounded_value" in observations.columns else "obs_value"
    )
    return observations.select(
        *OBSERVATION_KEY,
        "obs_value",
        col(column).cast("double").alias("unrounded_value")
    )


def _to_history_rows(labelled_df: DataFrame) -> DataFrame:
    features_df = with_features(
        labelled_df, col("frequency") == "daily", "unrounded_value"
    )
    return features_df.withColumn("ref_year", year("ref_date")).drop("frequency")


def history_rows(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Build history table rows by adding features and year to the observations of registered series."""
    return _to_history_rows(
        join_registry(_ensure_unrounded_value(observations), registry, "frequency")
    )


def compute_incremental_features(
    history: DataFrame, changes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute history rows for new or revised observations (`is_new`) and recompute the existing rows they affect.

    A change can occur anywhere in a series and affects the next 29 rows. Only the years around the
    changes are shuffled, not all of `history`.
    """
    changes_with_year = changes.withColumn("ref_year", year("ref_date"))
    context = _ensure_unrounded_value(
        prune_to_changed_ranges(
            history, changes_with_year, "series_code", ROLLING_ROWS - 1
        )
    )
    changes = _ensure_unrounded_value(changes)
    combined_df = context.withColumn("is_new", lit(False)).unionByName(
        changes.withColumn("is_new", lit(True))
    )
    # A revised row sorts immediately after the existing row it replaces.
    next_date = lead("ref_date").over(
        Window.partitionBy("series_code").orderBy("ref_date", "is_new")
    )
    deduped_df = (
        combined_df.withColumn("is_kept", ~next_date.eqNullSafe(col("ref_date")))
        .filter("is_kept")
        .drop("is_kept")
    )
    return (
        _to_history_rows(join_registry(deduped_df, registry, "frequency"))
        .withColumn(
            "is_reached", F.max("is_new").over(trailing_window(series_date_window()))
        )
        .filter("is_reached")
        .drop("is_reached")
    )
