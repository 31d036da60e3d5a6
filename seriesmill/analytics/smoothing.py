"""Rolling statistics and calendar alignment, each requiring a single shuffle by series."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stddev_samp,
    unix_date,
    when,
)

from seriesmill.functions.calendar import is_weekday
from seriesmill.operators.features import (
    ROLLING_ROWS,
    pct_change_from_previous_row,
    series_date_window,
    trailing_window,
)
from seriesmill.registry import OBSERVATION_KEY

# Weights below this value have no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-20


def compute_rolling_mean(observations: DataFrame, n_days: int = 30) -> DataFrame:
    """Compute the mean over the last `n_days` calendar days, so results are comparable across gaps and frequencies."""
    window = (
        Window.partitionBy("series_code").orderBy("day_no").rangeBetween(1 - n_days, 0)
    )
    df = observations.withColumns(
        {"day_no": unix_date("ref_date"), "value": col("obs_value").cast("double")}
    )
    return df.select(
        *OBSERVATION_KEY,
        count("*").over(window).alias("n_obs"),
        avg("value").over(window).alias(f"mean_{n_days}_days"),
    )


def volatility(observations: DataFrame, n_rows: int = ROLLING_ROWS) -> DataFrame:
    """Compute the sample standard deviation of percent changes over the last `n_rows` rows, not annualised."""
    window = trailing_window(series_date_window(), n_rows)
    n_changes = count("change").over(window)
    stddev = when(n_changes > 1, stddev_samp("change").over(window))
    changes = observations.withColumn(
        "change", pct_change_from_previous_row("obs_value")
    )
    return changes.select(
        *OBSERVATION_KEY, n_changes.alias("n_changes"), stddev.alias("volatility")
    )


def compute_ewma(observations: DataFrame, span: int = ROLLING_ROWS) -> DataFrame:
    """Compute the exponentially weighted moving average with alpha = 2/(span+1), seeded with each series' first value.

    The recursion unrolls into a running sum of values divided by powers of the decay factor. To avoid
    overflow, the sum restarts in each block of rows. Blocks are long enough for the weight of their first
    row to become negligible, so only the previous block's final value needs to be carried over.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    running_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_window = Window.partitionBy("series_code", "block").orderBy("row_no")

    value = col("obs_value").cast("double")
    block_offset = col("row_no") % block_size
    decay_power = F.pow(lit(decay), block_offset)
    contribution = when(col("row_no") == 0, value).otherwise(value * alpha)
    block_end = when(block_offset == block_size - 1, col("own_block"))
    carryover = last(block_end, ignorenulls=True).over(
        series_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = col("own_block") + coalesce(carryover, lit(0.0)) * decay_power * decay
    # Clamp to the running min and max so rounding cannot push the mean out of range, especially for a constant series.
    clamped = least(
        greatest(smoothed, F.min(value).over(running_window)),
        F.max(value).over(running_window),
    )
    return (
        observations.withColumn("row_no", row_number().over(series_date_window()) - 1)
        .withColumn("block", floor(col("row_no") / block_size))
        .withColumn(
            "own_block",
            F.sum(contribution / decay_power).over(block_window) * decay_power,
        )
        .select(*OBSERVATION_KEY, "obs_value", clamped.alias("smoothed_value"))
    )


def forward_fill_weekdays(observations: DataFrame) -> DataFrame:
    """Forward-fill each series to every weekday (Monday to Friday) within its date range."""
    days_valid = coalesce(
        datediff(lead("ref_date").over(series_date_window()), "ref_date"), lit(1)
    )
    return (
        observations.withColumn("days_in_force", days_valid)
        .withColumn("age", explode(sequence(lit(0), col("days_in_force") - 1)))
        .select(
            "series_code",
            date_add("ref_date", col("age")).alias("calendar_date"),
            col("ref_date").alias("source_date"),
            "obs_value",
            (col("age") > 0).alias("is_filled"),
        )
        .filter(is_weekday(col("calendar_date")))
    )
