"""Date windows for fetching a full history, since the source API limits the date range of a request."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    bool_or,
    col,
    count,
    date_add,
    date_format,
    element_at,
    floor,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    year,
)

from seriesmill.functions.calendar import SOURCE_DATE_FORMAT, add_years
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.sources.responses import RESPONSE_ORDER, outcome, filter_range_responses

# Maximum date range that the source API accepts in one request.
WINDOW_YEARS = 10
WINDOW_KEY = ["series_code", "window_start", "window_end"]


def plan_windows(
    registry: DataFrame, today: date, years: int = WINDOW_YEARS
) -> DataFrame:
    """Split each series, from its start date to `today`, into contiguous, non-overlapping inclusive windows."""
    end_date = lit(today)

    def append_next_start(acc: Column, _: Column) -> Column:
        return array_append(acc, date_add(add_years(element_at(acc, -1), years), 1))

    # Derive each start date from the previous one, because any of them may fall on 29 February.
    n_steps = floor((today.year - year("start_date")) / years).cast("int")
    starts = aggregate(
        array_repeat(lit(0), n_steps),
        array("start_date").cast("array<date>"),
        append_next_start,
    )
    window_end = least(add_years(col("window_start"), years), end_date)
    return (
        registry.select(
            "series_code", posexplode(starts).alias("position", "window_start")
        )
        .filter(col("window_start") <= end_date)
        .select(
            "series_code",
            (col("position") + 1).alias("window_no"),
            "window_start",
            window_end.alias("window_end"),
            date_format("window_start", SOURCE_DATE_FORMAT).alias("start_text"),
            date_format(window_end, SOURCE_DATE_FORMAT).alias("end_text"),
        )
    )


def find_pending_windows(
    registry: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Return the planned windows that have no successful response, with their attempt count and last outcome."""
    attempts = with_columns_no_pushdown(
        filter_range_responses(responses), outcome=outcome()
    )
    window_stats = (
        attempts.select(*WINDOW_KEY, *RESPONSE_ORDER, "outcome")
        .distinct()
        .groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("n_attempts"),
            max_by("outcome", struct(*RESPONSE_ORDER)).alias("last_outcome"),
            bool_or(col("outcome") == "good").alias("is_answered"),
        )
    )
    return (
        plan_windows(registry, today)
        .join(window_stats, WINDOW_KEY, "left")
        .fillna(
            {"n_attempts": 0, "last_outcome": "not_requested", "is_answered": False}
        )
        .filter(~col("is_answered"))
        .select(*WINDOW_KEY, "n_attempts", "last_outcome")
    )
