"""The source API response log: classify outcomes and select the response to use for each request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from seriesmill.functions.json_records import is_readable, parse_records
from seriesmill.operators.rows import with_columns_no_pushdown, last_per_key

RESPONSE_ORDER = ["fetched_at", "response_id"]
DAILY_REQUEST_KEY = ["run_date", "series_code"]


def filter_range_responses(responses: DataFrame) -> DataFrame:
    """Return the responses to date range requests."""
    return responses.filter(col("request_kind") == "range")


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the responses to daily 'latest' requests, with `run_date` derived from the fetch time."""
    return responses.filter(col("request_kind") == "latest").withColumn(
        "run_date", col("fetched_at").cast("date")
    )


def outcome() -> Column:
    """Classify a response as 'timeout' (no status), 'error' (non-200), 'unreadable' (unparseable body) or 'good'."""
    return (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") != 200, "error")
        .when(~is_readable(col("body_text")), "unreadable")
        .otherwise("good")
    )


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses with a parseable body, replacing `body_text` with the parsed `records`."""
    ok_responses = responses.filter(col("http_status") == 200)
    parsed = with_columns_no_pushdown(
        ok_responses, records=parse_records(col("body_text"))
    )
    return parsed.filter(col("records").isNotNull()).drop("body_text")


def get_last_successful_responses(
    responses: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest successful response per request `key`. A rerun takes precedence only if it succeeded."""
    return last_per_key(
        parse_successful_responses(responses).select(*key, *RESPONSE_ORDER, "records"),
        key,
        RESPONSE_ORDER,
    )
