"""Serve requests for a date range or the latest values of a series from stored observations.

A request has a `request_id`, a `series_code`, a request date (`today`) and a `request_kind`.
'range' selects `window_start` to `window_end` inclusive, where a null end defaults to `today`. 'latest'
selects the `n_latest` most recent observations up to `today`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_date,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from seriesmill.operators.joins import broadcast_if_small
from seriesmill.operators.rows import latest_n_per_series, union_all
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import materialize

# Observations per page (range join bin size). Joining by page limits the out-of-range rows a request matches.
_PAGE_ROWS = 32


def _rejection_reason() -> Column:
    kind = col("request_kind")
    return (
        when(kind == "range", when(isnull("window_start"), "missing_start"))
        .when(kind == "latest", when(coalesce("n_latest", lit(0)) < 1, "missing_count"))
        .otherwise("unknown_kind")
    )


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests with a rejection `reason`."""
    return (
        requests.withColumn("reason", _rejection_reason())
        .filter(isnotnull("reason"))
        .distinct()
    )


def _build_timeline(observations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Union observations with request boundary dates and add running observation counts per series.

    `n_before` excludes the row's date and `n_through` includes it. A date appears at most twice per series,
    however many requests use it, so window partition size is bounded by the number of calendar days.
    """
    boundary_dates = bounds.select(
        "series_code", explode(array("first_day", "last_day")).alias("ref_date")
    )
    requested = observations.join(
        broadcast_if_small(bounds.select("series_code").distinct()),
        "series_code",
        "semi",
    )
    observed = requested.select(
        *OBSERVATION_KEY, "obs_value", lit(True).alias("is_observed")
    )
    timeline = union_all(
        [
            observed,
            boundary_dates.dropna().distinct().withColumn("is_observed", lit(False)),
        ]
    )
    date_window = Window.partitionBy("series_code").orderBy(unix_date("ref_date"))

    def count_observations(frame_end: int) -> Column:
        return count_if("is_observed").over(
            date_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )

    return timeline.withColumns(
        {"n_before": count_observations(-1), "n_through": count_observations(0)}
    )


def resolve_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the observations matching each valid request, with a zero-based `record_no` in date order.

    Requests are deduplicated; `observations` must be unique by series and date. Each request is converted
    to a range of positions in its series, so the cost scales with the output size rather than the number
    of requests times the series length.
    """
    is_range = col("request_kind") == "range"
    bounds = requests.filter(_rejection_reason().isNull()).select(
        "request_id",
        "series_code",
        when(is_range, col("window_start")).alias("first_day"),
        coalesce(when(is_range, col("window_end")), "today").alias("last_day"),
        when(~is_range, col("n_latest")).alias("n_latest"),
    )
    bounds = materialize(bounds.distinct())
    timeline = materialize(_build_timeline(observations, bounds))

    def get_boundary_counts(date_col: str, count_col: str) -> DataFrame:
        return timeline.filter(~col("is_observed")).select(
            "series_code", col("ref_date").alias(date_col), count_col
        )

    def get_page(position_col: str) -> Column:
        return floor(col(position_col) / _PAGE_ROWS)

    first_position = coalesce(
        "n_before", greatest(col("n_through") - col("n_latest"), lit(0))
    )
    pages = (
        bounds.join(
            get_boundary_counts("last_day", "n_through"), ["series_code", "last_day"]
        )
        .join(
            get_boundary_counts("first_day", "n_before"),
            ["series_code", "first_day"],
            "left",
        )
        .select(
            "request_id",
            "series_code",
            first_position.alias("first"),
            (col("n_through") - 1).alias("last"),
        )
        .filter(col("first") <= col("last"))
        .withColumn("page", explode(sequence(get_page("first"), get_page("last"))))
    )
    record_no = (col("n_before") - col("first")).cast("int").alias("record_no")
    return (
        pages.join(
            timeline.filter("is_observed").withColumn("page", get_page("n_before")),
            ["series_code", "page"],
        )
        .filter(col("n_before").between(col("first"), col("last")))
        .select("request_id", record_no, *OBSERVATION_KEY, "obs_value")
    )


def query_series(
    observations: DataFrame,
    series_code: int,
    start: date | None = None,
    end: date | None = None,
    n_latest: int = 0,
) -> DataFrame:
    """Query one series up to `end` (default: today), either from `start` or its last `n_latest` observations.

    The filters are pushed down to the scan.
    """
    if (start is not None) == (n_latest > 0):
        raise ValueError("Give either a start or a positive n_latest.")
    rows = observations.filter(
        (col("series_code") == series_code)
        & (col("ref_date") <= (end or current_date()))
    )
    rows = (
        rows.filter(col("ref_date") >= start)
        if start
        else latest_n_per_series(rows, n_latest)
    )
    record_no = (
        row_number().over(Window.partitionBy("series_code").orderBy("ref_date")) - 1
    )
    return rows.select(record_no.alias("record_no"), *OBSERVATION_KEY, "obs_value")
