"""Assemble each registered series' full history from its window responses and write it to the landing zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnull,
    struct,
    when,
)

from seriesmill.concurrency import run_concurrently
from seriesmill.functions.arrays import collect_sorted
from seriesmill.operators.rows import with_columns_no_pushdown
from seriesmill.sinks.landing import file_text, landed
from seriesmill.sinks.quarantine import explode_invalid_records
from seriesmill.sources.fetch_windows import WINDOW_KEY, plan_windows
from seriesmill.sources.landing import history_path
from seriesmill.sources.record_lists import (
    deduplicate_by_date,
    filter_invalid_records,
    extract_valid_observations,
    typed,
)
from seriesmill.sources.responses import (
    get_last_successful_responses,
    filter_range_responses,
)
from seriesmill.warehouse import HISTORY_RESPONSE_QUARANTINE, SKIPPED_SERIES, Warehouse


@dataclass(frozen=True)
class HistoryExtractionResult:
    n_landed_series: int
    n_skipped_series: int
    n_invalid_records: int


def _join_window_responses(
    registry: DataFrame, responses: DataFrame, today: date
) -> DataFrame:
    """Add `observations` and `invalid` records to each planned window. `response_id` is null if no request succeeded."""
    successful_responses = get_last_successful_responses(
        filter_range_responses(responses), WINDOW_KEY
    )
    windows = plan_windows(registry, today).join(
        successful_responses, WINDOW_KEY, "left"
    )
    return with_columns_no_pushdown(windows, typed=typed(col("records"))).withColumns(
        {
            "observations": extract_valid_observations(col("typed")),
            "invalid": filter_invalid_records(col("typed")),
        }
    )


def _build_series_files(windows: DataFrame) -> DataFrame:
    """Aggregate the windows (one per decade) into one row per series. `file_text` is null for incomplete series."""
    missing_window_start = when(isnull("response_id"), col("window_start"))
    series = windows.groupBy("series_code").agg(
        flatten(collect_sorted("window_no", "observations")).alias("observations"),
        collect_list(struct("response_id", "invalid")).alias("responses"),
        count(missing_window_start).alias("n_unanswered_windows"),
        F.min(missing_window_start).alias("first_unanswered_start"),
    )
    text = when(
        col("n_unanswered_windows") == 0,
        file_text(deduplicate_by_date(col("observations"))),
    )
    files = series.withColumns(
        {"file_path": history_path(col("series_code")), "file_text": text}
    )
    return files.drop("observations")


def extract_history(
    registry: DataFrame, responses: DataFrame, today: date, landing_root: str
) -> HistoryExtractionResult:
    """Land raw/history/CODE.json for each series whose every window up to `today` has a good response.

    A series with an unanswered window is skipped and keeps the file it had, since a partial history
    would make the next reload lose data. Skipped series and invalid records are listed in tables
    beside the raw folder.
    """
    landing_warehouse = Warehouse(registry.sparkSession, landing_root)
    with landed(
        _build_series_files(_join_window_responses(registry, responses, today)),
        landing_root,
    ) as series:
        is_complete = col("n_unanswered_windows") == 0
        invalid_records = explode_invalid_records(
            series.select("series_code", inline("responses"))
        )
        counts = run_concurrently(
            landing_warehouse.spark,
            n_landed_series=series.filter(is_complete).count,
            n_skipped_series=lambda: landing_warehouse.table(SKIPPED_SERIES)
            .replace(series.filter(~is_complete))
            .n_rows,
            n_invalid_records=lambda: landing_warehouse.table(
                HISTORY_RESPONSE_QUARANTINE
            )
            .replace(invalid_records)
            .n_rows,
        )
    return HistoryExtractionResult(**counts)
