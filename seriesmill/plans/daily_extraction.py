"""Parse each day's latest observations, write audit files to the landing zone and build payloads for the load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from seriesmill.concurrency import run_concurrently
from seriesmill.operators.rows import (
    with_columns_no_pushdown,
    last_per_key,
    repartition_by_row_count,
)
from seriesmill.registry import join_registry
from seriesmill.sinks.landing import file_text, landed, to_payload_records
from seriesmill.sinks.quarantine import explode_invalid_records
from seriesmill.sinks.table import TableSpec
from seriesmill.sources.landing import daily_path
from seriesmill.sources.record_lists import (
    filter_invalid_records,
    extract_valid_observations,
    typed,
)
from seriesmill.sources.responses import (
    DAILY_REQUEST_KEY,
    RESPONSE_ORDER,
    parse_successful_responses,
    latest_responses,
)
from seriesmill.warehouse import DAILY_PAYLOADS, DAILY_RESPONSE_QUARANTINE, Warehouse

# Each day's payload is split into series code ranges of this width to limit the batch size.
CODES_PER_BATCH = 1000


@dataclass(frozen=True)
class DailyExtractionResult:
    run_dates: Sequence[date]
    n_landed_files: int
    n_invalid_records: int
    n_batches: int


def filter_daily_responses(responses: DataFrame, run_date: date | None) -> DataFrame:
    """Return the daily responses for `run_date` (all dates if None), filtering the raw column to allow pushdown."""
    if run_date:
        start, end = (
            lit(day).cast("timestamp_ntz")
            for day in (run_date, run_date + timedelta(days=1))
        )
        responses = responses.filter(
            (col("fetched_at") >= start) & (col("fetched_at") < end)
        )
    return latest_responses(responses)


def parse_daily_responses(responses: DataFrame, run_date: date | None) -> DataFrame:
    """Return the successful daily responses for `run_date` (all dates if None), with parsed records in `typed`."""
    successful = parse_successful_responses(filter_daily_responses(responses, run_date))
    return successful.select(
        *DAILY_REQUEST_KEY, *RESPONSE_ORDER, typed(col("records")).alias("typed")
    )


def _build_audit_files(answers: DataFrame) -> DataFrame:
    """Build one audit file row per response, including its valid `records` and its `invalid` records."""
    return with_columns_no_pushdown(
        answers, observations=extract_valid_observations(col("typed"))
    ).select(
        *DAILY_REQUEST_KEY,
        *RESPONSE_ORDER,
        to_payload_records(col("observations")).alias("records"),
        filter_invalid_records(col("typed")).alias("invalid"),
        daily_path(col("run_date"), col("series_code")).alias("file_path"),
        file_text(col("observations")).alias("file_text"),
    )


def _build_payloads(
    landed_files: DataFrame, registry: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build batches covering every registered series and run date. Failed series get an empty record list."""
    expected = registry.select(
        "series_code",
        explode(lit(list(run_dates)).cast("array<date>")).alias("run_date"),
    )
    entry = struct(
        col("series_code").cast("string").alias("series_key"),
        coalesce("records", array()).alias("records"),
    )
    batches = (
        expected.join(landed_files, DAILY_REQUEST_KEY, "left")
        .groupBy("run_date", expr(f"series_code div {CODES_PER_BATCH}"))
        .agg(
            coalesce(F.max("fetched_at"), col("run_date").cast("timestamp_ntz")).alias(
                "run_at"
            ),
            sort_array(collect_list(entry)).alias("payload"),
        )
    )
    # The batch ID is a content hash, so the load skips a rerun unless its content changed.
    return batches.withColumn("batch_id", xxhash64("run_at", "payload"))


def extract_daily(
    registry: DataFrame,
    responses: DataFrame,
    landing_root: str,
    run_date: date | None = None,
    hand_on: bool = True,
    answers: DataFrame | None = None,
) -> DailyExtractionResult:
    """Write raw/RUN_DATE/CODE.json from each series' last successful response for `run_date` (all dates if None).

    Invalid records are quarantined next to the raw folder. If `hand_on` is true, the payloads for
    `load_batches` are written there too. A rerun does not affect other run dates. Pass the materialized
    output of `parse_daily_responses` as `answers` to avoid parsing the response bodies again.
    """
    landing_warehouse = Warehouse(registry.sparkSession, landing_root)
    daily_responses = filter_daily_responses(responses, run_date)
    counts_by_date = dict(daily_responses.groupBy("run_date").count().collect())
    run_dates = [run_date] if run_date else sorted(counts_by_date)
    answers = parse_daily_responses(responses, run_date) if answers is None else answers
    last_responses = join_registry(
        last_per_key(answers, DAILY_REQUEST_KEY, RESPONSE_ORDER), registry
    )
    audit_files = _build_audit_files(
        repartition_by_row_count(
            last_responses, "series_code", sum(counts_by_date.values())
        )
    )

    def overwrite_run_dates(spec: TableSpec, df: DataFrame) -> int:
        return landing_warehouse.table(spec).replace(df, run_dates).n_rows

    with landed(audit_files, landing_root) as landed_files:
        counts = run_concurrently(
            landing_warehouse.spark,
            n_landed_files=landed_files.count,
            n_invalid_records=lambda: overwrite_run_dates(
                DAILY_RESPONSE_QUARANTINE, explode_invalid_records(landed_files)
            ),
            n_batches=lambda: (
                overwrite_run_dates(
                    DAILY_PAYLOADS, _build_payloads(landed_files, registry, run_dates)
                )
                if hand_on
                else 0
            ),
        )
    return DailyExtractionResult(run_dates, **counts)
