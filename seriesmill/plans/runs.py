"""End-to-end pipeline runs.

Every stage writes its table atomically and is idempotent, so an interrupted run can simply be restarted.
A failed stage or check raises an exception.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from seriesmill.concurrency import run_concurrently
from seriesmill.models.marts import find_missing_from_history, union_stores
from seriesmill.operators.checks import CheckReport
from seriesmill.plans.backfill import BackfillResult, run_backfill
from seriesmill.plans.daily_extraction import (
    DailyExtractionResult,
    extract_daily,
    parse_daily_responses,
)
from seriesmill.plans.daily_load import load_responses
from seriesmill.plans.mart_build import build_marts, check_models, export_marts
from seriesmill.plans.merges import merge_daily_rows, merge_facts, merge_monthly
from seriesmill.scratch import staged
from seriesmill.sinks.table import InsertCounts
from seriesmill.warehouse import (
    DAILY_STORE,
    DIM_DATE,
    FACT,
    HISTORY,
    MONTHLY,
    Warehouse,
)


@dataclass(frozen=True)
class DailyRunResult:
    extraction: DailyExtractionResult
    load: InsertCounts
    mart_rows: Mapping[str, int]
    checks: CheckReport


@dataclass(frozen=True)
class FullRebuildResult:
    backfill: BackfillResult
    mart_rows: Mapping[str, int]
    checks: CheckReport
    exported_rows: Mapping[str, int]


def run_daily(
    responses: DataFrame,
    registry: DataFrame,
    landing_root: str,
    warehouse: Warehouse,
    run_date: date | None = None,
    history: DataFrame | None = None,
) -> DailyRunResult:
    """Extract and load the responses for `run_date` (all dates if None), then rebuild and validate the marts.

    Audit files keep only each day's last response, but the load processes all of them, as if it had run after each.
    The marts combine `history` (the warehouse's history table by default) with the daily rows missing from it.
    """
    with staged(parse_daily_responses(responses, run_date)) as parsed_responses:
        extraction = extract_daily(
            registry,
            responses,
            landing_root,
            run_date,
            hand_on=False,
            answers=parsed_responses,
        )
        load_counts = load_responses(parsed_responses, registry, warehouse)
    history = warehouse.table(HISTORY).read() if history is None else history
    daily_only = find_missing_from_history(history, warehouse.read(DAILY_STORE))
    with staged(daily_only) as staged_daily:
        mart_rows = build_marts(
            union_stores(history, staged_daily),
            registry,
            warehouse,
            union_stores(history, daily_only),
        )
    return DailyRunResult(
        extraction,
        load_counts,
        mart_rows,
        check_models(registry, warehouse, "marts").require_passed(),
    )


def run_full_rebuild(
    landing_root: str,
    registry: DataFrame,
    warehouse: Warehouse,
    destination: str,
    required: Collection[int] = (),
) -> FullRebuildResult:
    """Backfill, create missing raw tables, build the models, and export only if all sixteen checks pass.

    Nothing is written if the landing zone has no history files, or has none for a `required` series.
    """
    backfill = run_backfill(landing_root, registry, warehouse, required)
    warehouse.table(DAILY_STORE)
    mart_rows = build_marts(warehouse.read(HISTORY), registry, warehouse)
    checks = check_models(registry, warehouse).require_passed()
    return FullRebuildResult(
        backfill, mart_rows, checks, export_marts(warehouse, destination)
    )


def run_incremental(registry: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Merge the daily store into the history table and the marts; return the number of rows written to each.

    The resulting marts match a rebuild by `run_daily`, without rewriting or shuffling any table in full.
    """
    history = warehouse.read(HISTORY)
    daily = warehouse.read(DAILY_STORE)
    return run_concurrently(
        warehouse.spark,
        history=lambda: merge_daily_rows(
            warehouse.table(HISTORY), daily, registry
        ).count(),
        fact=lambda: merge_facts(
            warehouse.table(FACT), warehouse.table(DIM_DATE), daily, registry
        ),
        monthly=lambda: merge_monthly(
            warehouse.table(MONTHLY), history, daily, registry
        ).count(),
    )
