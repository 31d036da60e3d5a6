"""Backfill the history table from landing files, and preview or attempt a full reload."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lag, lit, when

from seriesmill.concurrency import run_concurrently
from seriesmill.functions.parsing import DECIMAL_TYPE, DOUBLE_TYPE
from seriesmill.operators.features import history_rows
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import staged
from seriesmill.sinks.constraints import ConstraintViolation
from seriesmill.sinks.datasets import replace_dataset, with_year
from seriesmill.sinks.quarantine import drop_raw_text_if_valid, find_file_errors
from seriesmill.sinks.table import Table
from seriesmill.sources.landing import (
    parse_file_records,
    history_files,
    parse_history_observations,
)
from seriesmill.sources.landing_folder import read_history
from seriesmill.sources.records import is_valid
from seriesmill.warehouse import HISTORY, HISTORY_FILE_QUARANTINE, Warehouse

HISTORY_DATASET = "history_by_year"


@dataclass(frozen=True)
class BackfillResult:
    n_rows: int
    n_quarantined: int


class MissingInputError(FileNotFoundError):
    """Raised before any write when backfill input is missing. `series` lists the missing required series."""

    def __init__(self, message: str, series: Collection[int]):
        super().__init__(message)
        self.series = sorted(series)


def _find_missing_series(
    required_series: Collection[int], records: DataFrame, registry: DataFrame
) -> list[int]:
    """Return the required series that are unregistered or have no valid records."""
    if not required_series:
        return []
    available_series = (
        records.filter(is_valid() & col("series_code").isin(*required_series))
        .select("series_code")
        .distinct()
    )
    return sorted(
        set(required_series)
        - {
            row.series_code
            for row in available_series.join(registry, "series_code", "semi").collect()
        }
    )


def _deduplicate_and_sort(records: DataFrame) -> DataFrame:
    """Keep the first valid record per series and date. Each series is one file; the feature windows reuse this sort."""
    prev_date = lag("ref_date").over(
        Window.partitionBy("series_code").orderBy("ref_date", "record_no")
    )
    is_first = ~col("ref_date").eqNullSafe(prev_date)
    return (
        records.filter(is_valid()).withColumn("is_first", is_first).filter("is_first")
    )


def run_backfill(
    landing_root: str,
    registry: DataFrame,
    warehouse: Warehouse,
    required_series: Collection[int] = (),
) -> BackfillResult:
    """Reload the history table, with features, from raw/history and export it as a dataset partitioned by year.

    Unreadable files and invalid records are quarantined. The table validates its not-null and key
    constraints before committing, and the dataset is written only after the commit. Raises
    `MissingInputError` before any write if raw/history does not exist or if any of `required_series` is
    unregistered or has no valid records.
    """

    def reload_history(records: DataFrame) -> int:
        history = warehouse.table(HISTORY)
        history.replace(history_rows(_deduplicate_and_sort(records), registry))
        return replace_dataset(
            history.read(), warehouse.path(HISTORY_DATASET), partition_by=["ref_year"]
        )

    try:
        files = history_files(read_history(warehouse.spark, landing_root))
    except FileNotFoundError as exc:
        raise MissingInputError(str(exc), required_series) from exc
    unrounded_value = when(is_valid(), col("value_text").try_cast(DOUBLE_TYPE))
    with staged(
        drop_raw_text_if_valid(
            parse_file_records(files, DECIMAL_TYPE).withColumn(
                "unrounded_value", unrounded_value
            )
        )
    ) as records:
        if missing_series := _find_missing_series(required_series, records, registry):
            raise MissingInputError(
                f"{landing_root} offers nothing for the required series {missing_series}",
                missing_series,
            )
        counts = run_concurrently(
            warehouse.spark,
            n_rows=lambda: reload_history(records),
            n_quarantined=lambda: warehouse.table(HISTORY_FILE_QUARANTINE)
            .replace(find_file_errors(records))
            .n_rows,
        )
    return BackfillResult(**counts)


def attempt_reload(table: Table, observations: DataFrame) -> DataFrame:
    """Try a full reload without raising on constraint violations. Return one row of audit and resulting table stats."""
    try:
        audit = table.replace(with_year(observations))
    except ConstraintViolation as exc:
        logging.getLogger(__name__).info(exc)
        audit = exc.audit
    return table.read().agg(
        lit(audit.n_rows).cast("bigint").alias("offered_rows"),
        lit(audit.null_rows).cast("bigint").alias("null_rows"),
        lit(audit.repeated_keys).cast("bigint").alias("repeated_keys"),
        lit(audit.passed).alias("is_committed"),
        count("*").alias("table_rows"),
        coalesce(F.sum(col("obs_value").cast("decimal(38,6)")), lit(0)).alias(
            "table_value_sum"
        ),
    )


def preview_reload(history: DataFrame, files: DataFrame) -> DataFrame:
    """Return the observations that a reload from `files` would add, revise or remove."""
    existing = history.select(*OBSERVATION_KEY, col("obs_value").alias("old_value"))
    incoming = parse_history_observations(files).withColumnRenamed(
        "obs_value", "new_value"
    )
    change_kind = (
        when(isnull("old_value"), "added")
        .when(isnull("new_value"), "removed")
        .otherwise("revised")
    )
    return (
        existing.join(incoming, OBSERVATION_KEY, "full")
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *OBSERVATION_KEY, change_kind.alias("change_kind"), "old_value", "new_value"
        )
    )
