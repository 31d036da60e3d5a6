"""Compact small daily audit files into a single typed Parquet dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql.functions import isnotnull

from seriesmill.concurrency import run_concurrently
from seriesmill.functions.parsing import DOUBLE_TYPE
from seriesmill.scratch import staged
from seriesmill.sinks.quarantine import drop_raw_text_if_valid, find_file_errors
from seriesmill.sources.landing import RAW_FOLDER, daily_files, parse_file_records
from seriesmill.sources.landing_folder import list_daily_folders, read_landing
from seriesmill.warehouse import DAILY_FILE_QUARANTINE, DAILY_LANDING, Warehouse


@dataclass(frozen=True)
class CompactionResult:
    run_dates: Sequence[date]
    n_records: int
    n_problems: int


def compact_daily_files(
    landing_root: str, warehouse: Warehouse, run_dates: Sequence[date] = ()
) -> CompactionResult:
    """Load all records for `run_dates` (default: all dates) into a table partitioned by run date.

    No records are dropped: invalid dates and values are stored as null. They are also quarantined, as are
    unreadable files. A rerun overwrites only the run date partitions for which it finds files.
    """
    spark = warehouse.spark
    folders = [
        f"{RAW_FOLDER}/{run_date}" for run_date in run_dates
    ] or list_daily_folders(spark, landing_root)
    files = daily_files(read_landing(spark, landing_root, folders))
    target_table = warehouse.table(DAILY_LANDING)
    with staged(
        drop_raw_text_if_valid(parse_file_records(files, DOUBLE_TYPE))
    ) as records:
        partition_dates = sorted(target_table.partitions_of(records))
        counts = run_concurrently(
            spark,
            n_records=lambda: target_table.replace(
                records.filter(isnotnull("record_no")), partition_dates
            ).n_rows,
            n_problems=lambda: warehouse.table(DAILY_FILE_QUARANTINE)
            .replace(find_file_errors(records), partition_dates)
            .n_rows,
        )
    return CompactionResult(partition_dates, **counts)
