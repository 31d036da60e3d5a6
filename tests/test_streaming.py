"""Test that streaming jobs produce the same tables regardless of batch boundaries, duplicate input or restarts."""

import os
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesmill.cli import main
from seriesmill.plans.daily_load import import_daily_store
from seriesmill.queries import streams_sql as sql
from seriesmill.sinks.table import TableSpec
from seriesmill.sources.tables import read_table, read_tables, stream_table
from seriesmill.streaming import observations as live
from seriesmill.streaming import source_health as health
from seriesmill.warehouse import DAILY_FILE_QUARANTINE, DAILY_STORE
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_response_body,
    put_files,
    run_sql,
    collect_sorted_tuples,
)


class Job(NamedTuple):
    start: Callable
    inputs: Sequence[str]
    expected: str
    result: TableSpec
    written_last: TableSpec | None = None


JOBS = [
    Job(
        live.ingest_landed_files,
        ["landing_files"],
        sql.STREAM_LANDING_INGEST,
        DAILY_STORE,
    ),
    Job(
        live.maintain_features,
        ["daily_store", "series_registry"],
        sql.STREAM_ROLLING_FEATURES,
        live.LIVE_FEATURES,
    ),
    Job(
        live.maintain_latest_values,
        ["daily_batches"],
        sql.STREAM_LATEST_VALUES,
        live.LATEST_VALUES,
    ),
    Job(
        live.maintain_monthly_figures,
        ["api_records"],
        sql.STREAM_MONTHLY_MART,
        live.LIVE_MONTHLY,
        live.FIRST_FETCHES,
    ),
    Job(
        live.raise_revision_alerts,
        ["api_records", "history_store"],
        sql.STREAM_REVISION_ALERTS,
        live.REVISION_ALERTS,
    ),
    Job(
        health.monitor_fetch_health,
        ["api_responses"],
        sql.STREAM_FETCH_HEALTH,
        health.HOURLY_HEALTH,
    ),
    Job(
        health.track_outages,
        ["api_responses"],
        sql.STREAM_OUTAGE_EPISODES,
        health.OUTAGES,
    ),
]


def deliver(source_dir: Path, table_name: str, rows: pa.Table) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, source_dir / "draft")
    (source_dir / "draft").rename(table_dir / f"{len(os.listdir(table_dir))}.parquet")


def split_into_micro_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table into three overlapping batches. Arrival order matters only for landing files."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    if table_name == "landing_files":
        rows = rows.sort_by([("written_at", "ascending"), ("file_path", "ascending")])
    else:
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    third = len(rows) // 3
    return [
        rows[:third],
        rows[third // 2 : 2 * third],
        pa.concat_tables([rows[2 * third :], rows[:third]]),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "edge_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.start.__name__)
def test_output_is_unaffected_by_batching_duplicates_and_restart(
    spark, request, tmp_path, warehouse, stop_before_publishing, job, tables
):
    data_dir, (stream_input, *static_inputs) = (
        request.getfixturevalue(tables),
        job.inputs,
    )
    if job.result == DAILY_STORE:
        import_daily_store(read_table(spark, data_dir, "daily_store"), warehouse)

    def process_available() -> None:
        stream = stream_table(spark, str(tmp_path), stream_input)
        job.start(
            stream, *read_tables(spark, data_dir, *static_inputs), warehouse
        ).awaitTermination()

    errors = []
    stop_before_publishing(job.written_last or job.result)
    for batch in split_into_micro_batches(data_dir, stream_input):
        deliver(tmp_path, stream_input, batch)
        try:
            process_available()
        except StreamingQueryException as error:
            errors.append(error)
            process_available()
    assert ["Interrupted" in str(error) for error in errors] == [True]
    expected = run_sql(data_dir, job.expected)
    assert_same_rows(
        warehouse.read(job.result).select(*expected.column_names), expected
    )


def test_late_arriving_failure_merges_two_outages_across_midnight(
    spark, tmp_path, warehouse
):
    base_time = datetime(2026, 6, 1, 23, 30)
    for minutes, n_episodes in ((0, 1), (60, 2), (30, 1), (-30, 1)):
        failure = (
            minutes,
            1,
            "latest",
            None,
            None,
            base_time + timedelta(minutes=minutes),
            1,
            None,
            None,
        )
        deliver(tmp_path, "api_responses", make_arrow_table("api_responses", [failure]))
        assert (
            main(
                [
                    "stream",
                    "outages",
                    "--data",
                    str(tmp_path),
                    "--warehouse",
                    warehouse.root,
                ]
            )
            == 0
        )
        assert warehouse.read(health.OUTAGES).count() == n_episodes
    span = (datetime(2026, 6, 1, 23), datetime(2026, 6, 2, 0, 30))
    assert collect_sorted_tuples(
        warehouse.read(health.OUTAGES), "started_at", "ended_at", "n_failures"
    ) == [(*span, 4)]


def test_landing_files_are_ingested_oldest_first(spark, landing, warehouse):
    # The truncated file and the invalid record are synthetic.
    files = {
        "raw/2026-06-02/1.json": make_response_body(
            ("2026-06-01", 1), ("2026-06-02", None)
        ),
        "raw/2026-06-01/1.json": make_response_body(
            ("2026-06-01", 2), ("2026-05-29", 3)
        ),
        "raw/2026-06-01/2.json": "[{",
        "raw/history/1.json": make_response_body(("2000-01-01", 4)),
    }
    put_files(landing, files)
    for offset_seconds, path in enumerate(files):
        os.utime(landing / path, (1_780_000_000 + offset_seconds,) * 2)
    assert (
        main(
            [
                "ingest",
                "--landing",
                str(landing),
                "--warehouse",
                warehouse.root,
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        warehouse.read(DAILY_STORE), "ref_date", "obs_value", "loaded_at"
    ) == [
        (date(2026, 5, 29), 3, datetime(2026, 5, 28, 20, 26, 41)),
        (date(2026, 6, 1), 1, datetime(2026, 5, 28, 20, 26, 40)),
    ]
    quarantined = collect_sorted_tuples(
        warehouse.read(DAILY_FILE_QUARANTINE), "series_code", "reason"
    )
    assert quarantined == [(1, "missing_value"), (2, "unreadable_file")]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, tmp_path, warehouse
):
    def make_timeout(response_id: int) -> pa.Table:
        return make_arrow_table(
            "api_responses",
            [
                (
                    response_id,
                    1,
                    "latest",
                    None,
                    None,
                    datetime(2026, 6, 1),
                    1,
                    None,
                    None,
                )
            ],
        )

    deliver(tmp_path, "api_responses", make_timeout(1))
    query = health.monitor_fetch_health(
        stream_table(spark, str(tmp_path), "api_responses"), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        deliver(tmp_path, "api_responses", make_timeout(2))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_tuples(
        warehouse.read(health.HOURLY_HEALTH), "n_timeouts"
    ) == [(2,)]
