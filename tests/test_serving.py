"""Tests for series requests, raw table deliveries and rebuilds with missing input. All data is synthetic."""

from datetime import date, datetime

import pytest

from seriesmill.cli import main
from seriesmill.plans.backfill import MissingInputError
from seriesmill.plans.delivery import (
    DELIVERED_DAILY,
    DELIVERED_HISTORY,
    deliver_raw_tables,
)
from seriesmill.plans.runs import run_full_rebuild
from seriesmill.sinks.constraints import ConstraintViolation
from seriesmill.sources.series_requests import (
    query_series,
    resolve_requests,
    get_invalid_requests,
)
from seriesmill.warehouse import DAILY_STORE, Warehouse
from tests.support import (
    make_response_body,
    to_decimal,
    make_df,
    put_files,
    collect_sorted_tuples,
)

REQUESTS_SCHEMA = """request_id long, series_code long, today date, request_kind string, window_start date, window_end date,
    n_latest int"""


def june(day: int) -> date:
    return date(2026, 6, day)


def test_resolves_single_and_batch_requests_and_reports_invalid_ones(spark):
    history_df = make_df(
        spark,
        "history_store",
        [(1, june(day), to_decimal(day)) for day in (1, 2, 5, 8, 20)],
    )
    requests = [
        ("range", june(2), None, None),
        ("latest", None, june(1), 2),
        ("range", june(5), june(2), None),
    ]
    requests += [
        ("range", None, june(9), None),
        ("Latest", None, None, 2),
        ("latest", None, None, 0),
    ]
    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(i, 1, june(10), *request) for i, request in enumerate(requests)] * 2,
    )
    results = collect_sorted_tuples(
        resolve_requests(requests_df, history_df),
        "request_id",
        "record_no",
        "obs_value",
    )
    assert results == [(0, 0, 2), (0, 1, 5), (0, 2, 8), (1, 0, 5), (1, 1, 8)]
    reasons = collect_sorted_tuples(
        get_invalid_requests(requests_df), "request_id", "reason"
    )
    assert reasons == [(3, "missing_start"), (4, "unknown_kind"), (5, "missing_count")]
    assert collect_sorted_tuples(
        query_series(history_df, 1, june(2), june(5)), "record_no", "obs_value"
    ) == [(0, 2), (1, 5)]
    assert collect_sorted_tuples(
        query_series(history_df, 1, end=june(10), n_latest=2), "record_no", "obs_value"
    ) == [(0, 5), (1, 8)]
    with pytest.raises(ValueError, match="either"):
        query_series(history_df, 1)


def test_delivery_preserves_existing_daily_rows_and_rejects_duplicate_history_keys(
    spark, warehouse
):
    def deliver(
        delivery_no: int, history_days: list[int], daily_days: list[int]
    ) -> dict:
        history_df = make_df(
            spark,
            "history_store",
            [(1, june(day), to_decimal(delivery_no)) for day in history_days],
        )
        daily_df = make_df(
            spark,
            "daily_store",
            [
                (1, june(day), to_decimal(delivery_no), datetime(2026, 7, 1))
                for day in daily_days
            ],
        )
        return deliver_raw_tables(history_df, daily_df, warehouse.root, delivery_no)

    deliver(1, [1, 2], [1])
    assert deliver(2, [2], [1, 2]) == {"history": (1, 0), "daily": (1, 1)}
    with pytest.raises(ConstraintViolation):
        deliver(3, [3, 3], [])
    assert collect_sorted_tuples(
        warehouse.read(DELIVERED_HISTORY), "ref_date", "delivery_no"
    ) == [(june(2), 2)]
    assert collect_sorted_tuples(
        warehouse.read(DELIVERED_DAILY), "obs_value", "delivery_no"
    ) == [(1, 1), (2, 2)]


def test_cli_validates_queries_and_delivers_backfilled_series(
    spark, tmp_path, landing, warehouse
):
    put_files(
        landing,
        {
            "raw/history/1.json": make_response_body(
                ("2026-06-01", 1), ("2026-06-02", 2)
            )
        },
    )
    warehouse_arg = f"--warehouse={warehouse.root}"
    landing_arg = f"--landing={landing}"
    with pytest.raises(MissingInputError, match=r"\[11\]"):
        main(["backfill-history", warehouse_arg, landing_arg, "--require", "1", "11"])
    assert main(["backfill-history", warehouse_arg, landing_arg, "--require", "1"]) == 0
    warehouse.table(DAILY_STORE)
    assert (
        main(
            [
                "series",
                "1",
                warehouse_arg,
                "--latest=1",
                "--end=2026-06-30",
                f"--output={tmp_path}/answer",
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/answer")) == [
        (0, 1, june(2), 2)
    ]
    assert (
        main(
            [
                "deliver-raw",
                warehouse_arg,
                f"--destination={tmp_path}/outside",
                "--delivery-no=7",
            ]
        )
        == 0
    )
    delivered_df = Warehouse(spark, f"{tmp_path}/outside").read(DELIVERED_HISTORY)
    assert collect_sorted_tuples(delivered_df, "obs_value", "delivery_no") == [
        (1, 7),
        (2, 7),
    ]


def test_rebuild_reports_missing_required_series_and_writes_nothing(
    spark, tmp_path, landing, warehouse
):
    valid_body = make_response_body(("2026-06-01", 1))
    invalid_body = make_response_body(("2026-06-01", None))
    put_files(
        landing,
        {
            "raw/history/1.json": valid_body,
            "raw/history/2.json": invalid_body,
            "raw/history/4.json": valid_body,
        },
    )
    registry_df = make_df(
        spark,
        "series_registry",
        [(code, str(code), "daily", "index", june(1)) for code in (1, 2, 3)],
    )
    with pytest.raises(MissingInputError, match=r"\[2, 3, 4\]"):
        run_full_rebuild(
            str(landing),
            registry_df,
            warehouse,
            str(tmp_path / "export"),
            required=[1, 2, 3, 4],
        )
    assert list(tmp_path.iterdir()) == [landing]
