"""Tests for history extraction, daily extraction and the landing zone. Malformed responses and files are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from seriesmill.functions.json_records import is_readable
from seriesmill.plans.backfill import run_backfill
from seriesmill.plans.compaction import compact_daily_files
from seriesmill.plans.daily_extraction import extract_daily
from seriesmill.plans.daily_load import load_batches
from seriesmill.plans.history_extraction import HistoryExtractionResult, extract_history
from seriesmill.plans.runs import run_daily
from seriesmill.sinks.landing import write_files
from seriesmill.sources.fetch_windows import plan_windows
from seriesmill.sources.landing_folder import read_landing
from seriesmill.warehouse import (
    DAILY_FILE_QUARANTINE,
    DAILY_LANDING,
    DAILY_PAYLOADS,
    DAILY_RESPONSE_QUARANTINE,
    HISTORY,
    HISTORY_RESPONSE_QUARANTINE,
    SKIPPED_SERIES,
    Warehouse,
)
from tests.support import (
    make_response_body,
    entry,
    read_files_recursively,
    make_df,
    put_files,
    records,
    collect_sorted_tuples,
)

START = date(2020, 1, 1)
YESTERDAY = date(2026, 6, 29)
TODAY = date(2026, 6, 30)


@pytest.fixture
def registry(spark):
    return make_df(
        spark,
        "series_registry",
        [(code, f"S{code}", "daily", "index", START) for code in (1, 2, 3)],
    )


def responses(spark, request_kind, *response_specs):
    window = (START, TODAY) if request_kind == "range" else (None, None)
    rows = [
        (
            response_id,
            code,
            request_kind,
            *window,
            datetime(day.year, day.month, day.day, response_id),
            1,
            status,
            body,
        )
        for response_id, (code, day, status, body) in enumerate(response_specs)
    ]
    return make_df(spark, "api_responses", rows)


def test_each_fetch_window_starts_one_day_after_previous_end(spark):
    registry = make_df(
        spark, "series_registry", [(1, "S", "daily", "index", date(1984, 1, 1))]
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            plan_windows(registry, TODAY), "window_no", "start_text", "end_text"
        )
    ] == [
        ("01/01/1984", "01/01/1994"),
        ("02/01/1994", "02/01/2004"),
        ("03/01/2004", "03/01/2014"),
        ("04/01/2014", "04/01/2024"),
        ("05/01/2024", "30/06/2026"),
    ]


def test_history_extraction_overwrites_fetched_series_and_preserves_skipped_series(
    spark, registry, landing
):
    existing_body = make_response_body(("1999-01-01", 9.0))
    put_files(
        landing,
        {"raw/history/1.json": existing_body, "raw/history/2.json": existing_body},
    )
    api_responses = responses(
        spark,
        "range",
        (
            1,
            TODAY,
            200,
            make_response_body(
                ("2/1/2020", "2"),
                ("01/01/2020", "1,5"),
                ("01/01/2020", "1"),
                ("02/01/2020", "3"),
            ),
        ),
        (2, TODAY, 500, None),
        (3, TODAY, 200, "[]"),
    )
    assert extract_history(
        registry, api_responses, TODAY, str(landing)
    ) == HistoryExtractionResult(2, 1, 1)
    assert read_files_recursively(landing / "raw") == {
        "history/1.json": records(("2020-01-01", 1.0), ("2020-01-02", 2.0)),
        "history/2.json": records(("1999-01-01", 9.0)),
        "history/3.json": [],
    }
    landing_warehouse = Warehouse(spark, str(landing))
    assert collect_sorted_tuples(landing_warehouse.read(SKIPPED_SERIES)) == [
        (2, 1, START)
    ]
    assert collect_sorted_tuples(
        landing_warehouse.read(HISTORY_RESPONSE_QUARANTINE)
    ) == [(0, 1, 1, "01/01/2020", "1,5", "bad_value")]


def test_daily_extraction_emits_all_series_and_reruns_only_requested_date(
    spark, registry, landing, warehouse
):
    landing_warehouse = Warehouse(spark, str(landing))
    initial_responses = responses(
        spark,
        "latest",
        (1, YESTERDAY, 200, make_response_body(("29/06/2026", "1"), ("x", "1"))),
        (1, TODAY, 200, make_response_body(("30/06/2026", "2"), ("x", "1"))),
        (2, TODAY, None, None),
    )
    assert extract_daily(registry, initial_responses, str(landing)).run_dates == [
        YESTERDAY,
        TODAY,
    ]
    assert (
        load_batches(landing_warehouse.read(DAILY_PAYLOADS), warehouse).n_inserted == 2
    )

    rerun_responses = responses(
        spark,
        "latest",
        (1, YESTERDAY, 200, "[]"),
        (1, TODAY, 200, make_response_body(("28/06/2026", "3"))),
    )
    extract_daily(registry, rerun_responses, str(landing), TODAY)
    assert read_files_recursively(landing / "raw") == {
        "2026-06-29/1.json": records(("2026-06-29", 1.0)),
        "2026-06-30/1.json": records(("2026-06-28", 3.0)),
    }
    assert landing_warehouse.read(DAILY_PAYLOADS).sort("run_date").toArrow()[
        "payload"
    ].to_pylist() == [
        [entry("1", ("2026-06-29", 1.0)), entry("2"), entry("3")],
        [entry("1", ("2026-06-28", 3.0)), entry("2"), entry("3")],
    ]
    assert collect_sorted_tuples(
        landing_warehouse.read(DAILY_RESPONSE_QUARANTINE), "run_date", "reason"
    ) == [(YESTERDAY, "bad_date")]
    report = load_batches(landing_warehouse.read(DAILY_PAYLOADS), warehouse)
    assert (report.n_loaded_batches, report.n_inserted) == (1, 1)


def test_read_landing_includes_empty_and_unexpected_files(spark, landing):
    assert read_landing(spark, str(landing)).isEmpty()
    files = {
        "raw/history/1.json": "[\n]",
        "raw/history/2.json": "",
        "raw/history/old/3 é%20.json": "x",
        "raw/note": "",
    }
    put_files(landing, files)
    assert (
        dict(
            collect_sorted_tuples(
                read_landing(spark, str(landing)), "file_path", "file_text"
            )
        )
        == files
    )
    put_files(landing, {"raw/history/.draft": "[", "raw/history/_logs/4.json": "[]"})
    assert read_landing(spark, str(landing)).count() == len(files)
    assert read_landing(spark, str(landing)).inputFiles() == []


def test_write_files_rejects_path_traversal(spark, landing):
    with pytest.raises(PythonException, match="would leave the landing zone"):
        write_files(
            make_df(spark, "file_path string, file_text string", [("raw/../../x", "")]),
            str(landing),
        )


def test_compaction_quarantines_unreadable_files_and_overwrites_only_requested_dates(
    landing, warehouse
):
    old_body = make_response_body(("2026-06-01", 1))
    new_body = make_response_body(("2026-06-01", 2))
    put_files(
        landing,
        {
            "raw/2026-06-29/1.json": old_body,
            "raw/2026-06-30/1.json": old_body,
            "raw/2026-06-30/2.json": "",
        },
    )
    for _ in range(2):
        compact_daily_files(str(landing), warehouse)
        assert collect_sorted_tuples(
            warehouse.read(DAILY_LANDING), "run_date", "obs_value"
        ) == [(YESTERDAY, 1), (TODAY, 1)]
        quarantined = collect_sorted_tuples(
            warehouse.read(DAILY_FILE_QUARANTINE), "file_path", "reason"
        )
        assert quarantined == [("raw/2026-06-30/2.json", "unreadable_file")]

    put_files(
        landing,
        {
            "raw/2026-06-29/1.json": new_body,
            "raw/2026-06-30/1.json": new_body,
            "raw/2026-06-30/2.json": "[]",
        },
    )
    compact_daily_files(str(landing), warehouse, [TODAY])
    assert collect_sorted_tuples(
        warehouse.read(DAILY_LANDING), "run_date", "obs_value"
    ) == [(YESTERDAY, 1), (TODAY, 2)]
    assert warehouse.read(DAILY_FILE_QUARANTINE).isEmpty()


def test_extractions_and_backfill_preserve_decimal_precision(
    spark, registry, landing, warehouse
):
    values = [
        "999999999999.999999",
        "-123456789012.123456",
        " +007.50 ",
        "-.5",
        "5.",
        "1.e02",
        "00",
        "100.001E-03",
    ]
    response = (
        1,
        TODAY,
        200,
        make_response_body(
            *((f"{day}/1/2020", value) for day, value in enumerate(values, 1))
        ),
    )
    extract_history(registry, responses(spark, "range", response), TODAY, str(landing))
    extract_daily(registry, responses(spark, "latest", response), str(landing))
    expected = [Decimal(value) for value in values]
    for folder in ("history", TODAY):
        landed_records = json.loads(
            (landing / f"raw/{folder}/1.json").read_text(), parse_float=Decimal
        )
        assert [record["valor"] for record in landed_records] == expected
    run_backfill(str(landing), registry, warehouse)
    assert [
        value
        for _, value in collect_sorted_tuples(
            warehouse.read(HISTORY), "ref_date", "obs_value"
        )
    ] == expected
    assert load_batches(
        Warehouse(spark, str(landing)).read(DAILY_PAYLOADS), warehouse
    ).n_inserted == len(values)


def test_is_readable_requires_single_json_array_with_supported_tokens(spark):
    readable = ["[NaN, Infinity, -Infinity]", '[{"valor": "+INF"}]']
    unreadable = ['[{"valor": +INF}]', "[-INF]", "[+Infinity]"]
    unreadable += ['[{"data":"a","valor":1}],[{"data":"end of text"}]] junk']
    df = make_df(spark, "text string", [(text,) for text in readable + unreadable])
    assert collect_sorted_tuples(df.filter(is_readable(df.text))) == [
        (text,) for text in readable
    ]


def test_daily_run_deduplicates_responses_and_creates_queryable_staging_views(
    spark, registry, landing, warehouse
):
    api_responses = responses(
        spark,
        "latest",
        (
            1,
            TODAY,
            200,
            make_response_body(*((f"{day}/6/2026", "1") for day in (24, 25, 26))),
        ),
    )
    assert run_daily(
        api_responses.union(api_responses), registry, str(landing), warehouse
    ).load == (3, 0)
    assert [spark.table(f"stg_{code}").count() for code in (1, 11, 433)] == [3, 0, 0]
