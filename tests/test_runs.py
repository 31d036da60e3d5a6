"""Tests for data quality checks, exports and end-to-end runs, mostly through the CLI."""

import shlex
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from seriesmill.catalog import QUERIES
from seriesmill.cli import main
from seriesmill.models.suite import CHECKS_BY_LAYER
from seriesmill.operators.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    ChecksFailed,
    define_checks,
    run_checks,
)
from seriesmill.operators.features import history_rows
from seriesmill.plans import mart_build
from seriesmill.sources.tables import read_table, read_tables
from seriesmill.warehouse import (
    DAILY_LANDING,
    DAILY_STORE,
    DIM_DATE,
    FACT,
    HISTORY,
    MARTS,
    MONTHLY,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    make_response_body,
    daily_series,
    make_df,
    collect_sorted_tuples,
    write_tables,
)

START, TODAY = date(2026, 1, 1), date(2026, 6, 30)
HISTORY_MONTHS = [("Exchange", "2026-04", 2, None), ("Exchange", "2026-05", 3, 50)]
ALL_MONTHS = [*HISTORY_MONTHS, ("Exchange", "2026-06", 6, 100)]


@pytest.fixture
def data_dir(spark, tmp_path):
    noon = datetime(2026, 6, 30, 12)
    history_body = make_response_body(
        ("29/04/2026", "1"), ("30/04/2026", "3"), ("29/05/2026", "3")
    )
    tables = {
        "series_registry": [
            (1, "Exchange", "daily", "currency", START),
            (11, "Policy", "daily", "percent", START),
        ],
        "api_responses": [
            (1, 1, "range", START, TODAY, noon, 1, 200, history_body),
            (
                2,
                1,
                "latest",
                None,
                None,
                noon,
                1,
                200,
                make_response_body(("29/05/2026", "99"), ("30/06/2026", "6")),
            ),
            (3, 11, "latest", None, None, noon, 3, None, None),
        ],
        "api_records": [(1, 0, 1, noon, "29/04/2026", "2")],
    }
    return write_tables(tmp_path, tables)


@pytest.fixture
def run(data_dir, landing, warehouse, tmp_path):
    """Extract history to the landing zone and return a CLI runner that fills in bare directory options."""
    path_options = {
        "--data": data_dir,
        "--landing": landing,
        "--warehouse": warehouse.root,
    }
    path_options |= {"--destination": tmp_path / "out", "--output": tmp_path / "result"}

    def run_command(command: str) -> int:
        return main(
            [
                f"{arg}={path_options[arg]}" if arg in path_options else arg
                for arg in shlex.split(command)
            ]
        )

    assert run_command("extract-history --data --landing --today 2026-06-30") == 0
    return run_command


@pytest.fixture
def broken_fact(spark, monkeypatch):
    build_fact = mart_build.fact
    invalid_columns = {"indicator_name": lit("?")}
    monkeypatch.setattr(
        mart_build,
        "fact",
        lambda *models: build_fact(*models).withColumns(invalid_columns),
    )


def months(df):
    return collect_sorted_tuples(
        df, "indicator_name", "year_month", "mean_value", "mom_pct"
    )


def test_run_checks_reports_every_result(spark):
    df = make_df(
        spark,
        "id int, name string",
        [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (None, None), (2, None)],
    )
    checks = define_checks(
        "people", id=[NOT_NULL, UNIQUE], name=[UNIQUE, ACCEPTED_VALUES]
    ) + define_checks("none", id=[NOT_NULL])
    report = run_checks(
        {"people": df, "none": df.limit(0)},
        checks,
        {"name": make_df(spark, "x string", [("a",)])},
    )
    assert sorted(map(tuple, report.results)) == [
        ("none", "id", "not_null", 0, True),
        ("people", "id", "not_null", 2, False),
        ("people", "id", "unique", 1, False),
        ("people", "name", "accepted_values", 2, False),
        ("people", "name", "unique", 1, False),
    ]
    with pytest.raises(ChecksFailed, match=r"unique\(people.id\): 1"):
        report.require_passed()


def test_layers_can_be_checked_independently(spark, run, data_dir, warehouse):
    registry_df = read_table(spark, data_dir, "series_registry")
    run("backfill-history --data --landing --warehouse")
    assert len(mart_build.check_models(registry_df, warehouse, "staging").results) == 7
    run("build-marts --data --warehouse")
    assert len(mart_build.check_models(registry_df, warehouse, "marts").results) == 9
    assert len(set(CHECKS_BY_LAYER["all"])) == 16
    assert collect_sorted_tuples(
        spark.sql("select exchange_rate, pct_change from stg_1")
    ) == [(1, None), (3, 0), (3, 200)]
    assert spark.catalog.getTable("stg_1").isTemporary


@pytest.mark.parametrize("stops_at", [HISTORY, FACT], ids=lambda spec: spec.name)
def test_full_rebuild_can_be_retried_after_interruption(
    spark, run, tmp_path, stop_before_publishing, stops_at
):
    stop_before_publishing(stops_at)
    with pytest.raises(Interrupted):
        run("full-rebuild --data --landing --warehouse --destination")
    assert run("full-rebuild --data --landing --warehouse --destination") == 0
    assert months(spark.read.parquet(str(tmp_path / "out/monthly"))) == HISTORY_MONTHS


def test_full_rebuild_defaults_to_headline_series_without_data_dir(run, warehouse):
    assert run("full-rebuild --landing --warehouse --destination") == 0
    assert months(warehouse.read(MONTHLY)) == [
        ("Dolar", *values) for _, *values in HISTORY_MONTHS
    ]
    with pytest.raises(SystemExit, match="needs --data"):
        run("extract-daily --landing")


def test_failed_check_fails_rebuild_and_daily_run_and_blocks_export(
    run, tmp_path, broken_fact
):
    assert run("full-rebuild --data --landing --warehouse --destination") == 1
    assert not (tmp_path / "out").exists()
    assert run("daily-run --data --landing --warehouse") == 1
    assert run("check --data --warehouse --layer staging") == 0


def test_daily_run_can_be_retried_after_any_stage(
    run, landing, warehouse, stop_before_publishing, capsys
):
    run("backfill-history --data --landing --warehouse")
    for stops_at in (DAILY_STORE, DIM_DATE, MONTHLY):
        stop_before_publishing(stops_at)
        with pytest.raises(Interrupted):
            run("daily-run --data --landing --warehouse --run-date 2026-06-30")
    assert run("daily-run --data --landing --warehouse --run-date 2026-06-30") == 0
    assert "InsertCounts(n_inserted=0, n_ignored=2)" in capsys.readouterr().out
    assert (landing / "raw/2026-06-30/1.json").exists()
    assert warehouse.read(DAILY_STORE).count() == 2
    assert months(warehouse.read(MONTHLY)) == ALL_MONTHS


def test_individual_steps_and_incremental_merges_produce_same_mart(run, warehouse):
    for command in (
        "backfill-history --data --landing --warehouse",
        "build-marts --data --warehouse",
        "extract-daily --data --landing",
        "load-daily --landing --warehouse",
        "compact-daily --landing --warehouse",
        "merge-daily --data --warehouse",
    ):
        assert run(command) == 0
    assert months(warehouse.read(MONTHLY)) == ALL_MONTHS
    assert warehouse.read(DAILY_LANDING).count() == 2

    run("merge-revisions --data --warehouse --since 2026-06-30")
    assert collect_sorted_tuples(
        warehouse.read(HISTORY), "obs_value", "pct_change"
    ) == [(2, None), (3, 0), (3, 50), (6, 100)]


def test_export_preserves_types_and_overwrites_previous_output(
    spark, data_dir, warehouse, tmp_path
):
    registry_df = read_table(spark, data_dir, "series_registry")
    destination = str(tmp_path / "out")
    for n_days in (400, 2):
        history_df = make_df(
            spark, "history_store", daily_series(1, START, range(n_days))
        )
        mart_build.build_marts(history_df, registry_df, warehouse)
        row_counts = mart_build.export_marts(warehouse, destination)
    assert row_counts == {"fact": 2, "dim_date": 2, "monthly": 1}
    for name, spec in MARTS.items():
        assert_same_rows(
            spark.read.parquet(f"{destination}/{name}"), warehouse.read(spec)
        )

    assert mart_build.export_marts(
        warehouse, str(tmp_path / "orc"), ["monthly"], "orc"
    ) == {"monthly": 1}
    assert [path.name for path in Path(tmp_path, "orc").iterdir()] == ["monthly"]
    with pytest.raises(ValueError, match="warehouse itself"):
        mart_build.export_marts(warehouse, f"{warehouse.root}/")


def test_query_accepts_parameters_and_writes_full_result(spark, run, tmp_path):
    assert run("query plan_fetch_windows --data --output --set today=2026-02-03") == 0
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_tuples(result_df, "series_code", "end_text") == [
        (1, "03/02/2026"),
        (11, "03/02/2026"),
    ]
    with pytest.raises(SystemExit, match="it takes today"):
        run("query plan_fetch_windows --data --set tomorrow=2026-02-04")


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(QUERIES)
    assert all(description.endswith(".") for description in lines[1::2])


def test_stored_tables_and_staging_views_are_queryable_with_sql(
    spark, run, tmp_path, capsys
):
    for _ in range(2):
        run("backfill-history --data --landing --warehouse")
    run("build-marts --data --warehouse")
    assert run("compact-tables --warehouse") == 0
    statement = "select month_name, max(exchange_rate) as top from stg_1 join dim_date using (ref_date) group by 1"
    assert run(f"sql '{statement}' --warehouse --output") == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result"))) == [
        ("April", 3),
        ("May", 3),
    ]

    capsys.readouterr()
    run("unused-folders --warehouse")
    (first_backfill_dir,) = capsys.readouterr().out.split()
    assert "/history/data/" in first_backfill_dir


def test_forecast_is_trained_and_scored_in_separate_runs(
    spark, sample_dir, warehouse, tmp_path
):
    warehouse.table(HISTORY).replace(
        history_rows(
            *read_tables(spark, sample_dir, "history_store", "series_registry")
        )
    )
    common_args = [
        "--data",
        sample_dir,
        "--warehouse",
        warehouse.root,
        "--model",
        str(tmp_path / "model"),
    ]
    assert main(["train-forecast", *common_args, "--from-month", "2025-01"]) == 0
    assert (
        main(
            [
                "score-forecast",
                *common_args,
                "--from-month",
                "2026-01",
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert (
        not spark.read.parquet(str(tmp_path / "result"))
        .filter("actual_value is null")
        .isEmpty()
    )


def test_existing_daily_store_is_imported_unchanged(spark, edge_dir, warehouse):
    assert (
        main(["import-daily", "--data", edge_dir, "--warehouse", warehouse.root]) == 0
    )
    source_df = read_table(spark, edge_dir, "daily_store")
    assert_same_rows(warehouse.read(DAILY_STORE).select(*source_df.columns), source_df)


def test_invalid_landing_path_fails_without_changing_tables_or_export(
    spark, run, warehouse, tmp_path
):
    assert run("full-rebuild --data --landing --warehouse --destination") == 0
    with pytest.raises(FileNotFoundError, match="raw/history"):
        run(
            f"full-rebuild --data --landing={tmp_path}/mistyped --warehouse --destination"
        )
    assert warehouse.read(HISTORY).count() == 3
    assert months(warehouse.read(MONTHLY)) == HISTORY_MONTHS
    assert months(spark.read.parquet(str(tmp_path / "out/monthly"))) == HISTORY_MONTHS

    assert run("export --warehouse --destination --tables history daily_store") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out/history")), warehouse.read(HISTORY)
    )


def test_queries_return_latest_values_or_date_range_for_one_series(
    spark, sample_dir, tmp_path
):
    def run_query(query: str, *params: str):
        options = [
            arg for param in ("series_code=11", *params) for arg in ("--set", param)
        ]
        assert (
            main(
                [
                    "query",
                    query,
                    "--data",
                    sample_dir,
                    *options,
                    "--output",
                    str(tmp_path / query),
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / query))

    assert collect_sorted_tuples(
        run_query("latest_five_observations", "count=2"), "series_code", "recency"
    ) == [(11, 1), (11, 2)]
    assert set(
        collect_sorted_tuples(
            run_query("history_range_scan", "start=2025-01-01"),
            "series_code",
            "ref_year",
        )
    ) == {(11, 2025)}
