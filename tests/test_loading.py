"""Tests that loads, backfills and merges are idempotent and restartable. Corrupt files are synthetic."""

from datetime import date, timedelta

import pytest

from seriesmill.models.marts import (
    find_missing_from_history,
    build_mart_models,
    union_stores,
    build_unified_indicators,
)
from seriesmill.operators.features import history_rows
from seriesmill.plans.backfill import HISTORY_DATASET, BackfillResult, run_backfill
from seriesmill.plans.daily_load import LoadReport, import_daily_store, load_batches
from seriesmill.plans.mart_build import build_marts
from seriesmill.plans.merges import (
    find_revisions,
    merge_daily_rows,
    merge_features,
    merge_monthly,
    merge_revisions,
)
from seriesmill.plans.runs import run_incremental
from seriesmill.queries import loading_sql
from seriesmill.queries.workspace import read_daily_store
from seriesmill.sinks.datasets import read_interval, replace_by_year, with_year
from seriesmill.sources.tables import read_tables
from seriesmill.warehouse import (
    DAILY_STORE,
    HISTORY,
    HISTORY_FILE_QUARANTINE,
    LOAD_LOG,
    MARTS,
    MONTHLY,
    OBSERVATIONS,
)
from tests.support import (
    Interrupted,
    assert_same_rows,
    make_response_body,
    daily_series,
    make_df,
    physical_plan,
    put_files,
    run_sql,
    collect_sorted_tuples,
)

SINCE = date(2026, 4, 1)


@pytest.fixture
def stores(spark, edge_dir):
    return read_tables(
        spark, edge_dir, "history_store", "daily_store", "series_registry"
    )


@pytest.mark.parametrize(
    "stops_at", [DAILY_STORE, LOAD_LOG], ids=lambda spec: spec.name
)
def test_restarted_load_matches_uninterrupted_load(
    spark, edge_dir, warehouse, stop_before_publishing, stops_at
):
    store, batches = read_tables(spark, edge_dir, "daily_store", "daily_batches")
    import_daily_store(store, warehouse)
    stop_before_publishing(stops_at)
    with pytest.raises(Interrupted):
        load_batches(batches, warehouse)

    assert load_batches(batches, warehouse) == LoadReport(5, 8, 3, 4)
    assert load_batches(batches, warehouse) == LoadReport(0, 0, 0, 0)
    assert_same_rows(
        read_daily_store(warehouse), run_sql(edge_dir, loading_sql.DAILY_LOAD)
    )
    assert_same_rows(
        warehouse.read(LOAD_LOG).drop("run_at"),
        run_sql(edge_dir, loading_sql.DAILY_LOAD_RESTART),
    )


def test_backfill_quarantines_invalid_input_and_overwrites_previous_output(
    spark, stores, landing, warehouse
):
    observations = [
        ((date(2019, 12, 1) + timedelta(days=n)).isoformat(), n) for n in range(40)
    ]
    files = {
        "1.json": make_response_body(*observations, ("x", 1)),
        "11.json": "",
        "433.json": make_response_body(*observations),
    }
    put_files(landing / "raw/history", files)
    assert run_backfill(str(landing), stores[2], warehouse) == BackfillResult(
        n_rows=80, n_quarantined=2
    )
    last_day_rows = warehouse.read(HISTORY).filter("obs_value = 39")
    assert collect_sorted_tuples(last_day_rows, "series_code", "rolling_mean_30") == [
        (1, 24.5),
        (433, None),
    ]
    quarantined = collect_sorted_tuples(
        warehouse.read(HISTORY_FILE_QUARANTINE), "series_code", "record_no", "reason"
    )
    assert quarantined == [(1, 40, "bad_date"), (11, -1, "unreadable_file")]

    put_files(
        landing / "raw/history",
        {
            "1.json": make_response_body(("2020-05-05", 1)),
            "11.json": "[]",
            "433.json": "[]",
        },
    )
    assert run_backfill(str(landing), stores[2], warehouse) == BackfillResult(
        n_rows=1, n_quarantined=0
    )
    assert_same_rows(
        spark.read.parquet(warehouse.path(HISTORY_DATASET)), warehouse.read(HISTORY)
    )


def test_backfill_quarantines_corrupt_files_of_unregistered_series_at_any_registry_size(
    spark, landing, warehouse
):
    put_files(
        landing / "raw/history",
        {
            "1.json": make_response_body(("2020-01-01", 1)),
            "5000000.json": "[{",
            "5000001.json": "",
        },
    )
    for n_series in (2, 1_100_000):
        registry = spark.range(n_series).selectExpr(
            "id as series_code", "'daily' as frequency"
        )
        assert run_backfill(str(landing), registry, warehouse) == BackfillResult(
            n_rows=1, n_quarantined=2
        )


def test_read_interval_ends_today_by_default_and_prunes_year_partitions(
    spark, tmp_path
):
    rows = [
        row
        for code in (1, 2)
        for year in (2018, 2020, 9000)
        for row in daily_series(code, date(year, 6, 1), [1])
    ]
    history = make_df(spark, "history_store", rows)
    replace_by_year(history, str(tmp_path))
    # This deliberately corrupt file fails the scan unless its partition is pruned.
    (tmp_path / "ref_year=2018" / "broken.parquet").write_text("not parquet")
    interval = read_interval(
        spark,
        str(tmp_path),
        date(2019, 1, 1),
        series_code=2,
        schema=with_year(history).schema,
    )
    assert collect_sorted_tuples(interval, "series_code", "ref_year") == [(2, 2020)]
    assert "EqualTo(series_code,2)" in physical_plan(interval)


def test_feature_merge_matches_full_recomputation(stores, warehouse):
    history, daily, registry = stores
    table = warehouse.table(HISTORY)
    table.replace(history_rows(history, registry))
    unaffected_files = table.read([1582, 9999]).inputFiles()

    merge_daily_rows(table, daily, registry)
    recomputed = history_rows(
        union_stores(history, find_missing_from_history(history, daily)), registry
    )
    assert_same_rows(table.read(), recomputed.to(table.read().schema))
    assert table.read([1582, 9999]).inputFiles() == unaffected_files
    version = table.version()
    assert merge_daily_rows(table, daily, registry).isEmpty()
    assert table.version() == version


def test_monthly_merge_matches_full_rebuild(stores, warehouse):
    history, daily, registry = stores
    table = warehouse.table(MONTHLY)
    table.replace(
        build_mart_models(build_unified_indicators(history, registry))["monthly"]
    )

    merge_monthly(table, history, daily, registry)
    rebuilt = build_mart_models(
        build_unified_indicators(
            union_stores(history, find_missing_from_history(history, daily)), registry
        )
    )["monthly"]
    assert_same_rows(table.read(), rebuilt.to(table.read().schema))
    assert merge_monthly(table, history, daily, registry).isEmpty()


def test_incremental_run_matches_full_rebuild_for_all_marts(stores, warehouse):
    history, daily, registry = stores
    warehouse.table(HISTORY).replace(history_rows(history, registry))
    build_marts(history, registry, warehouse)
    import_daily_store(daily, warehouse)

    assert all(run_incremental(registry, warehouse).values())
    rebuilt = build_mart_models(
        build_unified_indicators(
            union_stores(history, find_missing_from_history(history, daily)), registry
        )
    )
    for name, spec in MARTS.items():
        assert_same_rows(
            warehouse.read(spec), rebuilt[name].to(warehouse.read(spec).schema)
        )
    assert not any(run_incremental(registry, warehouse).values())


def test_revision_merge_is_idempotent_and_updates_features(
    spark, sample_dir, warehouse
):
    history, archive, registry = read_tables(
        spark, sample_dir, "history_store", "api_records", "series_registry"
    )
    observations_table = warehouse.table(OBSERVATIONS)
    history_table = warehouse.table(HISTORY)
    observations_table.replace(with_year(history))
    history_table.replace(history_rows(history, registry))

    assert set(
        collect_sorted_tuples(
            merge_revisions(observations_table, archive, SINCE), "change_kind"
        )
    ) == {("inserted",), ("updated",)}
    assert merge_revisions(observations_table, archive, SINCE).isEmpty()
    merge_features(
        history_table, find_revisions(history_table.read(), archive, SINCE), registry
    )
    assert_same_rows(
        history_table.read(),
        history_rows(observations_table.read(), registry).to(
            history_table.read().schema
        ),
    )
