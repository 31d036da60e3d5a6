"""Tests that small incremental updates read and write only a fraction of a large table."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmill.operators.features import history_rows
from seriesmill.operators.increments import (
    prune_to_changed_ranges,
    at_keys_of,
    in_months_of,
)
from seriesmill.sinks.datasets import replace_by_year, with_year
from seriesmill.sources.tables import stream_table
from seriesmill.streaming import observations as live
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    daily_series,
    entry,
    to_decimal,
    make_df,
    physical_plan,
    collect_sorted_tuples,
)
from tests.test_streaming import deliver

ROWS_PER_FILE = 500
NOON = datetime(2026, 6, 30, 12)


@pytest.fixture
def history(spark, tmp_path):
    """Return twelve years of two series, with a corrupt file that fails any scan of the 2016 partition."""
    rows = [
        row
        for code in (1, 2)
        for row in daily_series(code, date(2015, 1, 1), [1] * 4200)
    ]
    df = make_df(spark, "history_store", rows)
    replace_by_year(df, str(tmp_path / "history"))
    (tmp_path / "history/ref_year=2016/broken.parquet").write_text("not parquet")
    return spark.read.schema(with_year(df).schema).parquet(str(tmp_path / "history"))


@pytest.fixture
def arrival(spark):
    return with_year(
        make_df(spark, "history_store", [(1, date(2026, 3, 5), to_decimal(2))])
    )


@pytest.fixture
def rows_written_by(spark, tmp_path, warehouse):
    """Yield a function that streams the given rows to completion and counts the rows in new warehouse files."""

    def run_and_count_written_rows(
        start_stream, table: str, rows: list[tuple], *stream_args
    ) -> int:
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        deliver(tmp_path, table, make_arrow_table(table, rows))
        start_stream(
            stream_table(spark, str(tmp_path), table), *stream_args, warehouse
        ).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in set(Path(warehouse.root).rglob("*.parquet")) - existing_files
        )

    spark.conf.set("spark.sql.files.maxRecordsPerFile", ROWS_PER_FILE)
    yield run_and_count_written_rows
    spark.conf.unset("spark.sql.files.maxRecordsPerFile")


@pytest.mark.parametrize(("narrow", "n_rows"), [(at_keys_of, 1), (in_months_of, 31)])
def test_lookups_prune_year_partitions_and_push_down_date_filters(
    history, arrival, narrow, n_rows
):
    assert narrow(history, arrival).count() == n_rows
    pushed_filters = (
        "GreaterThanOrEqual(ref_date,2026-03-01), LessThan(ref_date,2026-04-01)"
    )
    assert pushed_filters in physical_plan(narrow(history.drop("ref_year"), arrival))


def test_lookback_skips_older_partitions_when_recent_years_have_enough_rows(
    history, arrival
):
    pruned_df = prune_to_changed_ranges(history, arrival, "series_code", 29)
    assert set(collect_sorted_tuples(pruned_df, "series_code", "ref_year")) == {
        (1, 2025),
        (1, 2026),
    }


def test_new_features_are_appended_and_late_row_rewrites_only_affected_files(
    spark, warehouse, rows_written_by
):
    registry_df = make_df(
        spark,
        "series_registry",
        [(code, str(code), "daily", "index", NOON.date()) for code in range(50)],
    )
    rows = [
        (*row, NOON)
        for code in range(50)
        for row in daily_series(code, date(2025, 1, 1), range(400))
    ]
    latest_row = rows.pop()
    late_arriving_row = rows.pop(100)
    assert rows_written_by(
        live.maintain_features, "daily_store", rows, registry_df
    ) == len(rows)
    assert (
        rows_written_by(
            live.maintain_features, "daily_store", [latest_row], registry_df
        )
        == 1
    )
    assert (
        rows_written_by(
            live.maintain_features, "daily_store", [late_arriving_row], registry_df
        )
        <= 2 * ROWS_PER_FILE + 1
    )

    table = warehouse.table(live.LIVE_FEATURES)
    expected_df = history_rows(
        make_df(spark, "daily_store", [*rows, latest_row, late_arriving_row]),
        registry_df,
    ).select(*table.schema.names)
    assert_same_rows(table.read(), expected_df)
    assert table.unused_folders() == []
    assert (table.compact(), table.compact()) == (20_000, 0)
    assert_same_rows(table.read(), expected_df)


def test_latest_value_upsert_rewrites_one_file(warehouse, rows_written_by):
    initial_rows = [
        (1, NOON, [entry(str(code), ("2026-06-01", 1.0)) for code in range(1, 5001)])
    ]
    assert (
        rows_written_by(live.maintain_latest_values, "daily_batches", initial_rows)
        == 5000
    )
    incremental_rows = [(2, NOON, [entry("7", ("2026-06-02", 3.0))])]
    assert (
        rows_written_by(live.maintain_latest_values, "daily_batches", incremental_rows)
        <= ROWS_PER_FILE
    )
    assert collect_sorted_tuples(
        warehouse.read(live.LATEST_VALUES).groupBy("pct_change").count()
    ) == [(None, 4999), (200, 1)]


def test_record_for_existing_month_rewrites_one_file(warehouse, rows_written_by):
    initial_rows = [(code, 0, code, NOON, "1/6/2026", "1") for code in range(5000)]
    assert (
        rows_written_by(live.maintain_monthly_figures, "api_records", initial_rows)
        == 10_000
    )
    incremental_rows = [(-1, 0, 7, NOON, "2/6/2026", "3")]
    assert (
        rows_written_by(live.maintain_monthly_figures, "api_records", incremental_rows)
        <= ROWS_PER_FILE + 1
    )
    assert collect_sorted_tuples(
        warehouse.read(live.LIVE_MONTHLY).groupBy("mean_value").count()
    ) == [(1, 4999), (2, 1)]
