"""Test that the number of tasks scales with the row count while task size stays bounded."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seriesmill.analytics.vintages import observation_versions
from seriesmill.sinks import datasets
from seriesmill.warehouse import OBSERVATIONS
from tests.support import make_df

ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("seriesmill.operators.rows.MAX_ROWS_PER_TASK", ROWS_PER_TASK)


def test_observation_versions_have_bounded_partition_sizes(spark):
    records = [
        (code, 0, code, datetime(2026, 1, 2), "1/1/2026", "1")
        for code in range(20 * ROWS_PER_TASK)
    ]
    versions = observation_versions(make_df(spark, "api_records", records))
    row_counts = versions.rdd.glom().map(len).collect()
    assert sum(row_counts) == len(records)
    assert max(row_counts) < 1.5 * ROWS_PER_TASK


@pytest.fixture
def crowded_year(spark):
    ids = spark.range(20 * ROWS_PER_TASK, numPartitions=20)
    return ids.selectExpr(
        "id as series_code",
        "date'2025-01-01' as ref_date",
        "cast(id as decimal(18,6)) as obs_value",
    )


def assert_bounded_files(output_dir: Path) -> None:
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in output_dir.rglob("ref_year=2025/*.parquet")
    ]
    assert sum(row_counts) == 20 * ROWS_PER_TASK
    assert max(row_counts) < 1.5 * ROWS_PER_TASK


def test_year_in_single_input_partition_is_sorted_in_multiple_tasks(
    crowded_year, tmp_path
):
    datasets.replace_by_year(crowded_year.coalesce(1), str(tmp_path))
    assert_bounded_files(tmp_path)


def test_oversized_table_partition_is_sorted_in_multiple_tasks(
    crowded_year, warehouse, monkeypatch
):
    monkeypatch.setattr(datasets, "SHUFFLED_BYTES_PER_SORT", 1000)
    warehouse.table(OBSERVATIONS).replace(datasets.with_year(crowded_year))
    assert_bounded_files(Path(warehouse.root))
