"""Test that table writes are atomic."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from seriesmill.sinks import table as table_module
from seriesmill.sinks.constraints import ConstraintViolation, count_duplicate_keys
from seriesmill.sinks.table import TableSpec
from tests.support import Interrupted, make_df, physical_plan, collect_sorted_tuples

SPEC = TableSpec(
    "prices",
    "id int not null, price int not null, year int",
    ["id"],
    "year",
    enforce_key=True,
)
INITIAL_ROWS = [(1, 10, 2020), (2, 20, 2021)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "id int, price int, year int", values)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(SPEC)
    table.replace(rows(*INITIAL_ROWS))
    return table


def test_missing_table_is_created_empty_only_once(warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.read(SPEC)
    assert warehouse.table(SPEC).read().dtypes == [
        ("id", "int"),
        ("price", "int"),
        ("year", "int"),
    ]
    warehouse.table(SPEC).append(rows(*INITIAL_ROWS))
    assert collect_sorted_tuples(warehouse.table(SPEC).read()) == INITIAL_ROWS


def test_opening_table_with_mismatched_schema_fails(table, warehouse):
    with pytest.raises(ValueError, match="holds"):
        warehouse.table(replace(SPEC, schema="id int, price string, year int"))


def test_invalid_write_reports_violated_constraints_and_rolls_back(table, rows):
    invalid_df = rows(
        (3, None, 2020), (4, 1, 2020), (4, 2, 2021), (None, None, None), (None, 1, None)
    )
    with pytest.raises(
        ConstraintViolation,
        match=r"not_null\(price\) in 2 rows; unique\(id\) for 1 keys",
    ) as exc_info:
        table.replace(invalid_df)
    assert (exc_info.value.audit.n_rows, exc_info.value.audit.null_rows) == (5, 3)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert table.unused_folders() == []


@pytest.mark.parametrize("repeated", [[], [-65], [-1], [0], [63], [64], [5, 5, 6, 127]])
def test_counts_duplicate_date_keys_across_bitmap_boundaries(spark, repeated):
    def make_key(code: int | None, epoch_day: int) -> tuple:
        return code, date(1970, 1, 1) + timedelta(days=epoch_day)

    keys = [
        make_key(code, epoch_day) for code in (1, 2) for epoch_day in range(-130, 130)
    ]
    keys += [make_key(1, epoch_day) for epoch_day in repeated] + [
        make_key(None, 0),
        (1, None),
    ] * 2
    df = make_df(spark, "code bigint, day date", keys).repartition(3)
    assert count_duplicate_keys(df, ["code", "day"]) == len(set(repeated))


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(100).select(
        "id", expr("1 div (id - 99) as price"), lit(2020).alias("year")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_uncommitted_files_are_not_visible_to_readers(
    table, rows, stop_before_publishing
):
    stop_before_publishing(SPEC)
    with pytest.raises(Interrupted):
        table.replace(rows((3, 30, 2020)))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS
    assert len(table.unused_folders()) == 1


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("price", col("price") + 1))
    assert collect_sorted_tuples(table.read(), "price") == [(11,), (21,)]
    assert collect_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_write_fails_when_concurrent_writer_commits_first(table, rows, monkeypatch):
    original_publish = table_module.publish_text

    def publish_after_concurrent_write(*args):
        monkeypatch.setattr(table_module, "publish_text", original_publish)
        table.append(rows((3, 1, 2020)))
        original_publish(*args)

    monkeypatch.setattr(table_module, "publish_text", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(rows((3, 2, 2020)))
    assert collect_sorted_tuples(table.read()) == [*INITIAL_ROWS, (3, 1, 2020)]


@pytest.mark.parametrize("partition_by", ["year", None])
def test_insert_absent_keeps_existing_rows_and_inserts_first_row_per_new_key(
    warehouse, rows, partition_by
):
    table = warehouse.table(replace(SPEC, partition_by=partition_by))
    table.replace(rows(*INITIAL_ROWS))
    incoming_df = rows((1, 5, 2020), (3, 32, 2020), (3, 31, 2020))
    assert table.insert_absent(incoming_df, ["price"]) == (1, 2)
    version = table.version()
    assert table.insert_absent(incoming_df, ["price"]) == (0, 3)
    assert (collect_sorted_tuples(table.read()), table.version()) == (
        [*INITIAL_ROWS, (3, 31, 2020)],
        version,
    )


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read([2021]).inputFiles()
    table.upsert(rows((1, 11, 2020), (3, 30, 2022)))
    assert collect_sorted_tuples(table.read()) == [
        (1, 11, 2020),
        (2, 20, 2021),
        (3, 30, 2022),
    ]
    assert table.read([2021]).inputFiles() == unaffected_files


def test_upsert_can_empty_a_partition(table, rows):
    table.upsert(rows((3, 30, 2020)), obsolete=rows((2, 20, 2021)))
    assert collect_sorted_tuples(table.read()) == [(1, 10, 2020), (3, 30, 2020)]


def test_filters_prune_partitions(table):
    assert "PartitionFilters: [isnotnull(year" in physical_plan(
        table.read().filter("year = 2020")
    )


def test_upsert_with_duplicate_key_leaves_table_unchanged(table, rows):
    with pytest.raises(ConstraintViolation, match=r"unique\(id\)"):
        table.upsert(rows((1, 11, 2020), (1, 12, 2020)))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_compaction_rewrites_only_fragmented_partitions(table, rows):
    appended_rows = [(row_id, 0, 2020) for row_id in range(3, 10)]
    for expected_version, row in enumerate(appended_rows, table.version() + 1):
        table.append(rows(row))
        assert table.version() == expected_version
    unaffected_files = table.read([2021]).inputFiles()

    assert (table.compact(), table.compact()) == (8, 0)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS + appended_rows
    assert len(table.read([2020]).inputFiles()) == 1
    assert table.read([2021]).inputFiles() == unaffected_files
