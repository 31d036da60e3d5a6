"""Tests that size-dependent plans return the same rows above and below their thresholds."""

import random
from datetime import date, datetime, timedelta
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from seriesmill.analytics.vintages import observation_versions
from seriesmill.catalog import QUERIES
from seriesmill.concurrency import run_concurrently
from seriesmill.operators import hot_keys, joins
from seriesmill.operators.increments import prune_to_changed_ranges
from seriesmill.queries import reports_sql
from seriesmill.sinks.datasets import with_year
from seriesmill.sources.tables import SCHEMAS, read_table
from tests.support import (
    SQL_STATEMENTS,
    assert_same_rows,
    make_df,
    monthly_series,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def tiny_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, tiny_broadcast_limit, n_rows, is_broadcast
):
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(spark.range(n_rows)), "id"
    )
    assert ("BroadcastExchange" in physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "build_marts",
        "currency_conversion",
        "incremental_features",
        "incremental_mart_merge",
        "lagged_correlation",
        "unified_indicators",
    ],
)
def test_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, edge_dir, tiny_broadcast_limit, name
):
    assert_same_rows(
        QUERIES[name](spark, edge_dir), run_sql(edge_dir, SQL_STATEMENTS[name])
    )


def test_prefilter_prunes_sparse_periods_and_keeps_dense_ones_without_shuffle(
    spark, tiny_broadcast_limit
):
    df = make_df(
        spark,
        "code int, year int",
        [(code, year) for code in range(10) for year in (1990, 2000, 2026)],
    )
    join_keys_df = make_df(
        spark, "code int, year int", [(7, 1990), *((code, 2026) for code in range(6))]
    )
    filtered_df = joins.prefilter_for_join(df, join_keys_df, "year")
    assert " Exchange" not in physical_plan(filtered_df)
    assert collect_sorted_tuples(filtered_df, "year", "code") == [
        (1990, 7),
        *((2026, code) for code in range(10)),
    ]


def test_lookback_spans_enough_years_to_cover_required_rows(spark):
    rows = [
        *monthly_series(1, 1990, range(24)),
        *monthly_series(1, 2010, range(60)),
        *monthly_series(2, 2012, [1]),
    ]
    history_df = with_year(make_df(spark, "history_store", rows))
    pruned_df = prune_to_changed_ranges(
        history_df,
        history_df.filter("series_code = 1 and ref_year = 2012"),
        "series_code",
        29,
    )
    assert set(collect_sorted_tuples(pruned_df, "series_code", "ref_year")) == {
        (1, year) for year in (1991, *range(2010, 2015))
    }


def test_skew_handling_routes_all_rows_of_a_key_to_same_reducer(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 1000)

    def make_count_reducer(route: str):
        return lambda df: df.groupBy("key").count().withColumn("route", lit(route))

    def assign_skewed_keys(ids_df):
        return ids_df.select(
            when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key")
        )

    counts_df = hot_keys.reduce_with_skew_handling(
        spark.range(30_000),
        assign_skewed_keys,
        ["key"],
        make_count_reducer("ordinary"),
        make_count_reducer("hot"),
    )
    totals_df = counts_df.groupBy("route").agg(count("*"), F.sum("count"))
    assert collect_sorted_tuples(totals_df.toDF("route", "n_groups", "n_rows")) == [
        ("hot", 1, 10_000),
        ("ordinary", 500, 20_000),
    ]


def test_observation_versions_match_sql_when_hot_key_spans_multiple_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_ROWS", 1000)
    rng = random.Random(0)
    start = datetime(2026, 1, 1)

    def make_record(i: int) -> tuple:
        ref_date = date(2025, 1, 1) + timedelta(days=0 if i % 4 else i % 300)
        fetched_at = start + timedelta(seconds=rng.randrange(5000))
        return (
            i,
            0,
            1,
            fetched_at,
            f"{ref_date:%d/%m/%Y}",
            rng.choice(["1", "1.0", "2"]),
        )

    records = [make_record(i) for i in range(36_000)]
    data_dir = write_tables(
        tmp_path, dict.fromkeys(SCHEMAS, []) | {"api_records": records + records[::7]}
    )
    versions_df = observation_versions(read_table(spark, data_dir, "api_records"))
    assert "block" in physical_plan(versions_df)
    assert_same_rows(versions_df, run_sql(data_dir, reports_sql.REVISION_HISTORY))


def test_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    start_barrier = Barrier(2, timeout=60)
    results = []

    def failing_step() -> None:
        start_barrier.wait()
        raise ValueError("first")

    def slow_step() -> None:
        start_barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, failing=failing_step, slow=slow_step)
    assert results == [3]
