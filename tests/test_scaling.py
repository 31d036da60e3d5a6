"""Tests for the query plan properties that determine scalability on a large cluster."""

import re
from pathlib import Path

import pytest

from seriesmill.catalog import QUERIES
from seriesmill.concurrency import run_concurrently
from seriesmill.scratch import materialize, scratch_scope, staged
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's physical plan with automatic broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda name: physical_plan(QUERIES[name](spark, sample_dir))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "value_spikes",
        "constant_value_runs",
        "calendar_moving_average",
        "weekday_forward_fill",
        "store_reconciliation",
    ],
)
def test_all_windows_and_aggregates_share_one_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["history_features", "series_gaps", "unregistered_series", "pending_fetch_windows"],
)
def test_registry_joins_do_not_force_broadcast(plan_of, name):
    assert count_plan_nodes(plan_of(name), "BroadcastExchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "currency_conversion",
        "inflation_adjusted_values",
        "range_response_coverage",
        "point_in_time_values",
        "lagged_correlation",
        "extraction_summary",
        "similar_series_pairs",
    ],
)
def test_range_and_similarity_joins_avoid_nested_loops(plan_of, name):
    assert (
        count_plan_nodes(plan_of(name), "(CartesianProduct|BroadcastNestedLoopJoin)")
        == 0
    )


def test_records_are_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("parse_api_records")
    assert plan.count(r"\d{1,2}/\d{1,2}") == 1
    assert "Python" not in plan
    assert count_plan_nodes(plan, "Exchange") == 0


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("staging_views", "EqualTo(series_code,433)"),
        ("pending_fetch_windows", "EqualTo(request_kind,range)"),
        ("range_response_coverage", "EqualTo(http_status,200)"),
        ("approx_busiest_series", "ReadSchema: struct<series_code:bigint>"),
    ],
)
def test_filters_and_projections_are_pushed_down(plan_of, name, condition):
    assert condition in plan_of(name)


@pytest.mark.parametrize("name", ["monthly_top_movers", "latest_five_observations"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "WindowGroupLimit") == 2


def test_staged_data_uses_checkpoint_dir_and_cleanup_keeps_materialized_data(spark):
    materialized_df = materialize(spark.range(3))
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        file.is_relative_to(checkpoint_dir.removeprefix("file:")) and not file.exists()
        for file in files
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def exists_on_disk(df) -> bool:
        return any(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = run_concurrently(spark, rows=lambda: materialize(spark.range(3)))[
            "rows"
        ]
        assert exists_on_disk(scoped_df)
    assert [
        exists_on_disk(df)
        for df in (unscoped_df, scoped_df, materialize(spark.range(3)))
    ] == [True, False, True]


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(1))
