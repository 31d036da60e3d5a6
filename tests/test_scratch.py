"""Tests that iterative jobs retain only the checkpoints they still need."""

import pytest
from pyspark.errors import PySparkException

from seriesmill.operators.components import connected_components
from seriesmill.scratch import RollingCheckpoint, scratch_scope
from tests.support import collect_sorted_tuples


def test_connected_components_on_long_chain_keeps_only_final_checkpoint(spark, scratch):
    components_df = connected_components(
        spark.range(40).selectExpr("id as a", "id + 1 as b")
    )
    assert collect_sorted_tuples(components_df) == [(node, 0) for node in range(1, 41)]
    assert len(list(scratch.iterdir())) == 1


def test_failed_step_preserves_previous_checkpoint(spark, scratch):
    with scratch_scope():
        checkpoint = RollingCheckpoint(spark)
        numbers_df = checkpoint.advance(spark.range, 3)
        with pytest.raises(PySparkException):
            checkpoint.advance(numbers_df.selectExpr, "1 div id as inverse")
        assert collect_sorted_tuples(numbers_df) == [(0,), (1,), (2,)]
    assert list(scratch.iterdir()) == []
