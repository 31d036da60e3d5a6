import re

import pytest

from seriesmill.llm import frames, model_table
from tests.support import physical_plan


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that small corpora span several blocks, each joined to only part of the model."""
    monkeypatch.setattr(model_table, "BLOCK_BYTES", 500)


@pytest.fixture
def without_python(monkeypatch):
    """Fail on Python operators in the physical plan of an intermediate result or a DataFrame passed to the fixture."""
    original_materialize = frames.materialize_result

    def assert_jvm_only(df):
        assert not re.search(
            r"^\(\d+\) \w*(Python|Pandas|Arrow)", physical_plan(df), re.MULTILINE
        )
        return df

    monkeypatch.setattr(
        frames,
        "materialize_result",
        lambda spark, build_df: original_materialize(
            spark, lambda: assert_jvm_only(build_df())
        ),
    )
    return assert_jvm_only
