import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from seriesmill.llm import queries
from seriesmill.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    sample_mixture,
    mix_sources,
)
from tests.llm.support import documents
from tests.support import make_df, collect_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([1e3, 1e4, 1e6])
N_SOURCES = np.array([3.0, 2.0, 1.0])


def mixture_weights(config: MixtureConfig) -> np.ndarray:
    weights = np.repeat(SIZES, N_SOURCES.astype(int)) ** choose_exponent(
        SIZES, N_SOURCES, config
    )
    return weights / weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    weights = mixture_weights(MixtureConfig(target_entropy=0.8, max_epochs=1e9))
    assert -weights @ np.log(weights) == pytest.approx(0.8 * np.log(6))
    capped_weights = mixture_weights(
        MixtureConfig(target_entropy=0.8, max_epochs=4, budget=2)
    )
    assert capped_weights[0] * 2 * (SIZES @ N_SOURCES) / SIZES[0] == pytest.approx(4)
    assert choose_exponent(SIZES, N_SOURCES, MixtureConfig(target_entropy=0.01)) == 1
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)


def test_sampling_fills_source_budgets_by_epoch_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(["web", "books", "code", None], [80, 12, 5, 3], k=4000)
    rows = [
        (n, "word " * rng.randint(0, 40), source) for n, source in enumerate(sources)
    ]
    config = MixtureConfig(
        target_entropy=0.9, max_epochs=10, budget=0.9, block_tokens=300
    )
    samples = (
        sample_mixture(documents(spark, rows, SOURCE_DOCS_SCHEMA), config)
        .sort("position", "doc_id")
        .collect()
    )
    reordered_docs = documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA).coalesce(1)
    assert (
        samples
        == sample_mixture(reordered_docs, config).sort("position", "doc_id").collect()
    )

    weights = {row.source: row.weight for row in samples}
    assert -sum(
        weight * np.log(weight) for weight in weights.values()
    ) == pytest.approx(0.9 * np.log(4))
    token_budget = 0.9 * sum(len(text.split()) + 1 for _, text, _ in rows)
    sample_counts = Counter(row.doc_id for row in samples)
    for source, weight in weights.items():
        source_samples = [row for row in samples if row.source == source]
        assert sum(row.n_tokens for row in source_samples) == pytest.approx(
            weight * token_budget, abs=21
        )
        assert sum(
            row.n_tokens for row in source_samples if row.position < 0.25
        ) == pytest.approx(weight * token_budget / 4, abs=21)
        assert (
            np.ptp(
                [sample_counts[n] for n, _, doc_source in rows if doc_source == source]
            )
            <= 1
        )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in samples if row.source is None and row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_proportional_mixture_preserves_edge_case_rows(spark):
    rows = [
        (None, "a", "x"),
        (1, None, "x"),
        (2, "", None),
        (3, "b", "y"),
        (3, "b", "y"),
        (3, "b", "x"),
    ]
    docs = documents(spark, [*rows, (4, "c " * 10**5, "y")], SOURCE_DOCS_SCHEMA)
    assert Counter(
        mix_sources(docs, MixtureConfig(target_entropy=0, budget=2)).collect()
    ) == Counter(docs.collect() * 2)
    samples = sample_mixture(
        docs, MixtureConfig(target_entropy=0), n_tokens=length("text")
    )
    assert [n for _, n in collect_sorted_tuples(samples, "doc_id", "n_tokens")] == [
        1
    ] * 6 + [200_000]


def test_query_samples_each_document_once_when_sources_are_balanced(spark, tmp_path):
    rows = [
        (n, "word " * (n % 7), None, ["web", "books", "code"][n % 3], None)
        for n in range(100)
    ]
    make_df(spark, queries.SCHEMAS["documents"], rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        queries.source_mixture(spark, str(tmp_path)), "doc_id", "epoch"
    ) == [(n, 0) for n in range(100)]


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(documents(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []
