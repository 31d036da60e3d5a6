import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from seriesmill.llm import hyperminhash, prefix_filter, queries
from seriesmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    make_corpus,
    documents,
    reference_connected_components,
    random_words,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_tuples

SHINGLE_SETS_SCHEMA = "node long, label long, size long, shingles array<long>"


def meets_jaccard_threshold(a: set, b: set, threshold: Fraction) -> bool:
    intersection_size = len(a & b)
    return (
        intersection_size > 0
        and intersection_size * threshold.denominator
        >= (len(a) + len(b) - intersection_size) * threshold.numerator
    )


def brute_force_dedup(texts: dict[int, str], config: SimilarityConfig) -> list[tuple]:
    def extract_shingles(text: str) -> set[bytes]:
        words = text.encode().lower().split()
        shingle_size = config.shingle_words
        return {
            b" ".join(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    threshold = config.fraction
    components = reference_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in sorted(shingle_sets)
    ]


def estimates(n_pairs: int, n_common: int, n_exclusive: int) -> np.ndarray:
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, n_common + 2 * n_exclusive), np.uint64
    )
    size = n_common + n_exclusive
    set_indices = np.repeat(np.arange(n_pairs), size)
    a, b = (
        hyperminhash.compute_registers(side.ravel(), set_indices, n_pairs)
        for side in (hashes[:, :size], hashes[:, n_exclusive:])
    )
    return hyperminhash.estimate_jaccard(
        a, b, np.full(n_pairs, size), np.full(n_pairs, size)
    )[0]


@pytest.mark.parametrize("scale", [1, 20, 500])
def test_jaccard_estimate_is_accurate_for_small_and_large_sets(scale):
    similarities = estimates(200, 8 * scale, scale)
    assert (
        similarities.mean() == pytest.approx(0.8, abs=0.006)
        and similarities.std() < 0.03
    )


def test_collision_correction_removes_bias_for_disjoint_sets():
    size = np.array([1000])
    collision_rate = (
        hyperminhash.expected_collisions(size, size)[0] / hyperminhash.N_BUCKETS
    )
    assert abs(estimates(3000, 0, 1000).mean()) < collision_rate / 4


@pytest.mark.parametrize("likeness", [SimilarityConfig(), SimilarityConfig(3, 0.85)])
def test_duplicate_clusters_match_brute_force(spark, likeness):
    rng = random.Random(likeness.shingle_words)
    texts = []
    for length in (12, 60, 150):
        variants = [random_words(rng, length)]
        for _ in range(120):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2 + length // 25)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 1)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    shared_passage = random_text(rng, 100)
    texts += [
        f"{shared_passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    assert collect_sorted_tuples(
        find_near_duplicates(make_corpus(spark, texts), likeness)
    ) == brute_force_dedup(dict(enumerate(texts)), likeness)


def test_prefix_filter_finds_all_matches_without_pairing_on_frequent_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_TILE_SETS", 3)
    rng, threshold = random.Random(1), Fraction(4, 5)
    shingle_sets = [set(rng.sample(range(20), rng.randint(13, 19))) for _ in range(40)]
    shingle_sets += [
        {*range(100, 140), *range(1000 * n, 1000 * n + 8)} for n in range(1, 500)
    ]
    rows = [
        (n, n, len(shingles), sorted(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    rows += [(n, -1, 31, [*range(200, 230), -n]) for n in range(1000, 1500)]
    candidates = prefix_filter.find_cross_label_candidates(
        make_df(spark, SHINGLE_SETS_SCHEMA, rows), threshold
    ).collect()
    pairs = {tuple(sorted(row)) for row in candidates}
    assert (
        pairs
        >= {
            (a, b)
            for a, b in combinations(range(40), 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
        }
        > set()
    )
    assert max(b for _, b in pairs) < 40


def test_handles_edge_case_rows(spark):
    words = [f"w{n}" for n in range(100_000)]
    rows = [
        (None, "A b"),
        (1, "a\tB"),
        (1, "a\tB"),
        (1, "É"),
        (2, "é"),
        (3, None),
        (4, ""),
        (5, " \n"),
        (6, None),
    ]
    rows += [
        (7, " ".join(words)),
        (8, " ".join(words[100:])),
        (9, " ".join(words[:9])),
        (10, " ".join(words[:8])),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_tuples(find_near_duplicates(docs)) == [
        (None, 1, 1, False),
        *[(1, 1, 1, True)] * 3,
        (2, 1, 2, True),
        *[(doc_id, 0, doc_id, True) for doc_id in (3, 4, 5, 6)],
        (7, 99_996, 7, True),
        (8, 99_896, 7, False),
        (9, 5, 9, True),
        (10, 4, 9, False),
    ]
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_docs, "doc_id", "doc") == [
        (doc_id, "doc") for doc_id in (1, 1, 2, 3, 4, 5, 6, 7, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_dedup(texts, SimilarityConfig(3, 0.85))
