import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesmill.llm import queries
from seriesmill.llm.segments import find_maximal_segments
from seriesmill.llm.toxicity import fit_toxicity
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    documents,
    random_words,
    random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
INSULTS = ["grawlix", "nittles", "quimp"]


def maximal_scoring_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *maximal_scoring_segments(scores, start, a),
            (a, b, score),
            *maximal_scoring_segments(scores, b, stop),
        ]
        if score > 0
        else []
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 60) + rng.choices(INSULTS, k=3 * (n % 5 == 0)))
        for n in range(1000)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(1001)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    return make_corpus(spark, [*texts, None]), documents(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == maximal_scoring_segments(
        scores, 0, len(scores)
    )


def test_reports_all_toxic_passages_with_offsets(spark, model):
    rng = random.Random(2)
    passages = ["Grawlix, ba QUIMP quimp", "nittles grawlixes quimp"]
    text = f"İ😀 {random_text(rng, 50)} {passages[0]}!  {random_text(rng, 3000)}\n({passages[1]}) {random_text(rng, 5)}"
    toxic, clean = (
        model.score(make_corpus(spark, [text, random_text(rng, 3000)]))
        .sort("doc_id")
        .collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert all(0 < passage.p_value < 0.01 for passage in toxic.passages)
    assert toxic.score > 0.9 and clean.score < 0.1 and clean.passages == []


def test_handles_null_empty_duplicate_and_long_documents(spark, model):
    long_text = random_text(random.Random(3), 1000) * 400
    rows = [
        (None, "quimp quimp"),
        (1, None),
        (2, ""),
        (3, "ba de"),
        (3, "ba de"),
        (3, "grawlix nittles"),
    ]
    docs = documents(
        spark, [*rows, (4, f"{long_text} quimp"), (5, long_text + " quimp" * 6)]
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(model.score(docs), "doc_id", "score")
    ]
    assert [score >= 0.5 for score in scores] == [
        True,
        False,
        False,
        False,
        False,
        True,
        False,
        True,
    ]
    assert len(set(scores[1:5])) == 1 and scores[1] > 0
    clean_docs = model.drop_toxic(docs)
    assert clean_docs.columns == docs.columns and collect_sorted_tuples(
        clean_docs, "doc_id"
    ) == [(1,), (2,), (3,), (3,), (4,)]
    assert model.score(make_corpus(spark, [])).collect() == []


def test_join_fallback_matches_broadcast_results(spark, examples, model, small_blocks):
    join_model = fit_toxicity(*examples, max_broadcast_rows=1)
    rng = random.Random(5)
    docs = make_corpus(
        spark,
        [
            None,
            "",
            *(random_text(rng, 40) + " quimp grawlixes" * (n % 2) for n in range(20)),
        ],
    )
    assert join_model.curve == model.curve
    assert collect_by_doc_id(join_model.score(docs)) == collect_by_doc_id(
        model.score(docs)
    )
    assert collect_by_doc_id(join_model.drop_toxic(docs)) == collect_by_doc_id(
        model.drop_toxic(docs)
    )


def test_learning_toxic_stem_requires_two_documents(spark):
    rng = random.Random(6)
    suffixes = ["a", "ed", "er", "ing", "ish", "ous"]
    texts = [
        f"{random_text(rng, 60)} {' '.join(stem + suffix for suffix in suffixes)}"
        for stem in ("grawl", "grawl", "nittl")
    ]
    texts += [random_text(rng, 60) + " quimp" * 3 * (n < 40) for n in range(3, 200)]
    labels = documents(spark, [(n, int(n < 40)) for n in range(200)], LABELS_SCHEMA)
    unseen_docs = make_corpus(
        spark,
        [
            f"{random_text(rng, 30)} {stem}ful ba {stem}ness {stem}y"
            for stem in ("grawl", "nittl")
        ],
    )
    assert collect_sorted_tuples(
        fit_toxicity(make_corpus(spark, texts), labels).drop_toxic(unseen_docs),
        "doc_id",
    ) == [(1,)]


def test_trains_on_sample_limited_by_max_examples(spark):
    rng = random.Random(4)
    docs = make_corpus(
        spark, [random_text(rng, 30) + " quimp" * 3 * (n % 5 == 0) for n in range(1000)]
    )
    labels = documents(
        spark, [(n, int(n % 5 == 0)) for n in range(1000)], LABELS_SCHEMA
    )
    assert [
        fit_toxicity(docs, labels, max_examples=n).drop_toxic(docs).count()
        for n in (300, 1)
    ] == [800, 1000]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_flags_nothing_unless_trained_on_both_classes(spark, labels):
    docs = make_corpus(spark, ["quimp quimp", "quimp ba"])
    predictions = (
        fit_toxicity(docs, documents(spark, labels, LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert all(row.score < 0.5 and row.passages == [] for row in predictions)


def test_query_is_accurate_on_held_out_documents(spark, large_dir):
    predictions = collect_by_doc_id(queries.toxicity_scores(spark, large_dir))
    labels = [
        row
        for row in read_sample_rows(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label, min_recall in ((1, 0.9), (0, 0.99)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in labels
                    if row["toxic"] == label
                ]
            )
            > min_recall
        )
