import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seriesmill.llm import kneser_ney, queries
from seriesmill.llm.language_id import fit_language_identifier
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    documents,
    random_words,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ba de fi go ku la",
    "bb": "tsch ür ei ß en",
    "unseen": "xy qo wz vy jaq",
}
TRAINING_TEXTS = ["The cat, the hat.", "a bat at that mat", "Thé ça"]


def trigrams(text: str) -> list[str]:
    symbols = "  " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    return [
        ngram
        for start in range(len(symbols) - 2)
        if not (ngram := symbols[start : start + 3]).endswith("  ")
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return kneser_ney.UNIFORM
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    if not (
        successor_counts := [
            n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
        ]
    ):
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def model(spark) -> kneser_ney.NgramModel:
    counts = kneser_ney.count_ngrams(
        make_df(spark, LABELLED_SCHEMA, [("x", text) for text in TRAINING_TEXTS]), 3
    )
    return kneser_ney.as_models(kneser_ney.estimate(counts, 3).toArrow(), ["x"], 3)[0]


def random_text_in_language(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(random_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text_in_language(rng, lang, 30))
        for lang in ("aa", "bb")
        for _ in range(1500)
    ]
    rows += [
        (None, random_text_in_language(rng, "unseen", 30)),
        ("und", random_text_in_language(rng, "unseen", 30)),
        ("aa", None),
        ("cc", ""),
    ]
    return fit_language_identifier(
        documents(spark, rows, LABELLED_SCHEMA), false_rejections=0.05
    )


def test_cross_entropy_matches_reference_across_chunks(model, monkeypatch):
    texts = ["That cat; a new hat", "", "12", "thé"]
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in trigrams(text))
    monkeypatch.setattr(kneser_ney, "_CHUNK_CHARACTERS", 7)
    cross_entropies, n_symbols = kneser_ney.compute_cross_entropies(
        [model], 3, pa.array(texts)
    )
    assert n_symbols.tolist() == [len(trigrams(text)) for text in texts]
    expected = [
        sum(
            -math.log2(reference_probability(counts, ngram)) for ngram in trigrams(text)
        )
        for text in texts
    ]
    assert (cross_entropies[:, 0] * n_symbols).tolist() == pytest.approx(expected)


def test_conditional_probabilities_sum_to_one(model):
    for context in ("th", " a", "zz"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(65536)], "<u4"
        )
        assert kneser_ney.compute_probabilities(model, ngrams).sum() == pytest.approx(1)


def test_join_fallback_matches_broadcast_models(spark, small_blocks):
    rng = random.Random(4)
    labelled = documents(
        spark,
        [(lang, random_text_in_language(rng, lang, 8)) for lang in ("aa", "bb") * 300],
        LABELLED_SCHEMA,
    )
    docs = make_corpus(
        spark,
        [
            None,
            "",
            "12",
            *(random_text_in_language(rng, lang, 8) for lang in [*SYLLABLES] * 10),
        ],
    )
    joined, broadcast = (
        fit_language_identifier(labelled, max_broadcast_rows=n) for n in (10, 10**6)
    )
    assert joined.max_bits == broadcast.max_bits != {}
    assert collect_sorted_tuples(joined.identify(docs)) == collect_sorted_tuples(
        broadcast.identify(docs)
    )


def test_rejects_unknown_language_with_calibrated_false_rejection_rate(
    spark, identifier
):
    rng, langs = random.Random(2), [*SYLLABLES] * 300
    predictions = collect_by_doc_id(
        identifier.identify(
            make_corpus(
                spark, (random_text_in_language(rng, lang, 30) for lang in langs)
            )
        )
    )
    known_predictions = [
        (lang, predictions[n]) for n, lang in enumerate(langs) if lang != "unseen"
    ]
    assert all(
        row.lang_pred == lang and 0.99 < row.score <= 1
        for lang, row in known_predictions
    )
    assert 0.01 < np.mean([row.rejected for _, row in known_predictions]) < 0.1
    assert all(
        predictions[n].rejected for n, lang in enumerate(langs) if lang == "unseen"
    )


def test_handles_edge_case_rows(spark, identifier):
    rng = random.Random(3)
    mixed_language_text = (
        random_text_in_language(rng, "aa", 5000)
        + (" " + random_text_in_language(rng, "bb", 1000)) * 400
    )
    rows = [
        (None, "tschür"),
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "bade"),
        (4, "bade"),
        (5, mixed_language_text),
    ]
    predictions = identifier.identify(documents(spark, rows))
    assert [
        lang for _, lang in collect_sorted_tuples(predictions, "doc_id", "lang_pred")
    ] == ["bb", "und", "und", "und", "aa", "aa", "bb"]
    assert set(
        collect_sorted_tuples(
            predictions.filter("lang_pred = 'und'"), "score", "rejected"
        )
    ) == {(0.0, True)}
    assert identifier.identify(make_corpus(spark, [])).collect() == []


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied = fit_language_identifier(
        documents(spark, [("y", "same text"), ("x", "same text")], LABELLED_SCHEMA)
    )
    assert collect_sorted_tuples(
        tied.identify(make_corpus(spark, ["same"])), "lang_pred", "score"
    ) == [("x", 0.5)]
    untrained = fit_language_identifier(documents(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        untrained.identify(make_corpus(spark, ["same"])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    predictions = collect_by_doc_id(queries.languages(spark, sample_dir))
    held_out = [
        row
        for row in read_sample_rows(sample_dir)
        if predictions[row["doc_id"]].held_out
    ]
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97
