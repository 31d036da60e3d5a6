import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from seriesmill.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    fit_lexicon,
)
from tests.llm.support import make_corpus, documents, random_text
from tests.support import collect_sorted_tuples

TEXTS = [f"the {random_text(random.Random(n), 200)} rare{n}" for n in range(400)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_corpus(spark, TEXTS))


def test_first_signature_hashes_sorted_terms_within_idf_range(spark):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and 2 <= math.log(len(TEXTS) / n) <= 9
    }

    def reference_signature(text: str) -> str:
        hashes = sorted(
            xxhash.xxh3_64_intdigest(term.encode())
            for term in set(text.split()) & lexicon_terms
        )
        return xxhash.xxh3_64_hexdigest(np.array(hashes, np.uint64))

    actual = collect_sorted_tuples(fingerprint_documents(make_corpus(spark, TEXTS)))
    assert [fingerprint.split("-")[0] for _, fingerprint in actual] == list(
        map(reference_signature, TEXTS)
    )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    rows = []
    for text, other in zip(TEXTS[:60], TEXTS[60:]):
        words, other_words = text.split(), other.split()
        rows.append((0, text, ", ".join(reversed(words * 2)).upper() + " the typpo"))
        rows += [
            (n, text, " ".join(other_words[:n] + words[n:])) for n in (5, 30, 100, 202)
        ]
    pairs = documents(spark, rows, "n long, a string, b string")
    pairs = lexicon.with_fingerprint(
        lexicon.with_fingerprint(pairs, "of_a", "a"), "of_b", "b"
    )
    pairs = pairs.select(
        "n", fingerprint_similarity(col("of_a"), col("of_b")).alias("likeness")
    )
    no_edit, small_edit, medium_edit, large_edit, other = (
        mean
        for _, mean in collect_sorted_tuples(pairs.groupBy("n").agg(avg("likeness")))
    )
    assert (
        no_edit == 1
        and small_edit > 0.5
        and small_edit > medium_edit > large_edit > 5 * other
    )


def test_half_overlapping_text_usually_scores_higher_than_unrelated_text(
    spark, lexicon
):
    rows = [
        (text, " ".join(text.split()[:100] + other.split()[:100]), other)
        for text, other in pairwise(TEXTS)
    ]
    texts = documents(spark, rows, "own string, half string, other string")
    for name in ("own", "half", "other"):
        texts = lexicon.with_fingerprint(texts, name, name)
    overlap_similarity, unrelated_similarity = (
        fingerprint_similarity(col("own"), col(name)) for name in ("half", "other")
    )
    assert (
        texts.agg(avg((overlap_similarity > unrelated_similarity).cast("int"))).first()[
            0
        ]
        > 0.95
    )


def test_handles_edge_case_rows(spark, lexicon):
    long_text = f"{TEXTS[0]} " * 2000
    rows = [
        (None, "one"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "One."),
        (4, "One."),
        (5, "two"),
    ]
    rows += [(6, TEXTS[0]), (7, long_text), (8, long_text + TEXTS[1])]
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_tuples(
            fingerprint_documents(documents(spark, rows), lexicon)
        )
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        1,
        1,
        1,
        0,
        0,
        6,
        7,
        7,
        9,
    ]
    similarities = (
        fingerprint_similarity(lit(fingerprints[1]), lit(other))
        for other in fingerprints[:2]
    )
    assert tuple(spark.range(1).select(*similarities).first()) == (0.0, 1.0)


def test_join_fallback_matches_broadcast_lexicon(spark, lexicon, small_blocks):
    joined_lexicon = fit_lexicon(make_corpus(spark, TEXTS), max_broadcast_rows=10)
    docs = make_corpus(spark, [*TEXTS[:40], TEXTS[0], None, "", "unknown words"])
    assert collect_sorted_tuples(
        fingerprint_documents(docs, joined_lexicon)
    ) == collect_sorted_tuples(fingerprint_documents(docs, lexicon))


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_corpus(spark, [])).collect() == []
