"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the terms that are neither very common nor very rare. A text's signature is the hash of
its sorted, distinct lexicon terms, so it is robust to word order, repetition, stop words and typos. Changing
a single lexicon term changes the hash, so additional signatures are computed from random lexicon subsets: a
subset that excludes the changed terms keeps the same signature. Smaller subsets tolerate larger edits.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    col,
    split,
    try_divide,
    when,
    zip_with,
)

from seriesmill.functions.arrays import bind
from seriesmill.llm import batches
from seriesmill.llm.frames import checkpoint
from seriesmill.llm.model_table import ModelTable

# Fraction of the lexicon in each subset: the full lexicon, then eight subsets of each size from 1/2 to 1/4096.
# Texts whose terms have Jaccard similarity J share at least one signature with probability about 1 - (1 - J) ** 11.
SUBSET_FRACTIONS = (
    1.0,
    *(0.5**exponent for exponent in range(1, 13) for _ in range(8)),
)
_SEPARATOR = "-"


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes and the distinct (text index, hash index) pairs as parallel arrays."""
    words = batches.split_words(batches.normalise_texts(texts))
    hashes, hash_indices = np.unique(
        batches.hash_strings(words.vocabulary), return_inverse=True
    )
    return hashes, *batches.distinct_per_text(words.owners, hash_indices[words.codes])


def _term_keys(texts: pa.Array) -> pa.Array:
    return pa.array(
        batches.hash_strings(
            batches.split_words(batches.normalise_texts(texts)).vocabulary
        ).view(np.int64)
    )


def _sorted_term_hashes(rows: pa.Table) -> np.ndarray:
    return np.sort(rows["key"].to_numpy().view(np.uint64))


def _count_document_frequencies(docs: DataFrame) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in chain.from_iterable(
            batches.pieces(batch["text"]) for batch in record_batches
        ):
            hashes, _, term_indices = _distinct_terms(texts)
            yield pa.record_batch(
                {
                    "term": hashes.view(np.int64),
                    "n": np.bincount(term_indices, minlength=len(hashes)),
                }
            )

    partial_counts = docs.select(batches.sanitise_text().alias("text")).mapInArrow(
        count_partition, "term long, n long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n"))


def _compute_signatures(
    terms: np.ndarray, text_indices: np.ndarray, n_texts: int, is_full_lexicon: bool
) -> list[str]:
    """Hash each text's terms: 64 bits for the full lexicon (a grouping key), 32 for subsets (only used for scoring)."""
    hash_fn = xxhash.xxh3_64_hexdigest if is_full_lexicon else xxhash.xxh32_hexdigest
    term_bytes = terms.tobytes()
    spans = pairwise(
        (batches.compute_offsets(text_indices, n_texts) * terms.itemsize).tolist()
    )
    return [
        hash_fn(term_bytes[start:stop]) if start < stop else "" for start, stop in spans
    ]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms within the IDF range."""

    terms: ModelTable[np.ndarray]

    def with_fingerprint(
        self,
        docs: DataFrame,
        output_col: str = "fingerprint",
        text_col: str = "text",
        subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
        min_terms: int = 5,
    ) -> DataFrame:
        """Add `output_col` with the hyphen-separated signatures of `text_col`, one per lexicon subset.

        A signature is empty if the text has no terms in that subset. Terms are lowercased alphanumeric runs.
        Texts with fewer than `min_terms` lexicon terms fall back to all of their terms, so that short or
        foreign-language texts do not all collide.
        """

        def compute_fingerprints(
            lexicon_hashes: np.ndarray, texts: pa.Array
        ) -> pa.Array:
            hashes, text_indices, terms = _distinct_terms(texts)
            in_lexicon = (
                batches.lookup_sorted(lexicon_hashes, lexicon_hashes, hashes, 0)
                == hashes
            )[terms]
            has_too_few_terms = (
                np.bincount(text_indices[in_lexicon], minlength=len(texts)) < min_terms
            )
            term_mask = in_lexicon | has_too_few_terms[text_indices]
            terms = hashes[terms[term_mask]]
            text_indices = text_indices[term_mask]
            signatures = []
            for multiplier, fraction in zip(
                batches.splitmix64(
                    np.arange(1, len(subset_fractions) + 1, dtype=np.uint64)
                )
                | 1,
                subset_fractions,
            ):
                subset_indices = np.flatnonzero(
                    terms * multiplier <= np.uint64(int(fraction * 2**64) - 1)
                )
                signatures.append(
                    _compute_signatures(
                        terms[subset_indices],
                        text_indices[subset_indices],
                        len(texts),
                        fraction == 1,
                    )
                )
            return pa.array(map(_SEPARATOR.join, zip(*signatures)), pa.string())

        return self.terms.with_column(
            docs, output_col, text_col, compute_fingerprints, "string"
        )


def fit_lexicon(
    docs: DataFrame,
    min_idf: float = 2.0,
    max_idf: float = 9.0,
    max_broadcast_rows: int = 25_000_000,
) -> Lexicon:
    """Build a lexicon of the terms that occur in at least two rows and have an IDF in [`min_idf`, `max_idf`].

    Inverse document frequency (IDF) is ln(rows / rows containing the term), computed without sampling or
    truncation. Regardless of corpus size, the lexicon has at most exp(`max_idf`) times the average number of
    distinct terms per text. Lexicons of up to `max_broadcast_rows` terms (8 bytes each) are broadcast; larger
    ones are joined to the texts.
    """
    n_docs = docs.count()
    doc_freq_range = max(2, n_docs * math.exp(-max_idf)), n_docs * math.exp(-min_idf)
    terms = checkpoint(
        _count_document_frequencies(docs)
        .filter(col("n").between(*doc_freq_range))
        .select(col("term").alias("key"))
    )
    return Lexicon(
        ModelTable(terms, _term_keys, _sorted_term_hashes, max_broadcast_rows)
    )


def fingerprint_documents(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, fitting a lexicon on `docs` if none is given.

    Fingerprints are only comparable under the same lexicon. Identical texts, including duplicate rows, get
    identical fingerprints. Null texts, empty texts and texts with no terms share a fingerprint whose signatures
    are all empty. Texts are never truncated. Null IDs are preserved, an empty input returns no rows, and other
    columns are ignored.
    """
    return (
        (lexicon or fit_lexicon(docs))
        .with_fingerprint(docs.select("doc_id", "text"))
        .drop("text")
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching signatures among subsets where either text has a term, or 1 if there are none."""
    signature_matches = zip_with(
        split(a, _SEPARATOR),
        split(b, _SEPARATOR),
        lambda x, y: when((x != "") | (y != ""), x == y),
    )

    def compute_match_rate(matches: Column) -> Column:
        return try_divide(array_size(array_remove(matches, False)), array_size(matches))

    return when(a == b, 1.0).otherwise(
        bind(array_compact(signature_matches), compute_match_rate)
    )
