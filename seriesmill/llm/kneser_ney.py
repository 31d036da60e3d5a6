"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), one per language.

Texts are lowercased and non-letter characters are replaced with spaces. A model predicts each letter and
the space that ends each word. It consists of four arrays: the sorted n-gram hashes, their discounted
probabilities, the sorted context hashes, and their backoff weights.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, left, lit, substr

from seriesmill.llm.batches import lookup_sorted, pieces
from seriesmill.llm.frames import checkpoint

NgramModel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# The lowest order backs off to a uniform distribution over the Basic Multilingual Plane.
UNIFORM = 1 / 65536
_CHUNK_CHARACTERS = 1 << 21


def _hash_rows(symbols: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(symbols), np.uint64)
    for column in symbols.T:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += column
    return hashes


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the distinct n-grams as code point rows, each position's n-gram index, and the text offsets."""
    padded = pc.binary_join_element_wise(
        " " * (order - 1), pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    offsets = np.cumulative_sum(
        pc.utf8_length(padded).to_numpy(), dtype=np.int64, include_initial=True
    )
    code_points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    for chunk_start in range(0, len(code_points) - order + 1, _CHUNK_CHARACTERS):
        chunk = code_points[chunk_start : chunk_start + _CHUNK_CHARACTERS + order - 1]
        letters = [
            code_point
            for code_point in pc.unique(chunk).to_pylist()
            if chr(code_point).isalpha()
        ]
        symbol_lookup = np.full(chunk.max() + 1, ord(" "), "<u4")
        symbol_lookup[letters] = letters
        windows = sliding_window_view(symbol_lookup[chunk], order)
        target_positions = np.flatnonzero(
            (windows[:, -1] != ord(" ")) | (windows[:, -2] != ord(" "))
        )
        encoded = pa.array(_hash_rows(windows)[target_positions]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ngram_positions = np.empty(len(encoded.dictionary), np.int64)
        ngram_positions[codes] = target_positions
        yield windows[ngram_positions], codes, np.searchsorted(
            target_positions, offsets - chunk_start
        )


def _ngrams_to_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(ngrams.ravel().view(f"<U{ngrams.shape[1]}"), pa.string())


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in `text`, grouped by all other columns. Return those columns plus `gram` and its count `n`."""
    groups = texts.drop("text")
    group_cols = groups.columns

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(group_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            for row_indices in indexed.group_by(
                group_cols, use_threads=False
            ).aggregate([("row", "list")])["row_list"]:
                group = batch.take(row_indices.values)
                for chunk in pieces(group["text"]):
                    for ngrams, codes, _ in _iter_ngrams(chunk, order):
                        counts = group.select(group_cols).take(
                            np.zeros(len(ngrams), np.int64)
                        )
                        counts = counts.append_column(
                            "gram", _ngrams_to_strings(ngrams)
                        )
                        yield counts.append_column("n", pa.array(np.bincount(codes)))

    schema = groups.select(
        "*", lit("").alias("gram"), lit(0).cast("long").alias("n")
    ).schema
    return (
        texts.mapInArrow(count_partition, schema)
        .groupBy(*group_cols, "gram")
        .agg(F.sum("n").alias("n"))
    )


def _add_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams, each counted by its number of distinct preceding characters."""
    order_counts = all_counts = counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    for _ in range(order - 1):
        order_counts = order_counts.groupBy(
            "lang", substr("gram", lit(2)).alias("gram")
        ).agg(count("*").alias("n"))
        all_counts = all_counts.union(order_counts)
    return all_counts


def estimate(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model weights from each language's highest-order n-gram counts, without pruning.

    Each row holds the `weight` for a `lang` and string `key`: the context's backoff weight if `is_context`,
    otherwise the n-gram's discounted probability.
    """
    ngrams = checkpoint(
        _add_continuation_counts(counts, order).withColumn("length", F.length("gram"))
    )
    n_singletons = count_if(col("n") == 1) + 1
    n_doubletons = count_if(col("n") == 2) + 1
    discounts = checkpoint(
        ngrams.groupBy("lang", "length").agg(
            (n_singletons / (n_singletons + 2 * n_doubletons)).alias("discount")
        )
    )
    ngrams = ngrams.join(discounts, ["lang", "length"]).withColumn(
        "context", left("gram", col("length") - 1)
    )
    # Each window partition is bounded by the alphabet size.
    weight = (col("n") - col("discount")) / F.sum("n").over(
        Window.partitionBy("lang", "context")
    )
    backoff_weight = F.max("discount") * count("*") / F.sum("n")
    context_weights = ngrams.groupBy("lang", "context").agg(backoff_weight, lit(True))
    ngram_weights = ngrams.select("lang", "gram", weight, lit(False))
    return ngram_weights.union(context_weights).toDF(
        "lang", "key", "weight", "is_context"
    )


def keys_of(texts: pa.Array, order: int) -> pa.Array:
    """Return the distinct lookup keys (n-grams and contexts of every length) needed to score the texts."""
    keys = [pa.array([""])]
    for ngrams, _, _ in _iter_ngrams(texts, order):
        ngram_strings = _ngrams_to_strings(ngrams)
        for stop in (order - 1, order):
            keys += [
                pc.unique(pc.utf8_slice_codeunits(ngram_strings, start, stop))
                for start in range(stop)
            ]
    return pc.unique(pa.chunked_array(keys))


def as_models(rows: pa.Table, languages: Sequence[str], order: int) -> list[NgramModel]:
    """Convert rows produced by `estimate` into one `NgramModel` per language."""
    lengths = pc.utf8_length(rows["key"]).to_numpy()
    symbols = rows["key"].to_numpy().astype(f"<U{order}").view("<u4").reshape(-1, order)
    hashes = np.empty(len(rows), np.uint64)
    for length in range(order + 1):
        hashes[lengths == length] = _hash_rows(symbols[lengths == length, :length])
    weights = rows["weight"].to_numpy()
    is_context = rows["is_context"].to_numpy()
    language_indices = pc.index_in(
        rows["lang"], pa.array(languages, pa.string())
    ).to_numpy()

    def sort_by_hash(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)[np.argsort(hashes[mask])]
        return hashes[indices], weights[indices]

    language_masks = (language_indices == i for i in range(len(languages)))
    return [
        (*sort_by_hash(mask & ~is_context), *sort_by_hash(mask & is_context))
        for mask in language_masks
    ]


def compute_probabilities(model: NgramModel, ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of the last character in each row of code points, given the preceding characters."""
    ngram_hashes, ngram_weights, context_hashes, backoff_weights = model
    probabilities = np.full(len(ngrams), UNIFORM)
    for start in reversed(range(ngrams.shape[1])):
        probabilities *= lookup_sorted(
            context_hashes, backoff_weights, _hash_rows(ngrams[:, start:-1]), 1.0
        )
        probabilities += lookup_sorted(
            ngram_hashes, ngram_weights, _hash_rows(ngrams[:, start:]), 0.0
        )
    return probabilities


def compute_cross_entropies(
    models: list[NgramModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per predicted character under each model, and its number of predicted characters."""
    bits = np.zeros((len(texts), len(models)))
    n_symbols = np.zeros(len(texts), np.int64)
    for ngrams, codes, offsets in _iter_ngrams(texts, order):
        n_symbols += np.diff(offsets)
        text_indices = np.flatnonzero(np.diff(offsets))
        for model_index, model in enumerate(models):
            bits[text_indices, model_index] -= np.add.reduceat(
                np.log2(compute_probabilities(model, ngrams)).take(codes),
                offsets[text_indices],
            )
    return bits / n_symbols.clip(1)[:, None], n_symbols
