"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2020).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit floating-point-style
register: five bits for the leading zero count and ten for the mantissa. Sketches are densified so that LSH
banding also works for short texts: an empty bucket copies a non-empty bucket's register and sets the top bit.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, substring, xxhash64

from seriesmill.llm.batches import (
    pack_binary_rows,
    hash_strings,
    unpack_binary_rows,
    map_texts,
    compute_offsets,
    splitmix64,
    split_words,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MAX_ZEROS = 31
N_BUCKETS = 1 << _BUCKET_BITS
_DENSIFIED_FLAG = 0x8000
_REGISTER_DTYPE = np.dtype("<u2")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, along with the text index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, width))
    positions = np.arange(len(words.codes))
    n_remaining = words.offsets[words.owners + 1] - positions
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[
            offset : offset + len(positions)
        ] * (n_remaining > offset)
    is_shingle = (n_remaining >= width) | (positions == words.offsets[words.owners])
    hashes = splitmix64(hashes[is_shingle])
    text_indices = words.owners[is_shingle]
    for start, stop in pairwise(compute_offsets(text_indices, len(texts)).tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return hashes[is_first_occurrence], text_indices[is_first_occurrence]


def _encode_registers(hashes: np.ndarray) -> np.ndarray:
    """Encode each hash as a register. The mantissa is inverted so that the smallest hash has the largest value."""
    fraction, exponent = np.frexp((hashes >> 11 | 1) / 2.0**53)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    return (
        (np.minimum(-exponent, _MAX_ZEROS) + 1 << _MANTISSA_BITS) - 1 - mantissa
    ).astype(np.int32)


def compute_registers(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute each set's densified registers. Each empty bucket uses its own probe sequence (Shrivastava, 2017)."""
    raw_registers = np.full(n_sets * N_BUCKETS, -1, np.int32)
    np.maximum.at(
        raw_registers,
        set_indices * N_BUCKETS + (hashes % N_BUCKETS).astype(np.int64),
        _encode_registers(hashes),
    )
    registers = np.where(raw_registers < 0, _DENSIFIED_FLAG, raw_registers).astype(
        _REGISTER_DTYPE
    )
    probe_order = np.argsort(
        splitmix64(np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
            N_BUCKETS, -1
        ),
        axis=0,
    )
    empty_indices = np.flatnonzero(
        (raw_registers < 0)
        & np.repeat(np.bincount(set_indices, minlength=n_sets) > 0, N_BUCKETS)
    )
    for source_buckets in probe_order:
        buckets = empty_indices % N_BUCKETS
        candidates = raw_registers[empty_indices - buckets + source_buckets[buckets]]
        registers[empty_indices[candidates >= 0]] = (
            candidates[candidates >= 0] | _DENSIFIED_FLAG
        )
        empty_indices = empty_indices[candidates < 0]
    return registers.reshape(n_sets, N_BUCKETS)


def sketch(text: str | Column, width: int) -> Column:
    """Return a struct with the shingle set's `size`, 128-bit `digest` and HyperMinHash `registers`."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, text_indices = _hash_shingles(texts, width)
        offsets = compute_offsets(text_indices, len(texts))
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        registers = pack_binary_rows(
            compute_registers(hashes, text_indices, len(texts)).ravel(),
            np.arange(len(offsets)) * N_BUCKETS,
        )
        fields = [np.diff(offsets), pa.array(digests, pa.binary()), registers]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "registers"])

    return map_texts(
        text, compute_sketches, "struct<size: long, digest: binary, registers: binary>"
    )


def shingles(text: str | Column, width: int) -> Column:
    """Return the full shingle set that `sketch` summarises, as an array of hashes."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, text_indices = _hash_shingles(texts, width)
        return pa.ListArray.from_arrays(
            compute_offsets(text_indices, len(texts)), hashes.view(np.int64)
        )

    return map_texts(text, compute_shingles, "array<long>")


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at `threshold` is at most `max_miss_rate`."""
    valid_widths = (
        n
        for n in range(N_BUCKETS, 0, -1)
        if (1 - threshold**n) ** (N_BUCKETS // n) <= max_miss_rate
    )
    return next(valid_widths, 1)


def band_hash(registers: Column, band: Column, width: int) -> Column:
    n_bytes = width * _REGISTER_DTYPE.itemsize
    return xxhash64(band, substring(registers, band * n_bytes + 1, lit(n_bytes)))


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    A bucket's minimum hash is approximately exponentially distributed. For each leading zero count, the product
    of the two densities is integrated over its interval and multiplied by that interval's mantissa step size.
    """
    load_a = size_a[:, None] / N_BUCKETS
    load_b = size_b[:, None] / N_BUCKETS
    total_load = load_a + load_b
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    integrals = (
        load_a
        * load_b
        / total_load
        * (np.exp(-total_load * lower_bounds) - np.exp(-2 * total_load * lower_bounds))
    )
    return N_BUCKETS * (integrals * lower_bounds).sum(axis=1) / (1 << _MANTISSA_BITS)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets for each pair of sketches."""
    n_occupied = ((a & b) < _DENSIFIED_FLAG).sum(axis=1)
    n_equal = ((a == b) & (a < _DENSIFIED_FLAG)).sum(axis=1)
    return (n_equal - expected_collisions(size_a, size_b)) / n_occupied, n_occupied


def may_reach_threshold(
    threshold: float, max_miss_rate: float, *registers_and_sizes: str
) -> Column:
    """Check whether a pair may reach `threshold`, with at most `max_miss_rate` false negatives (Chernoff bound)."""

    @arrow_udf("boolean")
    def is_candidate(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        registers = (
            unpack_binary_rows(packed, _REGISTER_DTYPE).reshape(-1, N_BUCKETS)
            for packed in (a, b)
        )
        estimate, n_occupied = estimate_jaccard(
            *registers, size_a.to_numpy(), size_b.to_numpy()
        )
        expected = min(threshold, 1 - 1e-3)
        observed = estimate.clip(1e-9, expected)
        kl_divergence = observed * np.log(observed / expected) + (
            1 - observed
        ) * np.log((1 - observed) / (1 - expected))
        return pa.array(np.exp(-n_occupied * kl_divergence) > max_miss_rate)

    return is_candidate(*registers_and_sizes)
