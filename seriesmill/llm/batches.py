"""Arrow and NumPy helpers for processing a task's texts in size-bounded chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20
BYTES_PER_ROW = 256


def sanitise_text(text_col: str | Column = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def chunk_row_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each totalling at most `limit` plus one row of any size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy() + BYTES_PER_ROW
    return (texts[row_range] for row_range in chunk_row_ranges(sizes, CHUNK_BYTES))


def map_texts(
    text_col: str | Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in chunks of a few megabytes that never split a text."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in pieces(texts)])

    return apply_in_chunks(sanitise_text(text_col))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts, in order. Text i spans `offsets[i]` to `offsets[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray


def compute_offsets(text_indices: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the offsets that delimit each text's items, given the sorted text indices of all items."""
    return np.searchsorted(text_indices, np.arange(n_texts + 1))


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        text_indices,
        compute_offsets(text_indices, len(texts)),
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and digits with spaces, preserving character positions."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]", " ")


def distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (text index, code) pairs as two parallel arrays."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each lookup key by binary search in the sorted `keys`, or `default` if it is missing."""
    if not len(keys):
        return np.full(len(lookup_keys), default)
    indices = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], default)


def pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array, split into rows at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary_rows(rows: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Unpack the output of `pack_binary_rows` into a flat NumPy array, discarding the offsets."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype)
