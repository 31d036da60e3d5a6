"""Encode full texts to token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from itertools import batched, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from seriesmill.llm.batches import pack_binary_rows, map_texts, split_words

# Maximum number of words whose token ids are cached per worker process (about 170 MB).
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256
_SEPARATOR = "~"

# Normalizers that never cross whitespace boundaries, and pre-tokenizers that split on whitespace and drop it.
_LOCAL_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the full text."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        splitter in _WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _encode_each(
    tokenizer: Tokenizer, texts: list[str], dtype: np.dtype
) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, dtype).tobytes() for encoding in encodings]


def _encode_words(
    tokenizer: Tokenizer, words: list[str], dtype: np.dtype
) -> list[bytes]:
    """Like `_encode_each`, but join each batch of words into one text and split the ids on the separator token."""
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    if len(separator_ids) != 1:
        return _encode_each(tokenizer, words, dtype)
    encoded = []
    for batch in batched(words, _WORDS_PER_CALL):
        (ids,) = _encode_each(tokenizer, [f" {_SEPARATOR} ".join(batch)], dtype)
        split_offsets = (
            np.flatnonzero(np.frombuffer(ids, dtype) == separator_ids[0])
            * dtype.itemsize
        ).tolist()
        if len(split_offsets) == len(batch) - 1:
            encoded += [
                ids[a + dtype.itemsize : b]
                for a, b in pairwise([-dtype.itemsize, *split_offsets, len(ids)])
            ]
        else:
            encoded += _encode_each(tokenizer, list(batch), dtype)
    return encoded


def _encode_by_word(
    tokenizer: Tokenizer, word_cache: dict[str, bytes], texts: pa.Array, dtype: np.dtype
) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    encoded = list(map(word_cache.get, vocabulary))
    uncached_indices = [index for index, ids in enumerate(encoded) if ids is None]
    new_words = vocabulary[uncached_indices].tolist()
    new_ids = _encode_words(tokenizer, new_words, dtype)
    for index, ids in zip(uncached_indices, new_ids):
        encoded[index] = ids
    word_cache.update(
        islice(zip(new_words, new_ids), _WORD_CACHE_SIZE - len(word_cache))
    )

    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // dtype.itemsize
    word_sizes = sizes[words.codes]
    word_starts = np.cumulative_sum(word_sizes, include_initial=True)
    shifts = (np.cumsum(sizes) - sizes)[words.codes] - word_starts[:-1]
    ids = np.frombuffer(b"".join(encoded), dtype)[
        np.repeat(shifts, word_sizes) + np.arange(word_starts[-1])
    ]
    return pack_binary_rows(ids, word_starts[words.offsets])


class TextEncoder:
    """Encode texts with a tokenizer file read on the driver and broadcast to executors. Never pads or truncates.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached,
    which produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        config_json = json.dumps(config)
        self.n_ids = max(Tokenizer.from_str(config_json).get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._by_word = encodes_words_independently(config)
        # Workers reuse broadcast values across tasks, so the tokenizer and word cache are stored in one.
        self._state = spark.sparkContext.broadcast({"source": config_json, "words": {}})

    def ids(self, text: str | Column) -> Column:
        """Return token ids, without special tokens, as the bytes of a `dtype` array. Null is treated as empty."""
        broadcast_state = self._state
        by_word = self._by_word
        dtype = self.dtype

        def encode(texts: pa.Array) -> pa.Array:
            state = broadcast_state.value
            if "tokenizer" not in state:
                # Spark already runs one task per core.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                state["tokenizer"] = Tokenizer.from_str(state["source"])
            if by_word:
                return _encode_by_word(state["tokenizer"], state["words"], texts, dtype)
            return pa.array(
                _encode_each(state["tokenizer"], texts.to_pylist(), dtype), pa.binary()
            )

        return map_texts(text, encode, "binary")
