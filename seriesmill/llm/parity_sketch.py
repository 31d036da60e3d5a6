"""Compute a lower bound on edit distance from a sketch of a few 64-bit words per string.

Each bit stores the parity of the number of characters, or character bigrams, that hash to it. An edit removes
and adds at most one character and two bigrams each, so it flips at most two character bits and four bigram bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    bit_xor,
    call_function,
    col,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    split,
    struct,
    when,
)

_PAIR_WORDS = [f"pairs_{i}" for i in range(4)]


def _bit_mask(hash_value: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63))


def build_parity_sketches(strings: DataFrame) -> DataFrame:
    """Compute the parity `sketch` of each `text`, keyed by `id`, which must be unique."""
    characters = col("characters")
    next_characters = F.slice(characters, 2, size(characters)).alias("following")
    char_arrays = strings.select("id", split("text", "").alias("characters"))
    bigrams = char_arrays.select(
        "id",
        inline(arrays_zip(characters, next_characters)).alias("character", "following"),
    )
    bigram_hash = F.hash("character", "following")
    word_index = pmod(shiftright(bigram_hash, 6), lit(len(_PAIR_WORDS)))
    bigram_parities = (
        bit_xor(when(word_index == i, _bit_mask(bigram_hash)).otherwise(0)).alias(name)
        for i, name in enumerate(_PAIR_WORDS)
    )
    char_parity = bit_xor(_bit_mask(F.ascii("character"))).alias("characters")
    return bigrams.groupBy("id").agg(
        struct(char_parity, *bigram_parities).alias("sketch")
    )


def may_be_within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Compare two sketches, returning false only if their strings are more than `max_edits` edits apart."""

    def hamming_distance(*fields: str) -> Column:
        return sum(bit_count(a[field].bitwiseXOR(b[field])) for field in fields)

    return (hamming_distance("characters") <= 2 * max_edits) & (
        hamming_distance(*_PAIR_WORDS) <= 4 * max_edits
    )
