"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    get,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from seriesmill.functions.arrays import bind
from seriesmill.llm.frames import bisect_largest

# The band plus one carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def common_affix_length(
    a: Column, b: Column, affix_fn: Callable[[Column, Column], Column], limit: Column
) -> Column:
    """Return the common prefix (`affix_fn=F.left`) or suffix (`affix_fn=F.right`) length, capped at `limit`."""
    return bind(
        limit,
        lambda max_length: bisect_largest(
            max_length, lambda n: affix_fn(a, n) == affix_fn(b, n)
        ),
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Compute the edit distance of two character arrays, encoding each distance matrix column as two bit vectors.

    Bit k represents the cell k - max_edits rows below the main diagonal. The `rising` and `falling` fields
    mark vertical deltas of +1 and -1. `edits` tracks the diagonal that ends in the last cell; it never
    decreases, so the remaining steps are no-ops once it exceeds `max_edits`.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    above_matrix_mask = (1 << max_edits) - 1
    length_diff = size(a) - size(b)
    last_diagonal_bit = call_function(
        "shiftleft", lit(1).cast("long"), length_diff + max_edits
    )

    def build_state(
        vertical_pos: Column, vertical_neg: Column, edits: Column
    ) -> Column:
        fields = {
            "rising": vertical_pos.cast("long"),
            "falling": vertical_neg.cast("long"),
            "edits": edits,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def step(state: Column, j: Column) -> Column:
        vertical_pos = state["rising"]
        vertical_neg = state["falling"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_mask = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return _bitwise_or_all(carry_mask, match_mask, vertical_neg).bitwiseAND(
                band_mask
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = _bitwise_or_all(
                vertical_neg, bitwise_not(_bitwise_or_all(diagonal_zero, vertical_pos))
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            return build_state(
                _bitwise_or_all(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    bitwise_not(_bitwise_or_all(shifted_zero, horizontal_pos)),
                ).bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos),
                state["edits"]
                + (diagonal_zero.bitwiseAND(last_diagonal_bit) == 0).cast("int"),
            )

        bit_positions = range(2 * max_edits + 1)
        match_bits = (
            when(get(a, j + (k - max_edits)) == get(b, j), 1 << k).otherwise(0)
            for k in bit_positions
        )
        next_state = bind(
            bind(reduce(add, match_bits), compute_diagonal_zero), compute_next_state
        )
        return when(state["edits"] > max_edits, state).otherwise(next_state)

    initial_state = build_state(
        lit(band_mask - above_matrix_mask), lit(above_matrix_mask), F.abs(length_diff)
    )
    distance = aggregate(
        sequence(lit(0), size(b) - 1), initial_state, step, lambda state: state["edits"]
    )
    return when(size(b) == 0, size(a)).otherwise(distance)


def _split_characters(text: Column) -> Column:
    return when(text == "", array().cast("array<string>")).otherwise(split(text, ""))


def bounded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at `max_edits + 1`, or null if either string is null.

    The common prefix and suffix are stripped before the distance is computed.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}.")
    min_length = least(length(a), length(b))

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = array(
            *(
                substring(text, prefix_len + 1, length(text) - prefix_len - suffix_len)
                for text in (a, b)
            )
        )
        return bind(
            transform(trimmed, _split_characters),
            lambda pair: _banded_distance(pair[0], pair[1], max_edits),
        )

    def compute_distance_after_prefix(prefix_len: Column) -> Column:
        return bind(
            common_affix_length(a, b, F.right, min_length - prefix_len),
            lambda suffix_len: compute_trimmed_distance(prefix_len, suffix_len),
        )

    length_diff = F.abs(length(a) - length(b))
    distance = bind(
        common_affix_length(a, b, F.left, min_length), compute_distance_after_prefix
    )
    return when(length_diff > max_edits, max_edits + 1).when(
        length_diff <= max_edits, distance
    )
