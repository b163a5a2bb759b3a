"""Bounded edit distance check, implemented as a column expression."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    bit_get,
    concat,
    get,
    lit,
    reverse,
    shiftright,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from moodmill.llm.tables import bind

# The diagonal band and its carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def to_char_array(text: Column) -> Column:
    """Split a string into a character array for constant-time indexing."""
    return when(text != "", split(text, "")).otherwise(array())


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(concat(matches, lit([False])), False) - 1).cast("int")


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the number of edits must be between 0 and {MAX_EDITS}")

    def trim_and_reverse(pair: Column) -> Column:
        def drop_prefix(prefix_length: Column) -> Column:
            return transform(
                pair, lambda chars: F.slice(chars, prefix_length + 1, array_size(chars))
            )

        trimmed = bind(common_prefix_length(pair[0], pair[1]), drop_prefix)
        return transform(trimmed, lambda chars: reverse(chars))

    # A common prefix or suffix doesn't affect the distance, and is cheaper to strip than to align.
    trimmed_pair = bind(
        bind(array(to_char_array(left), to_char_array(right)), trim_and_reverse),
        trim_and_reverse,
    )
    return bind(
        trimmed_pair,
        lambda pair: _is_within_banded_distance(pair[0], pair[1], max_edits),
    )


def _is_within_banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two arrays is at most `max_edits`.

    Uses Myers' bit-parallel algorithm with Hyyrö's diagonal band. Two bit vectors hold the positive
    and negative vertical deltas of one column of the DP matrix, for the ``2 * max_edits + 1`` cells
    around the diagonal, and the band shifts down one row per element of `right`. The distance is
    tracked along the diagonal that ends in the last cell, where it never decreases.
    """
    band_width = 2 * max_edits + 1
    length_diff = array_size(left) - array_size(right)

    def to_bit_vector(value: int) -> Column:
        return lit(value).cast("bigint")

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column, column: Column
    ) -> Column:
        fields = {
            "rises": vertical_pos,
            "falls": vertical_neg,
            "distance": distance,
            "column": column,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    band_mask = to_bit_vector((1 << band_width) - 1)
    padding_mask = to_bit_vector((1 << max_edits) - 1)

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def advance(state: Column, char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]

        def get_match_bit(row: int) -> Column:
            is_equal = get(left, state["column"] + (row - max_edits)) == char
            return when(is_equal, to_bit_vector(1 << row)).otherwise(to_bit_vector(0))

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            shifted = shiftright(diagonal_zero, 1)
            return make_state(
                diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    bitwise_nor(shifted, horizontal_pos)
                ),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - bit_get(diagonal_zero, length_diff + max_edits),
                state["column"] + 1,
            )

        diagonal_zero = bind(
            reduce(add, map(get_match_bit, range(band_width))), compute_diagonal_zero
        )
        return when(state["distance"] > max_edits, state).otherwise(
            bind(diagonal_zero, compute_next_state)
        )

    initial_state = make_state(
        band_mask.bitwiseXOR(padding_mask), padding_mask, F.abs(length_diff), lit(0)
    )
    return aggregate(
        right, initial_state, advance, lambda state: state["distance"] <= max_edits
    )
