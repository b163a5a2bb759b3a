"""Line sketches that cheaply filter out most pairs exceeding an edit distance threshold.

Each filter uses a lower bound on the edit distance, so there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_count,
    call_function,
    col,
    get,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)

from moodmill.llm.edit_distance import to_char_array

# Two-bit counters packed into a 64-bit word: low bits in one half, high bits in the other.
_NUM_COUNTERS = 32


def with_sketches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add a ``sketch`` struct, which includes ``place``, and a ``readings`` array per ``line``.

    ``readings`` partitions the alphabet into ``2 * max_edits + 1`` classes and holds a hash of the
    line's subsequence in each class. An edit affects at most two classes, so near duplicates share
    at least one hash.
    """
    codes = col("codes")
    n_classes = 2 * max_edits + 1
    subsequence_hashes = transform(
        sequence(lit(0), lit(n_classes - 1)),
        lambda class_id: F.hash(
            class_id, F.filter(codes, lambda code: code % n_classes == class_id)
        ),
    )
    sketch = struct(
        "place",
        array_size(codes).alias("length"),
        _bigram_parities(codes).alias("pairs"),
        _character_counts(codes).alias("characters"),
    )
    code_points = transform(
        to_char_array(col("line")), lambda character: F.ascii(character)
    )
    encoded = lines.withColumn("codes", code_points)
    return encoded.withColumns({"sketch": sketch, "readings": subsequence_hashes}).drop(
        "codes"
    )


def is_candidate_pair(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the lines with these sketches could be within `max_edits` of each other.

    A substitution changes up to two character counts and four bigram counts. An insertion or
    deletion changes one fewer of each, but also changes the length.
    """
    length_diff = F.abs(left["length"] - right["length"])

    def count_changes(field: str) -> Column:
        return bit_count(left[field].bitwiseXOR(right[field])) + length_diff

    return (
        (count_changes("pairs") <= 4 * max_edits)
        & (count_changes("characters") <= 2 * max_edits)
        & (length_diff <= max_edits)
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _bigram_parities(codes: Column) -> Column:
    """Hash character bigrams into 64 buckets and return a bitmask of those with an odd count."""
    bits = transform(codes, lambda code, i: _bit_mask(F.hash(code, get(codes, i + 1))))
    return aggregate(bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseXOR(bit))


def _character_counts(codes: Column) -> Column:
    """Count characters per class modulo 4, Gray-coded so that each increment flips one bit."""

    def increment(counters: Column, bit: Column) -> Column:
        carry = shiftleft(counters.bitwiseAND(bit), _NUM_COUNTERS)
        return counters.bitwiseXOR(bit).bitwiseXOR(carry)

    def to_gray_code(counters: Column) -> Column:
        return counters.bitwiseXOR(shiftrightunsigned(counters, _NUM_COUNTERS))

    bits = transform(codes, lambda code: _bit_mask(code.bitwiseAND(_NUM_COUNTERS - 1)))
    return aggregate(bits, lit(0).cast("bigint"), increment, to_gray_code)
