"""Deterministic sampling and holdout splits.

Rows are selected by a seeded hash of their key. Results are therefore independent of row order
and partitioning, stable across task retries, and computed without shuffling the rows.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

_BITS_PER_PASS = 12
_SORTABLE_ROWS = 50_000


def _sampling_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key columns. `salt` keeps a split independent of a sample with the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def _bernoulli_condition(key_hash: Column, probability: float) -> Column:
    return shiftrightunsigned(key_hash, 11) < int(min(probability, 1) * 2**53)


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the holdout fraction must lie between 0 and 1, not {fraction}"
        )


def _check_size(size: int) -> None:
    if size < 0:
        raise ValueError(f"the sample size must not be negative, but is {size}")


def in_sample(
    key: Sequence[str], size: int, total: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a condition that selects about `size` of `total` rows, or all rows if `size` is 0.

    With the same seed, smaller samples are subsets of larger ones.
    """
    _check_size(size)
    if size == 0 or size >= total:
        return lit(True)
    return _bernoulli_condition(_sampling_hash(key, seed, "sample"), size / total)


def sample_approx(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample of about `size` rows. A size of 0 keeps every row."""
    return rows.filter(in_sample(key, size, rows.count(), seed)) if size else rows


def samples_by_size(
    rows: DataFrame, key: Sequence[str], sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute `sample_approx` for several sizes in one scan, labeled by ``sample_size``."""
    total = rows.count()
    size_labels = [when(in_sample(key, size, total, seed), size) for size in sizes]
    return rows.select(explode(array(*size_labels)).alias("sample_size"), "*").filter(
        col("sample_size").isNotNull()
    )


def sample_exact(
    rows: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer or `size` is 0. Keys must be unique."""
    _check_size(size)
    if size == 0:
        return rows
    return rows.filter(
        _lowest_hashes_condition(
            rows, key, _sampling_hash(key, seed, "sample"), lambda total: size
        )
    )


def split_random(
    rows: DataFrame, key: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark each key as ``holdout`` with probability `fraction`. A key's rows share one split."""
    _check_fraction(fraction)
    return rows.withColumn(
        "holdout", _bernoulli_condition(_sampling_hash(key, seed, "split"), fraction)
    )


def split_exact(
    rows: DataFrame, key: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark exactly `fraction` of the rows, rounded up, as ``holdout``. Keys must be unique."""
    _check_fraction(fraction)
    exact_fraction = Fraction(str(fraction))
    key_hash = _sampling_hash(key, seed, "split")
    is_holdout = _lowest_hashes_condition(
        rows, key, key_hash, lambda total: math.ceil(total * exact_fraction)
    )
    return rows.withColumn("holdout", is_holdout)


def _lowest_hashes_condition(
    rows: DataFrame,
    key: Sequence[str],
    key_hash: Column,
    get_target_count: Callable[[int], int],
) -> Column:
    """Return a condition selecting the `get_target_count(row count)` rows with the lowest hashes.

    Uses radix selection: histograms of the leading hash bits narrow down the cutoff row until few
    enough candidates remain to sort. Each pass reads only the key columns, and three passes are
    enough for a quadrillion rows.
    """
    sort_key = struct(key_hash.alias("ticket"), *key)
    candidates = rows.select(sort_key.alias("entry"))
    rank = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("entry.ticket", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rank is None:
            total = sum(size for _, size in histogram)
            rank = get_target_count(total)
            if not 0 < rank < total:
                return lit(rank > 0)
        for bucket, size in histogram:
            if rank <= size:
                break
            rank -= size
        candidates = candidates.filter(prefix == bucket)
        if size <= _SORTABLE_ROWS:
            break
    cutoff = candidates.orderBy("entry").offset(rank - 1).first().entry
    return sort_key <= struct(*map(lit, cutoff)).cast(
        candidates.schema["entry"].dataType
    )
