"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source enqueues its documents in a random order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including the document, divided by the source's target.
Sorting all queues by finish time interleaves the sources in proportion to their targets, so every
prefix of the result is a fair mix. The result is truncated at the total word budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.llm.tables import (
    MaterializedTable,
    document_key,
    deduplicate_by_key,
    store,
    text_or_empty,
    with_exclusive_prefix_sums,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    return lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to `default`."""

    def add_case(acc: Column, name: str | None) -> Column:
        return when(col("source").eqNullSafe(name), float(weights[name])).otherwise(acc)

    return reduce(add_case, weights, lit(float(default)))


@dataclass(frozen=True)
class MixPlan:
    """The document copies selected for a mix. Created by `plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    targets: MaterializedTable
    taken: MaterializedTable

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words the row contributes to the mix, including repeats.
        """
        copy_counts = self.taken.rows.groupBy("row_no").count()
        joined = self.sizes.join(self.targets.lookup, "origin").join(
            copy_counts, "row_no", "left"
        )
        words_taken = (zeroifnull("count") * col("size")).alias("taken")
        return joined.select(
            "key.doc_id", "size", "source_size", "target", words_taken, "origin.source"
        )

    def documents(self, position: str | None = None) -> DataFrame:
        """Return one row per selected copy, with all input columns.

        If `position` is set, a column of that name holds the copy's word offset in the mix. The
        output is not sorted; order by that column to get the fair queueing order.
        """
        df = deduplicate_by_key(self.docs, document_key("source"), self.sizes)
        df = df.join(self.taken.lookup, "key")
        if position:
            df = df.withColumn("row", col("row").withField(position, col("position")))
        return df.select("row.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the total word count, allocated to sources by `weight`.

    `weight` is an expression over ``source`` and its zero-based ``rank`` by name. Each target is
    capped at `max_epochs` times the source's word count, and any excess is redistributed to the
    other sources by weight. A document repeats only after every document in its source has been
    selected. The mix ends within one document of the budget, and each source within one of its own
    documents of its target. The result is deterministic for the same rows and `seed`, regardless of
    physical layout.

    Words are delimited by ASCII whitespace. Null or blank texts have no words and are never
    selected. A null source is treated like any other, and sources without a positive weight get no
    budget. Duplicate rows and rows with null ids count as separate documents. Other columns are
    ignored, and empty input produces no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget can't be negative, and there must be at least one epoch"
        )
    sizes = docs.select(
        document_key("source").alias("key"),
        struct("source").alias("origin"),
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size"),
        monotonically_increasing_id().alias("row_no"),
    )
    sizes = store(sizes, words=zeroifnull(F.sum("size")))
    budget = budget_share * sizes.figures["words"]
    targets = store(_allocate_budget(sizes.rows, weight, budget, max_epochs))
    queued = _compute_finish_times(sizes.rows, targets, max_epochs, seed)
    sort_keys = ["finish", "origin"]
    merged = with_exclusive_prefix_sums(
        store(queued).rows, sort_keys, position=col("size")
    )
    selected = merged.filter(col("position") + col("size") <= budget)
    return MixPlan(
        docs, sizes.rows, targets, store(selected.select("key", "row_no", "position"))
    )


def _allocate_budget(
    sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``words_before`` (in name order) and ``target``.

    Uses water-filling: a target is the source's weight times a common level, capped at its limit.
    Each candidate level assumes that the first k sources to saturate are at their limits and the
    others share the remaining budget. Every candidate is a lower bound on the true level and the
    correct k attains it, so the true level is the maximum.
    """
    size = col("source_size")
    sources = store(
        sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ).rows
    sources = with_exclusive_prefix_sums(
        sources, [_source_name_order()], rank=lit(1), words_before=size
    )
    sources = sources.withColumn("source", col("origin.source")).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "limit": size * max_epochs,
        }
    )
    weight, limit = col("weight"), col("limit")
    sources = store(sources, limits=zeroifnull(F.sum(when(weight > 0, limit))))
    candidates = with_exclusive_prefix_sums(
        sources.rows.filter(weight > 0),
        [(limit / weight).desc(), "rank"],
        freer_weights=weight,
        freer_limits=limit,
    )
    allocated = sources.figures["limits"] - col("freer_limits") - limit
    level = candidates.agg(
        F.max((budget - allocated) / (col("freer_weights") + weight))
    ).first()[0]
    target = least(limit.cast("double"), weight * (level or 0.0))
    return sources.rows.select(
        "origin", "source_size", "words_before", target.alias("target")
    )


def _source_name_order() -> Column:
    return col("origin.source").asc_nulls_last()


def _compute_finish_times(
    sizes: DataFrame, targets: MaterializedTable, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the virtual ``finish`` time of each copy starting before its source's target is met.

    One prefix sum runs over all queues concatenated, so a large source is spread across many tasks.
    """
    epoch = explode(sequence(lit(1), lit(max_epochs)))
    copies = sizes.filter(col("size") > 0).withColumn("epoch", epoch)
    copies = copies.withColumn("draw", xxhash64("key", "epoch", lit(seed)))
    sort_keys = [_source_name_order(), "epoch", "draw", "key", "row_no"]
    copies = with_exclusive_prefix_sums(copies, sort_keys, queued=col("size"))
    start_offset = col("queued") - col("words_before") * max_epochs
    finish_time = (start_offset + col("size")) / col("target")
    return (
        copies.join(targets.lookup, "origin")
        .filter(start_offset < col("target"))
        .select("key", "row_no", "origin", "size", finish_time.alias("finish"))
    )
