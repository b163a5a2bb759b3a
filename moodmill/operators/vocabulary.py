"""Exact and approximate (sketch-based) word statistics.

Counts are partially aggregated within each task, so even the most common word shuffles only one
row per task. Except for `count_raw_words`, input posts must have a ``tokens`` column.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from moodmill.functions.ascii import drop_non_ascii
from moodmill.functions.polarity import CLASSES
from moodmill.functions.text import split_on_whitespace
from moodmill.operators.rows import merge_group, stack

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def explode_tokens(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``tokens`` into one ``word`` row per token, keeping `columns`."""
    # With a plain explode, Catalyst infers an empty-array filter that would rerun text cleaning.
    words = posts.select(*columns, explode_outer("tokens").alias("word"))
    return words.filter(col("word").isNotNull())


def count_raw_words(lines: DataFrame) -> DataFrame:
    """Count the raw words in ``line``, then strip non-ASCII characters from them.

    Counts are not merged afterwards: ``caf`` with and without a trailing accented letter yields
    two rows that both read ``caf``.
    """
    return (
        lines.select(explode(split_on_whitespace(col("line"))).alias("written"))
        .groupBy("written")
        .agg(count("*").alias("n"))
        .select(explode(array(drop_non_ascii(col("written")))).alias("word"), "n")
        .filter(col("word") != "")
    )


def count_word_occurrences(posts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n_uses``."""
    return explode_tokens(posts).groupBy("word").agg(count("*").alias("n_uses"))


def count_words(
    posts: DataFrame, subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return each ``word`` with its occurrence count ``n_uses`` and document frequency ``n_posts``.

    If `subsets` maps names to filter conditions on the posts, the counts are computed per subset
    instead, as ``<name>_uses`` and ``<name>_posts``.
    """
    subsets = subsets or {"n": lit(True)}
    # Concatenate each post's tokens with its distinct tokens to get both counts in one pass.
    exploded = posts.select(
        *(condition.alias(f"in_{name}") for name, condition in subsets.items()),
        size("tokens").alias("length"),
        posexplode(concat("tokens", array_distinct("tokens"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = col("position") < col("length")
    counts = [
        count_if(col(f"in_{name}") & is_counted).alias(f"{name}_{suffix}")
        for name in subsets
        for suffix, is_counted in (("uses", is_occurrence), ("posts", ~is_occurrence))
    ]
    return exploded.groupBy("word").agg(*counts)


def get_top_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` words with the highest ``n_uses``, breaking ties lexicographically."""
    return vocabulary.orderBy(desc("n_uses"), "word").limit(limit)


def summarize_top_words(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return one row with a sorted list of the top `limit` words and their token coverage."""
    totals = vocabulary.agg(F.sum("n_uses").alias("all_uses"))
    return (
        get_top_words(vocabulary, limit)
        .unionByName(totals, allowMissingColumns=True)
        .agg(
            sort_array(collect_list("word")).alias("vocabulary"),
            count("word").alias("n_words"),
            try_divide(F.sum("n_uses"), F.sum("all_uses")).alias("coverage"),
        )
    )


def estimate_vocabulary_size(posts: DataFrame) -> DataFrame:
    """Count posts, tokens and approximate distinct words per class and for both classes combined.

    Only HyperLogLog sketches are shuffled, never the words.
    """
    count_cols = ("n_posts", "n_tokens")
    partials = (
        posts.select(
            "polarity", merge_group(), posexplode_outer("tokens").alias("at", "word")
        )
        .groupBy("polarity", "merge_group")
        .agg(
            count_if(coalesce("at", lit(0)) == 0).alias("n_posts"),
            count("word").alias("n_tokens"),
            hll_sketch_agg("word", _REGISTER_BITS).alias("sketch"),
        )
    )

    def build_scope_metrics(name: str, *labels: int) -> dict[str, Column]:
        def mask_by_label(column: str) -> Column:
            return when(col("polarity").isin(*labels), col(column))

        metrics = {
            count_col: F.sum(mask_by_label(count_col)) for count_col in count_cols
        }
        metrics["approx_words"] = hll_sketch_estimate(
            hll_union_agg(mask_by_label("sketch"))
        )
        return {"scope": lit(name)} | {
            key: zeroifnull(value) for key, value in metrics.items()
        }

    class_metrics = [
        build_scope_metrics(str(label), label) for label in CLASSES.values()
    ]
    return stack(
        partials, [*class_metrics, build_scope_metrics("all", *CLASSES.values())]
    )


def estimate_frequent_words(posts: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the words that make up at least `share` of all tokens, using frequent-items sketches.

    There are no false negatives, no word below `share` / 2 is reported, and the error in
    ``approx_uses`` is less than `share` / 4 of all tokens. Memory use and shuffle size are
    independent of the vocabulary size.
    """
    # A sketch that tracks n items has a count error below 2.7 / n of all tokens.
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        explode_tokens(posts, merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("tokens"),
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
        .groupBy(lit("all"))
        .agg(F.sum("tokens").alias("tokens"), expr(top_k_expr).alias("top"))
        .select("tokens", inline_outer("top").alias("word", "approx_uses"))
        .filter(col("approx_uses") >= col("tokens") * (0.75 * share))
        .drop("tokens")
    )
