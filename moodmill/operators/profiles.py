"""Summaries of posts by label, author, hashtag and confidence."""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    lower,
    percentile_approx,
    row_number,
    struct,
    transform,
    when,
)

from moodmill.functions.polarity import POLARITIES, polarity_counts
from moodmill.operators.rows import merge_group, alias_columns

# A quantile's relative rank error is below 2 / _QUANTILE_POINTS.
_QUANTILE_POINTS = 1000


def class_distribution(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``polarity``, overall and for each of `tables`, ranked by frequency."""
    combined = reduce(
        DataFrame.unionByName,
        (
            df.select("polarity", lit(name).alias("table"))
            for name, df in tables.items()
        ),
    )
    table_counts = [
        count_if(col("table") == name).alias(f"n_{name}") for name in tables
    ]
    return (
        combined.filter(col("polarity").isNotNull())
        .groupBy("polarity")
        .agg(count("*").alias("n"), *table_counts)
        .withColumn("place", row_number().over(Window.orderBy(desc("n"), "polarity")))
    )


def profile_authors(posts: DataFrame) -> DataFrame:
    """Summarize predicted sentiment and the most frequent word in ``tokens`` per ``screen_name``.

    Each post is exploded into one row per token, plus a row with a null word that carries its
    prediction. Both summaries then come from one scan with no join, and grouping by word first
    reduces skew from high-volume authors.
    """
    word, n = col("word"), col("n")
    predicted, probability = (
        when(word.isNull(), col(name)) for name in ("predicted", "probability")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    n_posts = count_where(word.isNull())
    sentiment_counts = {
        f"n_{name}": count_where(col("predicted") == label)
        for name, label in POLARITIES.items()
    }
    return (
        posts.filter(col("screen_name").isNotNull())
        .withColumn("word", explode(concat("tokens", array(lit(None)))))
        .groupBy("screen_name", "word", predicted.alias("predicted"))
        .agg(count("*").alias("n"), F.sum(probability).alias("probability"))
        .groupBy("screen_name")
        .agg(
            n_posts.alias("n_posts"),
            *alias_columns(sentiment_counts),
            (F.sum("probability") / n_posts).alias("mean_probability"),
            F.min(when(word.isNotNull(), struct(-n, word)))["word"].alias("top_word"),
        )
    )


def profile_hashtags(posts: DataFrame) -> DataFrame:
    """Count posts, authors and predicted sentiments for each lowercased entry of ``hashtags``."""
    tags = array_distinct(transform("hashtags", lambda tag: lower(tag)))
    return (
        posts.select("screen_name", "predicted", explode(tags).alias("hashtag"))
        .filter(col("hashtag") != "")
        .groupBy("hashtag")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("screen_name").alias("n_authors"),
            *polarity_counts(col("predicted")),
        )
    )


def confidence_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of ``probability`` for each ``best`` class.

    Each merge group is summarized as evenly spaced quantile points of equal weight. The final
    quantiles are computed from those points, whose number is independent of the input size.
    """
    quantile_levels = [(i + 0.5) / _QUANTILE_POINTS for i in range(_QUANTILE_POINTS)]
    points = percentile_approx(
        "probability", lit(np.array(quantile_levels)), 2 * _QUANTILE_POINTS
    )
    class_window = Window.partitionBy("best")
    total_weight = F.sum("n").over(class_window)
    cumulative_pct = 100 * F.sum("n").over(class_window.orderBy("point")) / total_weight
    return (
        scored.select("best", "probability", merge_group())
        .groupBy("best", "merge_group")
        .agg(count("*").alias("n"), points.alias("points"))
        .select("best", "n", explode_outer("points").alias("point"))
        .withColumns(
            {
                "reached": cumulative_pct,
                "n_posts": (total_weight / _QUANTILE_POINTS).cast("bigint"),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("reached") >= col("pct"))
        .groupBy("best", "pct", "n_posts")
        .agg(F.min("point").alias("probability"))
    )
