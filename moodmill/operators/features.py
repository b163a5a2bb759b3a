"""Per-post features: hashed counts, counts over a vocabulary, and word presence."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    when,
)

from moodmill.functions import text
from moodmill.operators.cleaning import rewrite
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import number_rows

HASH_BUCKETS = 1 << 18


def with_hashed_counts(posts: DataFrame) -> DataFrame:
    """Add ``features``, a sparse vector of the term frequencies of ``tokens`` per hash bucket."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=HASH_BUCKETS
    )
    words = posts.withColumn("words", text.lowercase_tokens(col("tokens")))
    return hashing_tf.transform(words).drop("words")


def explode_features(index_col: str, value_col: str) -> Column:
    """Explode the sparse ``features`` vector into one row per stored entry."""
    vector = unwrap_udt("features")
    return inline(arrays_zip(vector["indices"], vector["values"])).alias(
        index_col, value_col
    )


def scale_features(posts: DataFrame, weights: np.ndarray, output_col: str) -> DataFrame:
    """Add `output_col`, the element-wise product of ``features`` and `weights`, kept sparse."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="features", outputCol=output_col
    )
    return scaler.transform(posts)


def with_linear_score(
    posts: DataFrame, weights: np.ndarray, intercept: float, output_col: str
) -> DataFrame:
    """Add `output_col`: `intercept` plus the dot product of ``features`` and `weights`."""
    products = unwrap_udt(output_col)["values"]
    score = aggregate(products, lit(0.0), lambda acc, x: acc + x) + float(intercept)
    return scale_features(posts, weights, output_col).withColumn(output_col, score)


def with_alphanumeric_terms(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``tokens``: the ASCII alphanumeric terms of the lowercased raw text, minus stop words."""
    steps = [
        lambda tweet: text.find_all(lower(tweet), r"\p{Alnum}+"),
        lambda terms: text.remove_tokens(terms, stop_words),
    ]
    return rewrite(posts, "tweet", "tokens", steps)


def count_terms_per_post(posts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per post and ``term``, with its count ``n``.

    Counts come from run-length encoding each post's sorted tokens, which avoids a shuffle.
    """
    terms, ends = col("terms"), col("ends")
    run_ends = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i + 1)), i + 1)
    )
    runs = transform(
        ends,
        lambda end, i: struct(
            get(terms, end - 1).alias("term"),
            (end - coalesce(get(ends, i - 1), lit(0))).cast("bigint").alias("n"),
        ),
    )
    return (
        posts.select(*key, sort_array("tokens").alias("terms"))
        .withColumn("ends", array_compact(run_ends))
        .select(*key, inline(runs))
    )


def index_terms(posts: DataFrame) -> DataFrame:
    """Return each distinct token as ``term``, with a 0-based ``term_index`` in code point order."""
    terms = posts.select(explode("tokens").alias("term")).distinct()
    numbered = number_rows(terms, ["term"], "position")
    return numbered.select("term", (col("position") - 1).alias("term_index"))


def build_presence_features(
    posts: DataFrame,
    key: Sequence[str],
    vocabulary: DataFrame,
    n_words: int,
    size_bytes: int | None = None,
) -> DataFrame:
    """Return the vocabulary words ``present`` in each post, with absent and unknown word counts.

    This is a sparse representation of one binary feature for each of the `n_words` words.
    `size_bytes` is the size of the vocabulary table, if known.
    """
    words = posts.select(*key, explode_outer(array_distinct("tokens")).alias("word"))
    known_words = vocabulary.select("word", lit(True).alias("known"))
    return (
        join_lookup(words, known_words, "word", size_bytes, costly=True)
        .groupBy(*key)
        .agg(
            sort_array(collect_list(when(col("known"), col("word")))).alias("present"),
            (n_words - count("known")).alias("n_absent"),
            (count("word") - count("known")).alias("n_unknown"),
        )
    )
