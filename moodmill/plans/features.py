"""Queries that build vocabularies and extract model features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.jobs import preparation
from moodmill.models.labels import read_label_table
from moodmill.operators import features, vocabulary
from moodmill.operators.cleaning import with_tokens
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import (
    read_test_posts,
    labeled_posts,
    stop_words,
    table,
    get_training_paths,
    read_training_tokens,
)
from moodmill.plans.sql_parts import TRAINING
from moodmill.storage.folders import create_scratch_folder
from moodmill.storage.runs import create_scratch_run


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct training token with its occurrence count and document frequency."""
    run = preparation.build_vocabulary(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["vocabulary"]


VOCABULARY_SQL = f"""
SELECT word, count(*) AS n_uses, count(DISTINCT row_no) AS n_posts
FROM (SELECT row_no, unnest(tokens) AS word FROM {sql_parts.tokenized(TRAINING)}) GROUP BY word
"""


def top_vocabulary_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,500 most frequent words as an array, with their corpus coverage."""
    return vocabulary.summarize_top_words(
        vocabulary.count_word_occurrences(read_training_tokens(spark, data_dir)), 2500
    )


TOP_VOCABULARY_SQL = f"""
WITH words AS MATERIALIZED ({VOCABULARY_SQL})
SELECT coalesce(list(word ORDER BY word), []) AS vocabulary, count(*) AS n_words,
       sum(n_uses) / (SELECT sum(n_uses) FROM words) AS coverage
FROM (SELECT * FROM words ORDER BY n_uses DESC, word LIMIT 2500)
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words, per class and overall."""
    return vocabulary.estimate_vocabulary_size(read_training_tokens(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that account for at least 0.1% of all tokens."""
    return vocabulary.estimate_frequent_words(
        read_training_tokens(spark, data_dir), share=0.001
    )


def presence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vocabulary words present in each test post and the number absent."""
    run = preparation.build_vocabulary(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    posts = with_tokens(read_test_posts(spark, data_dir), stop_words(spark, data_dir))
    return features.build_presence_features(
        posts,
        ["row_no"],
        run.tables["vocabulary"],
        run.summary["n_words"],
        run.summary["n_bytes"],
    )


PRESENCE_FEATURES_SQL = f"""
WITH words AS MATERIALIZED ({VOCABULARY_SQL}),
held AS (SELECT row_no, unnest(list_distinct(tokens)) AS word
         FROM {sql_parts.tokenized("test_posts")})
SELECT row_no, coalesce(list(word ORDER BY word) FILTER (n_uses > 0), []) AS present,
       (SELECT count(*) FROM words) - count(n_uses) AS n_absent,
       count(word) - count(n_uses) AS n_unknown
FROM test_posts LEFT JOIN held USING (row_no) LEFT JOIN words USING (word) GROUP BY row_no
"""


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's term counts per non-empty hash bucket."""
    posts = with_tokens(labeled_posts(spark, data_dir), stop_words(spark, data_dir))
    return (
        features.with_hashed_counts(posts)
        .select("row_no", features.explode_features("bucket", "n"))
        .withColumn("n", col("n").cast("bigint"))
    )


HASHED_COUNTS_SQL = (
    f"SELECT * FROM {sql_parts.bucket_counts('labeled_posts', 'row_no')}"
)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's alphanumeric term counts with their vocabulary indexes."""
    return preparation.fit_count_vectors(
        create_scratch_run(spark), *get_training_paths(data_dir)
    )


COUNT_VECTORS_SQL = """
SELECT row_no, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n
FROM (SELECT row_no, unnest(regexp_extract_all(lower(tweet), '[a-z0-9]+')) AS term
      FROM labeled_posts)
WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY row_no, term
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each hash bucket that occurs in the training set."""
    run = preparation.learn_idf(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["idf"].select("bucket", "n_posts", "idf")


IDF_WEIGHTS_SQL = f"""
SELECT bucket, count(*) AS n_posts,
       ln(((SELECT count(*) FROM {TRAINING}) + 1) / (count(*) + 1)) AS idf
FROM {sql_parts.bucket_counts(TRAINING, "row_no")} GROUP BY bucket
"""


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per training post over the 2,500 most frequent terms."""
    model, posts = preparation.fit_tfidf(
        create_scratch_run(spark), *get_training_paths(data_dir), 2500
    )
    return model.weights(posts, ["row_no"])


TFIDF_VECTORS_SQL = rf"""
WITH counts AS MATERIALIZED (
    SELECT row_no, term, count(*) AS n
    FROM (SELECT row_no, unnest(regexp_extract_all({sql_parts.lightly_cleaned_text()}, '[\pL\pN_]+')) AS term
          FROM {sql_parts.with_stop_list(TRAINING)})
    WHERE length(term) >= 2 GROUP BY ALL),
terms AS (
    SELECT term, ln(((SELECT count(*) FROM {TRAINING}) + 1) / (count(*) + 1)) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 2500)
SELECT row_no, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY row_no)) AS weight
FROM counts JOIN terms USING (term)
"""


def label_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by frequency, then read back the saved index with per-label post counts."""
    run = preparation.number_labels(
        spark, table(data_dir, "labeled_posts"), create_scratch_folder(spark)
    )
    return read_label_table(run).join(
        run.tables["classes"], ["label_id", "label_predicted"]
    )


LABEL_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, polarity::VARCHAR) - 1)::DOUBLE AS label_id,
       polarity AS label_predicted, count(*) AS n_posts
FROM labeled_posts WHERE polarity IS NOT NULL GROUP BY polarity
"""
