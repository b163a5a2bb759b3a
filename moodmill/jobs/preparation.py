"""Jobs that prepare labelled posts for modelling: splits, vocabularies, weights and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from moodmill.functions.polarity import has_training_label
from moodmill.models.hashed_bayes import save_idf
from moodmill.models.labels import index_labels
from moodmill.models.tfidf import DEFAULT_VOCABULARY_SIZE, TfIdf, with_terms
from moodmill.operators import features
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.joins import join_lookup, estimate_table_bytes
from moodmill.operators.sampling import DEFAULT_SEED, split_exact, split_random
from moodmill.operators.vocabulary import count_words
from moodmill.sources import inputs
from moodmill.storage.runs import Run, materialize, publish


def _load_training_tokens(
    spark: SparkSession, posts: str, stop_words: str
) -> DataFrame:
    train_df = inputs.read_posts_repartitioned(spark, posts).filter(
        has_training_label()
    )
    return with_tokens(train_df, inputs.read_stop_words(spark, stop_words))


def split_posts(
    spark: SparkSession,
    posts: str,
    output: str,
    holdout_fraction: float = 0.3,
    exact: bool = False,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Randomly split posts into training and holdout partitions of approximate or `exact` size."""
    split_fn = split_exact if exact else split_random
    split_df = split_fn(
        inputs.read_posts(spark, posts), ["row_no"], holdout_fraction, seed
    )
    holdout = col("holdout")
    with publish(spark, output) as run:
        run.write_table(
            "posts",
            split_df,
            "holdout",
            training=count_if(~holdout),
            holdout=count_if(holdout),
        )
    return run


def build_vocabulary(
    spark: SparkSession, posts: str, stop_words: str, output: str
) -> Run:
    """Build a vocabulary with token frequencies from the cleaned training posts."""
    words = count_words(_load_training_tokens(spark, posts, stop_words))
    with publish(spark, output) as run:
        run.write_table(
            "vocabulary", words, n_words=count("*"), n_bytes=estimate_table_bytes(words)
        )
    return run


def learn_idf(spark: SparkSession, posts: str, stop_words: str, output: str) -> Run:
    """Compute and save the inverse document frequency of each hash bucket for later scoring."""
    with publish(spark, output) as run:
        save_idf(run, _load_training_tokens(spark, posts, stop_words))
    return run


def number_labels(spark: SparkSession, posts: str, output: str) -> Run:
    """Index the labels by frequency and save the label table as CSV."""
    with publish(spark, output) as run:
        classes = run.write_table(
            "classes", index_labels(inputs.read_posts(spark, posts))
        )
        run.write_csv("labels", classes.drop("n_posts"))
    return run


def fit_count_vectors(run: Run, posts: str, stop_words: str) -> DataFrame:
    """Write the indexed ``vocabulary`` of the raw posts to `run`; return term counts per post."""
    tokenized = features.with_alphanumeric_terms(
        inputs.read_posts_repartitioned(run.spark, posts),
        inputs.read_stop_words(run.spark, stop_words),
    )
    tokenized = materialize(tokenized.select("row_no", "tokens"))
    indexed = features.index_terms(tokenized)
    vocabulary = run.write_table(
        "vocabulary", indexed, n_terms=count("*"), n_bytes=estimate_table_bytes(indexed)
    )
    term_counts = features.count_terms_per_post(tokenized, ["row_no"])
    vectors = join_lookup(
        term_counts, vocabulary, "term", run.summary["n_bytes"], costly=True
    )
    return vectors.select("row_no", "term", "term_index", "n")


def build_count_vectors(
    spark: SparkSession, posts: str, stop_words: str, output: str
) -> Run:
    """Index all alphanumeric terms in the raw posts and count them per post."""
    with publish(spark, output) as run:
        run.write_table("vectors", fit_count_vectors(run, posts, stop_words))
    return run


def fit_tfidf(
    run: Run, posts: str, stop_words: str, terms: int
) -> tuple[TfIdf, DataFrame]:
    """Fit TF-IDF and write its ``vocabulary`` to `run`; return the model and tokenized posts."""
    train_df = inputs.read_posts_repartitioned(run.spark, posts).filter(
        has_training_label()
    )
    tokenized = with_terms(train_df, inputs.read_stop_words(run.spark, stop_words))
    tokenized = materialize(tokenized.select("row_no", "polarity", "tokens"))
    model = TfIdf.fit(tokenized, terms)
    run.write_table("vocabulary", model.vocabulary(run.spark).coalesce(1))
    return model, tokenized


def build_tfidf_vectors(
    spark: SparkSession,
    posts: str,
    stop_words: str,
    output: str,
    terms: int = DEFAULT_VOCABULARY_SIZE,
) -> Run:
    """Build a unit-length TF-IDF vector over the most frequent terms for each training post."""
    with publish(spark, output) as run:
        model, tokenized = fit_tfidf(run, posts, stop_words, terms)
        run.write_table("vectors", model.weights(tokenized, ["row_no"]))
    return run
