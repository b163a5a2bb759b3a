"""Jobs that train sentiment models and evaluate them on a holdout set.

A job's `output` is also the location from which the scoring jobs load its model.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_divide

from moodmill.functions.polarity import (
    DEFAULT_THRESHOLD,
    validate_threshold,
    has_training_label,
)
from moodmill.jobs.loading import ingest_archives, write_parsed_rows
from moodmill.jobs.preparation import fit_tfidf
from moodmill.jobs.scoring import write_predictions, write_evaluation_reports
from moodmill.models.hashed_bayes import HashedBayes, save_idf
from moodmill.models.tfidf import (
    DEFAULT_VOCABULARY_SIZE,
    Forest,
    TfIdf,
    TfIdfClassifier,
    WeightedBayes,
)
from moodmill.models.tuning import cross_validate
from moodmill.models.word_bayes import WordBayes
from moodmill.operators import sampling
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.rows import create_small_dataframe, ensure_parallelism
from moodmill.operators.sampling import DEFAULT_SEED
from moodmill.sources import inputs
from moodmill.sources.archives import GOOD, LINE_KEY, READABLE, REJECTED
from moodmill.sources.delimited import POST_COLUMNS, parse_labeled_posts
from moodmill.storage import folders
from moodmill.storage.runs import Run, get_latest_run, publish

# Name prefix of the archive members that contain training posts.
TRAINING_MEMBER_PREFIX = "training"


def _split_train_holdout(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flagged_df.filter(~col("holdout")), flagged_df.filter("holdout")


def _write_holdout_results(
    run: Run, train_df: DataFrame, scored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Write the train/holdout assignment of each row, with predictions for the holdout rows."""
    scored_df = scored_df.withColumnRenamed("best", "predicted").withColumn(
        "holdout", lit(True)
    )
    prediction_cols = [
        name for name in ("predicted", "probability") if name in scored_df.columns
    ]
    base_cols = [*key_cols, "polarity", "holdout"]
    holdout_df = scored_df.select(*base_cols, *prediction_cols)
    return write_predictions(
        run,
        holdout_df.unionByName(train_df.select(*base_cols), allowMissingColumns=True),
    )


def train_hashed_model(
    spark: SparkSession,
    posts: str,
    stop_words: str,
    output: str,
    sample_size: int = 0,
    holdout_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
    encoding: str = "UTF-8",
) -> Run:
    """Train the hashed sentiment model, and save it with its labels and its holdout evaluation.

    A `sample_size` of 0 uses all posts, and a `holdout_fraction` of 0 skips the evaluation.
    Malformed CSV lines are counted and quarantined.
    """
    with publish(spark, output) as run:
        labeled_df = inputs.read_posts_repartitioned(
            spark, posts, encoding, run
        ).filter(has_training_label())
        sample_df = sampling.sample_approx(labeled_df, ["row_no"], sample_size, seed)
        flagged_df = sampling.split_random(
            sample_df, ["row_no"], holdout_fraction, seed
        )
        train_df, holdout_df = _split_train_holdout(flagged_df)
        HashedBayes.fit(train_df, inputs.read_stop_words(spark, stop_words)).save(run)
        if holdout_fraction:
            _write_holdout_results(
                run, train_df, HashedBayes.read(run).score(holdout_df), ["row_no"]
            )
    return run


def tune_hashed_model(
    spark: SparkSession,
    posts: str,
    stop_words: str,
    output: str,
    smoothings: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    folds: int = 5,
) -> Run:
    """Tune the hashed model's smoothing by cross-validation, then train on all posts."""
    stop_word_list = inputs.read_stop_words(spark, stop_words)
    with publish(spark, output) as run:
        tokenized_df = with_tokens(
            inputs.read_posts_repartitioned(spark, posts, aside=run), stop_word_list
        )
        trials, counts = cross_validate(tokenized_df, smoothings, folds)
        schema = "smoothing double, fold int, total bigint, correct bigint"
        derived_cols = {
            "accuracy": try_divide("correct", "total"),
            "chosen": col("smoothing") == counts.smoothing,
        }
        trials_df = create_small_dataframe(
            spark, schema, list(zip(*trials))
        ).withColumns(derived_cols)
        run.write_table("trials", trials_df.coalesce(1))
        HashedBayes.from_counts(counts, stop_word_list).save(run)
        run.summary["smoothing"] = counts.smoothing
    return run


def train_and_test_on_files(
    spark: SparkSession,
    training_files: str,
    test_files: str,
    stop_words: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    encoding: str = inputs.LATIN_1,
) -> Run:
    """Train and test the hashed model on separate CSV files that may contain malformed lines.

    The ``training`` and ``test`` tables hold both valid and rejected lines, and the run summary
    has their counts. The scored test posts are written as ``predictions`` and exported as CSV.
    """
    validate_threshold(threshold)
    with publish(spark, output) as run:
        posts_by_split = {}
        for split, files in ("training", training_files), ("test", test_files):
            lines_df = inputs.read_encoded_lines(spark, files, encoding).filter(
                col("line") != ""
            )
            parsed_df = parse_labeled_posts(ensure_parallelism(lines_df))
            posts_by_split[split] = write_parsed_rows(
                run, split, parsed_df, POST_COLUMNS, "file_name"
            )
            run.summary[split] = {
                status: run.summary.pop(status) for status in (GOOD, REJECTED)
            }
        HashedBayes.fit(
            posts_by_split["training"], inputs.read_stop_words(spark, stop_words)
        ).save(run)
        predictions_df = HashedBayes.read(run).classify(
            posts_by_split["test"], threshold
        )
        run.write_csv(
            "export", write_predictions(run, predictions_df).drop("file_name")
        )
    return run


def train_hashed_model_with_idf(
    spark: SparkSession, posts: str, stop_words: str, output: str
) -> Run:
    """Fit the hashed model and the IDF weights of its hash buckets in one pass."""
    stop_word_list = inputs.read_stop_words(spark, stop_words)
    with publish(spark, output) as run:
        save_idf(
            run,
            with_tokens(inputs.read_posts_repartitioned(spark, posts), stop_word_list),
        )
        HashedBayes.from_idf_table(run, stop_word_list).save(run)
    return run


def update_hashed_model(spark: SparkSession, model: str, archives: str) -> Run:
    """Incrementally train the saved model on new archives, without reprocessing old posts.

    The ids of ingested archives are published together with the model's counts, so no archive is
    counted twice. Unreadable archives are not marked as ingested and can be retried.
    """
    previous_run = get_latest_run(spark, model, "model")
    incoming_df = inputs.read_archives(spark, archives)
    ingested_ids_df = incoming_df.select("archive_id").limit(0)
    if folders.is_folder(spark, previous_run.path("archives")):
        ingested_ids_df = previous_run.read_table("archives", ingested_ids_df.schema)
    with publish(spark, model) as run:
        new_df = incoming_df.join(ingested_ids_df, "archive_id", "left_anti")
        HashedBayes.read(previous_run).updated(
            ingest_archives(run, new_df, TRAINING_MEMBER_PREFIX)
        ).save(run)
        added_ids_df = (
            run.tables["entries"].filter(col("status") == READABLE).select("archive_id")
        )
        run.write_table(
            "archives", ingested_ids_df.unionByName(added_ids_df), archives=count("*")
        )
    return run


def train_word_model(
    spark: SparkSession, posts: str, stop_words: str, output: str
) -> Run:
    """Train Naive Bayes with an explicit vocabulary on all labelled posts, and save the model."""
    labeled_df = inputs.read_posts_repartitioned(spark, posts)
    with publish(spark, output) as run:
        WordBayes.fit(labeled_df, inputs.read_stop_words(spark, stop_words), run)
    return run


def train_word_model_on_archives(
    spark: SparkSession,
    archives: str,
    stop_words: str,
    output: str,
    sample_size: int = 0,
    holdout_fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train the word-presence model on zip archives, and save it with its holdout reports.

    The sample and holdout sizes are exact. A `sample_size` of 0 uses all posts.
    """
    with publish(spark, output) as run:
        posts_df = ingest_archives(
            run, inputs.read_archives(spark, archives), TRAINING_MEMBER_PREFIX
        )
        sample_df = sampling.sample_exact(
            posts_df.filter(has_training_label()), LINE_KEY, sample_size, seed
        )
        train_df, holdout_df = _split_train_holdout(
            sampling.split_exact(sample_df, LINE_KEY, holdout_fraction, seed)
        )
        model = WordBayes.fit(train_df, inputs.read_stop_words(spark, stop_words), run)
        tokenized_df = with_tokens(holdout_df, model.stop_words)
        scored_df = model.score_presence(tokenized_df, [*LINE_KEY, "polarity"])
        write_evaluation_reports(
            run, _write_holdout_results(run, train_df, scored_df, LINE_KEY)
        )
    return run


def _train_on_tfidf(
    run: Run,
    input_paths: tuple[str, str],
    terms: int,
    holdout_fraction: float,
    seed: int,
    fit: Callable[[TfIdf, DataFrame], WeightedBayes | Forest],
) -> None:
    """Fit TF-IDF, train and save a classifier with `fit`, and score an exact-size holdout set."""
    tfidf, tokenized_df = fit_tfidf(run, *input_paths, terms)
    train_df, holdout_df = _split_train_holdout(
        sampling.split_exact(tokenized_df, ["row_no"], holdout_fraction, seed)
    )
    model = fit(tfidf, train_df)
    TfIdfClassifier(
        inputs.read_stop_words(run.spark, input_paths[1]), tfidf, model
    ).save(run)
    if holdout_fraction:
        scored_df = model.predict(tfidf.with_features(holdout_df))
        write_evaluation_reports(
            run, _write_holdout_results(run, train_df, scored_df, ["row_no"])
        )


def train_tfidf_bayes(
    spark: SparkSession,
    posts: str,
    stop_words: str,
    output: str,
    terms: int = DEFAULT_VOCABULARY_SIZE,
    holdout_fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train multinomial Naive Bayes on TF-IDF vectors, and save it with its holdout reports."""

    def fit(tfidf: TfIdf, train_df: DataFrame) -> WeightedBayes:
        return WeightedBayes.fit(tfidf.with_features(train_df), tfidf.n_features)

    with publish(spark, output) as run:
        _train_on_tfidf(run, (posts, stop_words), terms, holdout_fraction, seed, fit)
    return run


def train_tfidf_forest(
    spark: SparkSession,
    posts: str,
    stop_words: str,
    output: str,
    terms: int = DEFAULT_VOCABULARY_SIZE,
    holdout_fraction: float = 0.2,
    trees: int = 200,
    depth: int = 5,
    bins: int = 32,
    max_training_rows: int = 0,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train a random forest on TF-IDF vectors, and save it with its holdout reports.

    Training uses all non-holdout rows, or a random sample of at most `max_training_rows` if that
    is positive. The vocabulary is built from all posts, and every holdout row is scored.
    """

    def fit(tfidf: TfIdf, train_df: DataFrame) -> Forest:
        sample_df = sampling.sample_exact(train_df, ["row_no"], max_training_rows, seed)
        return Forest.fit(
            tfidf.with_features(sample_df), ["row_no"], trees, depth, bins, seed
        )

    with publish(spark, output) as run:
        _train_on_tfidf(run, (posts, stop_words), terms, holdout_fraction, seed, fit)
    return run
