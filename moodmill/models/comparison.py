"""Experiments that train several models and evaluate them on the same test posts."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from moodmill.functions.polarity import DEFAULT_THRESHOLD, has_training_label
from moodmill.models.bayes import best_class
from moodmill.models.hashed_bayes import HashedBayes, fit_groups, load_idf, save_idf
from moodmill.models.labels import rank_classes
from moodmill.models.word_bayes import WordBayes
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.evaluation import build_accuracy_metrics, summarize_classifier
from moodmill.operators.features import with_hashed_counts
from moodmill.operators.rows import stack
from moodmill.operators.sampling import DEFAULT_SEED, in_sample
from moodmill.storage.runs import create_scratch_run


def compare_variants(
    training: DataFrame,
    test: DataFrame,
    stop_words: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return evaluation metrics for four Naive Bayes variants, tokenizing each post only once."""
    scratch = create_scratch_run(training.sparkSession)
    key_cols = ["row_no", "polarity"]
    training = with_tokens(training.filter(has_training_label()), stop_words).select(
        "polarity", "tokens"
    )
    training = scratch.write_table("training", training)
    test = scratch.write_table(
        "test", with_tokens(test, stop_words).select(*key_cols, "tokens")
    )

    save_idf(scratch, training)
    hashed_model = HashedBayes.from_idf_table(scratch, stop_words)
    word_model = WordBayes.fit_tokens(training, stop_words, scratch)
    variants = {
        "hashed": hashed_model.score_tokens(test),
        "idf": hashed_model.score_tokens(test, load_idf(scratch)),
        "vocabulary": word_model.score_counts(test, key_cols),
        "presence": word_model.score_presence(test, key_cols),
    }
    metrics = (
        summarize_classifier(scored, name, threshold)
        for name, scored in variants.items()
    )
    return reduce(DataFrame.unionByName, metrics)


def compare_sample_sizes(
    training: DataFrame,
    test: DataFrame,
    stop_words: Sequence[str],
    sizes: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the hashed model's binary accuracy for each sample size; 0 means all posts.

    Samples are nested, so each post is counted once, in the smallest sample containing it, and the
    models are cumulative sums. This takes one pass over the training set and one over the test set.
    """
    total = training.filter(has_training_label()).count()
    sorted_sizes = sorted(set(sizes), key=lambda size: size or float("inf"))
    sample_filters = [in_sample(["row_no"], size, total, seed) for size in sorted_sizes]
    sample_index = coalesce(
        *(when(condition, i) for i, condition in enumerate(sample_filters))
    )
    tokenized = with_tokens(training.filter(sample_filters[-1]), stop_words)
    models = accumulate(fit_groups(tokenized, sample_index, len(sample_filters)))

    scored = with_hashed_counts(
        with_tokens(test.filter(has_training_label()), stop_words)
    )
    records = []
    for size, model in zip(sorted_sizes, models):
        scored = model.with_margin(scored, f"margin_{size}")
        predicted = best_class(col(f"margin_{size}"), rank_classes(model.posts))
        n_train = lit(int(model.posts.sum())).cast("bigint")
        records.append(
            {
                "sample_size": lit(size),
                "n_train": n_train,
                **build_accuracy_metrics(predicted),
            }
        )
    return stack(scored, records)
