import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql.functions import col

from moodmill.models.hashed_bayes import HashedBayes
from moodmill.models.word_bayes import WordBayes
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.features import with_hashed_counts
from moodmill.operators.profiles import confidence_quantiles
from moodmill.operators.sampling import sample_approx
from moodmill.operators.vocabulary import estimate_frequent_words
from moodmill.plans import data_folder, evaluation, features, scoring
from moodmill.storage.runs import create_scratch_run
from tests import brute_force
from tests.support import (
    assert_plausible_count,
    create_df,
    read_rows,
    collect_sorted_tuples,
)

TRAINING_ROWS = [(4, "good good fun"), (4, "good day"), (0, "bad day"), (0, "bad sad")]
TEST_TEXTS = ["good day", "bad", "day", "zzz"]


def create_labeled_df(spark, rows=TRAINING_ROWS):
    return create_df(spark, "polarity int, tweet string", rows)


def create_test_df(spark):
    return create_df(spark, "tweet string", [(text,) for text in TEST_TEXTS])


def get_positive_probabilities(scored):
    probabilities = {
        r.tweet: r.probability if r.best == 4 else 1 - r.probability
        for r in scored.collect()
    }
    return [round(probabilities[text], 6) for text in TEST_TEXTS]


def test_hashed_model_matches_known_probabilities(spark):
    scored = HashedBayes.fit(create_labeled_df(spark), []).score(create_test_df(spark))
    assert get_positive_probabilities(scored) == [
        0.799999,
        0.249999,
        0.499999,
        0.499999,
    ]


def test_word_models_match_known_probabilities(spark):
    model = WordBayes.fit(create_labeled_df(spark), [], create_scratch_run(spark))
    tokenized = with_tokens(create_test_df(spark), [])
    count_scores = model.score_counts(tokenized, ["tweet"])
    presence_scores = model.score_presence(tokenized, ["tweet"])
    assert get_positive_probabilities(count_scores) == [
        0.764151,
        0.230769,
        0.473684,
        0.5,
    ]
    assert get_positive_probabilities(presence_scores) == [0.961538, 0.038462, 0.5, 0.5]
    assert count_scores.filter("tweet = 'zzz'").first().best == 0


def test_hashed_model_matches_spark_ml_naive_bayes(spark, data_dir, hashed_model):
    training_df = with_hashed_counts(data_folder.read_training_tokens(spark, data_dir))
    expected = NaiveBayes().fit(training_df.withColumn("label", col("polarity") / 4))
    counts = HashedBayes.load(spark, hashed_model).counts
    assert np.allclose(counts.log_priors, expected.pi.toArray(), rtol=1e-12)
    assert np.allclose(counts.log_likelihoods, expected.theta.toArray(), rtol=1e-12)


def test_reloaded_model_produces_same_scores(spark, data_dir, hashed_model):
    posts = data_folder.read_test_posts(spark, data_dir)
    fitted_model = data_folder.fit_hashed_model(spark, data_dir)
    assert collect_sorted_tuples(
        HashedBayes.load(spark, hashed_model).score(posts)
    ) == collect_sorted_tuples(fitted_model.score(posts))


@pytest.mark.parametrize(
    "rows, best", [([], 0), ([(4, "good"), (2, "x"), (None, "y")], 4)]
)
def test_models_handle_missing_classes(spark, rows, best):
    hashed_bayes = HashedBayes.fit(create_labeled_df(spark, rows), [])
    word_bayes = WordBayes.fit(
        create_labeled_df(spark, rows), [], create_scratch_run(spark)
    )
    tokenized = with_tokens(create_test_df(spark), [])
    for scored in (
        hashed_bayes.score_tokens(tokenized),
        word_bayes.score_counts(tokenized, ["tweet"]),
        word_bayes.score_presence(tokenized, ["tweet"]),
    ):
        assert all(
            row.best == best and row.probability >= 0.5 for row in scored.collect()
        )


def test_load_raises_on_missing_model_or_wrong_model_type(spark, tmp_path, word_model):
    with pytest.raises(FileNotFoundError, match="no model has been published"):
        HashedBayes.load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a word model, not a hashed model"):
        HashedBayes.load(spark, word_model)


def test_accuracy_by_sample_size_matches_training_on_each_sample(
    spark, medium_dir, stop_words
):
    result = evaluation.accuracy_by_sample_size(spark, medium_dir)
    rows = {row.sample_size: row for row in result.collect()}
    test_examples = brute_force.build_labeled_examples(
        read_rows(medium_dir, "test_posts"), stop_words
    )
    posts = data_folder.labeled_posts(spark, medium_dir).filter("polarity IN (0, 4)")
    assert set(rows) == {2000, 10000, 20000, 0}
    assert_plausible_count(rows[2000].n_train, rows[0].n_train, 2000 / rows[0].n_train)
    for size, row in rows.items():
        sample = sample_approx(posts, ["row_no"], size).collect()
        model = brute_force.HashedBayes(
            brute_force.build_labeled_examples(sample, stop_words)
        )
        correct = sum(
            model.verdict(words)[0] == label for label, words in test_examples
        )
        assert row[1:] == (
            len(sample),
            len(test_examples),
            correct,
            correct / len(test_examples),
        )
        assert -0.2 <= row.accuracy - rows[0].accuracy <= 0.05


def test_vocabulary_size_estimate(spark, medium_dir, stop_words):
    posts = brute_force.build_labeled_examples(
        read_rows(medium_dir, "labeled_posts"), stop_words
    )
    rows = features.approx_vocabulary_size(spark, medium_dir).collect()
    assert sorted(row.scope for row in rows) == ["0", "4", "all"]
    for row in rows:
        token_lists = [
            words for label, words in posts if row.scope in (str(label), "all")
        ]
        assert (row.n_posts, row.n_tokens) == (
            len(token_lists),
            sum(map(len, token_lists)),
        )
        assert row.approx_words == pytest.approx(
            len(set().union(*token_lists)), rel=0.05
        )


def assert_frequent_words(estimates, counts):
    total = counts.total()
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert counts[word] >= 0.0005 * total
        assert abs(estimate - counts[word]) <= 0.00025 * total


def test_frequent_words(spark, data_dir, training_posts):
    counts = Counter(word for _, words in training_posts for word in words)
    assert_frequent_words(
        dict(features.approx_frequent_words(spark, data_dir).collect()), counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    samples = np.random.default_rng(1).zipf(1.1, size=(4000, 200)).astype(str)
    posts = create_df(
        spark, "tokens array<string>", [(row,) for row in samples.tolist()]
    )
    counts = Counter(samples.ravel().tolist())
    assert len(counts) > 200_000
    assert_frequent_words(dict(estimate_frequent_words(posts).collect()), counts)


def test_quantiles_on_skewed_partitions_with_disjoint_ranges(spark):
    range_dfs = [
        spark.range(0, 180_000, numPartitions=2),
        spark.range(180_000, 200_000, 1, 20),
    ]
    scored = (
        range_dfs[0]
        .union(range_dfs[1])
        .selectExpr("4 AS best", "id / 200000 AS probability")
    )
    for row in confidence_quantiles(scored).collect():
        assert row.n_posts == 200_000
        assert row.probability == pytest.approx(row.pct / 100, abs=0.002)


def test_confidence_quantiles(spark, data_dir, training_posts, stop_words):
    model = brute_force.HashedBayes(training_posts)
    texts = [post["tweet"] for post in read_rows(data_dir, "labeled_posts")]
    predictions = [
        model.verdict(brute_force.tokenize(text, stop_words)) for text in texts
    ]
    rows = scoring.approx_probability_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = sorted(
            probability for label, probability in predictions if label == row.best
        )
        min_rank = bisect_left(values, row.probability - 1e-9) + 1
        max_rank = bisect_right(values, row.probability + 1e-9)
        tolerance = math.ceil(0.005 * len(values))
        assert row.n_posts == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )
