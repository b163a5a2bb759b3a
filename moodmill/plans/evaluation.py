"""Queries that evaluate the sentiment models on the hand-labelled posts."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.models.comparison import compare_sample_sizes, compare_variants
from moodmill.operators import evaluation, profiles
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import (
    read_test_posts,
    fit_hashed_model,
    labeled_posts,
    stop_words,
    table,
)
from moodmill.sources.inputs import read_posts
from moodmill.storage.folders import create_scratch_folder
from moodmill.storage.runs import publish

_LABELLED = "(SELECT * FROM test_posts WHERE polarity IS NOT NULL)"
_CLASSIFIED = sql_parts.classified(_LABELLED)


def _score_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_hashed_model(spark, data_dir).score(read_test_posts(spark, data_dir))


def _classify_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_hashed_model(spark, data_dir).classify(read_test_posts(spark, data_dir))


def _save_report(name: str, report: DataFrame) -> DataFrame:
    with publish(
        report.sparkSession, create_scratch_folder(report.sparkSession)
    ) as run:
        return run.write_table(name, report)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label across the training and test sets, ranked by descending frequency."""
    tables_by_split = {"labeled": "labeled_posts", "test": "test_posts"}
    return profiles.class_distribution(
        {
            split: read_posts(spark, table(data_dir, name))
            for split, name in tables_by_split.items()
        }
    )


CLASS_DISTRIBUTION_SQL = """
SELECT polarity, count(*) AS n, count(*) FILTER (NOT is_test) AS n_labeled,
       count(*) FILTER (is_test) AS n_test,
       (row_number() OVER (ORDER BY count(*) DESC, polarity))::INT AS place
FROM (SELECT polarity, false AS is_test FROM labeled_posts
      UNION ALL SELECT polarity, true FROM test_posts)
WHERE polarity IS NOT NULL GROUP BY polarity
"""


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashed model's accuracy on the test set."""
    return evaluation.accuracy(_classify_test_posts(spark, data_dir))


OVERALL_ACCURACY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (predicted = polarity) AS correct,
       correct / nullif(total, 0) AS accuracy
FROM {_CLASSIFIED}
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test posts for each pair of actual and predicted labels."""
    return _save_report(
        "confusion_matrix",
        evaluation.confusion_matrix(_classify_test_posts(spark, data_dir)),
    )


CONFUSION_MATRIX_SQL = f"""
WITH pairs AS MATERIALIZED (SELECT polarity AS actual, predicted, row_no FROM {_CLASSIFIED}),
seen AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs)
SELECT actual, predicted, count(row_no) AS n
FROM seen AS a(actual) JOIN seen AS p(predicted) ON true LEFT JOIN pairs USING (actual, predicted)
GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    matrix = evaluation.confusion_matrix(_classify_test_posts(spark, data_dir))
    return _save_report(
        "classification_report", evaluation.classification_report(matrix)
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH matrix AS MATERIALIZED ({CONFUSION_MATRIX_SQL}),
sums AS (
    SELECT actual AS label, n AS hits, sum(n) OVER (PARTITION BY actual) AS support,
           sum(n) OVER (PARTITION BY predicted) AS claimed
    FROM matrix QUALIFY actual = predicted),
classes AS (
    SELECT label::VARCHAR AS row_name, coalesce(hits / nullif(claimed, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
    FROM sums)
SELECT row_name, coalesce(p, 0) AS "precision", coalesce(r, 0) AS recall, coalesce(f1, 0) AS f1,
       coalesce(support, 0)::BIGINT AS support
FROM (SELECT * FROM classes
      UNION ALL
      SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM classes
      UNION ALL
      SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
             sum(f1 * support) / sum(support), sum(support)
      FROM classes)
"""


def threshold_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy before and after relabelling low-confidence predictions as neutral."""
    return evaluation.evaluate_threshold(_score_test_posts(spark, data_dir))


THRESHOLD_EFFECT_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (best = polarity) AS correct_before,
       correct_before / nullif(total, 0) AS accuracy_before,
       count(*) FILTER (predicted = polarity) AS correct_after,
       correct_after / nullif(total, 0) AS accuracy_after,
       count(*) FILTER (predicted = 2) AS n_neutral
FROM {_CLASSIFIED}
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy and neutral prediction counts at thresholds from 50% to 95%."""
    return evaluation.threshold_sweep(_score_test_posts(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
SELECT pct::INT AS threshold_pct, count(row_no) AS total,
       count(*) FILTER (probability < pct / 100) AS n_neutral,
       count(*) FILTER (polarity = if(probability < pct / 100, 2, best)) AS correct,
       correct / nullif(total, 0) AS accuracy
FROM range(50, 100, 5) AS steps(pct) LEFT JOIN {_CLASSIFIED} ON true GROUP BY pct
"""


def accuracy_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy and predicted sentiment counts for each search topic."""
    return evaluation.accuracy_by_topic(_classify_test_posts(spark, data_dir))


ACCURACY_BY_TOPIC_SQL = f"""
SELECT coalesce(search_query, 'NO_QUERY') AS topic, count(*) AS total, {sql_parts.SENTIMENT_COUNTS},
       count(*) FILTER (predicted = polarity) AS correct, correct / total AS accuracy
FROM {_CLASSIFIED} GROUP BY topic
"""


def describe_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the test set's labels, predictions and probabilities."""
    columns = ["polarity", "predicted", "probability"]
    return evaluation.describe(_classify_test_posts(spark, data_dir), columns)


SCORE_STATISTICS_SQL = f"""
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM (SELECT measure, CASE measure WHEN 'polarity' THEN polarity WHEN 'predicted' THEN predicted
                                   ELSE probability END AS value
      FROM unnest(['polarity', 'predicted', 'probability']) AS measures(measure)
      LEFT JOIN {sql_parts.classified("test_posts")} ON true)
GROUP BY measure
"""


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four Naive Bayes variants on the same test set."""
    datasets = labeled_posts(spark, data_dir), read_test_posts(spark, data_dir)
    return compare_variants(*datasets, stop_words(spark, data_dir))


CLASSIFIER_COMPARISON_SQL = f"""
SELECT classifier, count(row_no) AS total, count(*) FILTER (probability < 0.7) AS n_neutral,
       count(*) FILTER (polarity = if(probability < 0.7, 2, best)) AS correct,
       correct / nullif(total, 0) AS accuracy,
       printf('%.2f%%', ((20000 * correct + total) // nullif(2 * total, 0)) / 100) AS shown
FROM (SELECT 'hashed' AS classifier, * FROM {sql_parts.hashed_scores(_LABELLED)}
      UNION ALL SELECT 'idf', * FROM {sql_parts.hashed_scores(_LABELLED, by_idf=True)}
      UNION ALL SELECT 'vocabulary', * FROM {sql_parts.vocabulary_scores(_LABELLED)}
      UNION ALL SELECT 'presence', * FROM {sql_parts.presence_scores(_LABELLED)})
RIGHT JOIN unnest(['hashed', 'idf', 'vocabulary', 'presence']) AS variants(classifier)
USING (classifier) GROUP BY classifier
"""


def accuracy_by_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test accuracy across three training sample sizes and the full training set."""
    datasets = labeled_posts(spark, data_dir), read_test_posts(spark, data_dir)
    return compare_sample_sizes(
        *datasets, stop_words(spark, data_dir), [2000, 10000, 20000, 0]
    )
