from pyspark.sql.functions import lit

from moodmill.functions.polarity import predict_polarity
from moodmill.operators import evaluation
from tests.support import create_df, collect_sorted_tuples

# Example post counts by true label (rows) and predicted label 0, 2 and 4 (columns).
CONFUSION_MATRIX = {0: (112, 39, 26), 2: (34, 45, 60), 4: (19, 39, 124)}
CONFUSION_CELLS = [
    (actual, *cell)
    for actual, row in CONFUSION_MATRIX.items()
    for cell in zip(CONFUSION_MATRIX, row)
]


def create_predictions_df(spark, pairs):
    return create_df(spark, "polarity int, predicted int", pairs)


def report(matrix_df):
    rows = evaluation.classification_report(matrix_df).collect()
    return {
        name: tuple(round(value, 2) for value in metrics) for name, *metrics in rows
    }


def test_metrics_match_known_confusion_matrix(spark):
    predictions_df = create_predictions_df(
        spark,
        [
            (actual, predicted)
            for actual, predicted, n in CONFUSION_CELLS
            for _ in range(n)
        ],
    )
    matrix_df = evaluation.confusion_matrix(predictions_df)
    assert collect_sorted_tuples(evaluation.accuracy(predictions_df)) == [
        (498, 281, 281 / 498)
    ]
    assert collect_sorted_tuples(matrix_df) == CONFUSION_CELLS
    assert report(matrix_df) == {
        "0": (0.68, 0.63, 0.65, 177),
        "2": (0.37, 0.32, 0.34, 139),
        "4": (0.59, 0.68, 0.63, 182),
        "macro avg": (0.55, 0.55, 0.54, 498),
        "weighted avg": (0.56, 0.56, 0.56, 498),
    }


def test_empty_cells_are_included_and_zero_division_returns_zero(spark):
    matrix_df = evaluation.confusion_matrix(
        create_predictions_df(spark, [(0, 2), (None, 4)])
    )
    assert collect_sorted_tuples(matrix_df) == [
        (0, 0, 0),
        (0, 2, 1),
        (2, 0, 0),
        (2, 2, 0),
    ]
    assert report(matrix_df) == {
        "0": (0, 0, 0, 1),
        "2": (0, 0, 0, 0),
        "macro avg": (0, 0, 0, 1),
        "weighted avg": (0, 0, 0, 1),
    }


def test_probability_at_threshold_is_neutral_only_when_enabled(spark):
    scored_df = create_df(
        spark, "best int, probability double", [(4, 0.69), (4, 0.7), (4, 0.71)]
    )
    result_df = scored_df.select(
        "probability", predict_polarity(), predict_polarity(neutral_at_threshold=True)
    )
    assert collect_sorted_tuples(result_df) == [(0.69, 2, 2), (0.7, 4, 2), (0.71, 4, 4)]


def test_reports_preserve_shape_without_labeled_posts(spark):
    scored_df = create_df(
        spark, "polarity int, best int, probability double", [(None, 4, 0.9)]
    )
    assert collect_sorted_tuples(evaluation.evaluate_threshold(scored_df)) == [
        (0, 0, None, 0, None, 0)
    ]
    assert collect_sorted_tuples(evaluation.summarize_classifier(scored_df, "x")) == [
        ("x", 0, 0, 0, None, None)
    ]
    assert collect_sorted_tuples(evaluation.threshold_sweep(scored_df)) == [
        (pct, 0, 0, 0, None) for pct in range(50, 100, 5)
    ]
    assert collect_sorted_tuples(
        evaluation.describe(scored_df, ["best", "polarity"])
    ) == [
        ("best", 1, 4.0, None, 4.0, 4.0),
        ("polarity", 0, None, None, None, None),
    ]
    matrix_df = evaluation.confusion_matrix(scored_df.withColumn("predicted", lit(4)))
    assert collect_sorted_tuples(matrix_df) == []
    assert report(matrix_df) == {
        "macro avg": (0, 0, 0, 0),
        "weighted avg": (0, 0, 0, 0),
    }
