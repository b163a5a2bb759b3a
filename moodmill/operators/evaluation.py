"""Evaluation metrics that compare predictions with the true ``polarity``.

Unlabeled rows are excluded. Every metric scans its input once and is partially aggregated within
each task to a few counters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from moodmill.functions.polarity import (
    DEFAULT_THRESHOLD,
    NEUTRAL,
    polarity_counts,
    predict_polarity,
)
from moodmill.functions.values import format_percentage
from moodmill.operators.rows import alias_columns, create_small_dataframe, stack

# Default topic for posts without a search query.
NO_TOPIC = "NO_QUERY"

# The two summary rows of a classification report.
_MACRO_AVG = "macro avg"
_WEIGHTED_AVG = "weighted avg"


def _filter_labeled(scored: DataFrame) -> DataFrame:
    return scored.filter(col("polarity").isNotNull())


def build_accuracy_metrics(predicted: Column | None = None) -> dict[str, Column]:
    """Build the ``total``, ``correct`` and ``accuracy`` aggregates over rows with both labels."""
    is_correct = col("polarity") == (
        col("predicted") if predicted is None else predicted
    )
    total = count(is_correct)
    correct = count_if(is_correct)
    return {"total": total, "correct": correct, "accuracy": try_divide(correct, total)}


def format_accuracy(predicted: Column | None = None) -> Column:
    """Return an aggregate that formats accuracy as a percentage with two decimals."""
    metrics = build_accuracy_metrics(predicted)
    return format_percentage(metrics["correct"], metrics["total"])


def _build_threshold_metrics(threshold: float) -> dict[str, Column]:
    predicted = predict_polarity(threshold)
    metrics = build_accuracy_metrics(predicted)
    return {
        "total": metrics["total"],
        "n_neutral": count_if(predicted == NEUTRAL),
        **metrics,
    }


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with ``total``, ``correct`` and ``accuracy``."""
    return _filter_labeled(predictions).agg(*alias_columns(build_accuracy_metrics()))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the count ``n`` for each ``actual`` and ``predicted`` label pair, including zeros."""
    cell = struct("actual", "predicted")
    return (
        _filter_labeled(predictions)
        .groupBy(col("polarity").alias("actual"), "predicted")
        .count()
        .agg(
            map_from_entries(collect_list(struct(cell, "count"))).alias("cells"),
            array_union(collect_set("actual"), collect_set("predicted")).alias(
                "labels"
            ),
        )
        .withColumn("actual", explode(sort_array("labels")))
        .withColumn("predicted", explode(sort_array("labels")))
        .select(
            "actual", "predicted", zeroifnull(try_element_at("cells", cell)).alias("n")
        )
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute per-label precision, recall, F1 and support from a `confusion_matrix`.

    Macro and weighted averages are included. Division by zero yields 0.
    """

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def build_report_row(name: Column, weight: Column) -> Column:
        return struct(name.alias("row_name"), weight.cast("bigint").alias("weight"))

    is_actual, is_predicted = (
        col(column) == col("label") for column in ("actual", "predicted")
    )
    true_positives, support, n_predicted = map(
        count_where, (is_actual & is_predicted, is_actual, is_predicted)
    )
    metrics = {
        "precision": safe_divide(true_positives, n_predicted),
        "recall": safe_divide(true_positives, support),
        "f1": safe_divide(2 * true_positives, support + n_predicted),
    }
    # Each label contributes to three report rows, and every row is a weighted mean.
    report_rows = array(
        build_report_row(col("label").cast("string"), lit(1)),
        build_report_row(lit(_MACRO_AVG), lit(1)),
        build_report_row(lit(_WEIGHTED_AVG), col("support")),
    )
    default_rows = create_small_dataframe(
        matrix.sparkSession, "row_name string", [[_MACRO_AVG, _WEIGHTED_AVG]]
    )
    weight = col("weight")
    means = {
        name: safe_divide(F.sum(col(name) * weight), F.sum(weight)) for name in metrics
    }
    return (
        matrix.withColumn(
            "label", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy("label")
        .agg(*alias_columns(metrics), support.alias("support"))
        .select("*", inline(report_rows))
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy("row_name")
        .agg(*alias_columns(means), zeroifnull(F.sum("support")).alias("support"))
    )


def evaluate_threshold(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row with accuracy before and after low-confidence predictions become neutral."""
    before = build_accuracy_metrics(col("best"))
    after = _build_threshold_metrics(threshold)
    return _filter_labeled(scored).agg(
        before["total"].alias("total"),
        before["correct"].alias("correct_before"),
        before["accuracy"].alias("accuracy_before"),
        after["correct"].alias("correct_after"),
        after["accuracy"].alias("accuracy_after"),
        after["n_neutral"].alias("n_neutral"),
    )


def threshold_sweep(
    scored: DataFrame, percents: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute accuracy and the neutral prediction count at each threshold, given in percent."""
    return stack(
        _filter_labeled(scored),
        [
            {"threshold_pct": lit(pct), **_build_threshold_metrics(pct / 100)}
            for pct in percents
        ],
    )


def summarize_classifier(
    scored: DataFrame, name: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row of metrics for the classifier `name`, for comparison with others."""
    return _filter_labeled(scored).agg(
        lit(name).alias("classifier"),
        *alias_columns(_build_threshold_metrics(threshold)),
        format_accuracy(predict_polarity(threshold)).alias("shown"),
    )


def accuracy_by_topic(predictions: DataFrame) -> DataFrame:
    """Compute predicted sentiment counts and accuracy per ``search_query``."""
    total, *other_metrics = alias_columns(build_accuracy_metrics())
    return (
        _filter_labeled(predictions)
        .groupBy(coalesce("search_query", lit(NO_TOPIC)).alias("topic"))
        .agg(total, *polarity_counts(col("predicted")), *other_metrics)
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers."""
    statistics = {
        "n": count,
        "mean": avg,
        "stddev": stddev_samp,
        "minimum": F.min,
        "maximum": F.max,
    }

    def summarize_column(column: str) -> dict[str, Column]:
        value = col(column).cast("double")
        return {"measure": lit(column)} | {
            name: agg_fn(value) for name, agg_fn in statistics.items()
        }

    return stack(df, [summarize_column(column) for column in columns])
