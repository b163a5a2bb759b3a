"""Cross-validation of the hashed model's smoothing parameter.

Counts are additive and independent of smoothing, so one pass over the posts fits every model for
every fold. A second pass scores each post under all candidates at once.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod

from moodmill.functions.polarity import has_training_label
from moodmill.models.bayes import Multinomial, best_class
from moodmill.models.hashed_bayes import fit_groups
from moodmill.models.labels import rank_classes
from moodmill.operators.features import with_hashed_counts
from moodmill.storage.runs import create_scratch_run


class Trial(NamedTuple):
    """The validation result for one smoothing value on one held-out fold."""

    smoothing: float
    fold: int
    total: int
    correct: int


def cross_validate(
    tokenized_df: DataFrame, candidates: Sequence[float], n_folds: int
) -> tuple[list[Trial], Multinomial]:
    """Return all trials and the model fitted on all folds with the best smoothing value.

    Ties go to the lower value. Posts are assigned to folds by ``row_no`` modulo `n_folds`.
    """
    if n_folds < 2 or not candidates or min(candidates) <= 0:
        raise ValueError("tuning needs two folds or more, and candidates above zero")
    candidates = sorted(set(map(float, candidates)))
    fold_col = pmod("row_no", lit(n_folds)).cast("int").alias("fold")
    posts_df = tokenized_df.filter(has_training_label()).select(
        "polarity", "tokens", fold_col
    )
    posts_df = create_scratch_run(posts_df.sparkSession).write_table(
        "posts", posts_df, partition_by="fold"
    )
    fold_models = fit_groups(posts_df, col("fold"), n_folds)

    trials = []
    for fold in range(n_folds):
        model = reduce(add, fold_models[:fold] + fold_models[fold + 1 :])
        correct_counts = _count_correct(
            posts_df.filter(col("fold") == fold), model, candidates
        )
        total = int(fold_models[fold].posts.sum())
        trials += [
            Trial(smoothing, fold, total, correct)
            for smoothing, correct in zip(candidates, correct_counts)
        ]

    def sum_correct(smoothing: float) -> int:
        return sum(trial.correct for trial in trials if trial.smoothing == smoothing)

    return sorted(trials), replace(
        reduce(add, fold_models), smoothing=max(candidates, key=sum_correct)
    )


def _count_correct(
    posts_df: DataFrame, model: Multinomial, candidates: list[float]
) -> Sequence[int]:
    scored_df = with_hashed_counts(posts_df)
    labels = rank_classes(model.posts)
    agg_exprs = []
    for i, smoothing in enumerate(candidates):
        scored_df = replace(model, smoothing=smoothing).with_margin(
            scored_df, f"margin_{i}"
        )
        agg_exprs.append(
            count_if(best_class(col(f"margin_{i}"), labels) == col("polarity"))
        )
    return scored_df.agg(*agg_exprs).first()
