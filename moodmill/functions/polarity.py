"""Sentiment labels and related column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

# Polarity labels. Models train only on the two `CLASSES`; neutral marks low-confidence predictions.
NEGATIVE = 0
NEUTRAL = 2
POSITIVE = 4
CLASSES = {"negative": NEGATIVE, "positive": POSITIVE}
POLARITIES = {"negative": NEGATIVE, "neutral": NEUTRAL, "positive": POSITIVE}

DEFAULT_THRESHOLD = 0.7


def has_training_label() -> Column:
    """Return whether a row's ``polarity`` is one of the two training classes."""
    return col("polarity").isin(NEGATIVE, POSITIVE)


def validate_threshold(threshold: float) -> None:
    """Raise ValueError if `threshold` is outside [0, 1]."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")


def predict_polarity(
    threshold: float = DEFAULT_THRESHOLD, neutral_at_threshold: bool = False
) -> Column:
    """Return a row's ``best`` class, or neutral if its ``probability`` is below `threshold`."""
    validate_threshold(threshold)
    probability = col("probability")
    low_confidence = (
        probability <= threshold if neutral_at_threshold else probability < threshold
    )
    return when(low_confidence, NEUTRAL).otherwise(col("best"))


def polarity_counts(predicted: Column) -> list[Column]:
    """Return the aggregate expressions ``n_negative``, ``n_neutral`` and ``n_positive``."""
    return [
        count_if(predicted == label).alias(f"n_{name}")
        for name, label in POLARITIES.items()
    ]
