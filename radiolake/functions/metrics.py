"""Column expressions for binary classification scores, predictions and metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.protocol import SCORE_EPSILON


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def is_probability(score: ColumnOrName = "score") -> Column:
    """Check whether the score is in [0, 1]."""
    return as_column(score).between(0.0, 1.0)


def is_valid_prediction(
    label: ColumnOrName = "label", score: ColumnOrName = "score"
) -> Column:
    """Check whether the ground-truth label is 0 or 1 and the score is a valid probability."""
    return as_column(label).isin(0, 1) & is_probability(score)


def apply_threshold(score: ColumnOrName, threshold: float | Column) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0; null if it is null or NaN."""
    return F.when(~F.isnan(score), as_column(score) > threshold).cast("int")


def prediction_label(score: ColumnOrName, threshold: float) -> Column:
    """Map the result of ``apply_threshold`` to ``positive`` or ``negative``."""
    prediction = apply_threshold(score, threshold)
    return F.when(prediction == 1, "positive").when(prediction == 0, "negative")


def f1_score(precision: ColumnOrName, recall: ColumnOrName) -> Column:
    """Return the harmonic mean of precision and recall, or null if both are 0."""
    precision = as_column(precision)
    recall = as_column(recall)
    return F.try_divide(2 * precision * recall, precision + recall)


def clip_score(score: ColumnOrName = "score") -> Column:
    """Clip the score to ``[SCORE_EPSILON, 1 - SCORE_EPSILON]`` to keep logarithms finite."""
    score = as_column(score)
    lo = SCORE_EPSILON
    hi = 1 - SCORE_EPSILON
    return F.when(score < lo, lo).when(score > hi, hi).otherwise(score)


def log_odds(score: ColumnOrName = "score") -> Column:
    """Return the logit of the clipped score."""
    probability = clip_score(score)
    return F.ln(probability / (1 - probability))


def cross_entropy(
    label: ColumnOrName = "label", score: ColumnOrName = "score"
) -> Column:
    """Return the per-row binary cross-entropy of the clipped score."""
    probability = clip_score(score)
    return -F.ln(F.when(as_column(label) == 1, probability).otherwise(1 - probability))
