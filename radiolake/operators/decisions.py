"""Classification metrics and errors at fixed thresholds, from ``(label, score)`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import (
    apply_threshold,
    cross_entropy,
    is_valid_prediction,
)
from radiolake.operators.ordering import top_per_group

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_cells(threshold: float) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates, assuming valid predictions."""
    predicted = F.col("score") > threshold
    actual = F.col("label") == 1
    cells = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        F.count_if(cell).alias(name) for name, cell in zip(CONFUSION_COLUMNS, cells)
    ]


def confusion_counts(
    scores: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, sensitivity and specificity per threshold, in one pass."""
    matrices = [
        F.struct(F.lit(threshold).alias("threshold"), *confusion_cells(threshold))
        for threshold in thresholds
    ]
    counts = (
        scores.filter(is_valid_prediction())
        .groupBy(*by)
        .agg(F.array(*matrices).alias("matrices"))
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return counts.select(*by, F.inline("matrices")).withColumns(
        {
            "sensitivity": F.try_divide(tp, tp + fn),
            "specificity": F.try_divide(tn, tn + fp),
        }
    )


def loss_and_accuracy(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean cross-entropy and accuracy at 0.5 on ``n`` valid rows; count the ``skipped``."""
    is_valid = is_valid_prediction()
    is_correct = apply_threshold("score", 0.5) == F.col("label")
    return scores.groupBy(*by).agg(
        F.count_if(is_valid).alias("n"),
        (F.count("*") - F.count_if(is_valid)).alias("skipped"),
        F.avg(F.when(is_valid, cross_entropy())).alias("loss"),
        F.avg(F.when(is_valid, is_correct.cast("double"))).alias("accuracy"),
    )


def prediction_outcomes(scores: DataFrame, threshold: float) -> DataFrame:
    """Return valid rows with the ``predicted`` class and ``outcome``, e.g. ``false_positive``."""
    predicted = F.col("predicted")
    outcome = F.concat(
        F.when(predicted == F.col("label"), "true_").otherwise("false_"),
        F.when(predicted == 1, "positive").otherwise("negative"),
    )
    predictions = scores.filter(is_valid_prediction()).withColumn(
        "predicted", apply_threshold("score", threshold)
    )
    return predictions.withColumn("outcome", outcome)


def worst_errors(
    scores: DataFrame, threshold: float, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most confident errors of each type (FP and FN), deduplicated by image."""
    errors = prediction_outcomes(scores.dropna(subset=["image_id"]), threshold).filter(
        F.col("predicted") != F.col("label")
    )
    is_false_positive = F.col("outcome") == "false_positive"
    worst_per_image = errors.groupBy(*by, "outcome", "image_id").agg(
        F.when(is_false_positive, F.max("score"))
        .otherwise(F.min("score"))
        .alias("score")
    )
    sort_key = F.when(is_false_positive, -F.col("score")).otherwise(F.col("score"))
    ranked = top_per_group(worst_per_image, [*by, "outcome"], [sort_key, "image_id"], k)
    return ranked.select(*by, "outcome", "place", "image_id", "score")
