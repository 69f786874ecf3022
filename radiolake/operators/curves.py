"""ROC and precision-recall analysis.

All metrics derive from one *curve* table with a row per group and distinct score:

``threshold``              the score; rows scoring at or above it are predicted positive
``pos``, ``neg``           counts of label 1 and 0 rows with exactly that score
``tp``, ``fp``             counts of label 1 and 0 rows predicted positive
``positives``, ``negatives``  total counts of label 1 and 0 rows in the group
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import f1_score, is_valid_prediction
from radiolake.operators.ordering import (
    with_running_aggregates,
    running_sum,
    slice_large_groups,
)


def score_slice_expr(scores: DataFrame, by: Sequence[str] = ()) -> Column | None:
    """Return an expression that splits groups too large for one task into score ranges."""
    return slice_large_groups(scores.filter(is_valid_prediction()), by, "score")


def class_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count valid predictions of each class, as ``pos`` and ``neg``, per distinct ``score``."""
    label = F.col("label")
    grouped = scores.filter(is_valid_prediction()).groupBy(*by, "score")
    return grouped.agg(F.sum(label).alias("pos"), F.sum(1 - label).alias("neg"))


def score_curve(
    scores: DataFrame, by: Sequence[str] = (), small_groups: bool = False
) -> DataFrame:
    """Build the curve table from ``(label, score)`` rows.

    Set ``small_groups`` if every group is known to be small, to skip the check for large groups.
    """
    counts = class_counts(scores, by)
    slices = None if small_groups else score_slice_expr(scores, by)
    curve = with_running_aggregates(
        counts,
        by,
        ["score"],
        slices,
        descending=True,
        tp=running_sum("pos"),
        fp=running_sum("neg"),
    )
    return curve.withColumnsRenamed(
        {"score": "threshold", "tp_total": "positives", "fp_total": "negatives"}
    )


def roc_curve(curve: DataFrame) -> DataFrame:
    """Add the true and false positive rates ``tpr`` and ``fpr``; null if the class is absent."""
    return curve.withColumns(
        {"tpr": F.try_divide("tp", "positives"), "fpr": F.try_divide("fp", "negatives")}
    )


def pr_curve(curve: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall``."""
    tp = F.col("tp")
    return curve.withColumns(
        {"precision": tp / (tp + F.col("fp")), "recall": F.try_divide(tp, "positives")}
    )


def f1_curve(curve: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and their harmonic mean ``f1``."""
    return pr_curve(curve).withColumn("f1", f1_score("precision", "recall"))


def roc_auc() -> Column:
    """Return the ROC AUC aggregate: the fraction of concordant pairs, with ties counting half."""
    concordant_pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    return F.try_divide(
        concordant_pairs, F.sum("pos").cast("double") * F.sum("neg")
    ).alias("roc_auc")


def average_precision() -> Column:
    """Return the average precision aggregate: the mean precision at each positive's score."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return F.try_divide(F.sum(precision * F.col("pos")), F.sum("pos")).alias(
        "average_precision"
    )


def class_sizes() -> tuple[Column, Column]:
    """Return aggregates for the total row count ``n`` and the number of ``positives``."""
    return (F.sum("pos") + F.sum("neg")).alias("n"), F.sum("pos").alias("positives")


def operating_point(
    curve: DataFrame, target: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-group AUCs, and precision, recall and F1 at the threshold nearest ``target``."""
    distance = F.struct(F.abs(F.col("threshold") - target), "threshold")
    nearest = F.min_by(F.struct("threshold", "tp", "fp"), distance).alias("point")
    summary = curve.groupBy(*by).agg(
        *class_sizes(), roc_auc(), average_precision(), nearest
    )
    return f1_curve(summary.select("*", "point.*")).drop("point", "tp", "fp")


def best_f1_point(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the threshold that maximises F1, the lowest on ties, for each group with a positive."""
    half_f1 = _ratio_sort_key(
        F.col("tp"), F.col("tp") + F.col("fp") + F.col("positives")
    )
    best = F.max_by(
        F.struct("threshold", "tp", "fp", "positives"),
        F.struct(*half_f1, -F.col("threshold")),
    )
    # Adding only false positives never improves F1, so only scores of positives are candidates.
    points = curve.filter(F.col("pos") > 0).groupBy(*by).agg(best.alias("point"))
    return f1_curve(points.select(*by, "point.*")).select(
        *by, "threshold", "f1", "precision", "recall"
    )


def _ratio_sort_key(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Encode the first 120 fractional bits of a ratio below 1 as a two-integer sort key.

    In groups of more than 2**26 rows, different ratios can round to the same double.
    """
    scaled = numerator.cast("decimal(19,0)") * 2**60
    remainder = (scaled % denominator).cast("decimal(19,0)") * 2**60
    return F.call_function("div", scaled, denominator), F.call_function(
        "div", remainder, denominator
    )
