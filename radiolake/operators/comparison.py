"""Paired comparison of runs against a baseline, on the images scored by both."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import apply_threshold
from radiolake.operators.curves import score_curve
from radiolake.operators.skew import skew_join


def compare_paired(pairs: DataFrame, threshold: float, by: Sequence[str]) -> DataFrame:
    """Compare ``score`` with the ``baseline`` score against ``label``, returning per group:

    - ``n`` and ``positives``
    - ``roc_auc`` and ``baseline_auc``, null unless both classes are present
    - ``std_error`` of their difference (DeLong et al., 1988), null with under two rows in a class
    - ``gained`` and ``lost``: rows classified correctly by only the score, or only the baseline
    """
    placements = _with_placement(pairs, pairs, "score", by)
    placements = _with_placement(placements, pairs, "baseline", by)
    is_positive = F.col("label") == 1
    difference = F.col("score_placement") - F.col("baseline_placement")

    def variance_of_mean(in_class: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(in_class, difference)), F.count_if(in_class)
        )

    score_correct, baseline_correct = (
        apply_threshold(column, threshold) == F.col("label")
        for column in ("score", "baseline")
    )
    return placements.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(is_positive).alias("positives"),
        F.avg(F.when(is_positive, F.col("score_placement"))).alias("roc_auc"),
        F.avg(F.when(is_positive, F.col("baseline_placement"))).alias("baseline_auc"),
        F.sqrt(variance_of_mean(is_positive) + variance_of_mean(~is_positive)).alias(
            "std_error"
        ),
        F.count_if(score_correct & ~baseline_correct).alias("gained"),
        F.count_if(baseline_correct & ~score_correct).alias("lost"),
    )


def _with_placement(
    df: DataFrame, pairs: DataFrame, score: str, by: Sequence[str]
) -> DataFrame:
    """Add ``<score>_placement``: the fraction of the other class the row ranks correctly against.

    It is derived from the row's point on its group's curve, which avoids a pairwise self-join.
    """
    curve = score_curve(pairs.select(*by, "label", F.col(score).alias("score")), by)
    points = curve.select(
        F.struct(*by, "threshold").alias("_point"),
        (1 - F.try_divide(F.col("fp") - F.col("neg") / 2, "negatives")).alias("_below"),
        F.try_divide(F.col("tp") - F.col("pos") / 2, "positives").alias("_above"),
    )
    keyed = df.withColumn("_point", F.struct(*by, F.abs(score).alias("threshold")))
    placement = F.when(F.col("label") == 1, F.col("_below")).otherwise(F.col("_above"))
    joined = skew_join(keyed, points, "_point")
    return joined.select(*df.columns, placement.alias(f"{score}_placement"))
