"""Approximate aggregations using mergeable, bounded-size sketches built map-side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import is_valid_prediction
from radiolake.operators.curves import roc_auc, score_curve
from radiolake.operators.labels import explode_labels

# 2**14 HyperLogLog registers give a standard error of about 0.8% in at most 16 KiB.
SKETCH_BITS = 14
# The rank error of a quantile is at most 1/QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000
# Bounds the error of each class's CDF by 1/(2 * 200) + 1/2000, and that of the ROC AUC by 0.006.
AUC_QUANTILES = 200


def patient_sketches(studies_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of patient IDs for each ``label``."""
    sketch = F.hll_sketch_agg("patient_id", SKETCH_BITS)
    return (
        explode_labels(studies_df, "patient_id")
        .groupBy("label")
        .agg(sketch.alias("sketch"))
    )


def estimate_patients(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches from any number of batches and estimate distinct ``patients`` per label."""
    patient_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_df.groupBy("label").agg(patient_count.alias("patients"))


def approx_score_quantiles(
    scores_df: DataFrame, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the approximate ``score`` at each ``percentile`` and the row count ``n`` per class."""
    quantiles_df = _class_quantiles(
        scores_df, F.lit([pct / 100 for pct in percentiles]), by
    )
    points_df = quantiles_df.withColumn("percentile", F.lit(list(percentiles))).select(
        *by, "label", "n", F.inline(F.arrays_zip("percentile", "score"))
    )
    return points_df.select(*by, "label", "percentile", "n", "score")


def approx_roc_auc(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate the ROC AUC from evenly spaced score quantiles of the two classes.

    Quantiles adapt to the score distribution, so the error bound also holds for ties and narrow
    score ranges.
    """
    fractions_sql = ", ".join(
        f"{(i + 0.5) / AUC_QUANTILES}D" for i in range(AUC_QUANTILES)
    )
    grouped_df = (
        _class_quantiles(scores_df, F.expr(f"array({fractions_sql})"), by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("n") * F.col("label")).alias("ill"),
            F.collect_list(F.struct("label", "score")).alias("classes"),
        )
    )
    keys = [*by, "n", "ill"]
    points_df = grouped_df.select(*keys, F.inline("classes")).withColumn(
        "score", F.explode("score")
    )
    auc_df = (
        score_curve(points_df, keys, small_groups=True).groupBy(*keys).agg(roc_auc())
    )
    return auc_df.withColumnRenamed("ill", "positives")


def _class_quantiles(
    scores_df: DataFrame, fractions: Column, by: Sequence[str]
) -> DataFrame:
    quantiles = F.percentile_approx("score", fractions, QUANTILE_ACCURACY)
    valid_df = scores_df.filter(is_valid_prediction())
    return valid_df.groupBy(*by, "label").agg(
        F.count("*").alias("n"), quantiles.alias("score")
    )
