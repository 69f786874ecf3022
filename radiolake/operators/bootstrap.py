"""Bootstrap confidence intervals for ROC AUC and F1, stratified by class.

Resampling rows with replacement amounts to a multinomial draw over buckets of adjacent scores.
Spark aggregates a group of any size into at most a few thousand buckets, so the cost of the
replicates is independent of group size. Buckets have equal width in the logit of each class's
rank. They hold a single score wherever a class is sparse, which makes the result exact for small
groups and well-separated classes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.draws import seeded_hash
from radiolake.operators.arrow import map_groups
from radiolake.protocol import DEFAULT_SEED

REPLICATES = 1_000
CELLS_PER_LOGIT = 32


def bootstrap_intervals(
    curve: DataFrame,
    threshold: float,
    by: Sequence[str],
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each ``metric``'s exact ``estimate`` and percentile interval (``low``, ``high``)."""
    pos = F.col("pos")
    neg = F.col("neg")
    predicted = (F.col("threshold") > threshold).cast("int")
    bucket = _rank_bucket("tp", "pos", "positives") + _rank_bucket(
        "fp", "neg", "negatives"
    )
    bucket_counts = (
        curve.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
        .groupBy(*by, bucket.alias("cell"))
        .agg(
            F.sum(pos).alias("pos"),
            F.sum(neg).alias("neg"),
            F.sum(pos * predicted).alias("tp"),
            F.sum(neg * predicted).alias("fp"),
            F.sum(neg * (F.col("tp") - pos / 2)).alias("wins"),
        )
        .withColumn(
            "seed", F.shiftrightunsigned(seeded_hash(seed, "bootstrap", *by), 1)
        )
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_intervals(group: pa.Table) -> list[tuple]:
        group = group.sort_by("cell")
        pos, neg, tp, fp, concordant = (
            group[name].to_numpy() for name in ("pos", "neg", "tp", "fp", "wins")
        )
        rng = np.random.default_rng(group["seed"][0].as_py())
        metrics = {
            "roc_auc": _resample_auc(pos, neg, concordant.sum(), replicates, rng),
            "f1": _resample_f1(
                tp.sum(), fp.sum(), pos.sum(), neg.sum(), replicates, rng
            ),
        }
        return [
            (
                metric,
                estimate,
                *np.quantile(resampled, quantiles, method="inverted_cdf"),
            )
            for metric, (estimate, resampled) in metrics.items()
        ]

    return map_groups(
        bucket_counts,
        by,
        compute_intervals,
        "metric string, estimate double, low double, high double",
    )


def _rank_bucket(cumulative_col: str, count_col: str, total_col: str) -> Column:
    rank = F.col(cumulative_col) - F.col(count_col) / 2
    return F.floor(
        CELLS_PER_LOGIT * F.ln((rank + 0.5) / (F.col(total_col) - rank + 0.5))
    )


def _resample_auc(
    pos: np.ndarray,
    neg: np.ndarray,
    concordant: float,
    replicates: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    def count_concordant(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
        return np.sum(neg * (np.cumsum(pos, axis=-1) - pos / 2), axis=-1)

    # Merge adjacent buckets that contain only the same class; this can't change any pair's order.
    class_sign = np.sign(pos) - np.sign(neg)
    starts = np.flatnonzero(
        np.append(True, (class_sign[1:] != class_sign[:-1]) | (class_sign[1:] == 0))
    )
    pos, neg = np.add.reduceat(pos, starts), np.add.reduceat(neg, starts)
    resampled = [
        rng.multinomial(counts.sum(), counts / counts.sum(), replicates)
        for counts in (pos, neg)
    ]
    # Pairs within a bucket count as ties, so add back the difference to recentre the replicates.
    tie_correction = concordant - count_concordant(pos, neg)
    n_pairs = float(pos.sum()) * float(neg.sum())
    return concordant / n_pairs, np.clip(
        (count_concordant(*resampled) + tie_correction) / n_pairs, 0, 1
    )


def _resample_f1(
    tp: int,
    fp: int,
    positives: int,
    negatives: int,
    replicates: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    def f1(tp, fp):
        return 2 * tp / (tp + fp + positives)

    resampled_tp = rng.binomial(positives, tp / positives, replicates)
    resampled_fp = rng.binomial(negatives, fp / negatives, replicates)
    return f1(tp, fp), f1(resampled_tp, resampled_fp)
