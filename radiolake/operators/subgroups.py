"""Classification metrics for overlapping subgroups, such as age bands or findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.operators.curves import class_counts, class_sizes


def subgroup_performance(
    scores_df: DataFrame,
    by: Sequence[str],
    subgroups: Column,
    threshold: float,
    slice_expr: Column | None,
) -> DataFrame:
    """Compute the size, sensitivity, specificity and ROC AUC of each subgroup within each group.

    ``subgroups`` is a generator expression, such as ``explode``, that yields a row's subgroups, and
    ``slice_expr`` is the ``score_slice_expr`` for the groups. Rows are shuffled before they are
    exploded. They are then ranked within each slice, and only per-slice totals are ranked across
    slices.
    """
    attribute_cols = [
        name for name in scores_df.columns if name not in ("label", "score")
    ]
    counts_df = class_counts(scores_df, attribute_cols)
    slice_cols = []
    if slice_expr is not None:
        counts_df = counts_df.withColumn("slice", slice_expr)
        slice_cols = ["slice"]
    exploded_df = counts_df.repartition(*by, *slice_cols).select(
        *by, subgroups, *slice_cols, "score", "pos", "neg"
    )
    keys = counts_df.select(*by, subgroups).columns

    pos = F.col("pos")
    neg = F.col("neg")
    prediction = (F.col("score") > threshold).cast("int")
    totals_df = (
        exploded_df.withColumn(
            "lead", _net_concordant_pairs([*keys, *slice_cols], "score")
        )
        .groupBy(*keys, *slice_cols)
        .agg(
            F.sum(pos).alias("pos"),
            F.sum(neg).alias("neg"),
            F.sum(pos * prediction).alias("tp"),
            F.sum(neg * (1 - prediction)).alias("tn"),
            F.sum("lead").alias("lead"),
        )
    )
    if slice_expr is not None:
        totals_df = totals_df.withColumn(
            "lead", F.col("lead") + _net_concordant_pairs(keys, "slice")
        )
    num_pairs = F.sum(pos).cast("double") * F.sum(neg)
    return totals_df.groupBy(*keys).agg(
        *class_sizes(),
        F.try_divide(F.sum("tp"), F.sum(pos)).alias("sensitivity"),
        F.try_divide(F.sum("tn"), F.sum(neg)).alias("specificity"),
        F.try_divide(num_pairs + F.sum("lead"), 2 * num_pairs).alias("roc_auc"),
    )


def _net_concordant_pairs(by: Sequence[str], order_col: str) -> Column:
    """Return a per-row term that sums to the group's concordant minus discordant pair count."""
    # Put a hash first so the sort can separate groups without comparing string keys.
    window = Window.partitionBy(F.xxhash64(*by), *by).orderBy(F.desc(order_col))
    pos = F.col("pos").cast("double")
    neg = F.col("neg").cast("double")
    return neg * F.sum("pos").over(window) - pos * F.sum("neg").over(window)
