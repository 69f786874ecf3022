"""Drift of model scores and backbone features relative to a baseline distribution."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels.network import forward
from radiolake.operators.arrow import Images
from radiolake.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    running_sum,
    slice_large_groups,
)
from radiolake.operators.scoring import (
    SIGMOID_OUTPUT_ERROR,
    Predictor,
    BroadcastLayers,
    predict_images,
)
from radiolake.operators.transforms import PREPARATIONS
from radiolake.sources.models import Model, get_backbone_layers
from radiolake.sources.tables import materialize


class DriftMeasurer:
    """Computes drift measures for any number of tables, broadcasting the model only once."""

    def __init__(self, spark: SparkSession, model: Model):
        backbone = get_backbone_layers(model.layers)
        self._backbone = BroadcastLayers(spark, backbone, model.graph)
        self._head = BroadcastLayers(spark, model.layers[len(backbone) :])
        self._prepare = PREPARATIONS[model.preparation]()
        if (
            self._head.lacks_output_unit
            or backbone
            and len(backbone) == len(model.layers)
        ):
            raise ValueError(SIGMOID_OUTPUT_ERROR)

    def measure(self, images: Images) -> DataFrame:
        """Replace the pixels with ``measures``: the score, then each backbone channel's mean."""
        backbone, head = self._backbone, self._head

        def make_predictor() -> Predictor:
            return partial(
                _score_and_channel_means, backbone.grey_predictor(), head.get()
            )

        return predict_images(images, make_predictor, {"measures": self._prepare})


def unpivot_measures(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot ``measures`` into rows of ``measure`` (``score`` or ``channel_<n>``) and ``value``."""
    exploded = df.select(*columns, F.posexplode("measures").alias("place", "value"))
    channel = F.format_string("channel_%d", exploded.place - 1)
    name = F.when(exploded.place == 0, "score").otherwise(channel)
    return exploded.select(*columns, name.alias("measure"), "value")


def compare_with_baseline(
    samples: DataFrame, baseline: DataFrame, by: str
) -> DataFrame:
    """Compute each ``measure``'s distance from the baseline, per non-null sample group ``by``.

    Both inputs must have a finite ``value`` per row. The result has the group's ``n`` and ``mean``;
    ``baseline_n``, ``baseline_mean`` and ``baseline_std``; and ``mover_distance``, the exact earth
    mover's distance (the area between the two CDFs). Measures without a baseline are omitted.

    That area equals the area between the quantile functions. Each sample value covers an interval
    of its group's quantiles, and its contribution follows from the baseline's cumulative sum at
    three positions. The baseline is therefore ranked once, in slices, and not replicated per group.
    """
    combined = samples.filter(F.isnotnull(by)).unionByName(
        baseline, allowMissingColumns=True
    )
    counts = combined.groupBy("measure", by, "value").agg(F.count("*").alias("n"))
    counts = materialize(counts, "value-counts")
    is_baseline = F.isnull(by)
    baseline_count = F.when(is_baseline, F.col("n")).otherwise(0)
    cumulative = with_running_aggregates(
        counts,
        ["measure"],
        ["value", by],
        slice_large_groups(counts, ["measure"], "value"),
        below=running_sum(baseline_count),
        area=running_sum(baseline_count * F.col("value")),
    )
    cumulative = materialize(
        cumulative.filter(F.col("below_total") > 0), "ranked-values"
    )
    probes = _build_quantile_probes(cumulative.filter(~is_baseline), by)
    probe_areas = _with_baseline_area(probes, cumulative.filter(is_baseline))

    contribution = (
        F.col("weight")
        * (F.col("area") - F.col("value") * F.col("place"))
        / F.col("size")
    )
    distances = probe_areas.groupBy(by, "measure").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.greatest(F.sum(contribution), F.lit(0.0)).alias("mover_distance"),
    )
    baseline_stats = baseline.groupBy("measure").agg(
        F.count("*").alias("baseline_n"),
        F.avg("value").alias("baseline_mean"),
        F.stddev_pop("value").alias("baseline_std"),
    )
    joined = distances.join(baseline_stats, "measure")
    return joined.select(
        by, "measure", "n", "mean", *baseline_stats.columns[1:], "mover_distance"
    )


def _build_quantile_probes(sample_counts: DataFrame, by: str) -> DataFrame:
    """Emit three probes per value: its quantile interval's start, baseline crossing and end.

    ``place`` is a quantile scaled by the baseline's ``size``. Only the first probe carries ``n``.
    """
    slices = slice_large_groups(sample_counts, ["measure", by], "value")
    ranked = with_running_aggregates(
        sample_counts, ["measure", by], ["value"], slices, rank=running_sum("n")
    )
    size, n = F.col("below_total"), F.col("n")
    start, end = (
        rank / F.col("rank_total") * size for rank in (F.col("rank") - n, F.col("rank"))
    )
    crossing = F.least(F.greatest(F.col("below"), start), end)

    def make_probe(position: Column, weight: int, count: Column) -> Column:
        return F.struct(
            position.alias("place"), F.lit(weight).alias("weight"), count.alias("n")
        )

    probes = F.array(
        make_probe(start, 1, n),
        make_probe(crossing, -2, n * 0),
        make_probe(end, 1, n * 0),
    )
    return ranked.select("measure", by, "value", size.alias("size"), F.inline(probes))


def _with_baseline_area(probes: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``area``: the sum of the smallest ``place`` baseline values, using an as-of lookup."""
    step = F.struct("below", "area", "value").alias("step")
    step_starts = steps.select(
        "measure", (steps.below - steps.n).cast("double").alias("place"), step
    )
    combined = probes.unionByName(step_starts, allowMissingColumns=True)
    combined = materialize(combined.withColumn("asks", F.isnull("step")), "probes")
    slices = slice_large_groups(combined, ["measure"], "place")
    latest_step = RunningAggregate(F.max, F.col("step"))
    matched = with_running_aggregates(
        combined, ["measure"], ["place", "asks"], slices, at=latest_step
    ).filter("asks")
    excess_area = (F.col("at.below") - F.col("place")) * F.col("at.value")
    return matched.select(
        *probes.columns, (F.col("at.area") - excess_area).alias("area")
    )


def _score_and_channel_means(
    backbone: Predictor, head: list, images: np.ndarray
) -> np.ndarray:
    features = backbone(images)
    scores = forward(head, features)
    if scores.size != len(images):
        raise ValueError(SIGMOID_OUTPUT_ERROR)
    means = features.reshape(len(images), -1, features.shape[-1]).mean(axis=1)
    return np.column_stack([scores.ravel(), means])
