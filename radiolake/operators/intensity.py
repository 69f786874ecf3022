"""Grey-level statistics of images and of cohorts.

Pixels are counted inside the task that reads them. Only the per-level counts are shuffled, and
Spark partially aggregates those in each task before merging them by cohort.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.kernels.levels import Mask, bin_levels, count_levels, mode, otsu
from radiolake.operators.arrow import Images, map_images
from radiolake.protocol import TARGET_LABEL, TISSUE_INTENSITY_RANGE


def mask_pixels(
    images: Images,
    lo: int = TISSUE_INTENSITY_RANGE[0],
    hi: int = TISSUE_INTENSITY_RANGE[1],
) -> DataFrame:
    """Keep levels strictly between the bounds, in pixel order, and count those on either side."""

    def apply_mask(pixels: np.ndarray) -> tuple:
        levels = pixels[:, :, 0].astype(np.int32, casting="safe").ravel()
        too_dark, too_bright = levels <= lo, levels >= hi
        return (
            levels[~(too_dark | too_bright)],
            np.count_nonzero(too_dark),
            np.count_nonzero(too_bright),
        )

    return map_images(
        images, apply_mask, "kept array<int>, too_dark bigint, too_bright bigint"
    )


def image_stats(images: Images) -> DataFrame:
    """Compute each image's size, mean, population standard deviation and range, without a mask."""

    def compute_stats(pixels: np.ndarray) -> tuple:
        levels = pixels[:, :, 0]
        return (
            levels.size,
            levels.mean(),
            levels.std(),
            int(levels.min()),
            int(levels.max()),
        )

    schema = "pixels bigint, mean double, std double, min_level int, max_level int"
    return map_images(images, compute_stats, schema)


def image_mode(images: Images, mask: Mask = TISSUE_INTENSITY_RANGE) -> DataFrame:
    """Find each image's most frequent level inside the mask, the smallest on ties; null if none."""

    def compute_mode(pixels: np.ndarray) -> tuple:
        levels, counts = count_levels(pixels, mask)
        return mode(levels, counts), counts.max(initial=0), counts.sum()

    return map_images(
        images, compute_mode, "mode_level int, mode_pixels bigint, kept_pixels bigint"
    )


def otsu_threshold(images: Images) -> DataFrame:
    """Compute each image's Otsu threshold and the fraction of pixels above it."""
    schema = "threshold int, foreground_share double"
    return map_images(images, lambda pixels: otsu(*count_levels(pixels)), schema)


def image_histogram(images: Images, bins: int = 256, mask: Mask = None) -> DataFrame:
    """Compute an equal-width histogram over each image's own range, as ``(bin, lo, hi, n)``."""

    def compute_histogram(pixels: np.ndarray) -> tuple | None:
        levels, counts = count_levels(pixels, mask)
        return bin_levels(levels, counts, bins) if len(levels) else None

    binned = map_images(
        images, compute_histogram, "_start double, _span double, _counts array<bigint>"
    )
    start = F.col("_start")
    width = F.col("_span") / bins
    bin_index = F.col("bin")
    return binned.select("*", F.posexplode("_counts").alias("bin", "n")).select(
        *binned.columns[:-3],
        "bin",
        (start + width * bin_index).alias("lo"),
        (start + width * (bin_index + 1)).alias("hi"),
        "n",
    )


def level_counts(images: Images, mask: Mask = TISSUE_INTENSITY_RANGE) -> DataFrame:
    """Return each image's ``levels`` inside the mask, their ``counts`` and its ``image_mode``."""

    def compute_counts(pixels: np.ndarray) -> tuple:
        levels, counts = count_levels(pixels, mask)
        return levels.astype(np.int32), counts, mode(levels, counts)

    return map_images(
        images,
        compute_counts,
        "levels array<int>, counts array<bigint>, image_mode int",
    )


def aggregate_level_counts(members: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum the ``level_counts`` of each cohort's members into ``(cohort, level, n, images)``.

    Each image is counted in ``images`` only at its lowest level, or at a null level if it has none,
    so that the column sums to the cohort size. A ``weight`` of -1 subtracts an image.
    """
    entries = members.select(
        "cohort",
        F.lit(weight).alias("weight"),
        F.posexplode_outer(F.arrays_zip("levels", "counts")).alias("position", "entry"),
    )
    weight = F.col("weight")
    return entries.groupBy("cohort", F.col("entry.levels").alias("level")).agg(
        F.sum(weight * F.zeroifnull("entry.counts")).alias("n"),
        F.sum(F.when(F.col("position") > 0, 0).otherwise(weight)).alias("images"),
    )


def cohort_mode(cohort_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each cohort's ``images``, ``pixels`` and modal level, the smallest on ties."""
    sort_key = F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("rarity"), "level"))
    return cohort_counts.groupBy("cohort").agg(
        F.sum("images").alias("images"),
        F.sum("n").alias("pixels"),
        F.min_by("level", sort_key).alias("mode_level"),
        *extra_aggs,
    )


def cohort_summary(
    cohort_counts: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Extend ``cohort_mode`` with the mean, population standard deviation and percentiles."""
    level = F.col("level")
    n = F.col("n")
    total = F.col("total")
    mean = F.try_divide(
        F.sum(level.cast("double") * n).over(Window.partitionBy("cohort")), total
    )
    levels = _with_cumulative_counts(cohort_counts).withColumn("mean", mean)
    variance = F.try_divide(F.sum(n * (level - F.col("mean")) ** 2), F.sum(n))
    quantiles = [
        F.min(F.when(F.col("up_to") * 100 >= total * percent, level)).alias(
            f"p{percent}"
        )
        for percent in percentiles
    ]
    return cohort_mode(
        levels, F.max("mean").alias("mean"), F.sqrt(variance).alias("std"), *quantiles
    )


def cohort_distances(
    cohort_counts: DataFrame,
    cohorts: Sequence[str],
    mask: tuple[int, int] = TISSUE_INTENSITY_RANGE,
) -> DataFrame:
    """Compute pairwise Kolmogorov-Smirnov and earth mover's distances between cohorts' levels."""
    cumulative = _with_cumulative_counts(
        cohort_counts.filter((F.col("n") > 0) & F.col("cohort").isin(list(cohorts)))
    )
    next_level = F.lead("level", 1, mask[1]).over(
        Window.partitionBy("cohort").orderBy("level")
    )
    cdf_segment = F.array_repeat(
        F.col("up_to") / F.col("total"), next_level - F.col("level")
    )
    # One CDF value per level in the mask: 0 below the lowest level, then increasing segments.
    leading_zeros = F.array_repeat(F.lit(0.0), F.min("level") - mask[0] - 1)
    cdf = F.concat(leading_zeros, F.flatten(F.sort_array(F.collect_list("run"))))
    cohort_cdfs = (
        cumulative.withColumn("run", cdf_segment)
        .groupBy("cohort")
        .agg(cdf.alias("shares"))
    )
    cdf_by_cohort = F.map_from_entries(F.collect_list(F.struct("cohort", "shares")))

    pairs = F.explode(F.lit([list(pair) for pair in combinations(sorted(cohorts), 2)]))
    cohort_a = F.get("pair", 0)
    cohort_b = F.get("pair", 1)
    cdf_diffs = F.zip_with(
        F.try_element_at("shares", cohort_a),
        F.try_element_at("shares", cohort_b),
        lambda left, right: F.abs(left - right),
    )
    paired = cohort_cdfs.agg(cdf_by_cohort.alias("shares")).withColumn("pair", pairs)
    return paired.filter(cdf_diffs.isNotNull()).select(
        cohort_a.alias("cohort_a"),
        cohort_b.alias("cohort_b"),
        F.array_max(cdf_diffs).alias("max_gap"),
        F.aggregate(cdf_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "mover_distance"
        ),
    )


def nearest_profile(
    images: DataFrame, modes: dict[str, int], preferred_cohort: str = TARGET_LABEL
) -> DataFrame:
    """Add ``predicted``, the cohort whose ``predicted_mode`` is nearest to ``image_mode``.

    Ties go to ``preferred_cohort``, then by name. The prediction is null if the image has no mode.
    """
    image_mode = F.col("image_mode")
    distances = {name: F.abs(image_mode - level) for name, level in modes.items()}
    min_distance = F.array_min(F.array(*distances.values()))
    predicted = predicted_mode = F.when(image_mode.isNull(), None)
    for name in sorted(modes, key=lambda name: (name != preferred_cohort, name)):
        is_nearest = distances[name] == min_distance
        predicted = predicted.when(is_nearest, name)
        predicted_mode = predicted_mode.when(is_nearest, modes[name])
    return images.withColumns(
        {
            "predicted": predicted.cast("string"),
            "predicted_mode": predicted_mode.cast("int"),
        }
    )


def profile_match_rate(predictions: DataFrame, target: str = TARGET_LABEL) -> DataFrame:
    """Compute, per cohort, how often ``nearest_profile`` predicts that cohort and the target."""
    predicted = F.col("predicted")
    is_match = predicted == F.col("cohort")
    return predictions.groupBy("cohort").agg(
        F.count("*").alias("images"),
        F.count(predicted).alias("classified"),
        F.count_if(is_match).alias("correct"),
        F.avg(is_match.cast("double")).alias("match_rate"),
        F.avg((predicted == target).cast("double")).alias("target_rate"),
    )


def _with_cumulative_counts(cohort_counts: DataFrame) -> DataFrame:
    """Add cumulative (``up_to``) and ``total`` pixel counts; a cohort has at most 65,536 levels."""
    window = Window.partitionBy("cohort")
    return cohort_counts.withColumns(
        {
            "up_to": F.sum("n").over(window.orderBy("level")),
            "total": F.sum("n").over(window),
        }
    )
