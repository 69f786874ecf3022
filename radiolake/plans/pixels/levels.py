"""Per-image and per-cohort intensity statistics for the archive's valid rasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from radiolake.operators import intensity
from radiolake.operators.lookups import bloom_prefilter
from radiolake.operators.profiling import histogram
from radiolake.plans.populations import sample_cohorts
from radiolake.protocol import CONTRAST_LABELS, HEALTHY_LABEL, TARGET_LABEL
from radiolake.sources.archive import Archive
from radiolake.sources.rasters import filter_valid_rasters


def mask_pixels(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each image's tissue pixels and counts of pixels masked as too dark or too bright."""
    return intensity.mask_pixels(_images(spark, archive_dir))


def image_stats(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the intensity mean, standard deviation and range of each image."""
    return intensity.image_stats(_images(spark, archive_dir))


def image_mode(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the most frequent tissue intensity in each image."""
    return intensity.image_mode(_images(spark, archive_dir))


def image_histogram(
    spark: SparkSession, archive_dir: str, bins: int = 256
) -> DataFrame:
    """Compute the unmasked intensity histogram of each image."""
    return intensity.image_histogram(_images(spark, archive_dir), bins)


def otsu_threshold(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each image's Otsu background threshold for comparison with the fixed mask."""
    return intensity.otsu_threshold(_images(spark, archive_dir))


def cohort_histogram(
    spark: SparkSession, archive_dir: str, bins: int = 256
) -> DataFrame:
    """Compute the tissue intensity histogram of each disease cohort in the sample."""
    return histogram(
        _cohort_level_counts(spark, archive_dir),
        "level",
        bins,
        weight="n",
        by=["cohort"],
    )


def cohort_intensity_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute tissue intensity mode, mean, stddev and quartiles for disease and healthy cohorts."""
    return intensity.cohort_summary(
        _cohort_level_counts(spark, archive_dir, controls=[HEALTHY_LABEL])
    )


def cohort_intensity_distance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute pairwise tissue intensity distribution distances for disease and healthy cohorts."""
    level_counts = _cohort_level_counts(spark, archive_dir, controls=[HEALTHY_LABEL])
    return intensity.cohort_distances(
        level_counts, [TARGET_LABEL, HEALTHY_LABEL, *CONTRAST_LABELS]
    )


def _images(spark: SparkSession, archive_dir: str) -> DataFrame:
    return filter_valid_rasters(Archive(spark, archive_dir).read("rasters"))


def _cohort_level_counts(
    spark: SparkSession, archive_dir: str, controls: Sequence[str] = ()
) -> DataFrame:
    members = sample_cohorts(Archive(spark, archive_dir), controls)
    counts = intensity.level_counts(
        bloom_prefilter(_images(spark, archive_dir), members)
    )
    return intensity.aggregate_level_counts(members.join(counts, "image_id"))
