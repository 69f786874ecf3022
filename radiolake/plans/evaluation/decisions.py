"""Per-run classification metrics, errors and subgroup performance at the protocol thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName
from radiolake.functions.ages import age_band
from radiolake.functions.labels import parse_labels
from radiolake.functions.metrics import is_valid_prediction
from radiolake.operators import curves, decisions, subgroups
from radiolake.operators.cleaning import deduplicate_images
from radiolake.operators.history import RUN_KEY
from radiolake.operators.skew import skew_join
from radiolake.plans.populations import GENDER_AND_VIEW
from radiolake.protocol import (
    MAX_TRUSTED_AGE,
    SCREENING_THRESHOLD,
    TARGET_LABEL,
    VALIDATION_THRESHOLD,
)
from radiolake.sources.archive import Archive


def confusion_counts(
    spark: SparkSession,
    archive_dir: str,
    thresholds: Sequence[float] = (SCREENING_THRESHOLD, VALIDATION_THRESHOLD),
) -> DataFrame:
    """Return each run's confusion matrix per threshold (screening and validation by default)."""
    predictions = Archive(spark, archive_dir).read("predictions")
    return decisions.confusion_counts(predictions, thresholds, RUN_KEY)


def loss_and_accuracy(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recompute each run's cross-entropy loss and accuracy from its logged scores."""
    return decisions.loss_and_accuracy(
        Archive(spark, archive_dir).read("predictions"), RUN_KEY
    )


def prediction_outcomes(
    spark: SparkSession, archive_dir: str, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Return each valid score with its predicted class and outcome, to caption review images."""
    return decisions.prediction_outcomes(
        Archive(spark, archive_dir).read("predictions"), threshold
    )


def worst_errors(
    spark: SparkSession,
    archive_dir: str,
    k: int = 50,
    threshold: float = VALIDATION_THRESHOLD,
) -> DataFrame:
    """Return each run's top ``k`` false positives and top ``k`` false negatives by confidence."""
    return decisions.worst_errors(
        Archive(spark, archive_dir).read("predictions"), threshold, k, RUN_KEY
    )


def subgroup_performance(
    spark: SparkSession, archive_dir: str, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Compute each run's sensitivity, specificity and ROC AUC by age band, gender and view."""
    band = F.when(F.col("age").between(0, MAX_TRUSTED_AGE), age_band("age")).alias(
        "age_band"
    )
    attributes = {"age_band": "age_band", **GENDER_AND_VIEW}
    attribute_map = F.map_from_arrays(
        F.lit(list(attributes)), F.array(*attributes.values())
    )
    pairs = F.explode(attribute_map).alias("attribute", "value")
    columns = [band, *GENDER_AND_VIEW.values()]
    metrics = _subgroup_performance(
        Archive(spark, archive_dir), columns, pairs, threshold
    )
    return metrics.filter(F.isnotnull("value"))


def performance_by_finding(
    spark: SparkSession, archive_dir: str, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Compute per-run metrics by non-target finding, to show which mimic or mask pneumonia."""
    findings = F.explode(F.array_remove(parse_labels(), TARGET_LABEL)).alias("finding")
    return _subgroup_performance(
        Archive(spark, archive_dir), ["finding_labels"], findings, threshold
    )


def _subgroup_performance(
    archive: Archive,
    columns: Sequence[ColumnOrName],
    generator: Column,
    threshold: float,
) -> DataFrame:
    """Compute per-run metrics for the subgroups ``generator`` derives from the image columns."""
    predictions = (
        archive.read("predictions").filter(is_valid_prediction()).drop("scored_at")
    )
    images = deduplicate_images(archive.read("studies"), *columns)
    scores = skew_join(predictions, images, "image_id").drop("image_id")
    # Score slices computed before the join work equally well and avoid running the join twice.
    slice_expr = curves.score_slice_expr(predictions, RUN_KEY)
    return subgroups.subgroup_performance(
        scores, RUN_KEY, generator, threshold, slice_expr
    )
