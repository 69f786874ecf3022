"""Cohort selection and file lookup for pixel-level comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.labels import has_label
from radiolake.operators import cohorts
from radiolake.operators.lookups import attach_paths, resolve_images
from radiolake.plans.populations import (
    distinct_adult_images,
    sample_cohorts,
    read_sample_list,
)
from radiolake.protocol import HEALTHY_LABEL, TARGET_LABEL
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.scans import select_scans
from radiolake.sources.tables import write_results

GALLERY_LABELS = (TARGET_LABEL, HEALTHY_LABEL, "Hernia")


def comorbid_contrast_cohorts(
    spark: SparkSession, archive_dir: str, k: int = 5
) -> DataFrame:
    """Build the pneumonia cohort and pneumonia-free cohorts for its top ``k`` comorbidities."""
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), "finding_labels"
    )
    comorbidities = cohorts.comorbid_labels(images, k=k)
    rank = F.array_position(F.lit([TARGET_LABEL, *comorbidities]), F.col("cohort")) - 1
    members = cohorts.contrast_cohorts(images, others=comorbidities)
    return members.select("cohort", "image_id", rank.cast("int").alias("cohort_rank"))


def cohort_examples(spark: SparkSession, archive_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` adult sample images with their paths, overall and per gallery label."""
    archive = Archive(spark, archive_dir)
    predicates = {"all": F.lit(True)} | {
        label: has_label(label) for label in GALLERY_LABELS
    }
    members = cohorts.assign_cohorts(
        distinct_adult_images(read_sample_list(archive), "finding_labels"), predicates
    )
    with_paths = attach_paths(
        cohorts.cohort_examples(members, n), select_scans(archive.read("png_files"))
    )
    return with_paths.select("cohort", "place", "image_id", "finding_labels", "path")


def resolve_cohort_files(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    on_missing: str = "drop",
) -> DataFrame:
    """Resolve the file path for each member of the sample's disease cohorts.

    Writes members without a file to ``missing_files``. With ``on_missing="error"``, the job then
    fails if there are any.
    """
    archive = Archive(spark, archive_dir)
    with_paths = attach_paths(
        sample_cohorts(archive), select_scans(archive.read("png_files"))
    )
    with_paths = with_paths.select("cohort", "image_id", "path")
    output = resolve_output_folder(spark, output_dir, "resolve_cohort_files")
    write_results(
        with_paths.filter(F.isnull("path")).drop("path"), output / "missing_files"
    )
    return resolve_images(with_paths, on_missing)
