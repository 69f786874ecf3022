"""Profiling and cleaning queries for the metadata lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.ages import in_range
from radiolake.functions.labels import parse_labels
from radiolake.operators import labels
from radiolake.operators.cleaning import deduplicate_images, project
from radiolake.operators.lookups import filter_by_keys
from radiolake.operators.ordering import first_rows
from radiolake.operators.profiling import min_max_aggregates, filter_funnel, table_shape
from radiolake.plans.populations import (
    CLINICAL_COLUMNS,
    distinct_adult_images,
    union_with_source,
    read_metadata_lists,
    read_sample_list,
)
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.tables import write_results


def study_preview(spark: SparkSession, archive_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` images by name from each metadata list, in a common schema."""
    tables = read_metadata_lists(Archive(spark, archive_dir))
    return union_with_source(
        {
            source: first_rows(deduplicate_images(df, *CLINICAL_COLUMNS), n)
            for source, df in tables.items()
        }
    )


def study_table_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile rows, images, patients and ages in both raw lists to find duplicates and bad ages."""

    def profile(df: DataFrame) -> DataFrame:
        return table_shape(
            df.groupBy("image_id", "patient_id", "age").count(),
            repeats="count",
            images=F.count("*"),
            patients=F.count_distinct("patient_id"),
            **min_max_aggregates("age", "min_age", "max_age"),
            unknown_ages=F.count_if(F.isnull("age")),
        ).drop("columns")

    tables = read_metadata_lists(Archive(spark, archive_dir))
    return union_with_source({source: profile(df) for source, df in tables.items()})


def age_filter_funnel(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rows dropped per list as duplicates (step 1), invalid ages (2) and children (3)."""
    filters = [in_range("age", lo=None), in_range("age", hi=None)]
    tables = read_metadata_lists(Archive(spark, archive_dir))
    return union_with_source(
        {
            source: filter_funnel(df.select("image_id", "age"), filters)
            for source, df in tables.items()
        }
    )


def adult_studies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full list's deduplicated adult images, with parsed labels and no geometry."""
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), *CLINICAL_COLUMNS
    )
    column_order = ["image_id", "finding_labels", "labels", *CLINICAL_COLUMNS[1:]]
    return project(images.withColumn("labels", parse_labels()), column_order)


def parse_sample_ages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse the sample's age strings to whole years and flag images that pass the adult filter."""
    ages = deduplicate_images(
        read_sample_list(Archive(spark, archive_dir)), "age_text", "age"
    )
    return ages.withColumn("kept", in_range("age"))


def studies_in_sample(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the full list's records for the images in the sample."""
    archive = Archive(spark, archive_dir)
    images = deduplicate_images(archive.read("studies"), *CLINICAL_COLUMNS)
    return filter_by_keys(images, archive.read("sample_studies"))


def label_vocabulary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the distinct findings in each list, indexed in code point order."""
    studies = union_with_source(read_metadata_lists(Archive(spark, archive_dir)))
    return labels.label_vocabulary(studies, by=["source"])


def multi_hot_labels(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    max_flags: int = labels.MAX_FLAGS,
) -> DataFrame:
    """Multi-hot encode each image's findings. Writes ``vocabulary``, which maps flags to labels."""
    studies = Archive(spark, archive_dir).read("studies")
    vocabulary = labels.flag_vocabulary(studies, max_flags)
    output = resolve_output_folder(spark, output_dir, "multi_hot_labels")
    write_results(labels.vocabulary_table(spark, vocabulary), output / "vocabulary")
    return labels.multi_hot(deduplicate_images(studies, "finding_labels"), vocabulary)
