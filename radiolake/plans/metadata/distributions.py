"""Demographic and label distributions of the archive metadata."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolake.functions.ages import age_band, in_range, parse_age
from radiolake.functions.labels import (
    class_name,
    parse_disease_labels,
    parse_labels,
    label_flag,
)
from radiolake.operators import labels, sketches
from radiolake.operators.cleaning import deduplicate_images, union_rows
from radiolake.operators.profiling import unpivot_attributes, histogram, value_counts
from radiolake.plans.populations import (
    GENDER_AND_VIEW,
    distinct_adult_images,
    union_with_source,
    labelled_images,
    read_metadata_lists,
)
from radiolake.protocol import TARGET_LABEL
from radiolake.sources.archive import Archive
from radiolake.sources.exports import FULL, SAMPLE
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.tables import write_results


def raw_age_histogram(
    spark: SparkSession, archive_dir: str, bins: int = 10
) -> DataFrame:
    """Compute unfiltered age histograms for both metadata lists to show the extent of outliers."""
    metadata = union_with_source(read_metadata_lists(Archive(spark, archive_dir)))
    return histogram(
        deduplicate_images(metadata, "source", "age"), "age", bins, by=["source"]
    )


def sample_age_spellings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count sample images per raw age string and show the ``parse_age`` result for each.

    Ages in months or days can be converted to years or mapped to an out-of-range sentinel.
    ``rules_disagree`` flags strings, such as ``000D``, that pass the adult filter under only one rule.
    """
    images = deduplicate_images(
        Archive(spark, archive_dir).read("sample_studies"), "age_text"
    )
    parsed_ages = {
        "age": parse_age("age_text"),
        "marked_age": parse_age("age_text", sentinel=True),
    }
    age_counts = value_counts(images, "age_text").withColumns(parsed_ages)
    return age_counts.withColumn(
        "rules_disagree", in_range("age") != in_range("marked_age")
    )


def age_histogram_by_label(
    spark: SparkSession, archive_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of adult ages per label, binned over that label's age range."""
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), "finding_labels", "age"
    )
    return histogram(labels.explode_labels(images, "age"), "age", bins, by=["label"])


def demographics_by_label(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute gender and view position counts and shares per label for adult images."""
    columns = GENDER_AND_VIEW.values()
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), "finding_labels", *columns
    )
    unpivoted = unpivot_attributes(
        labels.explode_labels(images, *columns), GENDER_AND_VIEW, ["label"]
    )
    counts = value_counts(unpivoted, "value", by=["label", "attribute"])
    group_total = F.sum("n").over(Window.partitionBy("label", "attribute"))
    return counts.withColumn("share", F.col("n") / group_total)


def top_combinations_by_label(
    spark: SparkSession, archive_dir: str, k: int = 30
) -> DataFrame:
    """Return the ``k`` most frequent label combinations containing each label in adult images."""
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), "finding_labels"
    )
    return labels.top_label_combinations(images, k=k)


def label_cooccurrence(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute pairwise disease co-occurrence and lift for adult images."""
    images = distinct_adult_images(
        Archive(spark, archive_dir).read("studies"), "finding_labels"
    )
    return labels.label_cooccurrence(images)


def follow_up_transitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute label transitions between consecutive images of the same adult patient."""
    studies = Archive(spark, archive_dir).read("studies")
    return labels.label_transitions(
        distinct_adult_images(studies, "patient_id", "follow_up", "finding_labels")
    )


def diseases_per_patient(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count each patient's images, distinct diseases, max diseases per image and pneumonia images."""
    studies = Archive(spark, archive_dir).read("studies").dropna(subset=["patient_id"])
    images = deduplicate_images(studies, "patient_id", "finding_labels")
    exploded = images.select(
        "patient_id", parse_disease_labels().alias("diseases")
    ).select(
        "patient_id",
        F.size("diseases").alias("at_once"),
        F.posexplode_outer("diseases").alias("position", "disease"),
    )
    # Pre-aggregate by disease so that skewed patient keys are spread across the map tasks.
    per_disease = exploded.groupBy("patient_id", "disease").agg(
        F.count_if(F.zeroifnull("position") == 0).alias("listed_first"),
        F.count("*").alias("listed"),
        F.max("at_once").alias("at_once"),
    )
    target_count = F.when(F.col("disease") == TARGET_LABEL, F.col("listed")).otherwise(
        0
    )
    return per_disease.groupBy("patient_id").agg(
        F.sum("listed_first").alias("images"),
        F.count("disease").cast("int").alias("diseases"),
        F.max("at_once").alias("most_in_one_image"),
        F.sum(target_count).alias("pneumonia_images"),
    )


def pneumonia_class_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the name, index, image count, share and patient count of both model classes."""
    images = labelled_images(Archive(spark, archive_dir), "patient_id")
    class_counts = images.groupBy(class_name("label").alias("pneumonia_class")).agg(
        F.count("*").alias("images"), F.count_distinct("patient_id").alias("patients")
    )
    summary = class_counts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("classes"),
        F.sum("images").alias("total"),
    )
    return summary.select(
        "total", F.posexplode("classes").alias("class_index", "class")
    ).select(
        "class.pneumonia_class",
        "class_index",
        "class.images",
        (F.col("class.images") / F.col("total")).alias("share"),
        "class.patients",
    )


def pneumonia_prevalence(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute pneumonia prevalence in adult images, overall and by age band, gender and view."""
    studies = Archive(spark, archive_dir).read("studies")
    images = distinct_adult_images(
        studies, "age", *GENDER_AND_VIEW.values(), label_flag().alias("label")
    )
    attributes = {"all": F.lit("all"), "age_band": age_band("age"), **GENDER_AND_VIEW}
    return (
        unpivot_attributes(images, attributes, keep=["label"])
        .groupBy("attribute", "value")
        .agg(
            F.count("*").alias("images"),
            F.sum("label").alias("cases"),
            F.avg("label").alias("prevalence"),
        )
    )


def sample_representativeness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare age band, gender, view and label shares between the sample and the full list."""
    metadata = union_with_source(read_metadata_lists(Archive(spark, archive_dir)))
    images = distinct_adult_images(
        metadata, "source", "finding_labels", "age", *GENDER_AND_VIEW.values()
    )
    unpivoted = union_rows(
        unpivot_attributes(
            images, {"age_band": age_band("age"), **GENDER_AND_VIEW}, ["source"]
        ),
        images.select(
            "source",
            F.lit("label").alias("attribute"),
            F.explode(parse_labels()).alias("value"),
        ),
    )
    source_counts = [
        F.count_if(F.col("source") == source).alias(f"{source}_n")
        for source in (FULL, SAMPLE)
    ]
    shares = {
        f"{source}_share": F.try_divide(f"{source}_n", f"totals.{source}_n")
        for source in (FULL, SAMPLE)
    }
    return (
        unpivoted.groupBy("attribute", "value")
        .agg(*source_counts)
        .withColumn("totals", images.agg(F.struct(*source_counts)).scalar())
        .withColumns(shares)
        .withColumn("ratio", F.try_divide("sample_share", "full_share"))
        .drop("totals")
    )


def approx_patients_per_label(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct patient count per label and write mergeable ``sketches``."""
    studies = Archive(spark, archive_dir).read("studies")
    output = resolve_output_folder(spark, output_dir, "approx_patients_per_label")
    stored_sketches = write_results(
        sketches.patient_sketches(studies), output / "sketches"
    )
    return sketches.estimate_patients(stored_sketches)
