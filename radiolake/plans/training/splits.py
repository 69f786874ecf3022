"""Jobs that build and audit the training and validation splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.labels import class_name, parse_labels, label_flag
from radiolake.operators import labels, sampling
from radiolake.operators.cleaning import deduplicate_images, nullify_outliers
from radiolake.operators.lookups import attach_paths
from radiolake.operators.profiling import demographic_profile
from radiolake.operators.sampling import TRAIN, UNUSED, VALIDATION
from radiolake.plans.ingest.images import reconcile_files
from radiolake.plans.populations import CLINICAL_COLUMNS, labelled_images
from radiolake.protocol import (
    DEFAULT_SEED,
    MAX_EPOCHS,
    TRAINING_BATCH_SIZE,
    VALIDATION_NEGATIVE_RATIO,
)
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.scans import select_scans
from radiolake.sources.tables import write_results, write_tables_concurrently


def training_manifest(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    max_flags: int = labels.MAX_FLAGS,
) -> DataFrame:
    """List every image with its file path, findings and class, setting outlier ages to null.

    Writes the ``manifest`` with multi-hot label flags, their ``vocabulary``, and the
    ``reconciliation`` of scan files against metadata rows.
    """
    archive = Archive(spark, archive_dir)
    studies = archive.read("studies")
    vocabulary = labels.flag_vocabulary(studies, max_flags)
    images = nullify_outliers(deduplicate_images(studies, *CLINICAL_COLUMNS))
    images_with_paths = attach_paths(images, select_scans(archive.read("png_files")))
    manifest = labels.multi_hot(images_with_paths, vocabulary).select(
        *(
            "image_id",
            "path",
            "patient_id",
            "follow_up",
            "age",
            "gender",
            "view_position",
        ),
        F.sort_array(parse_labels()).alias("labels"),
        class_name(label_flag()).alias("pneumonia_class"),
        "flags",
    )
    written_tables = write_tables_concurrently(
        resolve_output_folder(spark, output_dir, "training_manifest"),
        manifest=manifest,
        vocabulary=labels.vocabulary_table(spark, vocabulary),
        reconciliation=reconcile_files(spark, archive_dir),
    )
    return written_tables["manifest"].drop("flags")


def random_study_sample(
    spark: SparkSession, archive_dir: str, n: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample exactly ``n`` images for spot checks."""
    columns = ("finding_labels", "patient_id", "age", "gender", "view_position")
    images = deduplicate_images(Archive(spark, archive_dir).read("studies"), *columns)
    return sampling.sample_rows(images, n, seed)


def case_control_sample(
    spark: SparkSession,
    archive_dir: str,
    ratio: int = VALIDATION_NEGATIVE_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select all pneumonia images and ``ratio`` random negatives each, for a fixed prevalence."""
    return sampling.sample_negatives(
        labelled_images(Archive(spark, archive_dir)), ratio, seed=seed
    )


def stratified_split(
    spark: SparkSession, archive_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split all images 80/20, stratified by the pneumonia label."""
    return sampling.stratified_split(
        labelled_images(Archive(spark, archive_dir)), seed=seed
    )


def patient_grouped_split(
    spark: SparkSession, archive_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split 80/20 by patient, so that no patient appears in both training and validation."""
    images = labelled_images(Archive(spark, archive_dir), "patient_id")
    return sampling.grouped_split(images, seed=seed)


def balanced_splits(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split images 80/20 and balance the classes to 1:1 for training and 1:4 for validation.

    Fails if there are too few negatives. Writes each image's split assignment to ``splits``, and
    the two sets to the ``train`` and ``validation`` tables.
    """
    splits = sampling.balanced_splits(
        labelled_images(Archive(spark, archive_dir)), seed=seed
    )
    output = resolve_output_folder(spark, output_dir, "balanced_splits")
    written_df = write_results(splits, output / "splits")
    split_tables = {
        name: written_df.filter(F.col("split") == name).drop("split")
        for name in (TRAIN, VALIDATION)
    }
    write_tables_concurrently(output, **split_tables)
    return written_df


def split_profile(
    spark: SparkSession, archive_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Profile each balanced split by size, age and gender. The demographics should be similar."""
    images = labelled_images(Archive(spark, archive_dir), "age", "gender")
    selected_df = sampling.balanced_splits(images, seed=seed).filter(
        F.col("split") != UNUSED
    )
    return demographic_profile(
        nullify_outliers(selected_df),
        "split",
        [TRAIN, VALIDATION],
        {"gender": "gender"},
    )


def split_patient_overlap(
    spark: SparkSession, archive_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count each patient's images per balanced split; ``leaks`` flags patients in both splits."""
    images = labelled_images(Archive(spark, archive_dir), "patient_id")
    splits = sampling.balanced_splits(images, seed=seed).dropna(subset=["patient_id"])
    train_count, val_count = (
        F.count_if(F.col("split") == name) for name in (TRAIN, VALIDATION)
    )
    return splits.groupBy("patient_id").agg(
        F.count("*").alias("images"),
        train_count.alias("train_images"),
        val_count.alias("validation_images"),
        ((train_count > 0) & (val_count > 0)).alias("leaks"),
    )


def epoch_batches(
    spark: SparkSession,
    archive_dir: str,
    epochs: int = MAX_EPOCHS,
    batch_size: int = TRAINING_BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each image a batch and a position within it, reshuffling for every epoch."""
    images = deduplicate_images(Archive(spark, archive_dir).read("studies"))
    exploded_df = images.select(
        F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), "*"
    )
    return sampling.assign_batches(exploded_df, batch_size, seed)
