"""Nearest-mode classifier: predict the disease whose intensity mode is closest to the image's."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolake.functions.labels import label_flag
from radiolake.operators import intensity
from radiolake.operators.cleaning import union_rows
from radiolake.operators.cohorts import cohort_examples
from radiolake.operators.profiling import histogram, value_counts
from radiolake.plans.populations import distinct_adult_images, sample_cohorts
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.scans import measure_image_files, readable, unreadable
from radiolake.sources.tables import cached, materialize, write_tables_concurrently


def cohort_example_histograms(
    spark: SparkSession, archive_dir: str, n: int = 1, bins: int = 256, offset: int = 0
) -> DataFrame:
    """Compute unmasked histograms of ``n`` readable PNGs per cohort, skipping the first ``offset``.

    Individual images show the background and saturation peaks that the mask must exclude.
    """
    examples = cohort_examples(
        _first_readable_level_counts(Archive(spark, archive_dir), offset + n), n, offset
    )
    group_columns = ["cohort", "place", "image_id"]
    levels = examples.select(*group_columns, F.inline(F.arrays_zip("levels", "counts")))
    return histogram(levels, "levels", bins, weight="counts", by=group_columns)


def intensity_classifier(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build six disease intensity profiles from the sample's PNG files and classify each image.

    Writes per-cohort ``level_counts`` and ``modes``, predictions (``verdicts``) and ``unusable_images``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("sample_studies", "png_files")
    output = resolve_output_folder(spark, output_dir, "intensity_classifier")
    with cached(_member_level_counts(archive)) as members:
        level_counts = write_tables_concurrently(
            output,
            level_counts=intensity.aggregate_level_counts(readable(members)),
            unusable_images=unreadable(members, "cohort"),
        )["level_counts"]
        return write_tables_concurrently(
            output,
            modes=intensity.cohort_mode(level_counts),
            verdicts=_classify_members(
                readable(members), _collect_cohort_modes(level_counts)
            ),
        )["verdicts"]


def profile_match_rate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the share of each cohort's images classified as that cohort and as pneumonia."""
    members = materialize(
        readable(_member_level_counts(Archive(spark, archive_dir))), "level_counts"
    )
    predictions = _classify_members(
        members, _collect_cohort_modes(intensity.aggregate_level_counts(members))
    )
    return intensity.profile_match_rate(predictions).withColumnRenamed(
        "target_rate", "pneumonia_rate"
    )


def intensity_classifier_holdout(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Evaluate the nearest-mode classifier on out-of-sample adult images, by pneumonia label."""
    archive = Archive(spark, archive_dir)
    modes = _collect_cohort_modes(
        intensity.aggregate_level_counts(readable(_member_level_counts(archive)))
    )
    sample_ids = archive.read("sample_studies").select("image_id").distinct()
    holdout = distinct_adult_images(
        archive.read("studies"), label_flag().alias("label")
    ).join(sample_ids, "image_id", "left_anti")
    files = archive.read_spread("png_files")
    image_modes = measure_image_files(
        holdout, files, intensity.image_mode, selective=False
    )
    predictions = intensity.nearest_profile(
        image_modes.withColumnRenamed("mode_level", "image_mode"), modes
    )
    counts = value_counts(predictions, "predicted", by=["label"])
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("label"))
    )


def _first_readable_level_counts(archive: Archive, min_images: int) -> DataFrame:
    """Return unmasked level counts for at least ``min_images`` readable images per cohort, if available.

    Decodes only the first images of each cohort, doubling the batch size for cohorts that need more.
    """
    members = sample_cohorts(archive)
    files = archive.read("png_files")
    count_levels = partial(intensity.level_counts, mask=None)
    batches = []
    offset = 0
    while True:
        with cached(
            cohort_examples(members, 2 * min_images + offset, offset).drop("place")
        ) as candidates:
            batches.append(
                materialize(
                    measure_image_files(candidates, files, count_levels), "examples"
                )
            )
        offset += 2 * min_images + offset
        needs_next_batch = (F.count("*") == offset) & (
            F.count_if(F.isnull("error")) < min_images
        )
        statuses = (
            union_rows(*batches).groupBy("cohort").agg(needs_next_batch).collect()
        )
        if not (
            pending_cohorts := [cohort for cohort, is_pending in statuses if is_pending]
        ):
            return readable(union_rows(*batches))
        members = members.filter(F.col("cohort").isin(pending_cohorts))


def _member_level_counts(archive: Archive) -> DataFrame:
    files = archive.read("png_files")
    return measure_image_files(sample_cohorts(archive), files, intensity.level_counts)


def _collect_cohort_modes(level_counts: DataFrame) -> dict[str, int]:
    """Collect the intensity modes of the six cohorts to the driver, omitting null modes."""
    return dict(
        intensity.cohort_mode(level_counts)
        .select("cohort", "mode_level")
        .dropna()
        .collect()
    )


def _classify_members(members: DataFrame, modes: dict[str, int]) -> DataFrame:
    predictions = intensity.nearest_profile(
        members.select("cohort", "image_id", "image_mode"), modes
    )
    return predictions.withColumn("correct", F.col("predicted") == F.col("cohort"))
