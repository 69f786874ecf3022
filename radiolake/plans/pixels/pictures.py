"""Images for visual review: cohort mean images and the model inputs for predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolake.functions.metrics import apply_threshold
from radiolake.operators import transforms
from radiolake.operators.averages import mean_images
from radiolake.operators.skew import skew_join
from radiolake.plans.populations import latest_scores, sample_cohorts
from radiolake.protocol import HEALTHY_LABEL, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.scans import measure_image_files, readable, unreadable
from radiolake.sources.tables import (
    cached,
    materialize,
    repartition_if_few_files,
    write_results,
)


def cohort_mean_images(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each cohort's mean image with the healthy cohort's, at the model input size.

    Returns one row per adult sample cohort and pixel row, with the per-pixel ``mean`` and population
    ``std`` of the cohort's PNG files and the ``difference`` from the healthy cohort's mean.
    """
    archive = Archive(spark, archive_dir)
    members = sample_cohorts(archive, controls=[HEALTHY_LABEL])
    image_cohorts = members.groupBy("image_id").agg(
        F.collect_list("cohort").alias("cohorts")
    )
    cohort_means = mean_images(
        readable(_load_downscaled_images(image_cohorts, archive))
    )
    healthy_mean = F.max(F.when(F.col("cohort") == HEALTHY_LABEL, F.col("mean")))
    with_baseline = cohort_means.withColumn(
        "healthy", healthy_mean.over(Window.partitionBy("row_no"))
    )
    difference = F.zip_with("mean", "healthy", lambda mean, baseline: mean - baseline)
    return with_baseline.select(*cohort_means.columns, difference.alias("difference"))


def review_predictions_with_images(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    threshold: float = VALIDATION_THRESHOLD,
) -> DataFrame:
    """Join the latest label and prediction per run and image with its file details and image hash.

    Writes ``review``, ``unusable_images`` and ``pictures``. The ``pictures`` table holds the
    greyscale model inputs, deduplicated across runs.
    """
    archive = Archive(spark, archive_dir)
    archive.check("predictions", "png_files")
    output = resolve_output_folder(spark, output_dir, "review_predictions_with_images")
    with cached(latest_scores(archive)) as scores:
        decoded = materialize(
            _load_downscaled_images(scores.select("image_id").distinct(), archive),
            "images",
        )
        unusable = write_results(unreadable(decoded), output / "unusable_images")
        resized = repartition_if_few_files(readable(decoded).drop("error")).transform(
            transforms.resize_nearest()
        )
        hashed = resized.withColumn("picture_sha256", F.sha2("data", 256))
        stored_images = write_results(hashed, output / "pictures")

        error_status = F.when(F.isnull("path"), "missing").otherwise("unreadable")
        usable = stored_images.select(
            "image_id", "path", F.lit("ok").alias("file_status"), "picture_sha256"
        )
        image_metadata = usable.union(
            unusable.select("image_id", "path", error_status, F.lit(None))
        )
        predicted = apply_threshold("score", threshold)
        review = skew_join(scores, image_metadata, "image_id").select(
            *scores.columns,
            predicted.alias("predicted"),
            F.concat_ws(", ", "label", predicted).alias("caption"),
            *usable.columns[1:],
        )
        return write_results(review, output / "review")


def _load_downscaled_images(image_keys: DataFrame, archive: Archive) -> DataFrame:
    """Load greyscale pixels for ``image_keys``, downscaled to at most the model input size."""
    downscale = transforms.chain(transforms.to_greyscale(), transforms.shrink_nearest())
    return measure_image_files(image_keys, archive.read_spread("png_files"), downscale)
