"""Label-free monitoring for screening: verdict explanations and data drift.

Both jobs use the latest version of each path, preprocessed and scored as in ``screen_dicom``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.dates import utc_week_start
from radiolake.kernels import dicom
from radiolake.operators.drift import (
    DriftMeasurer,
    unpivot_measures,
    compare_with_baseline,
)
from radiolake.operators.occlusion import TILE_SIDE
from radiolake.operators.screening import SCORED, Screener, measure_eligible, set_aside
from radiolake.plans.inference.models import screening_model
from radiolake.sources.archive import Archive
from radiolake.sources.dicom import DicomReader, read_latest_files
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.scans import measure_image_files, unreadable
from radiolake.sources.tables import materialize, write_tables_concurrently


def explain_screening_verdicts(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    reader: DicomReader = dicom.read,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute an occlusion sensitivity map for each eligible DICOM file, for manual review.

    ``hidden_scores`` holds the score with each input tile occluded, in row-major order, and
    ``top_tile`` is the tile that contributes most to the pneumonia score. Writes ``maps``, and
    quarantines unreadable and rejected files in ``set_aside``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("dicom_files")
    screener = Screener(spark, screening_model(spark, archive_dir, model_dir), reader)
    explanations = materialize(
        screener.explain(read_latest_files(archive), tile_side), "explained"
    )
    maps = explanations.filter(F.col("status") == SCORED).select(
        "path", "score", "verdict", "hidden_scores", "top_tile"
    )
    output = resolve_output_folder(spark, output_dir, "explain_screening_verdicts")
    return write_tables_concurrently(
        output, maps=maps, set_aside=set_aside(explanations)
    )["maps"]


def screening_drift_report(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    reader: DicomReader = dicom.read,
) -> DataFrame:
    """Report weekly drift of eligible DICOM files against a baseline of the studies' PNG files.

    Drift is measured on the model score and each backbone channel's mean. Weeks start on Monday
    (UTC). Writes ``report`` and the underlying ``feed`` and ``baseline`` measures. Excluded files
    are listed with their reasons in ``set_aside`` and ``unusable_images``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("dicom_files", "studies", "png_files")
    measurer = DriftMeasurer(spark, screening_model(spark, archive_dir, model_dir))
    images = archive.read("studies").select("image_id")
    files = archive.read_spread("png_files")
    output = resolve_output_folder(spark, output_dir, "screening_drift_report")
    feed, baseline = write_tables_concurrently(
        output,
        feed=measure_eligible(read_latest_files(archive), measurer.measure, reader),
        baseline=measure_image_files(
            images.distinct(), files, measurer.measure, selective=False
        ),
    ).values()
    weekly_measures = unpivot_measures(
        feed.withColumn("week", utc_week_start("sent_at")), "week"
    )
    return write_tables_concurrently(
        output,
        report=compare_with_baseline(
            weekly_measures, unpivot_measures(baseline), "week"
        ),
        set_aside=set_aside(feed),
        unusable_images=unreadable(baseline),
    )["report"]
