"""Jobs that screen DICOM files and publish verdicts.

Pass a custom ``reader`` to handle transfer syntaxes that the built-in reader does not support.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.metrics import is_probability, prediction_label
from radiolake.kernels import dicom
from radiolake.operators.eligibility import check_eligibility
from radiolake.operators.screening import Screener, set_aside
from radiolake.operators.stages import as_pipeline
from radiolake.plans.inference.models import screening_model
from radiolake.protocol import SCREENING_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.dicom import (
    TAG_COLUMNS,
    DicomReader,
    get_latest_results,
    parse_dicom,
    read_latest_files,
)
from radiolake.sources.incremental import UpsertTable
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.tables import get_next_version, write_results

# Verdicts are partitioned by run_id modulo this value, so single-run reads can prune partitions.
RUN_BUCKETS = 8


def dicom_eligibility(
    spark: SparkSession, archive_dir: str, reader: DicomReader = dicom.read
) -> DataFrame:
    """Check each file's latest version for screening eligibility and list all rejection reasons."""
    files = Archive(spark, archive_dir).read("dicom_files")
    tags = parse_dicom(files, with_pixels=False, reader=reader)
    return check_eligibility(get_latest_results(tags)).select(
        "path", "eligible", "reject_reasons"
    )


def screen_dicom(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    reader: DicomReader = dicom.read,
) -> DataFrame:
    """Return a verdict for each DICOM file's latest version, or the reason it was not scored.

    Writes ``verdicts``, and quarantines unreadable and rejected files in ``set_aside``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("dicom_files")
    output = resolve_output_folder(spark, output_dir, "screen_dicom")
    screener = Screener(spark, screening_model(spark, archive_dir, model_dir), reader)
    verdicts = write_results(
        screener.screen(read_latest_files(archive)), output / "verdicts"
    )
    write_results(set_aside(verdicts), output / "set_aside")
    return verdicts.select("path", "status", *TAG_COLUMNS, "score", "verdict")


def export_screening_pipeline(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export screening as a Spark ML ``pipeline``, reload it and return its verdict for each file.

    Any application can then load it with ``PipelineModel.load`` and apply it to DICOM ``content``.
    Verdicts match those of ``screen_dicom`` and are null for unreadable and rejected files.
    """
    output = resolve_output_folder(spark, output_dir, "export_screening_pipeline")
    pipeline_dir = get_next_version(output / "pipeline")
    as_pipeline(screening_model(spark, archive_dir, model_dir), "dicom").save(
        pipeline_dir.path
    )
    files = read_latest_files(Archive(spark, archive_dir))
    return (
        PipelineModel.load(pipeline_dir.path)
        .transform(files)
        .select("path", "score", "verdict")
    )


def publish_verdicts(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    threshold: float = SCREENING_THRESHOLD,
) -> DataFrame:
    """Upsert the logged scores into ``verdicts``, keeping the latest record per run and image.

    The table stores its threshold and rejects a different one to prevent inconsistent verdicts.
    """
    keys = ["run_id", "image_id"]
    scores = Archive(spark, archive_dir).read("predictions").dropna(subset=keys)
    verdicts = scores.filter(is_probability()).select(
        *keys,
        "score",
        prediction_label("score", threshold).alias("verdict"),
        "scored_at",
        F.pmod("run_id", RUN_BUCKETS).cast("int").alias("run_bucket"),
    )
    table = UpsertTable(
        resolve_output_folder(spark, output_dir, "publish_verdicts") / "verdicts",
        keys=["run_bucket", *keys],
        version=["scored_at", "score"],
        partition_by=["run_bucket"],
        sorted_by="run_id",
        settings={"threshold": threshold},
    )
    table.upsert(verdicts)
    return table.read().drop("run_bucket")
