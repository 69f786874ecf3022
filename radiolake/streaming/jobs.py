"""Streaming job registry and an entry point that starts a job from its name and paths."""

from pyspark.sql import DataFrame, SparkSession

from radiolake.plans.inference.models import screening_model
from radiolake.plans.populations import sample_cohorts
from radiolake.sources.archive import Archive
from radiolake.sources.dicom import DicomReader
from radiolake.sources.locations import Location
from radiolake.streaming.archive import cohort_mode_stream, label_totals_stream
from radiolake.streaming.dicom import dicom_intake_stream, screen_dicom_stream
from radiolake.streaming.feeds import FILES_PER_BATCH, StreamRun, read_file_stream
from radiolake.streaming.runs import confusion_stream, early_stop_stream

# Maps each job name to its function and the archive table that defines its input schema.
STREAMS = {
    "screen_dicom_stream": (screen_dicom_stream, "dicom_files"),
    "dicom_intake_stream": (dicom_intake_stream, "dicom_files"),
    "cohort_mode_stream": (cohort_mode_stream, "png_files"),
    "label_totals_stream": (label_totals_stream, "metadata_files"),
    "confusion_stream": (confusion_stream, "predictions"),
    "early_stop_stream": (early_stop_stream, "epoch_logs"),
}


def watch_inbox(
    spark: SparkSession,
    name: str,
    inbox_dir: str,
    output_dir: str,
    restart_dir: str | None = None,
    archive_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    reader: DicomReader | None = None,
) -> DataFrame:
    """Run the named streaming job on ``inbox_dir`` and return its result table.

    The cohort job reads its members from ``archive_dir``. The screening job loads its model from
    ``model_dir``, falling back to ``archive_dir``. DICOM jobs accept a custom ``reader`` for
    broader format support.
    """
    job, table = STREAMS[name]
    if reader and table != "dicom_files":
        raise ValueError(f"{name} reads no DICOM files")
    job_kwargs = {"reader": reader} if reader else {}
    if job is screen_dicom_stream:
        if not (model_dir or archive_dir):
            raise ValueError(f"{name} needs a model folder or an archive")
        job_kwargs["model"] = screening_model(spark, archive_dir, model_dir)
    elif job is cohort_mode_stream:
        if not archive_dir:
            raise ValueError(f"{name} needs an archive with the sample list")
        job_kwargs["members"] = sample_cohorts(Archive(spark, archive_dir))
    run = StreamRun(Location(spark, str(output_dir)), restart_dir, interval)
    return job(
        read_file_stream(spark, inbox_dir, table, files_per_batch), run, **job_kwargs
    )
