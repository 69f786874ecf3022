"""Jobs that catalog and decode PNG and DICOM files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels import dicom
from radiolake.operators import lookups
from radiolake.operators.arrow import PIXEL_COLUMNS
from radiolake.sources.archive import Archive
from radiolake.sources.dicom import (
    TAG_COLUMNS,
    DicomReader,
    parse_dicom,
    read_latest_files,
)
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.scans import decode_png, extract_image_id, select_scans
from radiolake.sources.tables import write_results


def image_file_catalog(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each image's file path, size and number of copies. Writes ``catalog``."""
    scans = select_scans(Archive(spark, archive_dir).read("png_files"), "length")
    output = resolve_output_folder(spark, output_dir, "image_file_catalog")
    return write_results(lookups.file_catalog(scans), output / "catalog")


def reconcile_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count images with a scan, images without a scan, and scans without metadata."""
    archive = Archive(spark, archive_dir)
    files = archive.read("png_files").select(extract_image_id().alias("image_id"))
    return lookups.reconcile_files(archive.read("studies"), files)


def ingest_png_images(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each scan once into the ``images`` table; corrupt files go to ``quarantine``."""
    scans = select_scans(
        Archive(spark, archive_dir).read_spread("png_files"), "content"
    )
    images = _write_images(
        decode_png(scans), resolve_output_folder(spark, output_dir, "ingest_png_images")
    )
    return images.select(
        "path", "image_id", "readable", "height", "width", "channels", "data"
    )


def ingest_dicom_files(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    reader: DicomReader = dicom.read,
) -> DataFrame:
    """Parse each DICOM file's latest version into ``images``; failures go to ``quarantine``."""
    files = read_latest_files(Archive(spark, archive_dir))
    output = resolve_output_folder(spark, output_dir, "ingest_dicom_files")
    images = _write_images(parse_dicom(files, reader=reader), output)
    return images.select("path", "readable", *TAG_COLUMNS, *PIXEL_COLUMNS)


def _write_images(decoded: DataFrame, output: Location) -> DataFrame:
    images = write_results(decoded, output / "images")
    unreadable = images.filter(F.isnotnull("error")).select(
        "path", F.col("error").alias("reason")
    )
    write_results(unreadable, output / "quarantine")
    return images.withColumn("readable", F.isnull("error"))
