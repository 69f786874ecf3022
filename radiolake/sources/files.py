"""Readers that load raw files from any Spark-supported file system into the archive's schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels import dicom
from radiolake.sources import exports
from radiolake.sources.dicom import DicomReader, parse_dicom
from radiolake.sources.locations import Location
from radiolake.sources.scans import decode_png, select_scans

# Both layouts' headers start with this column name, optionally quoted or after a byte-order mark.
HEADER_PATTERN = r'\A\uFEFF?"?Image Index"?,'


def read_studies(spark: SparkSession, path: str) -> DataFrame:
    """Read full-layout CSV files of any size and parse them with ``parse_lines``."""
    return _read_csv(spark, path, exports.FULL)


def read_sample_studies(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files like ``read_studies``, but in the sample layout, which stores ages as text."""
    return _read_csv(spark, path, exports.SAMPLE)


def read_png_files(spark: SparkSession, root: str, folder_glob: str = "") -> DataFrame:
    """Read non-empty files under ``root``, or a ``folder_glob`` within it, as ``png_files``."""
    return _read_binary_files(spark, root, folder_glob).select(
        "path",
        F.substring_index("path", "/", 1).alias("folder"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_dicom_files(
    spark: SparkSession, root: str, folder_glob: str = ""
) -> DataFrame:
    """Read non-empty files under ``root``, or a ``folder_glob`` within it, as ``dicom_files``."""
    files = _read_binary_files(spark, root, folder_glob)
    return files.select("path", F.col("modificationTime").alias("sent_at"), "content")


def list_images(spark: SparkSession, root: str) -> DataFrame:
    """List the ``image_id``, ``path`` and ``length`` of every scan without opening any files."""
    return select_scans(read_png_files(spark, root), "length")


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """Decode every scan under ``root`` into pixel columns, setting ``error`` on failure."""
    return decode_png(select_scans(read_png_files(spark, root), "content"))


def read_dicom(
    spark: SparkSession, root: str, reader: DicomReader = dicom.read
) -> DataFrame:
    """Parse files under ``root`` into screening tags and pixels, setting ``error`` on failure."""
    return parse_dicom(read_dicom_files(spark, root), reader=reader)


def _read_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    lines = spark.read.text(str(path)).toDF("line").withColumn("layout", F.lit(layout))
    data_lines = lines.filter(
        (F.col("line") != "") & ~F.col("line").rlike(HEADER_PATTERN)
    )
    return exports.parse_lines(data_lines).drop("layout")


def _read_binary_files(spark: SparkSession, root: str, folder_glob: str) -> DataFrame:
    prefix = f"{Location(spark, str(root)).qualified().rstrip('/')}/"
    files = spark.read.load(
        prefix + folder_glob, format="binaryFile", recursiveFileLookup=True
    )
    return files.withColumn("path", F.substr("path", F.lit(len(prefix) + 1)))
