"""Jobs that populate an archive from metadata CSVs and directories of image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.operators.bloom import key_filter
from radiolake.operators.lookups import deduplicate_large_rows
from radiolake.operators.profiling import table_shape
from radiolake.plans.populations import union_with_source
from radiolake.sources import exports, files
from radiolake.sources.archive import Archive, get_schema_columns
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.scans import decode_png, readable, select_scans
from radiolake.sources.tables import cached, write_parquet, write_results


def import_files(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    studies_csv: str | None = None,
    sample_csv: str | None = None,
    image_root: str | None = None,
    dicom_root: str | None = None,
    folders: str = "",
) -> DataFrame:
    """Load raw files into the archive tables and return the shape of each table.

    Listing and opening millions of files is slow, so it is done once here. Only new image files
    are appended. To import a very large root in batches, pass one ``folders`` glob at a time.
    Each metadata list is imported once, and invalid lines are written to ``<table>_quarantine``.
    """
    archive = Archive(spark, archive_dir)
    output = resolve_output_folder(spark, output_dir, "import_files")
    inputs = {
        "studies": studies_csv,
        "sample_studies": sample_csv,
        "png_files": image_root,
        "dicom_files": dicom_root,
    }
    if not any(inputs.values()):
        raise ValueError(
            "name at least one of studies_csv, sample_csv, image_root and dicom_root"
        )
    if studies_csv:
        _import_list(files.read_studies(spark, studies_csv), archive, "studies", output)
    if sample_csv:
        lines = files.read_sample_studies(spark, sample_csv)
        _import_list(lines, archive, "sample_studies", output)
    if image_root:
        _append_files(
            files.read_png_files(spark, image_root, folders), archive, "png_files"
        )
    if dicom_root:
        dicom_files = files.read_dicom_files(spark, dicom_root, folders)
        _append_files(dicom_files, archive, "dicom_files", "sent_at")
    return union_with_source(
        {table: table_shape(archive.read(table)) for table in inputs if inputs[table]}
    )


def import_rasters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decode each image's readable PNG file into a new ``rasters`` table in the archive."""
    archive = Archive(spark, archive_dir)
    scans = deduplicate_large_rows(
        select_scans(archive.read("png_files"), "content"), "image_id", ["path"]
    )
    rasters = readable(decode_png(scans)).select(*get_schema_columns("rasters"))
    write_parquet(rasters, archive.location("rasters"))
    return table_shape(archive.read("rasters"))


def _import_list(
    lines: DataFrame, archive: Archive, table: str, output: Location
) -> None:
    with cached(lines):
        rejected_lines = lines.filter(F.col("status") != exports.STATUS_OK)
        write_results(
            rejected_lines.select("status", "line"), output / f"{table}_quarantine"
        )
        valid_rows = exports.select_valid_lines(lines).select(
            *get_schema_columns(table)
        )
        counts_by_image = valid_rows.distinct().groupBy("image_id").count()
        if conflict := counts_by_image.filter(F.col("count") > 1).first():
            raise ValueError(
                f"{conflict.image_id} is listed with different values; "
                "apply corrections with merge_study_deliveries instead"
            )
        write_parquet(valid_rows, archive.location(table))


def _append_files(
    found: DataFrame, archive: Archive, table: str, *version: str
) -> None:
    if archive.location(table).exists():
        existing = archive.read(table).select("path", *version)
        bloom_filter = key_filter(existing, "path")
        unmatched = bloom_filter.passing(found).join(
            existing, existing.columns, "left_anti"
        )
        found = bloom_filter.held_back(found).unionByName(unmatched)
    write_parquet(found, archive.location(table), append=True)
