"""Jobs that ingest CSV exports and merge them into the studies table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.operators.cleaning import union_rows
from radiolake.plans.populations import CLINICAL_COLUMNS
from radiolake.sources import exports
from radiolake.sources.archive import Archive
from radiolake.sources.exports import LINE_ORDER_COLUMNS
from radiolake.sources.incremental import UpsertTable
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.tables import cached, write_tables_concurrently


def ingest_full_csv(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the full-layout exports into typed rows. Writes ``studies`` and ``quarantine``."""
    output = resolve_output_folder(spark, output_dir, "ingest_full_csv")
    return _ingest_layout(Archive(spark, archive_dir), exports.FULL, output)


def ingest_sample_csv(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest sample-layout exports like ``ingest_full_csv``, parsing age strings to whole years."""
    output = resolve_output_folder(spark, output_dir, "ingest_sample_csv")
    return _ingest_layout(Archive(spark, archive_dir), exports.SAMPLE, output)


def merge_study_deliveries(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected records from the exports into the ``studies`` output table.

    Every run also merges the archive's full list, with lower precedence than any export line.
    Each record tracks its source line, so the merge is idempotent and order-independent.
    Invalid lines are written to ``quarantine``.
    """
    archive = Archive(spark, archive_dir)
    output = resolve_output_folder(spark, output_dir, "merge_study_deliveries")
    table = UpsertTable(
        output / "studies",
        ["image_id"],
        LINE_ORDER_COLUMNS,
        sticky=["was_listed"],
        sorted_by="image_id",
    )
    quarantine = UpsertTable(
        output / "quarantine", ["path", "line_no"], ["line"], sorted_by="path"
    )
    with cached(exports.parse_exports(archive.read("metadata_files"))) as lines:
        quarantine.upsert(exports.select_rejected_lines(lines))
        export_rows = exports.select_valid_lines(lines).select(
            "image_id",
            *CLINICAL_COLUMNS,
            *LINE_ORDER_COLUMNS,
            F.lit(False).alias("was_listed")
        )
        archive_rows = archive.read("studies").select("image_id", *CLINICAL_COLUMNS)
        table.upsert(
            union_rows(export_rows, archive_rows.withColumn("was_listed", F.lit(True)))
        )

    change_type = F.when(F.col("was_listed"), "updated").otherwise("inserted")
    origin = F.when(F.isnull("path"), "kept").otherwise(change_type)
    return table.read().select(
        "image_id",
        *CLINICAL_COLUMNS,
        origin.alias("origin"),
        F.col("path").alias("source_path")
    )


def _ingest_layout(archive: Archive, layout: str, output: Location) -> DataFrame:
    files = archive.read("metadata_files").filter(F.col("layout") == layout)
    with cached(exports.parse_exports(files).drop("layout", "exported_at")) as lines:
        written_tables = write_tables_concurrently(
            output,
            studies=exports.select_valid_lines(lines),
            quarantine=exports.select_rejected_lines(lines),
        )
    return union_rows(
        written_tables["quarantine"].select(
            "path", "line_no", F.col("reason").alias("status")
        ),
        written_tables["studies"].withColumn("status", F.lit(exports.STATUS_OK)),
    )
