"""Ingestion of completed training runs into the archive for the evaluation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolake.operators.profiling import table_shape
from radiolake.plans.populations import union_with_source
from radiolake.sources.archive import SCHEMAS, Archive
from radiolake.sources.locations import Location
from radiolake.sources.tables import read_results, write_parquet


def import_run(
    spark: SparkSession, archive_dir: str, run_dir: str, run_id: int
) -> DataFrame:
    """Append a training job's history and validation scores to the archive as run ``run_id``.

    ``run_dir`` is the output directory of an image training job. The import is idempotent: a retry
    writes only what an interrupted import missed. Reusing a ``run_id`` for another run is an error.
    """
    archive = Archive(spark, archive_dir)
    run_location = Location(spark, str(run_dir))
    run_tables = {
        "epoch_logs": spark.read.parquet((run_location / "history").path),
        "predictions": read_results(run_location / "validation_scores").select(
            "image_id", "label", "score"
        ),
    }
    pending_tables = [
        table
        for table in run_tables
        if not _is_run_ingested(archive, table, run_id, run_tables[table])
    ]
    now = F.current_timestamp()
    audit_columns = {"run_id": F.lit(run_id), "logged_at": now, "scored_at": now}
    for table in pending_tables:
        rows = (
            run_tables[table]
            .withColumns(audit_columns)
            .to(StructType.fromDDL(SCHEMAS[table]))
        )
        write_parquet(rows, archive.location(table), append=True)
    return union_with_source(
        {
            table: table_shape(_read_run_rows(archive, table, run_id))
            for table in run_tables
        }
    )


def _read_run_rows(archive: Archive, table: str, run_id: int) -> DataFrame:
    return archive.read(table).filter(F.col("run_id") == run_id)


def _is_run_ingested(
    archive: Archive, table: str, run_id: int, rows: DataFrame
) -> bool:
    """Return whether the table already contains the run, raising if its existing rows differ."""
    if not archive.location(table).exists():
        return False
    existing = _read_run_rows(archive, table, run_id).select(*rows.columns)
    if existing.isEmpty():
        return False
    if not existing.exceptAll(rows).union(rows.exceptAll(existing)).isEmpty():
        raise ValueError(f"{table} already has other rows for run {run_id}")
    return True
