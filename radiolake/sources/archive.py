"""Reader for the archive: a folder with one ``<name>.parquet`` table per entry in ``SCHEMAS``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from radiolake.sources.locations import Location
from radiolake.sources.tables import repartition_if_few_files

# Spark's minimum input split size when reading files.
SMALLEST_SPLIT_BYTES = 4 * 2**20

_GEOMETRY_SCHEMA = (
    "original_width int, original_height int, spacing_x double, spacing_y double"
)

SCHEMAS = {
    # Full study metadata. Rows with the same image_id are exact duplicates.
    "studies": (
        "image_id string, finding_labels string, follow_up int, patient_id bigint, age int, "
        f"gender string, view_position string, {_GEOMETRY_SCHEMA}"
    ),
    # Sample for pixel-level jobs; ages are text. Rows with the same image_id are exact duplicates.
    "sample_studies": (
        "image_id string, finding_labels string, follow_up int, patient_id bigint, "
        f"age_text string, gender string, view_position string, {_GEOMETRY_SCHEMA}"
    ),
    # CSV exports that add new images or correct existing ones, one row per file.
    "metadata_files": "path string, layout string, exported_at timestamp, content string",
    # Every file under the image root, keyed by relative path.
    "png_files": "path string, folder string, modified_at timestamp, length bigint, content binary",
    # Decoded pixel arrays, one per image.
    "rasters": "image_id string, height int, width int, channels int, dtype string, data binary",
    # Files submitted for screening. A path may be resubmitted; its latest version is current.
    "dicom_files": "path string, sent_at timestamp, content binary",
    # Activations of a pretrained network. Rows with the same image_id are exact duplicates.
    "image_features": "image_id string, features array<float>",
    # Scores logged by training runs.
    "predictions": "run_id bigint, image_id string, label int, score double, scored_at timestamp",
    # Training history. A restarted run logs an epoch again; its latest entry is current.
    "epoch_logs": (
        "run_id bigint, epoch int, logged_at timestamp, loss double, binary_accuracy double, "
        "val_loss double, val_binary_accuracy double"
    ),
    # A saved network, one row per layer.
    "model_layers": (
        "layer_name string, layer_no bigint, section string, kind string, size int, inputs int, "
        "outputs int, activation string, weights array<float>, bias array<float>"
    ),
}


def get_schema_columns(table: str) -> list[str]:
    """Return an archive table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[table]).names


class Archive:
    """Reads the tables of one archive folder with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, str(folder))

    def location(self, table: str) -> Location:
        return self._folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table).path)

    def read_spread(self, table: str) -> DataFrame:
        """Read a table, repartitioning if needed so that expensive per-row work uses every core."""
        return (
            repartition_if_few_files(self.read(table))
            if self.is_small(table)
            else self.read(table)
        )

    def is_small(self, table: str) -> bool:
        """Return whether a table is too small for Spark to create one input split per core."""
        n_cores = self.spark.sparkContext.defaultParallelism
        return self.location(table).size() < n_cores * SMALLEST_SPLIT_BYTES

    def check(self, *tables: str) -> None:
        """Raise if a stored table lacks a declared column, which would otherwise read as null."""
        for table in tables:
            stored_cols = self.spark.read.parquet(self.location(table).path).columns
            if missing := [
                name for name in get_schema_columns(table) if name not in stored_cols
            ]:
                raise ValueError(
                    f"table {table} lacks the columns {', '.join(missing)}"
                )
