"""Versioned Parquet result tables.

Writes never overwrite existing data. Each write creates ``<table>/version=<n>``, and readers use
the latest complete version, so a job that fails mid-write leaves the table unchanged.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from radiolake.kernels import residuals
from radiolake.session import concurrent_jobs
from radiolake.sources.locations import Location, new_temp_folder

SUCCESS_MARKER = "_SUCCESS"
# Float32 images may be stored in this column instead of ``data``, using the ``residuals`` codec.
RESIDUALS_COLUMN = "data_residuals"
_VERSION_PATTERN = re.compile(r"version=(\d+)")

# A row with pixel data can be megabytes in size. Small row groups let a reader's column batch fit
# in memory, and dictionary encoding and statistics only add overhead for such values. Zstandard
# level 1 is as fast as Snappy on pixels and stores tensors in half the space.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 2**20),
    "parquet.block.row.count.limit": "256",
    "parquet.page.size.row.check.min": "1",
}
_WIDE_COLUMN_OPTION_KEYS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)


def write_parquet(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    append: bool = False,
) -> None:
    """Write ``rows`` to a new folder, or ``append`` to an existing one, with a success marker."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    for field in rows.schema:
        if isinstance(field.dataType, BinaryType):
            options |= _WIDE_ROW_OPTIONS
            options |= {
                f"{key}#{field.name}": "false" for key in _WIDE_COLUMN_OPTION_KEYS
            }
    writer = rows.write.options(**options).mode("append" if append else "errorifexists")
    writer.parquet(folder.path, partitionBy=list(partition_by) or None)


def read_parquet(folder: Location, schema: StructType) -> DataFrame:
    """Read a Parquet folder with ``schema``, preserving the schema's column order."""
    quoted_columns = [f"`{name}`" for name in schema.names]
    return folder.spark.read.schema(schema).parquet(folder.path).select(*quoted_columns)


def list_versions(table: Location) -> list[Location]:
    """List a table's version folders, newest first, including incomplete ones."""
    return [
        table / f"version={version}"
        for version in reversed(_list_version_numbers(table))
    ]


def get_next_version(table: Location) -> Location:
    """Return the folder for a table's next version."""
    return table / f"version={max(_list_version_numbers(table), default=0) + 1}"


def write_results(
    rows: DataFrame, table: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new table version and return a DataFrame that reads from it."""
    folder = get_next_version(table)
    write_parquet(rows, folder, partition_by)
    return read_parquet(folder, rows.schema)


def write_tables_concurrently(
    folder: Location, **tables: DataFrame
) -> dict[str, DataFrame]:
    """Write independent tables into ``folder`` as concurrent Spark jobs; return them by name."""
    with concurrent_jobs(folder.spark) as submit:
        futures = {
            name: submit(write_results, df, folder / name)
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def get_latest_version(table: Location) -> Location | None:
    """Return the folder of a table's latest complete version, if any."""
    return next(
        (
            folder
            for folder in list_versions(table)
            if (folder / SUCCESS_MARKER).exists()
        ),
        None,
    )


def read_results(table: Location) -> DataFrame:
    """Read a table's latest complete version, decoding any ``RESIDUALS_COLUMN`` into ``data``."""
    if (folder := get_latest_version(table)) is None:
        raise FileNotFoundError(f"{table.path} has no complete version")
    df = table.spark.read.parquet(folder.path)
    return _decode_residuals_column(df) if RESIDUALS_COLUMN in df.columns else df


def checksum(rows: DataFrame, *columns: str) -> str:
    """Compute a checksum of ``columns`` that is independent of row order. Assumes distinct rows."""
    return "{}:{}".format(
        *rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*columns))).first()
    )


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` in the shared folder so that the result survives executor loss."""
    folder = new_temp_folder(rows.sparkSession, purpose)
    write_parquet(rows, folder, partition_by)
    return read_parquet(folder, rows.schema)


def get_table_parallelism(df: DataFrame) -> int:
    """Return the task count for expensive work: one per input file, and at least one per core."""
    return max(len(df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if it has fewer input files than cores."""
    num_partitions = get_table_parallelism(df)
    return (
        df.repartition(num_partitions) if len(df.inputFiles()) < num_partitions else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block.

    The cache is populated eagerly, so concurrent jobs in the block don't each compute the rows and
    joins have accurate size statistics. Lost partitions are recomputed from lineage.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def _decode_residuals_column(images: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def decode(
        height: pa.Array, width: pa.Array, channels: pa.Array, encoded: pa.Array
    ) -> pa.Array:
        rows = (
            [value.as_py() for value in row]
            for row in zip(height, width, channels, encoded)
        )
        pixel_bytes = [
            None if None in row else residuals.decode(*row).tobytes() for row in rows
        ]
        return pa.array(pixel_bytes, pa.binary())

    decoded = images.withColumn(
        RESIDUALS_COLUMN, decode("height", "width", "channels", RESIDUALS_COLUMN)
    )
    return decoded.withColumnRenamed(RESIDUALS_COLUMN, "data")


def _list_version_numbers(table: Location) -> list[int]:
    return sorted(
        int(match[1])
        for name in table.names()
        if (match := _VERSION_PATTERN.fullmatch(name))
    )
