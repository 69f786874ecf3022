"""File stream sources and the micro-batch runner for streaming jobs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from radiolake.sources.archive import SCHEMAS
from radiolake.sources.locations import Location
from radiolake.sources.tables import get_latest_version, read_parquet, write_results

FILES_PER_BATCH = 1_000
_STREAM_MARKER_FILE = "_stream"


def read_file_stream(
    spark: SparkSession,
    inbox_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox_dir``, using an archive table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the source ignores files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.parquet(str(inbox_dir), recursiveFileLookup=True)


def load_static_snapshot(df: DataFrame, table: Location) -> tuple[DataFrame, DataFrame]:
    """Snapshot ``df`` on a job's first run and return it as static and streaming DataFrames.

    The stream emits every row once, in the first micro-batch, to initialize keyed state. A
    stream-static join would rescan the whole table in every batch.
    """
    if get_latest_version(table) is None:
        write_results(df, table)
    folder = get_latest_version(table)
    reader = table.spark.readStream.schema(df.schema)
    return read_parquet(folder, df.schema), reader.parquet(folder.path)


@dataclass(frozen=True)
class StreamRun:
    """The output folder, checkpoint location and trigger interval of a streaming job.

    Without an ``interval`` such as ``"1 minute"``, the job processes all available data and
    returns. Restarting it with the same folders resumes from the checkpoint.
    """

    output: Location
    restart_dir: str | None = None
    interval: str | None = None

    def consume(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the streaming query, calling ``process_batch`` with each micro-batch and its ID."""
        checkpoint = self._paired_restart()
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.option("checkpointLocation", checkpoint.path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not (checkpoint / "commits").names():
            # No data has arrived yet. Initialize the tables with an empty batch before batch 0.
            process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)

    def _paired_restart(self) -> Location:
        """Return the checkpoint location after checking that it is paired with the output folder.

        Batch IDs from one checkpoint are not valid for tables written from another.
        """
        checkpoint = self.output / "restart"
        if self.restart_dir:
            checkpoint = Location(self.output.spark, str(self.restart_dir))
        if not (checkpoint / _STREAM_MARKER_FILE).exists():
            checkpoint.add_file(_STREAM_MARKER_FILE, uuid.uuid4().hex.encode())
        stream_id = (checkpoint / _STREAM_MARKER_FILE).read_text()
        if not (self.output / _STREAM_MARKER_FILE).exists():
            self.output.add_file(_STREAM_MARKER_FILE, stream_id.encode())
        elif (self.output / _STREAM_MARKER_FILE).read_text() != stream_id:
            raise ValueError(
                f"{self.output.path} was filled from another restart folder"
            )
        return checkpoint
