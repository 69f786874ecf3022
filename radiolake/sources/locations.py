"""Hadoop file system paths and the shared folder for intermediate tables."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, as reported by Spark's file sources."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this folder by writing and renaming a temp file."""
        fs, target_path = (self / name)._resolve()
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path} already has a file named {name}")
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"could not add {name} to {self.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="radiolake-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def new_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary folder from ``new_temp_folder`` and delete it on exit."""
    folder = new_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, path = folder._resolve()
        fs.delete(path, True)


def resolve_output_folder(
    spark: SparkSession, path: str | None, job_name: str
) -> Location:
    """Return a job's output folder: ``path`` if given, otherwise a new temporary folder."""
    return Location(spark, str(path)) if path else new_temp_folder(spark, job_name)
