"""Fault injection for simulating a job that crashes mid-write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from types import ModuleType
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_write(module: ModuleType, table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to a table, then fail the next, leaving files without _SUCCESS."""
    original_write = module.write_parquet
    write_counter = count()

    def failing_write(df, location, *args):
        if f"/{table}/" in location.path and next(write_counter) == after:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(location.path)
            raise Stopped(location.path)
        original_write(df, location, *args)

    with patch.object(module, "write_parquet", failing_write):
        yield
