"""Predefined queries and jobs that run against an archive directory.

Each takes ``(spark, archive_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file
next to a module holds the DuckDB SQL equivalent of the query with the same name.
"""

from collections.abc import Callable
from importlib import resources


def sql_definition(query: Callable) -> str:
    """Return the DuckDB SQL for ``query``, which reads views named after the archive tables."""
    shared_sql = resources.files(__name__).joinpath("populations.sql").read_text()
    package = query.__module__.rpartition(".")[0]
    query_sql = resources.files(package).joinpath(f"{query.__name__}.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
