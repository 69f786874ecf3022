"""Merge-on-read tables that are updated in batches, without a full rewrite for each batch.

Each batch is written to its own numbered Parquet folder, a *commit*, which becomes visible only
once it is complete. Readers merge the commits with ``fold``, for example by taking the latest row
or the sum per key. Periodically, a commit also compacts the most recent ones, so readers never
merge many. Compaction stops at a much larger commit, so a row is rewritten only as often as the
table doubles in size. Commits are sorted by the lookup column, so a lookup reads only the Parquet
pages around the requested values. A table supports one writer at a time.
"""

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolake.operators.ordering import first_per_key, pushdown_filter_for_values
from radiolake.session import concurrent_jobs
from radiolake.sources.locations import Location
from radiolake.sources.tables import SUCCESS_MARKER, cached, read_results, write_parquet

COMMITS_PER_SNAPSHOT = 32
# Tables below this size are scanned in full, which is faster than building a pushdown filter.
MIN_PRUNED_BYTES = 2**22
# An upsert diffs against a larger table only if it has at most this many bytes per incoming row.
COMPARED_BYTES_PER_ROW = 512
_METADATA_FILE = "_table.json"
_COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-(changes|snapshot|since(\d+))-\w+")


class _Commit(NamedTuple):
    """A commit folder containing the merged batches from ``first`` to ``number``."""

    number: int
    first: int
    folder: Location


class IncrementalTable(ABC):
    """Base class for tables whose rows are computed by merging all commits with ``fold``.

    ``rule`` holds the subclass's arguments, which are persisted so that readers merge the same way.
    ``sorted_by`` is the lookup column. ``settings`` holds any other configuration the rows depend
    on; opening a table that was created with different settings raises ``ValueError``.
    """

    def __init__(
        self,
        location: Location,
        rule: dict,
        partition_by: Sequence[str] = (),
        commits_per_snapshot: int = COMMITS_PER_SNAPSHOT,
        sorted_by: str | None = None,
        settings: dict | None = None,
    ):
        self._location = location
        self._rule = rule
        self._partition_by = partition_by
        self._commits_per_snapshot = commits_per_snapshot
        self._sorted_by = sorted_by
        self._settings = settings
        self._commits = [
            commit
            for commit in self._attempts()
            if (commit.folder / SUCCESS_MARKER).exists()
        ]
        metadata = _read_table_metadata(location)
        self._schema = StructType.fromJson(metadata["schema"]) if metadata else None
        if metadata and settings and metadata.get("settings") != settings:
            saved_settings = metadata.get("settings")
            raise ValueError(
                f"{location.path} was made with {saved_settings}, not with {settings}"
            )

    @abstractmethod
    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge rows. Merging any subset of them first must not change the result."""

    @property
    def last_commit(self) -> int:
        """The latest commit number, or -1 for a new table."""
        return self._commits[-1].number if self._commits else -1

    def commit(self, rows: DataFrame, number: int | None = None) -> None:
        """Merge ``rows`` into the table. Retrying the last commit ``number`` is a no-op."""
        if self._schema is None:
            kind = type(self).__name__
            schema = rows.schema.jsonValue()
            metadata_json = json.dumps(
                {
                    "kind": kind,
                    "rule": self._rule,
                    "schema": schema,
                    "settings": self._settings,
                }
            )
            self._location.add_file(_METADATA_FILE, metadata_json.encode())
            self._schema = rows.schema
        number = self.last_commit + 1 if number is None else number
        if number == self.last_commit:
            return
        if number != self.last_commit + 1:
            raise ValueError(
                f"{self._location.path} is at commit {self.last_commit}, not {number - 1}"
            )

        live_commits = self._live(number)
        to_compact = self._to_absorb(live_commits)
        if to_compact:
            rows = self._scan(to_compact).unionByName(rows)
        kind = f"since{to_compact[0].first}" if to_compact else "changes"
        kind = "snapshot" if to_compact == live_commits else kind
        folder_name = f"commit={number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows = self.fold(rows)
        if self._sorted_by:
            order = [*self._partition_by, self._sorted_by]
            rows = (
                rows.sortWithinPartitions(*order)
                if kind == "changes"
                else rows.orderBy(*order)
            )
        write_parquet(rows, self._location / folder_name, self._partition_by)
        self._commits.append(self._named(folder_name))

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        live_commits = self._live(self.last_commit)
        rows = self._scan(live_commits)
        return self.fold(rows).select(*rows.columns) if len(live_commits) > 1 else rows

    def stored_before(
        self, number: int, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the rows stored before commit ``number`` that match ``rows`` on ``keys``.

        The result is the same whether or not that commit has been written.
        """
        if not (commits := self._live(number - 1)):
            return rows.limit(0)
        keys_df = rows.select(*keys).distinct()
        existing_df = self._scan(commits)
        if (
            self._sorted_by in keys
            and sum(c.folder.size() for c in commits) >= MIN_PRUNED_BYTES
        ):
            existing_df = existing_df.filter(
                pushdown_filter_for_values(rows, self._sorted_by)
            )
        return self.fold(existing_df.join(keys_df, list(keys), "left_semi"))

    def superseded(self) -> list[str]:
        """List folders safe to expire: those not needed by readers or to retry the last commit."""
        needed = self._live(self.last_commit) + self._live(self.last_commit - 1)
        past = (
            folder
            for number, _, folder in self._attempts()
            if number <= self.last_commit
        )
        return sorted(
            {folder.path for folder in past} - {commit.folder.path for commit in needed}
        )

    def _attempts(self) -> list[_Commit]:
        """List all commit attempts in order, including incomplete ones."""
        return list(filter(None, map(self._named, self._location.names())))

    def _named(self, folder_name: str) -> _Commit | None:
        if not (match := _COMMIT_NAME_PATTERN.fullmatch(folder_name)):
            return None
        first = {"snapshot": 0, "changes": match[1]}.get(match[2], match[3])
        return _Commit(int(match[1]), int(first), self._location / folder_name)

    def _live(self, as_of: int) -> list[_Commit]:
        """Return the commits that cover each batch up to ``as_of`` exactly once, oldest first."""
        live_commits = []
        for commit in reversed(self._commits):
            if commit.number <= as_of:
                live_commits.insert(0, commit)
                as_of = commit.first - 1
        return live_commits

    def _to_absorb(self, commits: list[_Commit]) -> list[_Commit]:
        """Select commits to compact, if due: the newer half, plus older ones of similar size."""
        if len(commits) < self._commits_per_snapshot:
            return []
        sizes = [commit.folder.size() for commit in commits]
        start = len(commits) // 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return commits[start:]

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(
                f"nothing has been committed to {self._location.path}"
            )
        reader = self._location.spark.read.schema(self._schema)
        paths = [commit.folder.path for commit in commits]
        rows = reader.option("basePath", self._location.path).parquet(*paths)
        return (rows if paths else rows.limit(0)).select(*self._schema.names)


class UpsertTable(IncrementalTable):
    """A table that keeps, for each key, the row with the greatest or least ``version`` columns.

    Boolean columns listed in ``sticky`` stay true once any row for the key has set them to true.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        version: Sequence[str],
        keep: Literal["greatest", "least"] = "greatest",
        sticky: Sequence[str] = (),
        **options,
    ):
        rule = {"keys": keys, "version": version, "keep": keep, "sticky": sticky}
        super().__init__(location, rule, **options)
        direction, self._pick = {
            "greatest": (F.desc, F.max_by),
            "least": (F.asc, F.min_by),
        }[keep]
        self._keys = keys
        self._version = version
        self._sticky = sticky
        self._order = [direction(name) for name in version]

    def fold(self, rows: DataFrame) -> DataFrame:
        if not self._sticky:
            return first_per_key(rows, self._keys, self._order)
        top_row = self._pick(F.struct(*rows.columns), F.struct(*self._version)).alias(
            "_winner"
        )
        sticky_flags = [F.bool_or(name).alias(name) for name in self._sticky]
        columns = [
            name if name in self._sticky else f"_winner.{name}" for name in rows.columns
        ]
        return rows.groupBy(*self._keys).agg(top_row, *sticky_flags).select(*columns)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by key and version, at a cost proportional to the batch size.

        A batch that is small relative to the table is committed without a diff, since reads resolve
        every key anyway. Otherwise, only new or changed rows are committed, if there are any.
        """
        if self.last_commit < 0:
            self.commit(rows)
            return
        table_bytes = sum(
            commit.folder.size() for commit in self._live(self.last_commit)
        )
        if (
            table_bytes < MIN_PRUNED_BYTES
            or table_bytes <= COMPARED_BYTES_PER_ROW * rows.count()
        ):
            existing_df = self.stored_before(self.last_commit + 1, rows, self._keys)
            rows = self.fold(existing_df.unionByName(rows)).subtract(existing_df)
        with cached(rows) as changes_df:
            if not changes_df.isEmpty():
                self.commit(changes_df)


class SumTable(IncrementalTable):
    """A table that sums all non-key columns for each key."""

    def __init__(self, location: Location, keys: Sequence[str], **options):
        super().__init__(location, {"keys": keys}, **options)
        self._keys = keys

    def fold(self, rows: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in rows.columns if name not in self._keys
        ]
        return rows.groupBy(*self._keys).agg(*sums)


class DistinctTable(IncrementalTable):
    """A table that drops duplicate rows."""

    def __init__(self, location: Location, **options):
        super().__init__(location, {}, **options)

    def fold(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()


def commit_together(number: int, batches: dict[IncrementalTable, DataFrame]) -> None:
    """Write commit ``number`` to several tables as concurrent Spark jobs."""
    spark = next(iter(batches.values())).sparkSession
    with concurrent_jobs(spark) as submit:
        futures = [
            submit(table.commit, rows, number) for table, rows in batches.items()
        ]
    for future in futures:
        future.result()


def open_table(location: Location) -> IncrementalTable | None:
    """Open the incremental table at ``location``, or return ``None`` if there is none."""
    if metadata := _read_table_metadata(location):
        table_classes = {cls.__name__: cls for cls in IncrementalTable.__subclasses__()}
        return table_classes[metadata["kind"]](location, **metadata["rule"])
    return None


def read_table(location: Location) -> DataFrame:
    """Read the current rows of any job output table, even while a stream is updating it."""
    table = open_table(location)
    return table.read() if table else read_results(location)


def _read_table_metadata(location: Location) -> dict | None:
    metadata_file = location / _METADATA_FILE
    return json.loads(metadata_file.read_text()) if metadata_file.exists() else None
