"""Changelog streams built by tracking the current row per key in Spark's state store.

A micro-batch looks up only its own keys, so its cost doesn't grow with the stream's history.
State is checkpointed with the stream's offsets, so a batch replayed after a restart sees the same
state as on its first attempt.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Rows are passed to Python as JSON to avoid pandas' coercion of nulls and timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["group", "slot", "version", "entry"], pa.string())
)
_CHANGELOG_COLUMNS = pd.Index(["entry", "sign"])


def build_changelog(
    rows: DataFrame,
    by: Sequence[str],
    version: Sequence[str],
    keep: Literal["greatest", "least"] = "greatest",
    within: Sequence[str] = (),
) -> DataFrame:
    """Build a changelog of inserts (``sign`` 1) and retractions of superseded rows (``sign`` -1).

    Rows are deduplicated on ``by`` and ``within``, keeping the one with the greatest or least
    ``version`` columns. Nulls sort lowest, and ties keep the earlier row.

    Rows with the same ``by`` key share one state entry, so they must fit in a task's memory.
    Whenever one of them changes, the unchanged rows are also emitted, with ``sign`` 0.
    """
    pick = partial({"greatest": max, "least": min}[keep], key=_version_sort_key)
    field_columns = zip(_CANDIDATE_SCHEMA.names, (by, within, version, rows.columns))
    candidates = rows.select(
        *(_as_json(columns).alias(name) for name, columns in field_columns)
    )
    preaggregated = candidates.mapInArrow(
        partial(_preaggregate_candidates, pick), candidates.schema
    )
    # Spark converts each column to pandas once per key, so pack each candidate into one string.
    # Newline is a safe delimiter because JSON escapes it inside values.
    serialized = preaggregated.select(
        "group", F.concat_ws("\n", "slot", "version", "entry").alias("offer")
    )
    changelog = serialized.groupBy("group").applyInPandasWithState(
        partial(_update_group_state, pick),
        outputStructType="entry string, sign bigint",
        stateStructType="held string",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return changelog.select(
        F.inline(F.array(F.from_json("entry", rows.schema, _JSON_OPTIONS))), "sign"
    )


def select_inserts(changelog: DataFrame) -> DataFrame:
    """Return the inserts from a ``build_changelog`` result, without the ``sign`` column."""
    return changelog.where(F.col("sign") > 0).drop("sign")


def _as_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def _version_sort_key(offer: Sequence[str]) -> list[tuple]:
    return [(value is not None, value) for value in json.loads(offer[0]).values()]


def _preaggregate_candidates(
    pick: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew from hot keys."""
    for batch in batches:
        best = {}
        for group, slot, *candidate in zip(*batch.to_pydict().values()):
            best[group, slot] = (
                pick(best[group, slot], candidate)
                if (group, slot) in best
                else candidate
            )
        yield pa.record_batch(
            [*zip(*best), *zip(*best.values())], schema=_CANDIDATE_SCHEMA
        )


def _update_group_state(
    pick: Callable, group: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = json.loads(state.get[0]) if state.exists else {}
    new_state = dict(old_state)
    for pdf in parts:
        for _, serialized in pdf.to_numpy().tolist():
            slot, *candidate = serialized.split("\n")
            new_state[slot] = (
                pick(new_state[slot], candidate) if slot in new_state else candidate
            )
    if new_state != old_state:
        state.update((json.dumps(new_state),))
        changes = [
            (candidate[1], -1)
            for slot, candidate in old_state.items()
            if candidate != new_state[slot]
        ]
        changes += [
            (candidate[1], int(candidate != old_state.get(slot)))
            for slot, candidate in new_state.items()
        ]
        # An explicit dtype and a shared column index avoid per-key type inference and alignment.
        yield pd.DataFrame(
            np.array(changes, object), columns=_CHANGELOG_COLUMNS, dtype=object
        )
