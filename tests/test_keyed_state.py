"""Test state store changelog output, and that each micro-batch accesses only its own keys."""

import math
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from radiolake.streaming.state import build_changelog
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def revise(spark, tmp_path):
    """Resume the stream for one more batch and return its changelog and state store metrics."""

    def run_batch(df, *args, **kwargs):
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))
        changes = []
        writer = build_changelog(stream_df, *args, **kwargs).writeStream.trigger(
            availableNow=True
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: changes.extend(collect_rows(batch_df))
        )
        query = writer.option("checkpointLocation", str(tmp_path / "restart")).start()
        query.awaitTermination()
        return changes, query.lastProgress.stateOperators[0]

    return run_batch


def test_only_newer_version_replaces_row_and_emits_rest_of_group(spark, revise):
    def process_batch(*rows):
        df = spark.createDataFrame(rows, "run int, epoch int, version int, note string")
        return revise(df, ["run"], ["version"], within=["epoch"])[0]

    first = process_batch(
        (1, 1, None, "a"), (1, 2, 10, "b"), (1, 2, 9, "old"), (None, None, 1, "c")
    )
    assert_same_rows(
        first, [(1, 1, None, "a", 1), (1, 2, 10, "b", 1), (None, None, 1, "c", 1)]
    )
    second = process_batch(
        (1, 1, -5, "new"), (1, 2, 10, "tie"), (None, None, 0, "late")
    )
    assert_same_rows(
        second, [(1, 1, None, "a", -1), (1, 1, -5, "new", 1), (1, 2, 10, "b", 0)]
    )


def test_values_round_trip_through_state_store(spark, revise, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    schema = "key string, at timestamp, big bigint, text string, values array<double>"
    values = [0.1 + 0.2, 5e-324, -math.inf, math.inf, math.nan, None]
    earlier, later = (datetime(2024, 11, 3, 6, 30, 0, micros, UTC) for micros in (1, 2))
    row = ("k", later, 2**63 - 1, 'é"\\\n\x00😀', values)
    revise(spark.createDataFrame([row], schema), ["key"], ["at"], "least")
    update_df = spark.createDataFrame([("k", earlier, None, "", None)], schema)
    changes, _ = revise(update_df, ["key"], ["at"], "least")
    retracted, inserted = (list(change.values()) for change in changes)
    assert retracted[:4] == list(row[:4]) and repr(retracted[4:]) == repr([values, -1])
    assert inserted == ["k", earlier, None, "", None, 1]


def test_batch_looks_up_its_keys_without_full_state_scan(spark, revise):
    def make_batch(step: int, version: int):
        return spark.range(0, 10_000, step).withColumn("version", F.lit(version))

    revise(make_batch(1, 0), ["id"], ["version"])
    changes, metrics = revise(make_batch(100, 1), ["id"], ["version"])
    assert len(changes) == 200 and (metrics.numRowsTotal, metrics.numRowsUpdated) == (
        10_000,
        100,
    )
    assert metrics.customMetrics["rocksdbGetCount"] <= 300
    assert metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] < 10_000


def test_stateful_operator_receives_key_and_one_payload_column(spark, tmp_path, capsys):
    stream_df = spark.readStream.schema("run int, epoch int, version int").parquet(
        str(tmp_path)
    )
    build_changelog(stream_df, ["run"], ["version"], within=["epoch"]).explain(
        "formatted"
    )
    operator_pattern = r"\) FlatMapGroupsInPandasWithState\nInput \[(\d+)\]"
    assert re.findall(operator_pattern, capsys.readouterr().out) == ["2"]


def test_handles_line_breaks_nulls_and_duplicates_in_any_column(spark, revise):
    def process_batch(*rows):
        df = spark.createDataFrame(
            rows, "key string, slot string, version string, note string"
        )
        return revise(df, ["key"], ["version"], within=["slot"])[0]

    # Synthetic strings that resemble the field delimiter in the serialized payload.
    texts = [None, "", "\n", "\\n", "a\r\nb", "}\n{", "\u2028"]
    initial_rows = [(key, slot, "\n", slot) for key in texts for slot in texts]
    assert_same_rows(
        process_batch(*initial_rows, *initial_rows), [(*row, 1) for row in initial_rows]
    )
    update = (None, "\n", "\n\n", None)
    previous_rows = [
        (*row, -1 if row[1] == "\n" else 0) for row in initial_rows if row[0] is None
    ]
    assert_same_rows(
        process_batch(*initial_rows, update, update), [*previous_rows, (*update, 1)]
    )
    assert process_batch(*initial_rows, update) == []
