"""Tests for micro-batch partitioning and edge-case logs in the early-stopping stream."""

import math
from unittest.mock import patch

import pytest

from radiolake.operators import skew
from radiolake.sources import incremental
from radiolake.streaming.feeds import StreamRun
from radiolake.streaming.runs import early_stop_stream
from tests.support.archives import timestamp_at
from tests.support.compare import assert_same_rows

LOG_SCHEMA = "run_id bigint, epoch int, logged_at timestamp, val_loss double"


@pytest.fixture
def watch(spark, tmp_path, output):
    """Provide a function that runs one more batch and returns the result and each table's plan."""
    input_path = str(tmp_path / "inbox")
    original_write = incremental.write_parquet

    def run_batch(logs):
        plans = {}

        def capture_plan_and_write(df, location, *options):
            plan = df._jdf.queryExecution().executedPlan().toString()
            plans[location.path.split("/")[-2]] = plan.split("InMemoryRelation")[0]
            original_write(df, location, *options)

        spark.createDataFrame(logs, LOG_SCHEMA).write.parquet(input_path, mode="append")
        stream_df = spark.readStream.schema(LOG_SCHEMA).parquet(input_path)
        with patch.object(incremental, "write_parquet", capture_plan_and_write):
            return early_stop_stream(stream_df, StreamRun(output), patience=2), plans

    return run_batch


def test_both_tables_are_updated_without_extra_shuffle(watch):
    watch([(1, 1, timestamp_at(1), 0.5)])
    _, plans = watch([(1, 2, timestamp_at(2), 0.25)])
    shuffles = {table: plan.count("Exchange") for table, plan in plans.items()}
    assert shuffles == {"entries": 0, "run_states": 0}


def test_skewed_run_is_split_across_tasks(watch, monkeypatch):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 100)
    states_df, plans = watch(
        [(1, epoch, timestamp_at(1), abs(epoch - 300.0)) for epoch in range(500)]
    )
    assert_same_rows(states_df, [(1, 302, 300, 0.0)])
    assert any(
        "Exchange" in line and "_slice" in line
        for line in plans["run_states"].splitlines()
    )


def test_handles_nulls_duplicates_and_empty_batches(watch, output):
    logs = [(None, epoch, timestamp_at(1), 0.5) for epoch in (1, 2, 3)]
    logs += [
        (1, None, None, 0.5),
        (2, 1, None, None),
        (2, 2, timestamp_at(1), math.inf),
    ]
    expected = [(None, 3, 1, 0.5), (1, None, None, 0.5), (2, 2, None, None)]
    assert_same_rows(watch(logs * 2)[0], expected)
    assert_same_rows(watch([])[0], expected)
    states_df, _ = watch([*logs, (2, 1, timestamp_at(2), 0.25)])
    assert_same_rows(states_df, [*expected[:2], (2, None, 1, 0.25)])
    assert incremental.read_table(output / "entries").count() == len(logs)
