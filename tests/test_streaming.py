"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from radiolake.plans.evaluation.history import early_stop
from radiolake.plans.inference.models import screening_model
from radiolake.plans.populations import sample_cohorts
from radiolake.sources import incremental
from radiolake.sources.archive import Archive
from radiolake.sources.tables import cached
from radiolake.streaming import archive as archive_streams
from radiolake.streaming import dicom, runs
from radiolake.streaming.feeds import StreamRun, read_file_stream
from radiolake.streaming.jobs import STREAMS, watch_inbox
from tests.support import slow
from tests.support.archives import make_arrow_table, timestamp_at, read_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.encoders import encode_png
from tests.support.failures import stop_at_write


class Inbox:
    """File stream source that writes a table's rows as Parquet, one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )
        return read_file_stream(self.spark, self.folder, self.table, files_per_batch=1)


@pytest.fixture
def rough_ride(spark, awkward_archive, tmp_path, output, monkeypatch):
    """Return a runner that streams rows out of order, fails one write to `stop_in` and restarts."""
    monkeypatch.setattr(incremental, "MIN_PRUNED_BYTES", 0)

    def run_with_restart(table, job, stop_in):
        rows = read_rows(awkward_archive, table)
        inbox = Inbox(spark, tmp_path, table)
        random.Random(4).shuffle(rows)
        inbox.deliver(rows[::3])
        with stop_at_write(incremental, stop_in, after=1):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(inbox.deliver(rows[1::3]), StreamRun(output))
        return job(inbox.deliver(rows[2::3]), StreamRun(output))

    return run_with_restart


def test_confusion_counts_by_utc_day(awkward_archive, rough_ride, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    daily_predictions = defaultdict(list)
    for row in read_rows(awkward_archive, "predictions"):
        if (
            row["label"] in (0, 1)
            and row["score"] is not None
            and 0 <= row["score"] <= 1
        ):
            daily_predictions[row["run_id"], row["scored_at"].date()].append(
                (row["label"], row["score"])
            )
    expected = []
    for key, rows in daily_predictions.items():
        confusion = Counter((score > 0.35, label) for label, score in rows)
        counts = (
            confusion[True, 1],
            confusion[True, 0],
            confusion[False, 1],
            confusion[False, 0],
        )
        expected.append((*key, *counts, sum(score for _, score in rows) / len(rows)))
    assert_same_rows(
        rough_ride("predictions", runs.confusion_stream, "daily_counts"), expected
    )


@pytest.mark.parametrize("stop_in", ["entries", "run_states"])
def test_early_stop(spark, awkward_archive, rough_ride, stop_in):
    expected = collect_rows(
        early_stop(spark, awkward_archive).drop("epochs_after_stop")
    )
    assert_same_rows(
        rough_ride("epoch_logs", runs.early_stop_stream, stop_in), expected
    )


@pytest.mark.parametrize("stop_in", ["deliveries", "daily_counts"])
def test_dicom_intake(awkward_archive, rough_ride, stop_in):
    counts_df = rough_ride("dicom_files", dicom.dicom_intake_stream, stop_in)
    assert_same_rows(counts_df, slow.daily_intake(awkward_archive))


def test_screening(spark, awkward_archive, rough_ride, output):
    job = partial(
        dicom.screen_dicom_stream, model=screening_model(spark, awkward_archive)
    )
    assert_same_rows(
        rough_ride("dicom_files", job, "set_aside"),
        slow.current_verdicts(awkward_archive),
    )
    quarantined_count = sum(
        received - eligible
        for _, received, _, eligible, *_ in slow.daily_intake(awkward_archive)
    )
    assert incremental.read_table(output / "set_aside").count() == quarantined_count


@pytest.mark.parametrize("stop_in", ["entries", "label_totals"])
def test_label_totals(awkward_archive, rough_ride, stop_in):
    totals_df = rough_ride(
        "metadata_files", archive_streams.label_totals_stream, stop_in
    )
    assert_same_rows(totals_df, slow.exported_label_totals(awkward_archive))


def test_cohort_modes(spark, awkward_archive, rough_ride):
    members_df = sample_cohorts(Archive(spark, awkward_archive))
    job = partial(archive_streams.cohort_mode_stream, members=members_df)
    assert_same_rows(
        rough_ride("png_files", job, "level_counts"), slow.cohort_modes(awkward_archive)
    )


def test_updated_epoch_log_retracts_early_stop(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, "epoch_logs")
    run = StreamRun(output, str(tmp_path / "restart"))
    plateau_logs = [
        (1, epoch, timestamp_at(epoch), None, None, 0.5) for epoch in range(1, 9)
    ]
    assert_same_rows(
        runs.early_stop_stream(inbox.deliver(plateau_logs), run), [(1, 8, 1, 0.5)]
    )
    updates = [
        (1, 4, timestamp_at(20), None, None, 0.25),
        (1, 6, timestamp_at(0), None, None, 0.125),
    ]
    assert_same_rows(
        runs.early_stop_stream(inbox.deliver(updates), run), [(1, None, 4, 0.25)]
    )


def test_correction_retracts_previous_label(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, "metadata_files")
    for hour, label, expected in [
        (1, "Edema", "Edema"),
        (3, "Mass", "Mass"),
        (2, "Hernia", "Mass"),
    ]:
        export = (
            f"{hour}.csv",
            "full",
            timestamp_at(hour),
            f"header\na.png,{label},0,1,40,F,PA,,,,,",
        )
        totals_df = archive_streams.label_totals_stream(
            inbox.deliver([export]), StreamRun(output)
        )
        assert_same_rows(totals_df, [(expected, 1)])


def test_image_deduplication_keeps_min_path_even_if_unreadable(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, "png_files")
    members_df = spark.createDataFrame(
        [("Edema", "a.png")], "cohort string, image_id string"
    )
    steps = [
        (3, encode_png([[50, 50]]), [("Edema", 1, 2, 50)]),
        (2, encode_png([[0]]), [("Edema", 1, 0, None)]),
        (1, None, []),
    ]
    for folder, content, expected in steps:
        stream_df = inbox.deliver(
            [{"path": f"images_{folder}/images/a.png", "content": content}]
        )
        assert_same_rows(
            archive_streams.cohort_mode_stream(
                stream_df, StreamRun(output), members_df
            ),
            expected,
        )


def test_cohort_membership_is_fixed_at_first_start(spark, tmp_path, output):
    inbox = Inbox(spark, tmp_path, "png_files")
    for level, cohort in [(60, "Edema"), (50, "Effusion")]:
        members_df = spark.createDataFrame(
            [(cohort, "a.png")], "cohort string, image_id string"
        )
        stream_df = inbox.deliver(
            [{"path": f"images_{level}/a/a.png", "content": encode_png([[level]])}]
        )
        modes_df = archive_streams.cohort_mode_stream(
            stream_df, StreamRun(output), members_df
        )
        assert_same_rows(modes_df, [("Edema", 1, 1, level)])


def test_later_micro_batch_loads_only_matching_memberships(
    spark, tmp_path, output, monkeypatch
):
    member_rows = [("Edema", f"{i}.png") for i in range(500)]
    member_rows += [
        ("Mass", "7.png"),
        ("Mass", "7.png"),
        (None, "7.png"),
        ("Mass", None),
    ]
    members_df = spark.createDataFrame(member_rows, "cohort string, image_id string")
    inbox = Inbox(spark, tmp_path, "png_files")
    batch_sizes = []
    input_files = []

    def ingest_image(image_id: str, level: int):
        stream_df = inbox.deliver(
            [{"path": f"images/images/{image_id}", "content": encode_png([[level]])}]
        )
        return archive_streams.cohort_mode_stream(
            stream_df, StreamRun(output), members_df
        )

    @contextmanager
    def spy_on_cache(batch_df):
        with cached(batch_df):
            batch_sizes.append(batch_df.count())
            yield batch_df

    def spy_on_commit(batch_id, updates):
        input_files.extend(file for df in updates.values() for file in df.inputFiles())
        incremental.commit_together(batch_id, updates)

    ingest_image("1.png", 50)
    monkeypatch.setattr(archive_streams, "cached", spy_on_cache)
    monkeypatch.setattr(archive_streams, "commit_together", spy_on_commit)
    expected = [("Edema", 2, 2, 50), ("Mass", 1, 1, 60), (None, 1, 1, 60)]
    assert_same_rows(ingest_image("7.png", 60), expected)
    assert batch_sizes == [1 + 3] and not input_files


def test_resuming_from_different_checkpoint_raises(spark, tmp_path, output):
    stream_df = Inbox(spark, tmp_path, "predictions").deliver(
        [(1, "a.png", 1, 0.5, timestamp_at())]
    )
    runs.confusion_stream(stream_df, StreamRun(output))
    with pytest.raises(ValueError, match="another restart folder"):
        runs.confusion_stream(stream_df, StreamRun(output, str(tmp_path / "elsewhere")))


@pytest.mark.parametrize("name", STREAMS)
def test_empty_inbox_returns_empty_table(
    spark, awkward_archive, tmp_path, output, name
):
    inbox = Inbox(spark, tmp_path, STREAMS[name][1])
    run_stream = partial(
        watch_inbox, spark, name, inbox.folder, output.path, archive_dir=awkward_archive
    )
    assert run_stream().isEmpty()
    inbox.deliver(read_rows(awkward_archive, inbox.table))
    assert not run_stream().isEmpty()
