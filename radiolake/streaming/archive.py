"""Streaming jobs that update archive aggregates as files and corrections arrive.

Both jobs track the current record for each image. Each micro-batch retracts superseded records
from the totals and adds their replacements, avoiding a full recomputation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.operators import intensity
from radiolake.operators.bloom import key_filter
from radiolake.operators.cleaning import filter_range
from radiolake.operators.labels import explode_labels
from radiolake.sources import exports
from radiolake.sources.exports import LINE_ORDER_COLUMNS
from radiolake.sources.incremental import (
    DistinctTable,
    SumTable,
    UpsertTable,
    commit_together,
)
from radiolake.sources.scans import png_images, readable, select_scans
from radiolake.sources.tables import cached
from radiolake.streaming.feeds import StreamRun, load_static_snapshot
from radiolake.streaming.state import select_inserts, build_changelog


def label_totals_stream(files: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain adult patients' image counts per finding across all CSV exports in ``label_totals``.

    The latest line per image is upserted into ``entries``, and invalid lines go to ``quarantine``.
    """
    entries = UpsertTable(
        run.output / "entries", ["image_id"], LINE_ORDER_COLUMNS, sorted_by="image_id"
    )
    totals = SumTable(run.output / "label_totals", ["label"], commits_per_snapshot=1)
    quarantine = DistinctTable(run.output / "quarantine")

    lines = exports.parse_exports(files)
    valid = exports.select_valid_lines(lines).select(
        "image_id", "finding_labels", "age", *LINE_ORDER_COLUMNS
    )
    changelog = build_changelog(valid, ["image_id"], LINE_ORDER_COLUMNS)
    invalid = exports.select_rejected_lines(lines)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected = batch.filter(F.isnull("sign")).select(*invalid.columns)
            changes = batch.filter(F.isnotnull("sign")).select(*changelog.columns)
            labels = explode_labels(filter_range(changes), "sign")
            deltas = labels.select("label", F.col("sign").alias("images"))
            upserts = select_inserts(changes)
            commit_together(
                batch_id, {entries: upserts, quarantine: rejected, totals: deltas}
            )

    run.consume(changelog.unionByName(invalid, allowMissingColumns=True), process_batch)
    return totals.read().filter(F.col("images") > 0)


def cohort_mode_stream(
    files: DataFrame, run: StreamRun, members: DataFrame
) -> DataFrame:
    """Maintain ``level_counts`` across all PNG files and return each cohort's size and mode.

    ``members`` holds ``(cohort, image_id)`` pairs. It is snapshotted on the first run and stays
    fixed, since processed files can't be recounted. Per-image counts are stored in ``entries``.

    Memberships are kept in the state store with each image's counts, so a micro-batch can look
    them up without scanning the full table. A persisted Bloom filter drops most non-member images
    before decoding.
    """
    members_snapshot, members_stream = load_static_snapshot(
        members.select("cohort", "image_id"), run.output / "members"
    )
    entries = UpsertTable(
        run.output / "entries",
        ["image_id"],
        ["path"],
        keep="least",
        sorted_by="image_id",
    )
    totals = SumTable(
        run.output / "level_counts", ["cohort", "level"], commits_per_snapshot=1
    )

    scans = (
        key_filter(members_snapshot).stored().passing(select_scans(files, "content"))
    )
    counts = intensity.level_counts(png_images(scans))
    combined = counts.unionByName(
        members_stream.withColumn("member", F.lit(True)), allowMissingColumns=True
    )
    changelog = build_changelog(
        combined, ["image_id"], ["path"], keep="least", within=["member", "cohort"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            memberships = batch.filter("member").select(*members_snapshot.columns)
            changes = batch.filter(F.isnull("member")).select(*counts.columns, "sign")
            cohort_changes = readable(changes).join(memberships, "image_id")
            deltas = intensity.aggregate_level_counts(
                cohort_changes, weight=F.col("sign")
            )
            commit_together(
                batch_id, {entries: select_inserts(changes), totals: deltas}
            )

    run.consume(changelog, process_batch)
    return intensity.cohort_mode(totals.read()).filter(F.col("images") > 0)
