"""Streaming jobs that screen and monitor incoming DICOM files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions.dates import to_utc_date
from radiolake.kernels import dicom
from radiolake.operators.eligibility import UNREADABLE, check_eligibility
from radiolake.operators.screening import Screener, set_aside
from radiolake.sources.dicom import DicomReader, parse_dicom
from radiolake.sources.incremental import (
    DistinctTable,
    SumTable,
    UpsertTable,
    commit_together,
)
from radiolake.sources.models import Model
from radiolake.sources.tables import cached
from radiolake.streaming.feeds import StreamRun

DELIVERY_KEY = ["path", "sent_at"]


def screen_dicom_stream(
    files: DataFrame, run: StreamRun, model: Model, reader: DicomReader = dicom.read
) -> DataFrame:
    """Screen DICOM files and upsert the verdict for each path's latest version into ``verdicts``.

    Unreadable or rejected deliveries are quarantined in the ``set_aside`` table with their reasons.
    """
    verdicts = UpsertTable(run.output / "verdicts", ["path"], ["sent_at"])
    quarantine = DistinctTable(run.output / "set_aside")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as screened:
            commit_together(
                batch_id, {verdicts: screened, quarantine: set_aside(screened)}
            )

    run.consume(
        Screener(files.sparkSession, model, reader).screen(files), process_batch
    )
    return verdicts.read().select(*DELIVERY_KEY, "status", "score", "verdict")


def dicom_intake_stream(
    files: DataFrame, run: StreamRun, reader: DicomReader = dicom.read
) -> DataFrame:
    """Count received, unreadable and eligible deliveries and violations of each rule per UTC day.

    Maintains ``daily_counts`` and the underlying ``deliveries``, deduplicated on ``DELIVERY_KEY``.
    """
    delivery_log = DistinctTable(run.output / "deliveries", sorted_by="sent_at")
    daily_counts = SumTable(
        run.output / "daily_counts", ["day"], commits_per_snapshot=1
    )
    agg_exprs = [
        F.count("*").alias("received"),
        F.count_if(F.array_contains("reject_reasons", UNREADABLE)).alias("unreadable"),
        F.count_if("eligible").alias("eligible"),
        F.count_if(F.array_contains("reject_reasons", "modality")).alias(
            "bad_modality"
        ),
        F.count_if(F.array_contains("reject_reasons", "body_part")).alias(
            "bad_body_part"
        ),
        F.count_if(F.array_contains("reject_reasons", "patient_position")).alias(
            "bad_position"
        ),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as new_deliveries:
            deltas = new_deliveries.groupBy(to_utc_date("sent_at").alias("day")).agg(
                *agg_exprs
            )
            commit_together(
                batch_id,
                {
                    delivery_log: new_deliveries.select(*DELIVERY_KEY),
                    daily_counts: deltas,
                },
            )

    eligibility = check_eligibility(
        parse_dicom(files, with_pixels=False, reader=reader)
    )
    deliveries = eligibility.select(*DELIVERY_KEY, "eligible", "reject_reasons")
    run.consume(deliveries.dropDuplicates(DELIVERY_KEY), process_batch)
    return daily_counts.read()
