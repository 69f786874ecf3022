"""Test scoring and screening against a reference implementation of the network."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from radiolake.operators import transforms
from radiolake.operators.scoring import predict_images
from radiolake.plans.inference import scoring, screening
from radiolake.plans.inference.models import scoring_model
from radiolake.plans.ingest.images import ingest_dicom_files
from radiolake.plans.training.splits import balanced_splits
from radiolake.sources import tables
from radiolake.sources.archive import SCHEMAS
from radiolake.sources.models import get_backbone_layers, save_model
from radiolake.sources.tables import read_results
from radiolake.streaming.jobs import watch_inbox
from tests.support import slow
from tests.support.archives import (
    timestamp_at,
    make_raster_row,
    read_rows,
    write_archive,
)
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.failures import Stopped, stop_at_write


def load_uint8_rasters(archive):
    return {
        image_id: p[:, :, 0]
        for image_id, p in slow.rasters(archive).items()
        if p.dtype == np.uint8
    }


def test_extract_features(spark, archive):
    backbone = [
        layer for layer in slow.network(archive) if layer["section"] == "backbone"
    ]
    rows = collect_by_key(scoring.extract_features(spark, archive), "image_id")
    images = load_uint8_rasters(archive)
    assert rows.keys() == images.keys()
    for image_id, image in images.items():
        expected = slow.run_layers(backbone, slow.resize_nearest(image) / 255)
        assert_allclose(rows[image_id]["features"], expected, rtol=1e-6, atol=1e-9)


def test_score_images(spark, archive):
    images = slow.load_grey_images(archive)
    expected = []
    for image_id, study in slow.studies(archive).items():
        if image_id in images:
            score = slow.predict_probability(
                archive, slow.resize_nearest(images[image_id]) / 255
            )
            expected.append((image_id, study["label"], score, int(score > 0.35)))
        else:
            expected.append((image_id, study["label"], None, None))
    assert_same_rows(scoring.score_images(spark, archive), expected)


def test_validate_saved_model(spark, archive, output):
    images = slow.load_grey_images(archive)
    expected = []
    assignments = [
        row
        for row in collect_rows(balanced_splits(spark, archive))
        if row["image_id"] in images
    ]
    for split in ("train", "validation"):
        split_rows = [row for row in assignments if row["split"] == split]
        y_true = np.array([row["label"] for row in split_rows])
        inputs = (
            slow.resize_nearest(images[row["image_id"]]) / 255 for row in split_rows
        )
        scores = np.array(
            [slow.predict_probability(archive, image) for image in inputs]
        )
        precisions = [y_true[scores >= score].mean() for score in scores[y_true == 1]]
        auc_metrics = slow.pairwise_auc(y_true, scores), np.mean(precisions)
        threshold = min(scores, key=lambda score: abs(score - 0.35))
        flagged_labels = y_true[scores >= threshold]
        f1 = 2 * flagged_labels.sum() / (len(flagged_labels) + y_true.sum()) or None
        operating_point = (
            threshold,
            flagged_labels.mean(),
            flagged_labels.sum() / y_true.sum(),
            f1,
        )
        expected.append(
            (split, len(split_rows), y_true.sum(), *auc_metrics, *operating_point)
        )
    assert_same_rows(
        scoring.validate_saved_model(spark, archive, output.path), expected
    )
    scores = (
        read_results(output / "scores").select("split", "score").dropna().distinct()
    )
    curve_df = read_results(output / "curve_points")
    assert {"tpr", "fpr", "precision", "recall", "f1"} <= set(curve_df.columns)
    assert_same_rows(
        curve_df.select("split", "threshold"), [tuple(row) for row in scores.collect()]
    )


def test_preprocessing_mismatch(spark, archive):
    expected = []
    for image_id, image in load_uint8_rasters(archive).items():
        training_score = slow.predict_probability(
            archive, slow.resize_nearest(image) / 255
        )
        screening_score = slow.predict_probability(
            archive, slow.resize_bilinear(slow.z_scores(image))
        )
        expected.append(
            (
                image_id,
                training_score,
                screening_score,
                (training_score > 0.35) != (screening_score > 0.32),
            )
        )
    assert_same_rows(scoring.preprocessing_mismatch(spark, archive), expected)


def test_predict_images_accepts_custom_predictor(spark):
    rows = [make_raster_row("a", [[0, 2], [4, 8]]), ("b", None, None, None, None, None)]
    images_df = spark.createDataFrame(rows, SCHEMAS["rasters"]).coalesce(1)
    output_transforms = {
        "plain": transforms.to_greyscale(),
        "mirrored": transforms.flip_horizontal(),
    }
    predictions_df = predict_images(
        images_df, lambda: lambda batch: batch.mean(axis=1), output_transforms
    )
    assert_same_rows(predictions_df, [("a", [2.0, 5.0], [5.0, 2.0]), ("b", None, None)])


def test_screening_rejects_incompatible_models(spark, awkward_archive, output):
    model = scoring_model(spark, awkward_archive)
    invalid_models = {
        "single sigmoid unit": replace(model, layers=get_backbone_layers(model.layers)),
        "takes features": replace(model, preparation="features"),
    }
    for message, invalid_model in invalid_models.items():
        save_model(invalid_model, output)
        with pytest.raises(ValueError, match=message):
            screening.screen_dicom(spark, awkward_archive, model_dir=output.path)


def test_dicom_eligibility(spark, archive):
    deliveries = slow.get_latest_deliveries(archive)
    reasons_by_path = {
        path: slow.reject_reasons(row["record"]) for path, row in deliveries.items()
    }
    expected = [
        (path, not reasons, reasons) for path, reasons in reasons_by_path.items()
    ]
    assert_same_rows(screening.dicom_eligibility(spark, archive), expected)


def test_screening_recovers_from_interrupted_write(spark, archive, output):
    with stop_at_write(tables, "verdicts"), pytest.raises(Stopped):
        screening.screen_dicom(spark, archive, output.path)
    expected, quarantined = [], []
    for path, row in slow.get_latest_deliveries(archive).items():
        status, *decision = slow.screen_record(archive, row["record"])
        expected.append((path, status, *(row["record"] or [None] * 3)[:3], *decision))
        quarantined += [(path, slow.reject_reasons(row["record"]))] * (
            status != "scored"
        )
    assert_same_rows(screening.screen_dicom(spark, archive, output.path), expected)
    assert read_results(output / "verdicts").count() == len(expected)
    assert_same_rows(
        read_results(output / "set_aside").select("path", "reject_reasons"), quarantined
    )


def test_publish_verdicts_is_incremental_and_idempotent(
    spark, awkward_archive, tmp_path, output
):
    predictions = read_rows(awkward_archive, "predictions")
    for batch_id, rows in enumerate(
        [predictions[::2], [], predictions[1::2], predictions[::2]]
    ):
        batch_archive = write_archive(tmp_path / str(batch_id), predictions=rows)
        published_df = screening.publish_verdicts(spark, batch_archive, output.path)
    assert_same_rows(
        published_df, collect_rows(screening.publish_verdicts(spark, awkward_archive))
    )
    assert len(list(tmp_path.glob("output/verdicts/commit=*"))) == 2
    assert list(tmp_path.glob("output/verdicts/*/run_bucket=1/*.parquet"))
    with pytest.raises(ValueError, match="was made with"):
        screening.publish_verdicts(spark, awkward_archive, output.path, threshold=0.9)


def test_dicom_jobs_accept_custom_reader(spark, tmp_path, monkeypatch):
    def read_grey_bytes(content: bytes) -> tuple:
        return "DX", "CHEST", "PA", np.frombuffer(content, np.uint8).reshape(2, -1, 1)

    # The file uses a test-only format: two rows of raw grayscale pixels with no header.
    archive = write_archive(
        tmp_path / "archive", dicom_files=[("a", timestamp_at(), bytes(range(6)))]
    )
    score = slow.predict_probability(
        archive, slow.resize_bilinear(slow.z_scores(np.arange(6).reshape(2, 3)))
    )
    monkeypatch.setattr(slow, "read_grey_bytes", read_grey_bytes, raising=False)
    reader_path = "tests.support.slow:read_grey_bytes"
    inbox = tmp_path / "inbox"
    spark.read.parquet(f"{archive}/dicom_files.parquet").write.parquet(str(inbox))

    def run_stream(job_name: str):
        return watch_inbox(
            spark,
            job_name,
            inbox,
            tmp_path / job_name,
            archive_dir=archive,
            reader=reader_path,
        )

    assert screening.screen_dicom(spark, archive).first().status == "unreadable"
    screened_df = screening.screen_dicom(spark, archive, reader=read_grey_bytes)
    assert screened_df.first().score == pytest.approx(score)
    assert run_stream("screen_dicom_stream").first().score == pytest.approx(score)
    assert run_stream("dicom_intake_stream").first().eligible == 1
    assert (
        screening.dicom_eligibility(spark, archive, reader=reader_path).first().eligible
    )
    assert ingest_dicom_files(spark, archive, reader=reader_path).first().data == bytes(
        range(6)
    )
