"""Test that ONNX models match native models for scoring, screening and use as a backbone."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException

from radiolake import cli
from radiolake.plans.inference.models import scoring_model
from radiolake.plans.inference.monitoring import explain_screening_verdicts
from radiolake.plans.inference.scoring import score_images
from radiolake.plans.inference.screening import screen_dicom
from radiolake.plans.training.networks import (
    finetune_last_convolution,
    train_pneumonia_classifier,
)
from radiolake.sources.models import (
    SETTINGS_FILE,
    IncompleteModelError,
    load_model,
    save_model,
)
from tests.support import slow
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.graphs import export_onnx

# ONNX graphs run in single precision.
TOLERANCE = 1e-5


@pytest.fixture
def imported(spark, tmp_path, output):
    """Provide a function that imports an ONNX graph via the CLI and returns its model directory."""

    def import_model(graph: bytes, *options: str) -> str:
        onnx_path = tmp_path / "network.onnx"
        onnx_path.write_bytes(graph)
        cli.main(
            [
                "import-model",
                str(onnx_path),
                "--output",
                (output / "imported").path,
                *options,
            ]
        )
        return (output / "imported").path

    return import_model


@pytest.fixture
def backbone(awkward_archive, imported) -> str:
    layers = slow.network(awkward_archive)
    return imported(
        export_onnx([layer for layer in layers if layer["section"] == "backbone"])
    )


def test_onnx_scores_match_native_model(spark, awkward_archive, imported):
    model_dir = imported(export_onnx(slow.network(awkward_archive)))
    scored_df = score_images(spark, awkward_archive, model_dir=model_dir)
    assert_same_rows(
        scored_df, collect_rows(score_images(spark, awkward_archive)), TOLERANCE
    )


def test_screening_supports_channels_first_onnx_with_batch_size_one(
    spark, awkward_archive, imported
):
    graph = export_onnx(slow.network(awkward_archive), channels_first=True, batch=1)
    model_dir = imported(graph, "--preparation", "standardize", "--threshold", "0.32")
    verdicts_df = screen_dicom(spark, awkward_archive, model_dir=model_dir)
    expected = [
        (path, *verdict) for path, _, *verdict in slow.current_verdicts(awkward_archive)
    ]
    assert_same_rows(
        verdicts_df.select("path", "status", "score", "verdict"), expected, TOLERANCE
    )


def test_onnx_occlusion_maps_match_native_model(spark, awkward_archive, imported):
    graph = export_onnx(slow.network(awkward_archive))
    model_dir = imported(graph, "--preparation", "standardize", "--threshold", "0.32")
    onnx_df, native_df = (
        explain_screening_verdicts(
            spark, awkward_archive, model_dir=directory, tile_side=60
        )
        for directory in (model_dir, None)
    )
    assert_same_rows(
        onnx_df.drop("top_tile"), collect_rows(native_df.drop("top_tile")), TOLERANCE
    )


def test_trained_head_is_saved_with_onnx_backbone(
    spark, awkward_archive, backbone, output
):
    predictions_df = train_pneumonia_classifier(
        spark, awkward_archive, output.path, backbone, hidden_units=(8,), epochs=2
    )
    rows = collect_rows(predictions_df)
    y_true, scores = ([row[name] for row in rows] for name in ("label", "score"))
    assert len(set(scores)) > 1
    assert rows[0]["val_loss"] == pytest.approx(
        slow.log_loss(np.array(y_true), np.array(scores))
    )

    rescored_df = score_images(
        spark, awkward_archive, model_dir=(output / "model").path
    )
    rows_by_image = collect_by_key(rescored_df, "image_id")
    assert [rows_by_image[row["image_id"]]["score"] for row in rows] == pytest.approx(
        scores
    )


def test_finetuning_convolution_after_onnx_backbone_matches_native_model(
    spark, awkward_archive, output
):
    backbone_model = scoring_model(spark, awkward_archive).without_head()
    last_conv_index = max(
        i for i, layer in enumerate(backbone_model.layers) if layer.kind == "conv"
    )
    graph = export_onnx(slow.network(awkward_archive)[:last_conv_index])
    save_model(
        replace(
            backbone_model, layers=backbone_model.layers[last_conv_index:], graph=graph
        ),
        output,
    )
    hybrid_df, native_df = (
        finetune_last_convolution(
            spark, awkward_archive, None, model_dir, hidden_units=(8,), epochs=1
        )
        for model_dir in (output.path, None)
    )
    assert_same_rows(hybrid_df, collect_rows(native_df), TOLERANCE)


def test_scoring_rejects_backbone_without_head(spark, awkward_archive, backbone):
    with pytest.raises(PythonException, match="single sigmoid unit"):
        score_images(spark, awkward_archive, model_dir=backbone)


def test_onnx_graph_cannot_be_finetuned(spark, awkward_archive, backbone):
    with pytest.raises(ValueError, match="stay frozen"):
        finetune_last_convolution(spark, awkward_archive, model_dir=backbone)


def test_load_model_raises_when_onnx_graph_is_missing(backbone, output):
    settings = (output / "imported" / "version=1" / SETTINGS_FILE).read_bytes()
    (output / "copy").add_file(SETTINGS_FILE, settings)
    with pytest.raises(IncompleteModelError, match="missing"):
        load_model(output / "copy")
