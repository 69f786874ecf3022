"""Tests that Spark ML stages can be fitted, saved and reloaded as a pipeline with equal scores."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from radiolake.operators import stages
from radiolake.plans.inference import screening
from radiolake.plans.inference.models import scoring_model
from radiolake.plans.training.splits import balanced_splits
from radiolake.sources.archive import Archive
from radiolake.sources.models import IncompleteModelError
from radiolake.sources.rasters import filter_valid_rasters
from radiolake.sources.scans import join_image_files, select_scans
from radiolake.sources.tables import materialize
from tests.support import slow
from tests.support.compare import assert_same_rows, collect_rows


def test_reloaded_screening_pipeline_matches_reference_verdicts(spark, archive, output):
    expected = [
        (path, *decision) for path, _, _, *decision in slow.current_verdicts(archive)
    ]
    assert_same_rows(
        screening.export_screening_pipeline(spark, archive, output.path), expected
    )
    scorer, thresholder = PipelineModel.load(
        (output / "pipeline" / "version=1").path
    ).stages
    assert (scorer.model.preparation, thresholder.getThreshold()) == (
        "standardize",
        0.32,
    )


def test_threshold_can_be_overridden_and_missing_weights_fail_load(
    spark, awkward_archive, tmp_path
):
    pipeline = stages.as_pipeline(scoring_model(spark, awkward_archive))
    images_df = filter_valid_rasters(Archive(spark, awkward_archive).read("rasters"))
    rows = collect_rows(
        pipeline.transform(images_df, {pipeline.stages[1].threshold: -1.0})
    )
    pixels = slow.rasters(awkward_archive)
    for row in rows:
        grey = slow.resize_nearest(pixels[row["image_id"]][:, :, 0]) / 255
        assert row["score"] == pytest.approx(
            slow.predict_probability(awkward_archive, grey)
        )
    assert [row["verdict"] for row in rows] == ["positive"] * len(pixels)

    pipeline.save(str(tmp_path / "saved"))
    next(tmp_path.rglob("model_layers.parquet")).unlink()
    with pytest.raises(IncompleteModelError):
        PipelineModel.load(str(tmp_path / "saved"))


def test_end_to_end_pipeline_fit_save_and_reload(spark, awkward_archive, tmp_path):
    scans_df = select_scans(
        Archive(spark, awkward_archive).read("png_files"), "content"
    )
    scans_df = scans_df.selectExpr("*", "string(null) as error")
    files_df = join_image_files(balanced_splits(spark, awkward_archive), scans_df).drop(
        "error"
    )
    files_df = materialize(files_df, "files")
    pipeline_stages = [
        stages.FeatureExtractor(scoring_model(spark, awkward_archive), "png"),
        stages.DenseHead(hiddenUnits=[8], maxIter=2, stepSize=0.01),
        stages.BestF1Threshold(),
        SQLTransformer(
            statement="SELECT image_id, split, label, score, verdict FROM __THIS__"
        ),
    ]
    Pipeline(stages=pipeline_stages).save(str(tmp_path / "recipe"))
    fitted = Pipeline.load(str(tmp_path / "recipe")).fit(files_df)
    fitted.save(str(tmp_path / "fitted"))
    rows = collect_rows(
        PipelineModel.load(str(tmp_path / "fitted")).transform(files_df)
    )
    assert_same_rows(fitted.transform(files_df), rows, tolerance=0)
    assert [
        len(layer.bias) for layer in fitted.stages[1].model.layers if layer.learns
    ] == [8, 1]

    images = slow.load_grey_images(awkward_archive)
    assert all(
        (row["verdict"] is not None) == (row["image_id"] in images) for row in rows
    )
    held_out = [row for row in rows if row["split"] == "validation" and row["verdict"]]
    labels, scores = (
        np.array([row[column] for row in held_out]) for column in ("label", "score")
    )

    def compute_f1(positive_mask) -> float:
        return 2 * labels[positive_mask].sum() / (np.sum(positive_mask) + labels.sum())

    best_f1 = max(compute_f1(scores >= threshold) for threshold in scores)
    assert compute_f1([row["verdict"] == "positive" for row in held_out]) == best_f1
