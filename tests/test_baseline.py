"""Tests for the logistic regression baseline and model persistence."""

import shutil

import numpy as np
import pyarrow as pa
import pytest

from radiolake.kernels import newton
from radiolake.plans.training import baseline
from radiolake.sources.archive import Archive
from radiolake.sources.locations import Location
from radiolake.sources.models import (
    IncompleteModelError,
    Model,
    load_model,
    read_layers,
    save_model,
)
from radiolake.sources.tables import read_results, write_results
from tests.support import slow
from tests.support.archives import write_archive
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


def load_labelled_features(archive):
    studies = slow.studies(archive)
    vectors = slow.vectors(archive)
    image_ids = sorted(studies.keys() & vectors.keys())
    features = np.array([vectors[image_id] for image_id in image_ids])
    return (
        image_ids,
        features,
        np.array([studies[image_id]["label"] for image_id in image_ids]),
    )


def predict_probabilities(features, params):
    return 1 / (1 + np.exp(-features @ params[:-1] - params[-1]))


def test_fit_matches_gradient_descent(spark, archive, output):
    image_ids, features, y_true = load_labelled_features(archive)
    scores = predict_probabilities(
        features, slow.fit_ridge_logistic(features, y_true, 0.01)
    )
    scores_df = baseline.fit_logistic_head(spark, archive, output.path)
    assert_same_rows(scores_df, list(zip(image_ids, y_true, scores)), tolerance=1e-7)
    assert load_model(output / "model").notes["converged"]


def test_single_class_yields_null_scores(spark, tmp_path):
    archive = write_archive(
        tmp_path, studies=[("a.png", "Edema")], image_features=[("a.png", [1.0] * 32)]
    )
    assert_same_rows(baseline.fit_logistic_head(spark, archive), [("a.png", 0, None)])
    assert_same_rows(
        baseline.cross_validate_head(spark, archive, penalties=[0.1, 1.0]),
        [(0.1, 0, 0, None, None, False), (1.0, 0, 0, None, None, False)],
    )


def test_fits_wide_feature_vectors_when_leading_rows_are_invalid(
    spark, tmp_path, output
):
    features = np.random.default_rng(0).normal(0, 0.01, (12, 25_088)).astype(np.float32)
    y_true = np.arange(12) % 2
    image_ids = [f"{i:02d}.png" for i in range(12)]
    data = {
        "image_id": ["null", "short", *image_ids],
        "features": [None, features[0, :2], *features],
    }
    write_results(
        spark.createDataFrame(pa.table(data)).coalesce(1), output / "features"
    )
    studies = [
        (image_id, "Pneumonia" * label) for image_id, label in zip(image_ids, y_true)
    ]
    archive = write_archive(tmp_path, studies=studies)
    features_path = f"{output.path}/features"
    assert (
        baseline.fit_logistic_head(
            spark, archive, output.path, 0.01, features_path
        ).count()
        == 12
    )

    (layer,) = load_model(output / "model").layers
    residuals = (
        predict_probabilities(features, np.append(layer.weights, layer.bias)) - y_true
    )
    assert abs(residuals @ features / 12 + 0.01 * layer.weights[:, 0]).max() < 1e-8


def test_cross_validation(spark, archive, output):
    report_df = baseline.cross_validate_head(spark, archive, output.path)
    scores_df = read_results(output / "held_out_scores")
    fold_assignments = collect_by_key(
        scores_df.select("image_id", "fold").distinct(), "image_id"
    )
    assert collect_by_key(
        scores_df.select("patient_id", "fold").dropna().distinct(), "patient_id"
    )

    (image_ids, features, y_true), expected = load_labelled_features(archive), []
    folds = np.array([fold_assignments[image_id]["fold"] for image_id in image_ids])
    for penalty in (0.001, 0.01, 0.1, 1.0):
        scores, fold_aucs = np.zeros(len(image_ids)), []
        for held_out in (folds == fold for fold in range(5)):
            params = slow.fit_ridge_logistic(
                features[~held_out], y_true[~held_out], penalty
            )
            scores[held_out] = predict_probabilities(features[held_out], params)
            fold_aucs.append(slow.pairwise_auc(y_true[held_out], scores[held_out]))
        mean_auc = np.mean([auc for auc in fold_aucs if auc is not None])
        expected.append(
            (
                penalty,
                len(image_ids),
                y_true.sum(),
                slow.log_loss(y_true, scores),
                mean_auc,
            )
        )
    min_loss = min(row[3] for row in expected)
    assert_same_rows(
        report_df, [(*row, row[3] == min_loss) for row in expected], tolerance=1e-6
    )


def test_reloaded_model_reproduces_fitted_scores(spark, archive):
    rows = collect_by_key(baseline.model_save_and_reload(spark, archive), "image_id")
    assert rows.keys() == slow.vectors(archive).keys()
    for row in rows.values():
        assert row["score"] == pytest.approx(row["fitted_score"], rel=1e-12)
        assert (row["threshold"], row["predicted"]) == (0.35, int(row["score"] > 0.35))
    image_ids, _, y_true = load_labelled_features(archive)
    assert (
        slow.pairwise_auc(y_true, [rows[image_id]["score"] for image_id in image_ids])
        >= 0.8
    )


def test_newton_recovers_from_overshoot_and_reports_non_convergence():
    design = np.array([[1.0], [1.0]])
    positives = np.array([1.0, 0.0])

    def compute_terms(params):
        return newton.logistic_terms(design, positives, 1.0, params[0])[None]

    result = newton.minimize(compute_terms, np.array([[6.0]]))
    assert result.converged.all() and abs(result.parameters).max() < 1e-9
    assert not newton.minimize(
        compute_terms, np.array([[6.0]]), max_passes=3
    ).converged.any()


@pytest.fixture
def saved(spark, awkward_archive, output):
    model = Model(
        read_layers(Archive(spark, awkward_archive).location("model_layers")),
        "rescale",
        0.4,
    )
    save_model(model, output)
    return model


def test_model_round_trip_preserves_layers_and_settings(
    spark, awkward_archive, output, saved
):
    saved_df = spark.read.parquet(f"{output.path}/version=1/model_layers.parquet")
    original_df = Archive(spark, awkward_archive).read("model_layers")
    assert saved_df.dtypes == original_df.dtypes
    assert_same_rows(
        saved_df.drop("layer_no"),
        collect_rows(original_df.drop("layer_no")),
        tolerance=0,
    )
    loaded = load_model(output)
    assert (loaded.preparation, loaded.threshold) == ("rescale", 0.4)
    assert loaded.input_shape == [224, 224, 3]


@pytest.mark.parametrize("files", [[], ["model.json"], ["model_layers.parquet"]])
def test_load_model_rejects_partial_copy(spark, tmp_path, output, saved, files):
    for name in files:
        shutil.copy(f"{output.path}/version=1/{name}", tmp_path)
    with pytest.raises(IncompleteModelError):
        load_model(Location(spark, str(tmp_path if files else tmp_path / "absent")))


def test_load_model_rejects_settings_from_different_version(
    spark, tmp_path, output, saved
):
    save_model(Model(saved.layers[:-1], "rescale", 0.5), output)
    assert load_model(output).threshold == 0.5
    shutil.copy(f"{output.path}/version=1/model.json", tmp_path)
    shutil.copy(f"{output.path}/version=2/model_layers.parquet", tmp_path)
    with pytest.raises(IncompleteModelError, match="not the ones"):
        load_model(Location(spark, str(tmp_path)))
