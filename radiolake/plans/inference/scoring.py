"""Feature extraction and batch scoring for archived images.

These jobs use the archive's own network unless ``model_dir`` points to a trained or imported model.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.metrics import apply_threshold
from radiolake.operators import curves, sampling, scoring, transforms
from radiolake.operators.arrow import Images
from radiolake.operators.scoring import BroadcastLayers
from radiolake.plans.inference.models import scoring_model
from radiolake.plans.populations import labelled_images
from radiolake.protocol import DEFAULT_SEED, SCREENING_THRESHOLD, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.models import Model
from radiolake.sources.rasters import filter_valid_rasters
from radiolake.sources.scans import measure_image_files
from radiolake.sources.tables import cached, write_results


def extract_features(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Extract backbone features for each 8-bit raster. Writes ``features`` to reuse in training."""
    images = _read_uint8_rasters(Archive(spark, archive_dir))
    output = resolve_output_folder(spark, output_dir, "extract_features")
    backbone = _broadcast_model(
        spark, scoring_model(spark, archive_dir, model_dir).without_head()
    )
    features = scoring.extract_features(
        images, backbone, transforms.validation_levels()
    )
    return write_results(features, output / "features")


def score_images(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and classify each study (null if it has no readable file). Writes ``scores``."""
    archive = Archive(spark, archive_dir)
    model = scoring_model(spark, archive_dir, model_dir)
    files = archive.read_spread("png_files")
    scored = measure_image_files(
        labelled_images(archive), files, _make_scorer(spark, model), selective=False
    )
    predicted = apply_threshold("score", model.threshold).alias("predicted")
    scores = scored.select("image_id", "label", "score", predicted)
    return write_results(
        scores, resolve_output_folder(spark, output_dir, "score_images") / "scores"
    )


def validate_saved_model(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute ROC AUC, average precision and F1 near the model's threshold on both balanced splits.

    A gap between the splits indicates overfitting. Writes the underlying ``scores`` and their
    ROC, precision-recall and F1 ``curve_points``.
    """
    archive = Archive(spark, archive_dir)
    model = scoring_model(spark, archive_dir, model_dir)
    output = resolve_output_folder(spark, output_dir, "validate_saved_model")
    splits = sampling.balanced_splits(labelled_images(archive), seed=seed)
    with cached(splits.filter(F.col("split") != sampling.UNUSED)) as images:
        scored = measure_image_files(
            images, archive.read_spread("png_files"), _make_scorer(spark, model)
        )
        scores = write_results(scored, output / "scores")
    points = curves.f1_curve(curves.roc_curve(curves.score_curve(scores, ["split"])))
    saved_points = write_results(points, output / "curve_points")
    return curves.operating_point(saved_points, model.threshold, ["split"])


def preprocessing_mismatch(
    spark: SparkSession, archive_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score 8-bit rasters with training and screening preprocessing and flag verdict mismatches."""
    archive = Archive(spark, archive_dir)
    scored = scoring.score_images(
        _read_uint8_rasters(archive),
        _broadcast_model(spark, scoring_model(spark, archive_dir, model_dir)),
        training_score=transforms.validation_levels(),
        screening_score=transforms.screening_input(),
    )
    training_prediction = apply_threshold("training_score", VALIDATION_THRESHOLD)
    screening_prediction = apply_threshold("screening_score", SCREENING_THRESHOLD)
    return scored.withColumn(
        "verdict_differs", training_prediction != screening_prediction
    )


def _broadcast_model(spark: SparkSession, model: Model) -> BroadcastLayers:
    return BroadcastLayers(spark, model.layers, model.graph)


def _make_scorer(spark: SparkSession, model: Model) -> Callable[[Images], DataFrame]:
    network = _broadcast_model(spark, model)
    make_transform = transforms.PREPARATIONS[model.preparation]
    return lambda images: scoring.score_images(images, network, score=make_transform())


def _read_uint8_rasters(archive: Archive) -> DataFrame:
    return filter_valid_rasters(archive.read_spread("rasters")).filter(
        F.col("dtype") == "uint8"
    )
