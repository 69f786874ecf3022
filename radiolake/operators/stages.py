"""Spark ML pipeline stages for feature extraction, head training, scoring and thresholding.

These can be combined with Spark's built-in stages. A fitted ``PipelineModel`` is saved and loaded
together with its preprocessing, weights and threshold. Image decoding and preprocessing are
configured on the stage that holds the network, so pixel data is never passed between stages.
"""

import math
from typing import Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize, HasThreshold
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake import protocol
from radiolake.functions.metrics import is_finite, prediction_label
from radiolake.operators import curves
from radiolake.operators.arrow import Images
from radiolake.operators.sampling import TRAIN, VALIDATION
from radiolake.operators.scoring import (
    BroadcastLayers,
    extract_features,
    feature_score,
    score_images,
)
from radiolake.operators.training import Examples, TrainingSettings, fit_classifier
from radiolake.operators.transforms import PREPARATIONS, Transform
from radiolake.sources.dicom import build_dicom_images
from radiolake.sources.features import infer_feature_dim, select_valid_vectors
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.models import Model, load_model, save_model
from radiolake.sources.scans import png_images
from radiolake.sources.tables import checksum, materialize

_DECODERS = {
    "pixels": lambda df: df,
    "png": png_images,
    "dicom": lambda files_df: build_dicom_images(
        files_df, only=protocol.ELIGIBILITY_RULES
    ),
}


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that accept their params as keyword arguments."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class _NetworkStage(_Stage, Transformer):
    """Base class for stages with a ``model``, which is saved in a directory next to the params.

    ``encoding`` selects the input format: decoded ``pixels`` columns, or ``png`` or ``dicom`` bytes
    in ``content``. Unreadable files get an ``error``, and DICOM input also adds tag columns.
    """

    encoding = Param(
        Params._dummy(), "encoding", "pixels, png or dicom", TypeConverters.toString
    )

    def __init__(self, model: Model | None = None, encoding: str = "pixels"):
        if encoding not in _DECODERS:
            raise ValueError(f"encoding must be one of {', '.join(_DECODERS)}")
        super().__init__(encoding=encoding)
        self.model = model

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _NetworkReader(cls)

    def _images(self, df: DataFrame) -> tuple[Images, Transform]:
        decode = _DECODERS[self.getOrDefault(self.encoding)]
        return decode(df), PREPARATIONS[self.model.preparation]()


class FeatureExtractor(_NetworkStage):
    """Replaces each image with ``features``, the backbone output, or null if it has no pixels."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        images, transform = self._images(dataset)
        backbone = _broadcast_model(dataset.sparkSession, self.model.without_head())
        return extract_features(images, backbone, transform)


class Scorer(_NetworkStage):
    """Adds the predicted probability as ``score``. Image columns are dropped; ``features`` is kept.

    The score is null for unreadable or ineligible files and for invalid feature vectors.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        network = _broadcast_model(dataset.sparkSession, self.model)
        shape = self.model.input_shape
        if self.model.preparation in PREPARATIONS:
            images, transform = self._images(dataset)
            return score_images(images, network, score=transform)
        dim = math.prod(shape)
        is_valid = (F.size("features") == dim) & F.forall("features", is_finite)
        filled = F.when(is_valid, F.col("features")).otherwise(
            F.array_repeat(F.lit(0.0), dim)
        )
        return dataset.withColumn(
            "score", F.when(is_valid, feature_score(network, shape, filled))
        )


class Verdicts(_Stage, Transformer, HasThreshold):
    """Adds the predicted label as ``verdict``: positive if ``score > threshold``, null if null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "verdict", prediction_label("score", self.getThreshold())
        )


class DenseHead(_Stage, Estimator, HasMaxIter, HasSeed, HasStepSize):
    """Fits a ``Scorer`` on the ``image_id``, ``label``, ``split`` and ``features`` columns.

    Trains on the valid feature vectors of the training split for up to ``maxIter`` epochs and keeps
    the epoch with the lowest validation loss. If ``runDir`` is set, an interrupted fit resumes from
    the checkpoints in that directory.
    """

    hiddenUnits = Param(
        Params._dummy(), "hiddenUnits", "layer sizes", TypeConverters.toListInt
    )
    runDir = Param(
        Params._dummy(), "runDir", "folder for checkpoints", TypeConverters.toString
    )

    def __init__(self, **kwargs):
        super().__init__(**kwargs)
        self._setDefault(hiddenUnits=list(protocol.HIDDEN_UNITS), runDir="")
        self._setDefault(maxIter=protocol.MAX_EPOCHS, seed=protocol.DEFAULT_SEED)

    def _fit(self, dataset: DataFrame) -> Scorer:
        labeled_df = dataset.filter(
            F.col("split").isin(TRAIN, VALIDATION) & F.col("label").isin(0, 1)
        )
        features_df = materialize(
            labeled_df.select("image_id", "label", "split", "features"), "features"
        )
        dim = infer_feature_dim(features_df)
        examples_df = materialize(
            select_valid_vectors(features_df, dim), "examples", ["split"]
        )
        train_df, val_df = (
            examples_df.filter(F.col("split") == name) for name in (TRAIN, VALIDATION)
        )
        train_size = train_df.count()
        fingerprint = checksum(examples_df, *examples_df.columns)
        settings = TrainingSettings(
            hidden_units=self.getOrDefault(self.hiddenUnits),
            learning_rate=self.getStepSize() if self.isDefined(self.stepSize) else None,
            epochs=self.getMaxIter(),
            seed=self.getSeed(),
        )
        model, _ = fit_classifier(
            Model([], "features", protocol.VALIDATION_THRESHOLD, (dim,)),
            0,
            Examples(
                train_df,
                lambda epoch: train_df,
                val_df,
                (dim,),
                train_size,
                fingerprint,
            ),
            resolve_output_folder(
                dataset.sparkSession, self.getOrDefault(self.runDir), "dense-head"
            ),
            settings,
        )
        return Scorer(model)


class BestF1Threshold(_Stage, Estimator):
    """Fits a ``Verdicts`` stage with the threshold that maximises F1 on the validation split."""

    def _fit(self, dataset: DataFrame) -> Verdicts:
        val_df = dataset.filter(F.col("split") == VALIDATION).select(
            "split", "label", "score"
        )
        curve_df = curves.score_curve(materialize(val_df, "scores"), ["split"])
        if (best_point := curves.best_f1_point(curve_df, ["split"]).first()) is None:
            raise ValueError(
                "choosing a threshold needs a scored positive in the validation set"
            )
        # Curve thresholds are inclusive (>=) but Verdicts is exclusive (>), so step down one float.
        return Verdicts(threshold=math.nextafter(best_point.threshold, -math.inf))


def as_pipeline(model: Model, encoding: str = "pixels") -> PipelineModel:
    """Build a ``PipelineModel`` that applies the model's preprocessing, scoring and threshold."""
    return PipelineModel([Scorer(model, encoding), Verdicts(threshold=model.threshold)])


def _broadcast_model(spark: SparkSession, model: Model) -> BroadcastLayers:
    return BroadcastLayers(spark, model.layers, model.graph)


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.instance.model, Location(self.sparkSession, path) / "model")


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> _NetworkStage:
        stage = super().load(path)
        stage.model = load_model(Location(self.sparkSession, path) / "model")
        return stage
