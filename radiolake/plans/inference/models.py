"""Model loading for inference jobs, and ONNX model import."""

import numpy as np
from pyspark.sql import SparkSession

from radiolake.kernels.graph import OnnxRunner
from radiolake.kernels.network import Layer
from radiolake.operators.transforms import PREPARATIONS
from radiolake.protocol import SCREENING_THRESHOLD, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.locations import Location
from radiolake.sources.models import (
    Model,
    load_model,
    read_graph,
    read_layers,
    save_model,
)


def scoring_model(
    spark: SparkSession, archive_dir: str, model_dir: str | None = None
) -> Model:
    """Load a saved model as is, or default to the archive's network with validation settings."""
    if model_dir:
        return _load_image_model(spark, model_dir)
    return Model(
        _read_archive_layers(spark, archive_dir), "rescale", VALIDATION_THRESHOLD
    )


def screening_model(
    spark: SparkSession, archive_dir: str, model_dir: str | None = None
) -> Model:
    """Load a saved model as is, or default to the archive's network with screening settings."""
    if model_dir:
        return _load_image_model(spark, model_dir)
    return Model(
        _read_archive_layers(spark, archive_dir), "standardize", SCREENING_THRESHOLD
    )


def import_onnx(
    spark: SparkSession,
    onnx_file: str,
    model_dir: str,
    preparation: str = "rescale",
    threshold: float = VALIDATION_THRESHOLD,
) -> None:
    """Smoke-test an ONNX classifier or backbone on a blank image, then save it as a model."""
    if preparation not in PREPARATIONS:
        raise ValueError(f"preparation must be one of {', '.join(PREPARATIONS)}")
    model = Model(
        [], preparation, threshold, graph=read_graph(Location(spark, str(onnx_file)))
    )
    OnnxRunner(model.graph)(np.zeros((1, *model.input_shape)))
    save_model(model, Location(spark, str(model_dir)))


def _read_archive_layers(spark: SparkSession, archive_dir: str) -> list[Layer]:
    return read_layers(Archive(spark, archive_dir).location("model_layers"))


def _load_image_model(spark: SparkSession, model_dir: str) -> Model:
    model = load_model(Location(spark, str(model_dir)))
    if model.preparation not in PREPARATIONS:
        raise ValueError(
            f"the model in {model_dir} takes {model.preparation}, not images"
        )
    return model
