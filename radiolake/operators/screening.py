"""Decode, validate and classify DICOM files without a shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.metrics import prediction_label
from radiolake.kernels import dicom
from radiolake.operators.arrow import Images
from radiolake.operators.eligibility import UNREADABLE, check_eligibility
from radiolake.operators.occlusion import TILE_SIDE, occlusion_maps
from radiolake.operators.scoring import BroadcastLayers, score_images
from radiolake.operators.transforms import PREPARATIONS
from radiolake.protocol import ELIGIBILITY_RULES
from radiolake.sources.dicom import DicomReader, build_dicom_images
from radiolake.sources.models import Model

SCORED, REJECTED = "scored", "rejected"


class Screener:
    """Screens DICOM files with a model that is broadcast once and reused across DataFrames."""

    def __init__(
        self, spark: SparkSession, model: Model, reader: DicomReader = dicom.read
    ):
        self._network = BroadcastLayers(spark, model.layers, model.graph)
        self._prepare = PREPARATIONS[model.preparation]()
        self._threshold = model.threshold
        self._reader = reader

    def screen(self, files_df: DataFrame) -> DataFrame:
        """Replace ``content`` with tags, ``status``, reject reasons, ``score`` and ``verdict``."""
        network, transform = self._network, self._prepare
        return self._decide(
            files_df, lambda images: score_images(images, network, score=transform)
        )

    def explain(self, files_df: DataFrame, tile_size: int = TILE_SIDE) -> DataFrame:
        """Like ``screen``, but also add ``hidden_scores`` and ``top_tile`` from occlusion maps."""
        network, transform = self._network, self._prepare
        return self._decide(
            files_df,
            lambda images: occlusion_maps(images, network, transform, tile_size),
        )

    def _decide(
        self, files_df: DataFrame, score: Callable[[Images], DataFrame]
    ) -> DataFrame:
        scored_df = measure_eligible(files_df, score, self._reader)
        return scored_df.withColumn(
            "verdict", prediction_label("score", self._threshold)
        )


def measure_eligible(
    files_df: DataFrame,
    measure: Callable[[Images], DataFrame],
    reader: DicomReader = dicom.read,
) -> DataFrame:
    """Apply ``measure`` to the eligible files.

    For every file, ``content`` is replaced with DICOM tags, a ``status`` and any reject reasons.
    """
    df = check_eligibility(
        measure(build_dicom_images(files_df, reader, only=ELIGIBILITY_RULES))
    )
    status = F.when(F.col("eligible"), SCORED).when(F.isnull("error"), REJECTED)
    return df.withColumn("status", status.otherwise(UNREADABLE)).drop("eligible")


def set_aside(screened_df: DataFrame) -> DataFrame:
    """Return the rejected or unreadable files with their reject reasons and errors."""
    unscored_df = screened_df.filter(F.col("status") != SCORED)
    return unscored_df.select("path", "sent_at", "status", "reject_reasons", "error")
