"""Individual preprocessing steps applied to every valid raster in the archive."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels import residuals
from radiolake.kernels.pixels import pack
from radiolake.operators import transforms
from radiolake.operators.arrow import PIXEL_SCHEMA
from radiolake.operators.transforms import chain, to_greyscale
from radiolake.protocol import DEFAULT_SEED
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.rasters import filter_valid_rasters
from radiolake.sources.tables import RESIDUALS_COLUMN, write_results

# Maximum augmentation distortion, used to check that the anatomy stays in frame.
STRONGEST_WARP = {
    "rotation": 20.0,
    "shear": 0.1,
    "shift_y": 0.1,
    "shift_x": -0.1,
    "zoom_y": 0.9,
    "zoom_x": 1.1,
}


def rescale_images(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Divide pixel values by 255, matching the normalization used in training."""
    return transforms.rescale().to_tensors(_images(spark, archive_dir))


def standardize_images(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert grey levels to per-image z-scores, matching the normalization used in screening."""
    pipeline = chain(to_greyscale(), transforms.standardize())
    return pipeline.to_tensors(_images(spark, archive_dir)).drop("channels")


def convert_channels(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return two rows per image: single-channel for display and three-channel for the model."""
    exploded = _images(spark, archive_dir).withColumn(
        "wanted", F.explode(F.lit([1, 3]))
    )
    converted = exploded.transform(transforms.convert_channels(F.col("wanted")))
    return converted.select("image_id", "channels", "height", "width", "dtype", "data")


def flip_horizontal(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Flip each image horizontally."""
    return _images(spark, archive_dir).transform(transforms.flip_horizontal())


def warp_affine(
    spark: SparkSession, archive_dir: str, **parameters: float
) -> DataFrame:
    """Convert images to greyscale and apply an affine warp, by default the strongest in training."""
    pipeline = chain(
        to_greyscale(), transforms.warp_affine(**STRONGEST_WARP | parameters)
    )
    return pipeline.to_tensors(_images(spark, archive_dir)).drop("channels")


def augment_images(
    spark: SparkSession, archive_dir: str, epoch: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly warp and flip each image for one epoch; return it with the sampled parameters."""
    augment_params = transforms.random_augmentation_params(epoch, seed)
    images = _images(spark, archive_dir).withColumns(augment_params)
    augmented = chain(to_greyscale(), transforms.augment(augment_params)).to_tensors(
        images
    )
    return augmented.select("image_id", "height", "width", *augment_params, "pixels")


def resize_nearest(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize to the model input size as in training, write ``images`` and return their digests."""

    def pack_with_digest(pixels: np.ndarray) -> tuple:
        *metadata, data = pack(pixels)
        return *metadata, data, hashlib.sha256(data).hexdigest()

    resized = transforms.resize_nearest().measure(
        _images(spark, archive_dir),
        pack_with_digest,
        f"{PIXEL_SCHEMA}, data_sha256 string",
    )
    stored = write_results(
        resized, resolve_output_folder(spark, output_dir, "resize_nearest") / "images"
    )
    return stored.select("image_id", "channels", "dtype", "data_sha256")


def resize_bilinear(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize to the model input size as in screening, write ``images`` and return per-image stats.

    Pixel values are losslessly encoded as residuals, which ``read_results`` decodes.
    """

    def encode_with_summary(pixels: np.ndarray) -> tuple:
        diagonal = pixels[:, :, 0].diagonal().astype(np.float32)
        encoded = *pixels.shape, "float32", residuals.encode(pixels)
        return *encoded, pixels.mean(), pixels.min(), pixels.max(), diagonal

    encoded_schema = (
        f"height int, width int, channels int, dtype string, {RESIDUALS_COLUMN} binary"
    )
    summary_schema = (
        "mean double, min_value double, max_value double, diagonal array<float>"
    )
    resized = chain(to_greyscale(), transforms.resize_bilinear()).measure(
        _images(spark, archive_dir),
        encode_with_summary,
        f"{encoded_schema}, {summary_schema}",
    )
    stored = write_results(
        resized, resolve_output_folder(spark, output_dir, "resize_bilinear") / "images"
    )
    return stored.select("image_id", "mean", "min_value", "max_value", "diagonal")


def _images(spark: SparkSession, archive_dir: str) -> DataFrame:
    return filter_valid_rasters(Archive(spark, archive_dir).read_spread("rasters"))
