"""Labelled, batched input tensors for the balanced training and validation splits."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels.pixels import pack, with_channels
from radiolake.operators import sampling, transforms
from radiolake.operators.arrow import PIXEL_COLUMNS, PIXEL_SCHEMA
from radiolake.operators.lookups import bloom_prefilter
from radiolake.operators.sampling import TRAIN, VALIDATION
from radiolake.plans.populations import labelled_images
from radiolake.protocol import (
    DEFAULT_SEED,
    INPUT_CHANNELS,
    TRAINING_BATCH_SIZE,
    VALIDATION_BATCH_SIZE,
)
from radiolake.sources.archive import Archive
from radiolake.sources.locations import Location, resolve_output_folder
from radiolake.sources.scans import (
    join_image_files,
    png_images,
    readable,
    select_scans,
    unreadable,
)
from radiolake.sources.tables import cached, materialize, write_results


def training_batches(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    epoch: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one epoch of augmented training batches. Writes ``tensors`` and ``unusable_images``."""
    output = resolve_output_folder(spark, output_dir, "training_batches")
    archive = Archive(spark, archive_dir)
    augment_params = transforms.random_augmentation_params(epoch, seed)
    batches = _batched_images(archive, TRAIN, TRAINING_BATCH_SIZE, epoch, seed, output)
    tensors = _write_tensors(
        batches.withColumns(augment_params),
        transforms.training_input(augment_params),
        output,
    )
    return tensors.select(
        "image_id", "label", "batch_id", *augment_params, "tensor_mean", "corner_mean"
    )


def validation_batches(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build unaugmented validation batches. Writes ``tensors`` and ``unusable_images``."""
    output = resolve_output_folder(spark, output_dir, "validation_batches")
    archive = Archive(spark, archive_dir)
    batches = _batched_images(
        archive, VALIDATION, VALIDATION_BATCH_SIZE, 1, seed, output
    )
    tensors = _write_tensors(batches, transforms.validation_input(), output)
    return tensors.select("image_id", "label", "batch_id", "tensor_mean", "corner_mean")


def _batched_images(
    archive: Archive,
    split: str,
    batch_size: int,
    epoch: int,
    seed: int,
    output: Location,
) -> DataFrame:
    """Return a balanced split's greyscale images in batch order with ``label``, ``batch_id`` and ``slot``.

    Files are decoded and downscaled to the model input size map-side. File selection and ranking
    of readable images use only the keys, so pixel data is shuffled once.
    Images without a readable file are excluded and written to ``unusable_images``.
    """
    splits = sampling.balanced_splits(labelled_images(archive), seed=seed)
    downscale = transforms.chain(transforms.to_greyscale(), transforms.shrink_nearest())
    with cached(splits.filter(F.col("split") == split)) as split_images:
        scans = bloom_prefilter(
            select_scans(archive.read("png_files"), "content"), split_images
        )
        decoded = materialize(downscale(png_images(scans)), "images")
        members = materialize(
            join_image_files(split_images, decoded.drop(*PIXEL_COLUMNS)), "members"
        )
    write_results(unreadable(members, "split"), output / "unusable_images")
    keys = readable(members).drop("error").withColumn("epoch", F.lit(epoch))
    pixels = readable(decoded).drop("error").withColumn("epoch", F.lit(epoch))
    return sampling.join_batch_contents(
        sampling.assign_batches(keys, batch_size, seed), pixels, seed
    )


def _write_tensors(
    batches: DataFrame, prepare: transforms.Transform, output: Location
) -> DataFrame:
    """Write full tensors with overall and top-left quadrant means so readers can verify them."""

    def pack_with_means(greyscale: np.ndarray) -> tuple:
        tensor = with_channels(greyscale.astype(np.float32, copy=False), INPUT_CHANNELS)
        corner = greyscale[: greyscale.shape[0] // 2, : greyscale.shape[1] // 2]
        return (
            *pack(tensor),
            greyscale.mean(dtype=np.float64),
            corner.mean(dtype=np.float64),
        )

    schema = f"{PIXEL_SCHEMA}, tensor_mean double, corner_mean double"
    return write_results(
        prepare.measure(batches, pack_with_means, schema), output / "tensors"
    )
