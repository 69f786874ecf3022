"""PNG scans: files matching ``images*/*/*.png`` under the image root, named by image ID."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.kernels import png
from radiolake.kernels.pixels import ImageDecodeError, pack
from radiolake.operators.arrow import (
    PIXEL_SCHEMA,
    EncodedImages,
    batched_by_size,
    map_images,
)
from radiolake.operators.lookups import bloom_prefilter
from radiolake.operators.ordering import first_per_key

SCAN_PATH_PATTERN = r"\Aimages[^/]*/[^/]*/[^/]*\.png\z"
NO_FILE_ERROR = "no file"

# Memory budget for the samples of one batch of decoded files.
DECODED_BYTES = 2**25


def extract_image_id() -> Column:
    """Extract the image ID from ``path``, or null if the file is not a scan."""
    return F.when(
        F.col("path").rlike(SCAN_PATH_PATTERN), F.substring_index("path", "/", -1)
    )


def select_scans(files: DataFrame, *columns: str) -> DataFrame:
    """Filter to scan files and select ``image_id``, ``path`` and any extra ``columns``."""
    scans = files.filter(F.col("path").rlike(SCAN_PATH_PATTERN))
    return scans.select(
        F.substring_index("path", "/", -1).alias("image_id"), "path", *columns
    )


def png_images(files: DataFrame) -> EncodedImages:
    """Wrap ``content`` as encoded PNGs. Operators add an ``error`` column for decode failures."""
    return EncodedImages(files, _decode, "error string")


def decode_png(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the pixel columns and an ``error`` column for decode failures."""
    return map_images(png_images(files), pack, PIXEL_SCHEMA)


def measure_image_files(
    requested_images: DataFrame,
    files: DataFrame,
    measure_fn: Callable[[EncodedImages], DataFrame],
    selective: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each requested image to its file's ``path`` and the output of ``measure_fn``.

    If an image has several scans, the one with the smallest path is used, even if unreadable.
    ``error`` explains missing measurements. Files are decoded and measured map-side, so only the
    results are shuffled. Pass ``selective=False`` to skip the Bloom prefilter when nearly all
    files are requested. ``keep`` lists extra columns of ``files`` to pass through.
    """
    scans = select_scans(files, "content", *keep)
    if selective:
        scans = bloom_prefilter(scans, requested_images)
    return join_image_files(requested_images, measure_fn(png_images(scans)))


def join_image_files(requested_images: DataFrame, measurements: DataFrame) -> DataFrame:
    """Left join each image to its first measured scan by path, setting ``error`` if it has none."""
    deduplicated = first_per_key(measurements, ["image_id"], ["path"])
    error = F.when(F.col("path").isNull(), NO_FILE_ERROR).otherwise(F.col("error"))
    return requested_images.join(deduplicated, "image_id", "left").withColumn(
        "error", error
    )


def readable(measurements: DataFrame) -> DataFrame:
    """Return the rows whose file was decoded successfully."""
    return measurements.filter(F.isnull("error"))


def unreadable(measurements: DataFrame, *columns: str) -> DataFrame:
    """Return the ``measure_image_files`` rows that have no readable file, with the ``reason``."""
    failed = measurements.filter(F.isnotnull("error"))
    return failed.select(*columns, "image_id", "path", F.col("error").alias("reason"))


def _decode(
    contents: Iterator[bytes | None],
) -> Iterator[tuple[np.ndarray | None, tuple]]:
    def try_read_png(
        content: bytes | None,
    ) -> tuple[png.FilteredImage | None, str | None]:
        try:
            return png.read(content), None
        except ImageDecodeError as exc:
            return None, str(exc)

    def get_decoded_size(result: tuple) -> int:
        image, _ = result
        return image.residuals.size if image else 0

    for batch in batched_by_size(
        map(try_read_png, contents), get_decoded_size, DECODED_BYTES
    ):
        decoded = iter(png.unfilter_images([image for image, _ in batch if image]))
        for image, error in batch:
            yield next(decoded) if image else None, (error,)
