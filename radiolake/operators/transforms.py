"""Image preprocessing and augmentation transforms for DataFrames.

Apply a ``Transform`` with ``images.transform(rescale())``, or compose several with ``chain`` so
that they run in a single shuffle-free Arrow stage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.draws import uniform
from radiolake.kernels import geometry
from radiolake.kernels import pixels as arrays
from radiolake.operators.arrow import PIXEL_SCHEMA, Images, map_images
from radiolake.protocol import (
    AUGMENTATION_RANGES,
    DEFAULT_SEED,
    FLIP_PROBABILITY,
    MAX_PIXEL_VALUE,
    INPUT_SIZE,
)


@dataclass(frozen=True)
class Transform:
    """A function of an image's pixels, plus the column expressions passed as its ``arguments``."""

    function: Callable[..., np.ndarray]
    arguments: tuple[Column, ...] = ()

    def __call__(self, images: Images) -> DataFrame:
        """Transform every image, preserving the other columns."""
        return self.measure(images, arrays.pack, PIXEL_SCHEMA)

    def to_tensors(self, images: Images) -> DataFrame:
        """Transform every image and return its values as a flat float array in ``pixels``."""
        return self.measure(
            images,
            lambda pixels: (*pixels.shape, pixels.astype(np.float32).ravel()),
            "height int, width int, channels int, pixels array<float>",
        )

    def measure(
        self, images: Images, measure_fn: Callable[[np.ndarray], tuple], schema: str
    ) -> DataFrame:
        """Replace the pixel columns with the output of ``measure_fn`` on each transformed image."""
        function = self.function
        return map_images(
            images, lambda *row: measure_fn(function(*row)), schema, self.arguments
        )


def chain(*transforms: Transform) -> Transform:
    """Compose transforms into one that applies them in order."""
    steps = [(transform.function, len(transform.arguments)) for transform in transforms]

    def apply_steps(pixels: np.ndarray, *args) -> np.ndarray:
        remaining_args = iter(args)
        for function, num_args in steps:
            pixels = function(pixels, *islice(remaining_args, num_args))
        return pixels

    return Transform(
        apply_steps, tuple(arg for step in transforms for arg in step.arguments)
    )


def convert_channels(num_channels: int | Column) -> Transform:
    """Convert images to ``num_channels`` channels.

    Converting to one keeps the first channel. Converting to three repeats a greyscale channel or
    drops a fourth channel.
    """
    if isinstance(num_channels, Column):
        return Transform(arrays.with_channels, (num_channels,))
    return Transform(lambda pixels: arrays.with_channels(pixels, num_channels))


def to_greyscale() -> Transform:
    """Convert to greyscale by keeping the first channel, without blending colour channels."""
    return convert_channels(1)


def rescale(divisor: float = MAX_PIXEL_VALUE) -> Transform:
    """Divide pixel values by ``divisor``, without clipping."""
    return Transform(lambda pixels: pixels * (1 / divisor))


def to_float32() -> Transform:
    """Cast pixel values to float32, which makes warps and networks run much faster."""
    return Transform(lambda pixels: pixels.astype(np.float32, copy=False))


def standardize() -> Transform:
    """Apply per-image z-score normalisation. Constant images become all zeros."""
    return Transform(arrays.standardize)


def resize_nearest(height: int = INPUT_SIZE, width: int = INPUT_SIZE) -> Transform:
    """Resize with nearest-neighbour sampling, keeping the dtype and ignoring the aspect ratio."""
    return Transform(lambda pixels: geometry.resize_nearest(pixels, height, width))


def shrink_nearest(height: int = INPUT_SIZE, width: int = INPUT_SIZE) -> Transform:
    """Downsample oversized axes only, keeping just the pixels that ``resize_nearest`` needs."""

    def downsample(pixels: np.ndarray) -> np.ndarray:
        src_height, src_width, _ = pixels.shape
        if src_height <= height and src_width <= width:
            return pixels
        return geometry.resize_nearest(
            pixels, min(src_height, height), min(src_width, width)
        )

    return Transform(downsample)


def resize_bilinear(
    height: int = INPUT_SIZE, width: int = INPUT_SIZE, anti_alias: bool = True
) -> Transform:
    """Resize with bilinear interpolation and optional Gaussian smoothing of downsampled axes."""
    return Transform(
        lambda pixels: geometry.resize_bilinear(pixels, height, width, anti_alias)
    )


def flip_horizontal(condition: bool | Column = True) -> Transform:
    """Flip the image horizontally in rows where ``condition`` is true."""
    return Transform(
        lambda pixels, flip: pixels[:, ::-1] if flip else pixels, (F.lit(condition),)
    )


def warp_affine(
    rotation: float | Column = 0.0,
    shear: float | Column = 0.0,
    shift_y: float | Column = 0.0,
    shift_x: float | Column = 0.0,
    zoom_y: float | Column = 1.0,
    zoom_x: float | Column = 1.0,
) -> Transform:
    """Apply an affine warp about the image centre, using bilinear interpolation.

    Angles are in degrees, and shifts are fractions of the image height or width.
    """
    params = (rotation, shear, shift_y, shift_x, zoom_y, zoom_x)
    return Transform(geometry.warp_affine, tuple(F.lit(value) for value in params))


def random_augmentation_params(
    epoch: int, seed: int = DEFAULT_SEED, key: str = "image_id"
) -> dict[str, Column]:
    """Return columns with each image's random warp parameters and ``flipped`` flag for an epoch."""
    warp_params = {
        name: uniform(seed, f"{name}:{epoch}", key, lo=lo, hi=hi)
        for name, (lo, hi) in AUGMENTATION_RANGES.items()
    }
    return warp_params | {
        "flipped": uniform(seed, f"flipped:{epoch}", key) < FLIP_PROBABILITY
    }


def augment(params: dict[str, Column]) -> Transform:
    """Warp and flip each image using its ``random_augmentation_params``, then rescale it."""
    warp = warp_affine(**{name: params[name] for name in AUGMENTATION_RANGES})
    return chain(warp, flip_horizontal(params["flipped"]), rescale())


def training_input(augmentation_params: dict[str, Column]) -> Transform:
    """Preprocess images for training: convert to greyscale, resize, augment and cast to float32."""
    return chain(
        to_greyscale(), resize_nearest(), augment(augmentation_params), to_float32()
    )


def validation_input() -> Transform:
    """Preprocess images for validation: as for training, but without augmentation."""
    return chain(to_greyscale(), shrink_nearest(), rescale(), resize_nearest())


def validation_levels() -> Transform:
    """Like ``validation_input``, but keep compact integer pixels for the network to rescale."""
    return chain(to_greyscale(), Transform(_require_levels), resize_nearest())


def screening_input() -> Transform:
    """Preprocess images for screening: convert to greyscale, standardise and resize bilinearly."""
    return chain(to_greyscale(), standardize(), resize_bilinear())


def _require_levels(pixels: np.ndarray) -> np.ndarray:
    if pixels.dtype.kind == "f":
        raise TypeError(
            "these images hold real numbers; prepare them with validation_input"
        )
    return pixels


# Preprocessing transforms, keyed by the name stored in a saved model's ``preparation`` field.
PREPARATIONS = {"rescale": validation_levels, "standardize": screening_input}
