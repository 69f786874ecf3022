"""Utilities for (height, width, channels) pixel arrays and their serialization."""

import numpy as np

# Storage dtypes for images, all little-endian. Preprocessed images are stored as floats.
SAMPLE_TYPES = {"uint8": "<u1", "uint16": "<u2", "int16": "<i2", "float32": "<f4"}


class ImageDecodeError(ValueError):
    """Raised when bytes cannot be decoded as an image. The message gives the reason."""


def unpack_pixels(
    height: int, width: int, channels: int, dtype: str, data: bytes
) -> np.ndarray:
    """Deserialize a row's five pixel columns into an array."""
    return np.frombuffer(data, SAMPLE_TYPES[dtype]).reshape(height, width, channels)


def pack(pixels: np.ndarray) -> tuple[int, int, int, str, bytes]:
    """Serialize an array into the five pixel columns. Floats are stored as float32."""
    dtype = "float32" if pixels.dtype.kind == "f" else pixels.dtype.name
    return (
        *pixels.shape,
        dtype,
        pixels.astype(SAMPLE_TYPES[dtype], copy=False).tobytes(),
    )


def with_channels(pixels: np.ndarray, channels: int) -> np.ndarray:
    """Repeat a greyscale image's channel, or keep the leading channels of a colour image."""
    if pixels.shape[2] == 1 and channels > 1:
        return np.concatenate([pixels] * channels, axis=2)
    return pixels[:, :, :channels]


def standardize(pixels: np.ndarray) -> np.ndarray:
    """Return z-scores using the image's mean and population std, or zeros if it is constant."""
    centred = pixels - pixels.mean(dtype=np.float64)
    std = np.sqrt(np.mean(centred * centred))
    return centred / std if std else centred
