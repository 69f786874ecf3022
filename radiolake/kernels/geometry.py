"""Resample (height, width, channels) arrays, clamping out-of-bounds coordinates to the edge."""

import math

import numpy as np


def resize_nearest(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with nearest-neighbour sampling at the output pixel centres."""
    rows = (2 * np.arange(height) + 1) * pixels.shape[0] // (2 * height)
    columns = (2 * np.arange(width) + 1) * pixels.shape[1] // (2 * width)
    if pixels.shape[0] < height:
        return pixels.take(columns, axis=1).take(rows, axis=0)
    return pixels.take(rows, axis=0).take(columns, axis=1)


def resize_bilinear(
    pixels: np.ndarray, height: int, width: int, anti_alias: bool = True
) -> np.ndarray:
    """Resize with bilinear interpolation and optional Gaussian smoothing of downsampled axes."""

    def resample_columns(values: np.ndarray) -> np.ndarray:
        return _resample_rows(values.swapaxes(0, 1), width, anti_alias).swapaxes(0, 1)

    # Resampling columns needs a transposed copy, so do it when the array has the fewest rows.
    if pixels.shape[0] < height:
        return _resample_rows(resample_columns(pixels), height, anti_alias)
    return resample_columns(_resample_rows(pixels, height, anti_alias))


def warp_affine(
    pixels: np.ndarray,
    rotation: float,
    shear: float,
    shift_y: float,
    shift_x: float,
    zoom_y: float,
    zoom_x: float,
) -> np.ndarray:
    """Zoom, shear, shift and rotate the sampling grid about the centre, and resample once.

    Uses float32 for float32 images and float64 for all other dtypes.
    """
    height, width, _ = pixels.shape
    theta = math.radians(rotation)
    shear_rad = math.radians(shear)
    rot_matrix = np.array(
        [[math.cos(theta), -math.sin(theta)], [math.sin(theta), math.cos(theta)]]
    )
    matrix = rot_matrix @ [
        [zoom_y, -zoom_x * math.sin(shear_rad)],
        [0.0, zoom_x * math.cos(shear_rad)],
    ]
    centre = np.array([height - 1, width - 1]) / 2
    origin = centre + rot_matrix @ [shift_y * height, shift_x * width] - matrix @ centre
    dtype = np.float32 if pixels.dtype == np.float32 else np.float64
    row_starts = (origin[:, None] + np.outer(matrix[:, 0], np.arange(height))).astype(
        dtype
    )
    col_offsets = np.outer(matrix[:, 1], np.arange(width)).astype(dtype)
    return _interpolate(
        pixels.astype(dtype, copy=False),
        *(row_starts[:, :, None] + col_offsets[:, None, :])
    )


def _resample_rows(values: np.ndarray, size: int, anti_alias: bool) -> np.ndarray:
    """Resample to ``size`` rows, fusing smoothing and interpolation into one weighted sum."""
    length = len(values)
    floor_index, fraction = _split_position(
        (np.arange(size) + 0.5) * length / size - 0.5, length
    )
    kernel = _gaussian_kernel((length / size - 1) / 2 if anti_alias else 0.0)
    weights = np.outer(1 - fraction, [*kernel, 0]) + np.outer(fraction, [0, *kernel])
    row_indices = np.add.outer(
        floor_index - len(kernel) // 2, np.arange(len(kernel) + 1)
    )
    rows = values.reshape(length, -1).take(row_indices, axis=0, mode="clip")
    return (weights[:, None, :] @ rows).reshape(size, *values.shape[1:])


def _gaussian_kernel(sigma: float) -> np.ndarray:
    """Return a normalised 1-D Gaussian kernel truncated at four standard deviations."""
    radius = math.floor(4 * sigma + 0.5)
    if radius < 1:
        return np.ones(1)
    weights = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return weights / weights.sum()


def _interpolate(
    pixels: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    height, width, channels = pixels.shape
    top, y_fraction = _split_position(rows, height)
    left, x_fraction = _split_position(columns, width)
    flat = pixels.reshape(-1, channels)
    top_left = (top * width + left).astype(np.intp)

    def get_neighbour(offset: int) -> np.ndarray:
        # A neighbour past the last row or column has weight 0, so any finite value is safe.
        return flat[min(offset, len(flat) - 1) :].take(top_left, axis=0, mode="clip")

    upper = _lerp(get_neighbour(0), get_neighbour(1), x_fraction[..., None])
    lower = _lerp(get_neighbour(width), get_neighbour(width + 1), x_fraction[..., None])
    return _lerp(upper, lower, y_fraction[..., None])


def _split_position(position: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Clamp to the axis and return the integer and fractional parts, overwriting ``position``."""
    np.clip(position, 0, length - 1, out=position)
    integer_part = np.floor(position)
    position -= integer_part
    return integer_part.astype(np.int32), position


def _lerp(start: np.ndarray, end: np.ndarray, fraction: np.ndarray) -> np.ndarray:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``, overwriting ``end``."""
    end -= start
    end *= fraction
    end += start
    return end
