"""Lossless predictive coding that makes float32 images compress well with general-purpose codecs.

The low bits of floats look like noise to a compressor. As with PNG filters, each sample is
predicted from the two above it or the two to its left, chosen per row, and only the difference
between the bit patterns of the sample and the prediction is stored. The layout is one flag byte per
row (1 if predicted from the left), then the byte-shuffled residuals: all first bytes, all second
bytes, and so on.
"""

import numpy as np

_REAL, _BITS = np.dtype("<f4"), np.dtype("<i4")


def encode(pixels: np.ndarray) -> bytes:
    """Cast a (height, width, channels) array to float32 and encode it as residuals."""
    values = np.ascontiguousarray(pixels, _REAL)
    vertical = _encode_residuals(values)
    horizontal = _encode_residuals(values.swapaxes(0, 1)).swapaxes(0, 1)
    from_left = _count_significant_bytes(horizontal) < _count_significant_bytes(
        vertical
    )
    vertical[from_left] = horizontal[from_left]
    return (
        from_left.tobytes()
        + vertical.view(np.uint8).reshape(-1, _BITS.itemsize).T.tobytes()
    )


def decode(height: int, width: int, channels: int, residuals: bytes) -> np.ndarray:
    """Reconstruct the encoded array, bit for bit."""
    from_left = np.frombuffer(residuals, bool, height)
    byte_planes = np.frombuffer(residuals, np.uint8, offset=height).reshape(
        _BITS.itemsize, -1
    )
    zigzag = byte_planes.T.copy().view("<u4").reshape(height, width, channels)
    bits = ((zigzag >> 1) ^ -(zigzag & 1)).view(_BITS)
    columns = np.ascontiguousarray(bits[from_left].swapaxes(0, 1))
    _decode_residuals(columns, np.arange(width))
    bits[from_left] = columns.swapaxes(0, 1)
    _decode_residuals(bits, np.flatnonzero(~from_left))
    return bits.view(_REAL)


def _extrapolate_bits(second_previous: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Linearly extrapolate the next value and return its bit pattern.

    NaN is replaced with zero because its bit pattern differs between processors.
    """
    with np.errstate(all="ignore"):
        predicted = previous + (previous - second_previous)
    predicted[np.isnan(predicted)] = 0
    return predicted.view(_BITS)


def _encode_residuals(values: np.ndarray) -> np.ndarray:
    """Return each row's prediction residuals, zigzag-encoded (sign in the lowest bit)."""
    bits = values.view(_BITS).copy(order="K")
    bits[2:] -= _extrapolate_bits(values[:-2], values[1:-1])
    return ((bits << 1) ^ (bits >> 31)).view("<u4")


def _count_significant_bytes(residuals: np.ndarray) -> np.ndarray:
    """Count the second and third bytes needed to store each row's residuals."""
    return sum(
        np.count_nonzero(residuals >= limit, axis=(1, 2)) for limit in (2**8, 2**16)
    )


def _decode_residuals(bits: np.ndarray, row_indices: np.ndarray) -> None:
    """Reconstruct the given rows from their residuals in place, from top to bottom."""
    values = bits.view(_REAL)
    for row in row_indices[row_indices >= 2]:
        bits[row] += _extrapolate_bits(values[row - 2], values[row - 1])
