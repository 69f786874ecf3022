"""Decoder for non-interlaced 8-bit PNG files, following the W3C PNG specification."""

import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from radiolake.kernels.pixels import ImageDecodeError

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channel count by PNG colour type: greyscale, RGB and RGBA.
CHANNELS = {0: 1, 2: 3, 6: 4}

# Scanline filter types, numbered as in the file format.
NONE, SUB, UP, AVERAGE, PAETH = range(5)


class FilteredImage(NamedTuple):
    """An image before unfiltering: per-row filter types and per-sample prediction residuals."""

    filters: np.ndarray
    residuals: np.ndarray


def decode(content: bytes | None) -> np.ndarray:
    """Decode a PNG file to a (height, width, channels) array, or raise ``ImageDecodeError``."""
    return unfilter_images([read(content)])[0]


def read(content: bytes | None) -> FilteredImage:
    """Validate and decompress a PNG file, or raise ``ImageDecodeError``."""
    if not content:
        raise ImageDecodeError("no content")
    if not content.startswith(SIGNATURE):
        raise ImageDecodeError("not a PNG file")
    (first_type, header), *chunks = _iter_chunks(content)
    if first_type != b"IHDR" or len(header) != 13:
        raise ImageDecodeError("damaged header")
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    if (
        bit_depth != 8
        or colour_type not in CHANNELS
        or any(methods)
        or not (width and height)
    ):
        raise ImageDecodeError("unsupported PNG format")

    channels = CHANNELS[colour_type]
    line_bytes = 1 + width * channels
    raw = _inflate(
        b"".join(data for kind, data in chunks if kind == b"IDAT"), height * line_bytes
    )
    if max(raw[::line_bytes]) > PAETH:
        raise ImageDecodeError("unknown row filter")
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, line_bytes)
    return FilteredImage(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, channels)
    )


def unfilter_images(images: Sequence[FilteredImage]) -> list[np.ndarray]:
    """Reverse each image's scanline filters, vectorising across images of similar size."""
    unfiltered = [image.residuals for image in images]
    size_buckets = defaultdict(list)
    for index, (filters, residuals) in enumerate(images):
        if np.count_nonzero(filters):
            height, width, _ = residuals.shape
            size_buckets[height.bit_length(), width.bit_length()].append(index)
    for indices in size_buckets.values():
        for index, pixels in zip(
            indices, _unfilter_batch([images[i] for i in indices])
        ):
            unfiltered[index] = pixels
    return unfiltered


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    start, chunk_type = len(SIGNATURE), b""
    while chunk_type != b"IEND":
        end = start + 12 + int.from_bytes(content[start : start + 4])
        if end > len(content):
            raise ImageDecodeError("truncated")
        chunk_type = content[start + 4 : start + 8]
        data = content[start + 8 : end - 4]
        if zlib.crc32(data, zlib.crc32(chunk_type)) != int.from_bytes(
            content[end - 4 : end]
        ):
            raise ImageDecodeError("checksum mismatch")
        yield chunk_type, data
        start = end


def _inflate(compressed: bytes, expected_size: int) -> bytes:
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(compressed, min(expected_size + 1, sys.maxsize))
    except zlib.error as error:
        raise ImageDecodeError("damaged pixel data") from error
    if len(raw) != expected_size or not decompressor.eof:
        raise ImageDecodeError("wrong amount of pixel data")
    return raw


def _unfilter_batch(images: Sequence[FilteredImage]) -> list[np.ndarray]:
    """Unfilter images as the channels of one image, zero-padded at the bottom and right."""
    heights, widths, channels = zip(*(image.residuals.shape for image in images))
    channel_slices = [
        slice(*bounds) for bounds in pairwise(accumulate(channels, initial=0))
    ]
    stack = np.zeros((sum(channels), 1 + max(heights), 1 + max(widths)), np.uint8)
    filters = np.zeros((max(heights), len(stack)), np.uint8)
    views = [
        stack[channel_slice, 1 : 1 + height, 1 : 1 + width].transpose(1, 2, 0)
        for channel_slice, height, width in zip(channel_slices, heights, widths)
    ]
    for image, view, channel_slice in zip(images, views, channel_slices):
        view[:], filters[: len(view), channel_slice] = (
            image.residuals,
            image.filters[:, None],
        )

    interleaved = np.ascontiguousarray(stack.transpose(1, 2, 0))
    _unfilter_in_place(interleaved, filters)
    for row_index, row in enumerate(interleaved):
        stack[:, row_index] = row.T
    return views


def _unfilter_in_place(image: np.ndarray, filters: np.ndarray) -> None:
    """Reconstruct samples in place. The image must have a zero border at the top and left.

    A pixel depends only on its left and upper neighbours, so each anti-diagonal is processed in
    one vectorised step.
    """
    height = image.shape[0] - 1
    width = image.shape[1] - 1
    flat = image.reshape(-1, image.shape[2])
    masks = {
        kind: (filters == kind).view(np.uint8)
        for kind in np.unique(filters).tolist()
        if kind
    }
    second_previous, previous, current = np.zeros(
        (3, height + 1, image.shape[2]), np.uint8
    )
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        end = min(height, diagonal + 1)
        diagonal_view = flat[diagonal + width + 2 :: width][top:end]
        neighbours = (
            previous[top + 1 : end + 1],
            previous[top:end],
            second_previous[top:end],
        )
        samples = current[top + 1 : end + 1]
        samples[:] = diagonal_view
        for kind, mask in masks.items():
            samples += _predict(kind, *neighbours) * mask[top:end]
        diagonal_view[:] = samples
        second_previous, previous, current = previous, current, second_previous


def _predict(
    filter_type: int, left: np.ndarray, up: np.ndarray, up_left: np.ndarray
) -> np.ndarray:
    if filter_type == SUB:
        return left
    if filter_type == UP:
        return up
    if filter_type == AVERAGE:
        return (left & up) + (left ^ up) // 2
    dx, dy = (
        np.subtract(neighbour, up_left, dtype=np.int16) for neighbour in (up, left)
    )
    dist_left = np.abs(dx)
    dist_up = np.abs(dy)
    dist_up_left = np.abs(dx + dy)
    # Wraparound uint8 arithmetic selects the closest neighbour much faster than np.where.
    upper = up_left + (up - up_left) * (dist_up <= dist_up_left).view(np.uint8)
    return upper + (left - upper) * (
        dist_left <= np.minimum(dist_up, dist_up_left)
    ).view(np.uint8)
