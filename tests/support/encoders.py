"""Encoders for synthetic PNG and DICOM files. They contain no real patient data."""

import struct
import zlib
from itertools import cycle

import numpy as np

EXPLICIT = "1.2.840.10008.1.2.1"
IMPLICIT = "1.2.840.10008.1.2"
RUN_LENGTH = "1.2.840.10008.1.2.5"
UNDEFINED_LENGTH = 0xFFFFFFFF


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png_filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    estimate = left + up - upper_left
    paeth = min((left, up, upper_left), key=lambda value: abs(estimate - value))
    return (0, left, up, (left + up) // 2, paeth, 0)[filter_type]


def encode_png(pixels, filters=(0,), depth=8, colour=None, interlace=0) -> bytes:
    """Encode a PNG with two IDAT chunks, cycling through ``filters`` scanline by scanline."""
    pixels = np.atleast_3d(np.asarray(pixels, np.uint8))
    height, width, channels = pixels.shape
    raw = bytearray()
    prev_row = [0] * ((width + 1) * channels)
    for samples, filter_type in zip(
        pixels.reshape(height, -1).tolist(), cycle(filters)
    ):
        row = [0] * channels + samples
        raw.append(filter_type)
        for i in range(channels, len(row)):
            predicted = png_filter_predictor(
                filter_type, row[i - channels], prev_row[i], prev_row[i - channels]
            )
            raw.append((row[i] - predicted) % 256)
        prev_row = row
    colour = {1: 0, 3: 2, 4: 6}[channels] if colour is None else colour
    compressed = zlib.compress(bytes(raw))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_png_chunk(
                b"IHDR",
                struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace),
            ),
            encode_png_chunk(b"tEXt", b"Comment\0made up"),
            encode_png_chunk(b"IDAT", compressed[:5]),
            encode_png_chunk(b"IDAT", compressed[5:]),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def element(group, number, vr, value: bytes, explicit=True, length=None) -> bytes:
    value += (b" " if vr in ("CS", "LT") else b"\0") * (len(value) % 2)
    length = len(value) if length is None else length
    if not explicit or group == 0xFFFE:
        return struct.pack("<HHI", group, number, length) + value
    if vr in ("OB", "OW", "SQ", "UN"):
        return struct.pack("<HH2sxxI", group, number, vr.encode(), length) + value
    return struct.pack("<HH2sH", group, number, vr.encode(), length) + value


def encode_dicom_sequence(
    content: bytes, explicit=True, delimited=True, vr="SQ"
) -> bytes:
    """Encode a single-item sequence with either delimiters or a defined length."""
    if not delimited:
        return element(
            0x0040, 0x0275, vr, element(0xFFFE, 0xE000, "", content), explicit
        )
    delimiters = element(0xFFFE, 0xE00D, "", b"") + element(0xFFFE, 0xE0DD, "", b"")
    item = element(0xFFFE, 0xE000, "", content + delimiters, length=UNDEFINED_LENGTH)
    return element(0x0040, 0x0275, vr, item, explicit, length=UNDEFINED_LENGTH)


def encode_dicom(
    pixels,
    modality="DX",
    body_part="CHEST",
    position="PA",
    syntax=EXPLICIT,
    extra=b"",
    planar=0,
    data=None,
) -> bytes:
    """Encode a DICOM file. Tags set to None are omitted; ``extra`` precedes the pixel data."""
    pixels = np.atleast_3d(pixels)
    explicit = syntax != IMPLICIT
    text_tags = {
        (0x0008, 0x0060): modality,
        (0x0018, 0x0015): body_part,
        (0x0018, 0x5100): position,
        (0x0018, 0x5101): "PA",
    }
    numeric_tags = {
        0x0002: pixels.shape[2],
        0x0006: planar,
        0x0010: pixels.shape[0],
        0x0011: pixels.shape[1],
        0x0100: 8 * pixels.itemsize,
        0x0103: int(pixels.dtype.kind == "i"),
    }
    parts = [bytes(128), b"DICM", element(0x0002, 0x0010, "UI", syntax.encode())]
    parts += [
        element(*tag, "CS", text.encode(), explicit)
        for tag, text in text_tags.items()
        if text is not None
    ]
    parts += [
        element(0x0028, tag, "US", struct.pack("<H", n), explicit)
        for tag, n in numeric_tags.items()
    ]
    data = pixels.tobytes() if data is None else data
    return b"".join([*parts, extra, element(0x7FE0, 0x0010, "OW", data, explicit)])
