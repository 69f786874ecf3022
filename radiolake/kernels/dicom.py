"""Parse screening tags and pixels from uncompressed little-endian DICOM files (PS3.5, PS3.10)."""

import struct

import numpy as np

from radiolake.kernels.pixels import ImageDecodeError, unpack_pixels

PREAMBLE_BYTES = 128
MAGIC = b"DICM"

# Tags as (group, element).
TRANSFER_SYNTAX = (0x0002, 0x0010)
MODALITY = (0x0008, 0x0060)
BODY_PART = (0x0018, 0x0015)
PATIENT_POSITION = (0x0018, 0x5100)
SAMPLES_PER_PIXEL = (0x0028, 0x0002)
PLANAR_CONFIGURATION = (0x0028, 0x0006)
ROWS = (0x0028, 0x0010)
COLUMNS = (0x0028, 0x0011)
BITS_ALLOCATED = (0x0028, 0x0100)
PIXEL_REPRESENTATION = (0x0028, 0x0103)
PIXEL_DATA = (0x7FE0, 0x0010)
ITEM_DELIMITER = (0xFFFE, 0xE00D)
SEQUENCE_DELIMITER = (0xFFFE, 0xE0DD)

# Whether each supported transfer syntax uses explicit value representations (VRs).
EXPLICIT_VR_BY_SYNTAX = {b"1.2.840.10008.1.2": False, b"1.2.840.10008.1.2.1": True}
# VRs with a four-byte length field.
LONG_LENGTH_VRS = frozenset(b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())
UNDEFINED_LENGTH = 0xFFFFFFFF
# Pixel dtypes keyed by (BitsAllocated, PixelRepresentation).
DTYPES = {(8, 0): "uint8", (16, 0): "uint16", (16, 1): "int16"}


def read(
    content: bytes | None,
) -> tuple[str | None, str | None, str | None, np.ndarray]:
    """Return the modality, body part, patient position and pixels.

    Raises ``ImageDecodeError`` if the content is missing, malformed or unsupported.
    """
    if not content:
        raise ImageDecodeError("no content")
    if not content.startswith(MAGIC, PREAMBLE_BYTES):
        raise ImageDecodeError("not a DICOM file")
    try:
        elements = _parse_top_level_elements(memoryview(content))
    except struct.error as error:
        raise ImageDecodeError("truncated") from error
    tags = (
        bytes(elements.get(tag, b"")) for tag in (MODALITY, BODY_PART, PATIENT_POSITION)
    )
    return *(
        tag.rstrip(b" ").decode(errors="replace") or None for tag in tags
    ), _decode_pixels(elements)


def _parse_top_level_elements(content: memoryview) -> dict[tuple[int, int], memoryview]:
    elements, offset = {}, PREAMBLE_BYTES + len(MAGIC)
    while struct.unpack_from("<H", content, offset)[0] == TRANSFER_SYNTAX[0]:
        tag, _, length, start = _parse_element_header(content, offset, explicit=True)
        elements[tag], offset = content[start : start + length], start + length
    syntax = bytes(elements.get(TRANSFER_SYNTAX, b"")).rstrip(b"\0 ")
    if syntax not in EXPLICIT_VR_BY_SYNTAX:
        raise ImageDecodeError("unsupported transfer syntax")

    # Push one entry per open sequence or item; those with a defined length are skipped entirely.
    explicit_vr_stack = [EXPLICIT_VR_BY_SYNTAX[syntax]]
    while offset < len(content):
        tag, vr, length, offset = _parse_element_header(
            content, offset, explicit_vr_stack[-1]
        )
        is_nested = len(explicit_vr_stack) > 1
        if length == UNDEFINED_LENGTH:
            explicit_vr_stack.append(explicit_vr_stack[-1] and vr != b"UN")
        elif is_nested and tag in (ITEM_DELIMITER, SEQUENCE_DELIMITER):
            explicit_vr_stack.pop()
        else:
            if not is_nested:
                elements[tag] = content[offset : offset + length]
            offset += length
    if offset > len(content) or len(explicit_vr_stack) > 1:
        raise ImageDecodeError("truncated")
    return elements


def _parse_element_header(content: memoryview, offset: int, explicit: bool) -> tuple:
    """Return the tag, VR, value length and value offset of the element at ``offset``."""
    group, element, vr = struct.unpack_from("<HH2s", content, offset)
    if not explicit or group == ITEM_DELIMITER[0]:
        vr, header_format = b"", "<4xI"
    else:
        header_format = "<8xI" if vr in LONG_LENGTH_VRS else "<6xH"
    (length,) = struct.unpack_from(header_format, content, offset)
    return (group, element), vr, length, offset + struct.calcsize(header_format)


def _decode_pixels(elements: dict[tuple[int, int], memoryview]) -> np.ndarray:
    def get_int(tag: tuple[int, int]) -> int:
        return int.from_bytes(elements.get(tag, b"")[:2], "little")

    data = elements.get(PIXEL_DATA, b"")
    if not len(data):
        raise ImageDecodeError("no pixel data")
    height = get_int(ROWS)
    width = get_int(COLUMNS)
    channels = get_int(SAMPLES_PER_PIXEL)
    dtype = DTYPES.get((get_int(BITS_ALLOCATED), get_int(PIXEL_REPRESENTATION)))
    if (
        dtype is None
        or channels not in (1, 3)
        or (channels == 3 and get_int(PLANAR_CONFIGURATION))
    ):
        raise ImageDecodeError("unsupported pixel format")
    num_bytes = height * width * channels * get_int(BITS_ALLOCATED) // 8
    if len(data) != num_bytes + num_bytes % 2:
        raise ImageDecodeError("wrong amount of pixel data")
    return unpack_pixels(height, width, channels, dtype, data[:num_bytes])
