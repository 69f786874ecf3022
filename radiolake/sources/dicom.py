"""Parsing and deduplication of DICOM files submitted for screening."""

import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.kernels import dicom
from radiolake.kernels.pixels import ImageDecodeError, pack
from radiolake.operators.arrow import (
    PIXEL_COLUMNS,
    PIXEL_SCHEMA,
    EncodedImages,
    map_images,
    map_row_stream,
)
from radiolake.operators.lookups import deduplicate_stored_table
from radiolake.operators.ordering import latest_per_key
from radiolake.sources.archive import Archive

TAG_COLUMNS = ("modality", "body_part", "patient_position")

_HEADER_SCHEMA = ", ".join(f"{name} string" for name in ("error", *TAG_COLUMNS))

# Returns a file's three tags and its pixels, or raises ``ImageDecodeError``. To support more
# transfer syntaxes, jobs accept a custom reader as a callable or a "module:function" string.
DicomReader = (
    Callable[[bytes | None], tuple[str | None, str | None, str | None, np.ndarray]]
    | str
)


def build_dicom_images(
    files: DataFrame,
    reader: DicomReader = dicom.read,
    only: Mapping[str, Sequence[str]] | None = None,
) -> EncodedImages:
    """Wrap ``content`` as encoded images; operators on them add ``error`` and the screening tags.

    An unreadable file gets an ``error`` and no tags or pixels. If ``only`` is given, pixels are
    returned only for files where each of its tags has one of the allowed values.
    """
    read_fn = pkgutil.resolve_name(reader) if isinstance(reader, str) else reader
    filters = [
        (TAG_COLUMNS.index(name), allowed) for name, allowed in (only or {}).items()
    ]

    def parse(content: bytes | None) -> tuple[np.ndarray | None, tuple]:
        try:
            *tags, pixels = read_fn(content)
        except ImageDecodeError as exc:
            return None, (str(exc), *[None] * len(TAG_COLUMNS))
        return pixels if all(tags[i] in allowed for i, allowed in filters) else None, (
            None,
            *tags,
        )

    return EncodedImages(files, partial(map, parse), _HEADER_SCHEMA)


def parse_dicom(
    files: DataFrame, with_pixels: bool = True, reader: DicomReader = dicom.read
) -> DataFrame:
    """Replace ``content`` with ``error``, the screening tags and, optionally, the pixel columns."""
    images = build_dicom_images(files, reader)
    if with_pixels:
        parsed_df = map_images(images, pack, PIXEL_SCHEMA)
        return parsed_df.select(*parsed_df.drop(*PIXEL_COLUMNS).columns, *PIXEL_COLUMNS)
    decode = images.decode

    def parse_headers(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (header for _, header in decode(content for (content,) in rows))

    return map_row_stream(files, ["content"], lambda: parse_headers, _HEADER_SCHEMA)


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest row per path by ``sent_at``. Intended for narrow per-submission results."""
    return latest_per_key(results, ["path"], ["sent_at"])


def get_latest_files(files: DataFrame) -> DataFrame:
    """Deduplicate a stored table to the latest file per path, before any content is parsed."""
    return deduplicate_stored_table(files, "path", [F.desc("sent_at")])


def read_latest_files(archive: Archive) -> DataFrame:
    """Read the latest version of each DICOM file in the archive, partitioned across all cores.

    A small table needs repartitioning anyway, and doing so by path avoids a deduplication shuffle.
    """
    files = archive.read("dicom_files")
    n_cores = archive.spark.sparkContext.defaultParallelism
    if archive.is_small("dicom_files"):
        return get_latest_results(files.repartition(n_cores, "path"))
    return get_latest_files(files)
