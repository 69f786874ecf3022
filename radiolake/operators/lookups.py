"""Joins between metadata and files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName
from radiolake.operators.bloom import bit_mask, key_filter
from radiolake.operators.ordering import first_per_key
from radiolake.sources.tables import materialize

# Maximum number of 64-bit words in a row bitmap (96 MiB including their addresses).
BITMAP_WORDS = 2**22
# Above this false positive rate, a Bloom filter isn't worth the cost of broadcasting it.
MAX_FALSE_POSITIVE_RATE = 0.25


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Return the rows whose key appears in ``keys``. Duplicates in ``keys`` have no effect."""
    return rows.join(keys.select(key).distinct(), key, "left_semi")


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, key: str = "image_id"
) -> DataFrame:
    """Keep all rows whose key is in ``keys``, plus about 0.1% of the rest, without a shuffle.

    Use this to prefilter a pixel table before expensive processing, then apply an exact join once
    the pixels have been reduced to something small. Beyond about 100 million keys a bounded-size
    Bloom filter is ineffective, so this falls back to an exact semi join.
    """
    bloom_filter = key_filter(keys, key)
    if bloom_filter.pass_rate > MAX_FALSE_POSITIVE_RATE:
        return filter_by_keys(rows, keys, key).select(*rows.columns)
    return bloom_filter.passing(rows)


def deduplicate_large_rows(
    rows: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate large rows like ``first_per_key``, shuffling only likely duplicates."""
    duplicate_keys = rows.groupBy(key).count().filter(F.col("count") > 1)
    duplicate_filter = key_filter(materialize(duplicate_keys, "repeated-keys"), key)
    deduplicated = first_per_key(duplicate_filter.passing(rows), [key], order)
    return duplicate_filter.held_back(rows).unionByName(deduplicated)


def deduplicate_stored_table(
    table: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate a whole Parquet table, reading its large columns once and without a shuffle.

    The rows to keep are chosen from the narrow columns, and only the superseded rows are broadcast,
    as one bit each. Falls back to ``deduplicate_large_rows`` if the bitmap would be too large.
    """
    metadata = table.metadataColumn("_metadata")
    rows = table.withColumns(
        {"_file": F.xxhash64(metadata.file_path), "_row": metadata.row_index}
    )
    word_address = F.struct(F.col("_file"), F.shiftright("_row", 6).alias("_number"))
    row_mask = bit_mask(F.col("_row"))
    # Retained rows appear twice, so XOR clears their bits and leaves only the superseded rows.
    combined = rows.union(first_per_key(rows, [key], [*order, "_file", "_row"]))
    bitmap = combined.groupBy(word_address.alias("_word")).agg(
        F.bit_xor(row_mask).alias("_bits")
    )
    superseded = materialize(bitmap.filter(F.col("_bits") != 0), "superseded-rows")
    if superseded.count() > BITMAP_WORDS:
        return deduplicate_large_rows(table, key, order)
    is_superseded = (word_address == F.col("_word")) & (
        row_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(superseded), is_superseded, "left_anti").select(
        *table.columns
    )


def file_catalog(scans: DataFrame) -> DataFrame:
    """Return each image's minimum ``path``, that file's ``length``, and the count of ``copies``."""
    return scans.groupBy("image_id").agg(
        F.min("path").alias("path"),
        F.min_by("length", "path").alias("length"),
        F.count("*").alias("copies"),
    )


def attach_paths(rows: DataFrame, scans: DataFrame) -> DataFrame:
    """Add each image's file ``path``, or null if it has none. Duplicate files never add rows."""
    paths = scans.groupBy("image_id").agg(F.min("path").alias("path"))
    return rows.join(paths, "image_id", "left")


def resolve_images(
    rows_with_paths: DataFrame, on_missing: Literal["error", "drop"] = "error"
) -> DataFrame:
    """Keep the ``attach_paths`` rows that have a file; with ``"error"``, raise if any lacks one."""
    if on_missing not in ("error", "drop"):
        raise ValueError(f"on_missing must be 'error' or 'drop', not {on_missing!r}")
    has_file = F.col("path").isNotNull()
    if on_missing == "error":
        missing = rows_with_paths.filter(~has_file).agg(
            F.count_distinct("image_id"), F.min("image_id")
        )
        count, example = missing.first()
        if count:
            raise FileNotFoundError(
                f"{count} images have no file, among them {example}"
            )
    return rows_with_paths.filter(has_file)


def reconcile_files(studies: DataFrame, files: DataFrame) -> DataFrame:
    """Return a one-row summary reconciling metadata with files.

    ``files.image_id`` is null for files that are not scans.
    """
    entries = studies.select("image_id", F.lit(True).alias("is_study")).union(
        files.select("image_id", F.lit(False))
    )
    counts_by_image = entries.groupBy("image_id").agg(
        F.count_if("is_study").alias("studies"),
        F.count_if(~F.col("is_study")).alias("files"),
    )
    has_image_id = F.col("image_id").isNotNull()
    has_study = F.col("studies") > 0
    has_scan = has_image_id & (F.col("files") > 0)
    return counts_by_image.agg(
        F.zeroifnull(F.sum("studies")).alias("metadata_rows"),
        F.count_if(has_study).alias("images"),
        F.count_if(has_scan).alias("scans_found"),
        F.count_if(has_study & has_scan).alias("matched"),
        F.count_if(has_study & ~has_scan).alias("without_scan"),
        F.count_if(has_scan & ~has_study).alias("without_study"),
        F.zeroifnull(F.sum(F.when(~has_image_id, F.col("files")))).alias(
            "ignored_files"
        ),
    )
