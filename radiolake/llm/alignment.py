"""Align two tokenizations of a corpus to map one vocabulary onto the other.

A text is split into *groups* at the byte offsets where both tokenizers end a token. Groups are the
units on which models with these vocabularies can be compared. Two tokens that overlap by at least
one byte form a *link*, and the *count* of a token id pair is the number of documents that link it.

The corpus is deduplicated by full text in one shuffle, with map-side partial aggregation. Each
distinct text is then tokenised and aligned once, and materialized as its id pairs and its number of
copies. Counts are weighted by that number, and only narrow metric columns are joined back to the
documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from radiolake.llm.batches import iter_chunk_slices
from radiolake.llm.expressions import digest, utf8_bytes
from radiolake.llm.graphs import join_salted
from radiolake.llm.kernels.tokens import align
from radiolake.llm.vocabularies import TokenizerPair
from radiolake.operators.arrow import (
    RESULT_BATCH_BYTES,
    batched_by_size,
    map_row_stream,
)
from radiolake.operators.skew import skew_join
from radiolake.sources.tables import materialize

# Broadcast threshold for the pair counts (68 MiB). Larger tables fall back to a join.
MAX_BROADCAST_PAIRS = 2**22

# Input bytes per alignment batch. Texts in the same batch share per-word work.
_ALIGNED_BYTES = 2**24
_ROW_OVERHEAD_BYTES = 256
_LINK_COUNT_DTYPE = np.dtype("<u4")
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = pa.schema(
    {"key": pa.string()}
    | dict.fromkeys(["copies", *_COUNT_COLUMNS], pa.int64())
    | dict.fromkeys(["groups_sha256", "groups"], pa.string())
    | dict.fromkeys(["pairs", "repeats"], pa.binary())
)


@dataclass(frozen=True)
class Alignment:
    """The materialized result of aligning a corpus.

    ``texts`` has one row per distinct text and is used by ``compute_document_metrics``.

    ``pairs`` has ``a_id``, ``b_id``, their ``count`` and ``best``, which flags the pairs with the
    highest count for their ``a_id``. The best pairs map vocabulary A onto vocabulary B.
    """

    texts: DataFrame
    pairs: DataFrame
    code_type: np.dtype


def align_corpus(
    docs: DataFrame, tokenizers: TokenizerPair, with_groups: bool = False
) -> Alignment:
    """Align each full ``text``, prefixed with a space, and count the linked token id pairs.

    A text has no tokens if it is null, empty, or does not round-trip byte for byte through both
    tokenizers. Every row counts as a document, including duplicates, and empty input produces empty
    tables. Groups take about four times a text's size, so by default only their digest is kept.
    """
    vocab_size_a, vocab_size_b = map(len, tokenizers.spellings)
    code_type = np.min_scalar_type(vocab_size_a * vocab_size_b).newbyteorder("<")
    distinct_df = docs.groupBy(utf8_bytes("text").alias("text")).agg(
        F.count("*").alias("copies")
    )
    keyed_df = distinct_df.select("text", _text_key(), "copies")
    align_partition = partial(_align_texts, tokenizers, code_type, with_groups)
    texts_df = materialize(
        keyed_df.mapInArrow(align_partition, from_arrow_schema(_ALIGNED_SCHEMA)),
        "aligned-texts",
    )

    partial_counts_df = texts_df.select("copies", "pairs").mapInArrow(
        partial(_count_pairs, code_type), "code bigint, count bigint"
    )
    pairs_df = (
        partial_counts_df.groupBy("code")
        .agg(F.sum("count").alias("count"))
        .withColumn("a_id", F.floor(F.col("code") / vocab_size_b).cast("int"))
        .withColumn("b_id", (F.col("code") % vocab_size_b).cast("int"))
        .withColumn(
            "best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
        )
    )
    return Alignment(texts_df, materialize(pairs_df, "token-pairs"), code_type)


def compute_document_metrics(
    docs: DataFrame,
    alignment: Alignment,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``doc_id`` and metrics for each row of the aligned ``docs``, dropping other columns.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: counts of A tokens, B tokens, groups and links
    - ``n_best``: number of links whose pair is ``best``, including ties
    - ``count_sum``: sum of the pair ``count`` over all links
    - ``groups``: token ids in order, as ``a1,a2|b1;a3|b2,b3``, or null without ``with_groups``
    - ``groups_sha256``: hex digest of that string, or empty for a text without tokens
    """
    can_broadcast = alignment.pairs.count() <= max_broadcast_pairs
    metrics_df = (
        _compute_metrics_by_broadcast(alignment)
        if can_broadcast
        else _compute_metrics_by_join(alignment)
    )
    metric_columns = [*_COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256", "groups"]
    keys_df = materialize(docs.select("doc_id", _text_key()), "text-keys")
    return join_salted(
        keys_df, metrics_df.select("key", *metric_columns), "key"
    ).select("doc_id", *metric_columns)


def _text_key() -> Column:
    return F.hex(digest(utf8_bytes("text"))).alias("key")


def _align_texts(
    tokenizers: TokenizerPair,
    code_type: np.dtype,
    with_groups: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Align a partition's texts and yield record batches with ``_ALIGNED_SCHEMA``.

    ``pairs`` holds a text's distinct links and ``repeats`` the occurrence count of each.
    """
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    load_tokenizers = cache(tokenizers.open)

    def align_chunk(chunk: list[tuple]) -> Iterator[tuple]:
        texts = [text for text, *_ in chunk]
        results = align(*load_tokenizers(), texts, tokenizers.splits_at_spaces)
        for (_, *passthrough), (*counts, groups, links) in zip(chunk, results):
            pairs, link_counts = np.unique(links.astype(code_type), return_counts=True)
            checksum = sha256(groups).hexdigest() if groups else ""
            packed = pairs.tobytes(), link_counts.astype(_LINK_COUNT_DTYPE).tobytes()
            yield *passthrough, *counts, len(links), checksum, (
                groups if with_groups else None
            ), *packed

    for chunk in batched_by_size(rows, _estimate_row_bytes, _ALIGNED_BYTES):
        for results in batched_by_size(
            align_chunk(chunk), _estimate_row_bytes, RESULT_BATCH_BYTES
        ):
            yield pa.record_batch(list(zip(*results)), schema=_ALIGNED_SCHEMA)


def _estimate_row_bytes(row: tuple) -> int:
    return _ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, bytes)
    )


def _count_pairs(
    code_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["pairs"]):
            codes, row_indices = _unpack_integers(batch["pairs"][rows], code_type)
            exploded = pa.table(
                {"code": codes, "copies": batch["copies"][rows].take(row_indices)}
            )
            totals = exploded.group_by("code", use_threads=False).aggregate(
                [("copies", "sum")]
            )
            yield from totals.rename_columns(["code", "count"]).to_batches()


def _compute_metrics_by_broadcast(alignment: Alignment) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the texts using a broadcast lookup of the pairs."""
    pairs_table = (
        alignment.pairs.select("code", "best", "count").toArrow().sort_by("code")
    )
    sc = alignment.texts.sparkSession.sparkContext
    code_type = alignment.code_type
    broadcast_pairs = sc.broadcast(
        [column.to_numpy() for column in pairs_table.columns]
    )

    def compute_metrics(rows: Iterator[tuple]) -> Iterator[tuple]:
        codes, is_best, counts = broadcast_pairs.value
        for pairs, repeats in rows:
            indices = np.searchsorted(
                codes, np.frombuffer(pairs, code_type).astype(np.int64)
            )
            link_counts = np.frombuffer(repeats, _LINK_COUNT_DTYPE).astype(np.int64)
            yield int(is_best[indices] @ link_counts), int(
                counts[indices] @ link_counts
            )

    output_schema = "n_best bigint, count_sum bigint"
    return map_row_stream(
        alignment.texts, ["pairs", "repeats"], lambda: compute_metrics, output_schema
    )


def _compute_metrics_by_join(alignment: Alignment) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the texts using a skew join.

    Scales to any number of pairs, since only the few most frequent ones are broadcast.
    """
    code_type = alignment.code_type

    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["pairs"]):
                codes, row_indices = _unpack_integers(batch["pairs"][rows], code_type)
                link_counts, _ = _unpack_integers(
                    batch["repeats"][rows], _LINK_COUNT_DTYPE
                )
                keys = batch["key"][rows].take(row_indices)
                yield pa.record_batch(
                    {"key": keys, "code": codes, "times": link_counts}
                )

    packed_df = alignment.texts.select("key", "pairs", "repeats")
    links_df = packed_df.mapInArrow(
        explode_links, "key string, code bigint, times bigint"
    )
    joined_df = skew_join(links_df, alignment.pairs, "code", uses="count")
    totals_df = joined_df.groupBy("key").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
    return alignment.texts.join(totals_df, "key", "left").fillna(
        0, ["n_best", "count_sum"]
    )


def _unpack_integers(
    packed: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers packed in a binary column and the source row index of each."""
    buffers = packed.to_pylist()
    row_indices = np.repeat(
        np.arange(len(buffers)), [len(buf) // dtype.itemsize for buf in buffers]
    )
    return np.frombuffer(b"".join(buffers), dtype).astype(np.int64), row_indices
