"""Remove long duplicate passages from a corpus using a sparse suffix array.

1. Each text is sampled at its minimisers, which gives about one suffix per sixteen words. Suffixes
   whose leading words occur only once in the corpus can't match anything and are dropped.
2. The rest are partitioned by their leading words and sorted, so each task holds slices of the
   suffix array. Adjacent suffixes are compared, and matches are extended left and right.
3. Only the first occurrence of each window is reported. Each text then removes its candidate
   windows that weren't reported, which avoids joining results to every copy of a passage.

See ``kernels.minimisers`` for the definitions of windows, anchors and leads.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.llm.batches import iter_chunk_slices, map_texts
from radiolake.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_with_doc_key,
    join_sparse,
    prefilter_by_bitmap,
    unpack_rows,
)
from radiolake.llm.expressions import utf8_bytes
from radiolake.llm.kernels import minimisers
from radiolake.llm.kernels.minimisers import WindowSpec
from radiolake.llm.kernels.words import WHITESPACE_TABLE, merge_spans, split_words
from radiolake.operators.arrow import batched_by_size
from radiolake.operators.skew import skew_join
from radiolake.session import get_target_parallelism
from radiolake.sources.tables import materialize

_POSITION_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "position"]
_CONTEXT_COLUMNS = ["bucket", "after", "before"]
_ANCHOR_SCHEMA = (
    "doc bigint, version bigint, position bigint, bucket bigint, leads bigint"
)
_SUFFIX_SCHEMA = f"{_ANCHOR_SCHEMA}, after binary, before binary, copied boolean"
_MATCH_SCHEMA = (
    "doc bigint, version bigint, position bigint, original bigint, unique bigint"
)
_RESULT_SCHEMA = """
    text string, repeated array<struct<start: bigint, end: bigint>>, n_repeated_words bigint,
    removed array<struct<start: bigint, end: bigint>>, n_removed_words bigint
"""
_MAX_LEADS = 62
_SUFFIX_BATCH_SIZE = 2**15


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_bucket: int = 200_000
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that occurred earlier.

    Occurrences are ordered by ``doc_id``, then position, so repeats within a text are removed too.
    Words are split on ASCII whitespace and compared case-sensitively by their 64-bit hashes. The
    whitespace after a removed passage is removed with it. The following columns are added, with
    spans given as end-exclusive word offsets into the original text:

    - ``repeated``, ``n_repeated_words``: all occurrences of repeated passages, including the first
    - ``removed``, ``n_removed_words``: the occurrences that were removed

    A bucket of suffixes with the same leading words counts as skewed if it exceeds ``max_bucket``
    or the average load per task. Its suffixes are partitioned by their full windows instead, which
    doesn't affect the result.

    Every row is returned: null stays null, and a fully duplicated text becomes empty. Rows with the
    same id and text are one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Long texts are not truncated, empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spacing = WindowSpec(
        min_words, max(2 * min_words // 5, min_words - _MAX_LEADS + 1, 1)
    )
    rows = pack_with_doc_key(docs)
    texts = rows.select(*DOC_KEY_COLUMNS, utf8_bytes("row.text").alias("text"))

    shared_anchors = materialize(
        _find_shared_anchors(texts, spacing, max_bucket), "shared-anchors"
    )
    candidate_texts = prefilter_by_bitmap(texts, shared_anchors, "doc").join(
        shared_anchors, DOC_KEY_COLUMNS
    )
    matches = (
        candidate_texts.mapInArrow(partial(_emit_suffixes, spacing), _SUFFIX_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions(*_CONTEXT_COLUMNS, *_POSITION_KEY_COLUMNS)
        .mapInArrow(partial(_compare_adjacent_suffixes, spacing), _MATCH_SCHEMA)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_list(F.struct("position", "original", "unique")).alias("verdicts")
        )
    )
    anchor_matches = materialize(
        shared_anchors.join(matches, DOC_KEY_COLUMNS, "left"), "passage-verdicts"
    )

    candidate_text = F.when(F.isnotnull("anchors"), F.col("row.text"))
    deduplicated = map_texts(
        partial(_remove_duplicate_passages, spacing),
        _RESULT_SCHEMA,
        candidate_text,
        "anchors",
        "verdicts",
    )
    results = join_sparse(rows, anchor_matches, DOC_KEY_COLUMNS).select(
        "row", deduplicated.alias("cut")
    )
    return unpack_rows(
        results, F.col("cut").withField("text", F.coalesce("cut.text", "row.text"))
    )


def _find_shared_anchors(
    texts: DataFrame, spacing: WindowSpec, max_bucket: int
) -> DataFrame:
    """Return each document's ``anchors`` whose words also occur as an anchor elsewhere."""
    anchors = materialize(
        texts.mapInArrow(partial(_emit_anchors, spacing), _ANCHOR_SCHEMA), "anchors"
    )
    shared_buckets = materialize(
        anchors.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    shared_anchors = skew_join(anchors, shared_buckets, "bucket", uses="count")
    anchors_per_task = (
        shared_buckets.agg(F.sum("count")).first()[0] or 0
    ) // get_target_parallelism(texts.sparkSession)
    is_skewed = F.col("count") > min(max_bucket, anchors_per_task)
    anchor = F.struct("position", "bucket", "leads", is_skewed.alias("crowded"))
    # Use collect_set, or each duplicate row would be joined to the anchors of all its duplicates.
    return shared_anchors.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(anchor).alias("anchors")
    )


def _emit_anchors(
    spacing: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in _split_batches(batches):
        words = split_words(texts["text"].to_pylist(), WHITESPACE_TABLE)
        positions, buckets, leads = minimisers.select_anchors(words, spacing)
        text_indices = words.text_of(positions)
        anchors = {
            "position": positions - words.bounds[text_indices],
            "bucket": buckets,
            "leads": leads,
        }
        yield pa.record_batch(
            {name: texts[name].take(text_indices) for name in DOC_KEY_COLUMNS} | anchors
        )


def _emit_suffixes(
    spacing: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchors with their contexts, deduplicating within each batch before the shuffle."""
    suffix_batches = (
        batch
        for texts in _split_batches(batches)
        for batch in _extract_suffixes(texts, spacing)
    )
    for group in batched_by_size(suffix_batches, len, _SUFFIX_BATCH_SIZE):
        sort_keys = [
            (name, "ascending") for name in (*_CONTEXT_COLUMNS, *_POSITION_KEY_COLUMNS)
        ]
        yield from _deduplicate_suffixes(
            pa.Table.from_batches(group).sort_by(sort_keys)
        ).to_batches()


def _extract_suffixes(
    texts: pa.RecordBatch, spacing: WindowSpec
) -> Iterator[pa.RecordBatch]:
    words = split_words(texts["text"].to_pylist(), WHITESPACE_TABLE)
    text_indices = np.repeat(np.arange(len(texts)), texts["anchors"].value_lengths())
    positions, buckets, leads, is_skewed = map(
        np.asarray, texts["anchors"].flatten().flatten()
    )

    # Explode each anchor in a skewed bucket into one row per window.
    skewed_rows, lead_offsets = np.nonzero(
        minimisers.unpack_leads(leads * is_skewed, spacing)
    )
    rows = np.concatenate([skewed_rows, np.flatnonzero(~is_skewed)])
    leads = np.concatenate([1 << lead_offsets, leads[~is_skewed]])
    text_indices, positions, buckets = (
        text_indices[rows],
        positions[rows],
        buckets[rows],
    )
    starts = words.bounds[text_indices] + positions
    hashes = words.hashes()
    if len(skewed_rows):
        window_hashes = minimisers.rolling_hashes(hashes, spacing.window)
        buckets[: len(skewed_rows)] = window_hashes[
            starts[: len(skewed_rows)] - lead_offsets
        ].view(np.int64)

    for offset in range(0, len(rows), _SUFFIX_BATCH_SIZE):
        chunk = slice(offset, offset + _SUFFIX_BATCH_SIZE)
        after, before = minimisers.extract_contexts(
            hashes, starts[chunk], leads[chunk], spacing
        )
        yield pa.record_batch(
            {name: texts[name].take(text_indices[chunk]) for name in DOC_KEY_COLUMNS}
            | {
                "position": positions[chunk],
                "bucket": buckets[chunk],
                "leads": leads[chunk],
            }
            | {"after": _as_binary(after), "before": _as_binary(before)}
            | {"copied": np.zeros(len(after), bool)}
        )


def _compare_adjacent_suffixes(
    spacing: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes in _rebatch_by_bucket(batches):
        position_keys = {
            name: suffixes[name].to_numpy() for name in _POSITION_KEY_COLUMNS
        }
        original, unique = minimisers.match_windows(
            _as_symbols(suffixes["after"]),
            _as_symbols(suffixes["before"]),
            suffixes["leads"].to_numpy(),
            np.lexsort(list(position_keys.values())[::-1]),
            spacing,
        )
        masks = {
            "original": original,
            "unique": unique * ~suffixes["copied"].to_numpy(),
        }
        yield pa.record_batch(position_keys | masks).filter(original != 0)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deduplicate sorted suffixes and yield them in tables that never split a bucket."""
    pending = []
    for batch in batches:
        suffixes = _deduplicate_suffixes(pa.Table.from_batches([*pending, batch]))
        buckets = suffixes["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start:
            yield suffixes[:last_bucket_start]
        pending = suffixes[last_bucket_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _deduplicate_suffixes(suffixes: pa.Table) -> pa.Table:
    """Keep the first row of each run of equal contexts, setting ``copied`` if it occurs elsewhere."""
    run_starts = np.flatnonzero(_differs_from_previous(suffixes, _CONTEXT_COLUMNS))
    is_new_position = _differs_from_previous(suffixes, _POSITION_KEY_COLUMNS)
    is_new_position[run_starts] = False
    has_duplicates = np.logical_or.reduceat(
        is_new_position | suffixes["copied"].to_numpy(), run_starts
    )
    return (
        suffixes.drop_columns("copied")
        .take(run_starts)
        .append_column("copied", pa.array(has_duplicates))
    )


def _remove_duplicate_passages(
    spacing: WindowSpec,
    texts: list[bytes],
    anchors: list[list | None],
    verdicts: list[list | None],
) -> list[tuple]:
    results = []
    for text, doc_anchors, doc_matches in zip(texts, anchors, verdicts):
        repeated = _get_unflagged_spans("unique", doc_anchors, doc_matches, spacing)
        removed = _get_unflagged_spans("original", doc_anchors, doc_matches, spacing)
        word_counts = [
            sum(end - start for start, end in spans) for spans in (repeated, removed)
        ]
        cleaned_text = _remove_word_spans(text, removed) if removed else None
        results.append(
            (cleaned_text, repeated, word_counts[0], removed, word_counts[1])
        )
    return results


def _get_unflagged_spans(
    flag: str, anchors: list | None, matches: list | None, spacing: WindowSpec
) -> list:
    """Return the merged word spans of a text's candidate windows that don't have ``flag`` set."""
    if not anchors:
        return []
    masks_by_position = {anchor["position"]: anchor["leads"] for anchor in anchors}
    for anchor in matches or ():
        masks_by_position[anchor["position"]] &= ~anchor[flag]
    positions, masks = np.array(list(masks_by_position.items())).T
    rows, leads = np.nonzero(minimisers.unpack_leads(masks, spacing))
    return merge_spans(
        positions[rows] - leads, positions[rows] - leads + spacing.window
    )


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    words = split_words([text], WHITESPACE_TABLE)
    offsets = np.append(words.starts - words.text_starts[0], len(text))
    boundaries = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ).decode(errors="replace")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def _differs_from_previous(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    differs = [
        pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in columns
    ]
    return np.append(True, np.logical_or.reduce(differs))


def _as_binary(rows: np.ndarray) -> pa.Array:
    binary_type = pa.binary(rows.shape[1] * rows.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(binary_type, len(rows), [None, data]).cast(pa.binary())


def _as_symbols(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(
        len(column), -1
    )
