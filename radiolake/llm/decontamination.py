"""Detect benchmark contamination in a corpus with a Wu-Manber multi-pattern n-gram search."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from radiolake.llm.batches import map_texts
from radiolake.llm.documents import join_sparse, pack_rows, row_hash, unpack_rows
from radiolake.llm.expressions import digest, utf8_bytes
from radiolake.llm.kernels.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    merge_spans,
    split_words,
)
from radiolake.llm.kernels.wu_manber import PatternTables, compile_patterns, search
from radiolake.operators.arrow import batched_by_size
from radiolake.sources.tables import materialize

# Size limit for one benchmark partition's search tables, which take about 7x the size of its text.
MAX_TABLE_BYTES = 512 * 2**20

_CONTAMINATION_SCHEMA = """struct<
    n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, n_hit: bigint,
    items: array<string>, contaminated: boolean
>"""
# Memory overhead per item, excluding its text.
_ITEM_OVERHEAD_BYTES = 32
_JOIN_KEYS = ["row_hash", "text_digest"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    part_bytes: int = 2**24,
) -> DataFrame:
    """Add columns describing each text's overlap with a benchmark of ``item_id`` and ``text``.

    Words are split on non-alphanumeric ASCII characters, and A-Z are lowercased. Each item is
    matched by its n-grams of ``window`` words; a shorter item is treated as a single n-gram.

    - ``hits``: word spans covered by any matching n-gram, as end-exclusive offsets
    - ``n_hit``, ``n_words``: number of matched words and total number of words in the text
    - ``items``: sorted string ids of the items with an n-gram in the text
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, match

    Search tables are broadcast in partitions of about ``part_bytes`` of item text. With a single
    partition the corpus is not shuffled. Each additional one takes another pass that materializes
    only its hits, which are then merged once and joined to the matching rows.

    Null and empty texts have no words, in both the corpus and the benchmark. An item with a null id
    still matches but is omitted from ``items``, and duplicate items count once. Each row of
    ``docs`` is searched independently and in full. Empty input produces empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    return unpack_rows(
        _search_benchmark(docs, benchmark, window, min_percent, part_bytes),
        F.col("found"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with these settings; keep the rest unchanged."""
    packed_df = pack_rows(docs, text=F.col("text"))
    flagged_df = find_contamination(
        packed_df.withColumn("hash", row_hash(packed_df)), benchmark, **settings
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: float,
    part_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    packed_df = pack_rows(docs)
    null_result = F.lit(None).cast(_CONTAMINATION_SCHEMA)

    def with_hits(df: DataFrame, part: Broadcast, previous: Column) -> DataFrame:
        scan = partial(_add_hits, part, min_percent)
        result = map_texts(
            scan, _CONTAMINATION_SCHEMA, "row.text", previous["hits"], previous["items"]
        )
        return df.withColumn("found", result)

    keyed_df = packed_df.withColumns(
        dict(
            zip(
                _JOIN_KEYS, [row_hash(packed_df), F.hex(digest(utf8_bytes("row.text")))]
            )
        )
    )
    parts = _partition_benchmark(benchmark, part_bytes)
    hit_dfs = []
    part = _broadcast_search_tables(docs.sparkSession, next(parts), window)
    for items in parts:
        matched_df = with_hits(keyed_df, part, null_result).filter(
            F.col("found.n_hit") > 0
        )
        hit_dfs.append(
            materialize(
                matched_df.select(*_JOIN_KEYS, "found.hits", "found.items"), "part-hits"
            )
        )
        part.destroy()
        part = _broadcast_search_tables(docs.sparkSession, items, window)
    if not hit_dfs:
        return with_hits(packed_df, part, null_result)
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hits", "items")
    )
    merged_df = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(*_JOIN_KEYS)
        .agg(F.struct(*agg_exprs).alias("earlier"))
    )
    return with_hits(
        join_sparse(keyed_df, materialize(merged_df, "hits"), _JOIN_KEYS),
        part,
        F.col("earlier"),
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in size-bounded lists. An empty benchmark yields one empty list."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    )
    parts = batched_by_size(
        items_df.toLocalIterator(),
        lambda item: len(item.text) + _ITEM_OVERHEAD_BYTES,
        part_bytes,
    )
    yield next(parts, [])
    yield from parts


def _broadcast_search_tables(
    spark: SparkSession, items: list[Row], window: int
) -> Broadcast:
    """Broadcast the items' ids, ``TokenizedTexts`` and ``PatternTables`` as plain values.

    Each n-gram length gets its own tables, so a short item doesn't reduce every shift distance.
    """
    words = split_words([item.text for item in items], PUNCTUATION_TABLE)
    starts = {
        length: words.bounds[:-1][words.counts() == length]
        for length in range(1, window)
    }
    starts[window] = words.window_starts(window)
    compiled = (
        compile_patterns(words, offsets, length)
        for length, offsets in starts.items()
        if len(offsets)
    )
    tables = [
        (table.length, table.shifts, table.keys, table.starts) for table in compiled
    ]
    arrays = [
        *vars(words).values(),
        *(array for _, *table_arrays in tables for array in table_arrays),
    ]
    if (size := sum(memoryview(array).nbytes for array in arrays)) > MAX_TABLE_BYTES:
        raise ValueError(
            f"search tables of {size} bytes are too large; use smaller parts or items"
        )
    return spark.sparkContext.broadcast(
        ([item.item_id for item in items], vars(words), tables)
    )


def _add_hits(
    part: Broadcast,
    min_percent: float,
    texts: list[bytes],
    earlier_hits: list[list[dict] | None],
    earlier_items: list[list[str] | None],
) -> list[tuple]:
    (item_ids, item_words, tables), words = part.value, split_words(
        texts, PUNCTUATION_TABLE
    )
    spans = [
        [(hit["start"], hit["end"]) for hit in hits or ()] for hits in earlier_hits
    ]
    items = [set(ids or ()) for ids in earlier_items]
    for table in tables:
        patterns, ngrams_by_text = PatternTables(
            TokenizedTexts(**item_words), *table
        ), defaultdict(set)
        for start, ngrams in search(patterns, words):
            text_index = words.text_of(start)
            offset = start - words.bounds[text_index]
            spans[text_index].append((offset, offset + patterns.length))
            ngrams_by_text[text_index].update(ngrams)
        for text_index, ngrams in ngrams_by_text.items():
            items[text_index].update(
                item_ids[i] for i in patterns.source.text_of(list(ngrams))
            )

    results = []
    for n_words, text_spans, ids in zip(words.counts().tolist(), spans, items):
        hits = merge_spans(*np.array(text_spans).T) if text_spans else []
        n_hit = sum(end - start for start, end in hits)
        contaminated = n_hit > 0 and 100 * n_hit >= min_percent * n_words
        results.append((n_words, hits, n_hit, sorted(ids - {None}), contaminated))
    return results
