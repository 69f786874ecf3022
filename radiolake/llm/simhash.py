"""Find SimHash near-duplicate groups by exact search over a forest of vantage-point trees.

Over all 64 bits, distances from any vantage point to unrelated fingerprints are so concentrated
that two thirds fall within four bits of the median, so a single tree would prune poorly. Instead,
the bits are split into fields such that any near-duplicate pair differs by at most one bit in at
least one field, and each field gets a tree based on its own Hamming distance. A tree's upper levels
partition the fingerprints into shards and replicate those near a boundary to the adjacent shard as
probes. The lower levels are built and searched within each shard's task.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName
from radiolake.llm.batches import map_texts
from radiolake.llm.documents import (
    DOC_KEY_COLUMNS,
    non_null_id,
    pack_with_doc_key,
    deduplicate_by_doc_key,
    prefilter_by_bitmap,
)
from radiolake.llm.graphs import connected_components
from radiolake.llm.kernels.vantage import (
    ALL_BITS,
    HammingBound,
    ShardIndex,
    Split,
    route_to_leaves,
    build_tree,
)
from radiolake.operators.arrow import batched_by_size
from radiolake.operators.skew import find_large_groups, skew_join_with_hot_keys
from radiolake.sources.tables import materialize

HASH_SEED = 42
# Fingerprints sampled per shard to fit the trees' upper levels, capped at MAX_SAMPLE in total.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 2**22

_SHINGLE_BATCH_SIZE = 2**15
_MIN_SHARD_POINTS = 2**12
_ROUTING_BATCH_SIZE = 2**18


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    Text is split on ASCII whitespace and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the space-joined shingles, counting duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        lambda texts: [_simhash(t, shingle_words) for t in texts], "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Fingerprints are deduplicated
    before the search and graph construction, and no text is shuffled.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with the same id
    belong to the same group. Null ids are treated as a single id that sorts last. Long texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance, shard_points
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, shard_points: int = 2**20
) -> DataFrame:
    """Like ``near_duplicate_groups``, for a materialized table of ``doc_id`` and ``fingerprint``.

    Each task holds a shard of about ``shard_points`` fingerprints and a similar number of probes
    in memory at a time.
    """
    rows = fingerprints.select("doc_id", "fingerprint", non_null_id().alias("node"))
    distinct = rows.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    points = materialize(distinct, "distinct-fingerprints")
    hot_keys = find_large_groups(points, ["fingerprint"], "n")
    shared_id_rows = prefilter_by_bitmap(
        rows, _ids_with_multiple_fingerprints(rows), "node"
    )
    shared_id_edges = skew_join_with_hot_keys(
        shared_id_rows, points.filter(F.col("n") > 1), "fingerprint", hot_keys
    )
    edges = _near_duplicate_edges(points, max_distance, shard_points).union(
        shared_id_edges.select("node", "first")
    )
    roots = connected_components(edges).withColumnRenamed("node", "first")
    grouped = skew_join_with_hot_keys(
        rows, points.join(roots, "first", "left"), "fingerprint", hot_keys
    )
    root = F.coalesce("root", "first")
    component_id = F.when(
        root == F.col("node"), F.col("doc_id").cast("bigint")
    ).otherwise(root)
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = 2**20,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unmodified.

    Unlike in ``near_duplicate_groups``, sharing an id doesn't connect rows, so dissimilar texts are
    all kept even if their ids are equal or null.
    """
    simhashes = fingerprint("row.text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        pack_with_doc_key(docs).select(*DOC_KEY_COLUMNS, simhashes), "fingerprints"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("earliest")
    )
    points = materialize(
        distinct.withColumn("first", fingerprints.fingerprint), "distinct-fingerprints"
    )
    roots = connected_components(
        _near_duplicate_edges(points, max_distance, shard_points)
    )
    grouped = points.join(roots, points["first"] == roots.node, "left")
    representatives = grouped.groupBy(F.coalesce("root", "first")).agg(
        F.min("earliest").alias("leader")
    )
    return deduplicate_by_doc_key(
        docs, fingerprints, representatives.select("leader.*")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    # Import lazily, since no other operator requires xxhash.
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _ids_with_multiple_fingerprints(rows: DataFrame) -> DataFrame:
    has_multiple = (F.min("fingerprint") != F.max("fingerprint")).alias("several")
    return rows.groupBy("node").agg(has_multiple).filter("several")


def _field_bounds(max_distance: int) -> list[HammingBound]:
    """Split the 64 bits into fields, each with its own search radius.

    By the pigeonhole principle, any pair within ``max_distance`` is within the radius of at least
    one field.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bit_ranges = pairwise(
        math.ceil(64 * field / len(radii)) for field in range(len(radii) + 1)
    )
    return [
        HammingBound(2**high - 2**low, radius)
        for (low, high), radius in zip(bit_ranges, radii)
    ]


def _near_duplicate_edges(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return enough edges between distinct fingerprints' ``first`` ids to connect all close pairs."""
    bounds = _field_bounds(max_distance)
    sample, samples_per_shard = _sample_fingerprints(points, shard_points)
    trees = [
        build_tree(
            sample, [bound, HammingBound(ALL_BITS, max_distance)], samples_per_shard
        )
        for bound in bounds
    ]
    routed = points.select("first", "fingerprint").mapInArrow(
        partial(_route_to_shards, trees),
        "shard bigint, visits boolean, first bigint, fingerprint bigint",
    )
    # Shards are small but compute-heavy, so set the partition count to stop AQE coalescing by size.
    num_partitions = len(trees) * (1 + 2 * len(sample) // samples_per_shard)
    partitioned = routed.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "visits"
    )
    return partitioned.mapInArrow(
        partial(_search_shards, bounds, max_distance), "node bigint, first bigint"
    )


def _sample_fingerprints(
    points: DataFrame, shard_points: int
) -> tuple[np.ndarray, int]:
    """Return a random fingerprint sample for fitting the trees, and the sample count per shard."""
    num_points = points.count()
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_points / shard_points),
        min(parallelism, num_points // _MIN_SHARD_POINTS),
    )
    if num_shards <= 1:
        return np.empty(0, np.uint64), 1
    sample_size = min(SAMPLE_PER_SHARD * num_shards, MAX_SAMPLE)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(num_points)) < sample_size
    sample = (
        points.filter(is_sampled)
        .select("fingerprint")
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    return sample.view(np.uint64), max(1, len(sample) // num_shards)


def _route_to_shards(
    trees: list[Split | int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched_by_size(batches, len, _ROUTING_BATCH_SIZE):
        ids, points = _extract_ids_and_fingerprints(batch_group)
        for field, tree in enumerate(trees):
            leaves = route_to_leaves(tree, points, resident=True)
            for leaf_batch in batched_by_size(
                leaves, lambda leaf: len(leaf[1]), _ROUTING_BATCH_SIZE
            ):
                leaf_ids, leaf_rows, is_primary = zip(*leaf_batch)
                row_indices = np.concatenate(leaf_rows)
                yield pa.record_batch(
                    {
                        "shard": np.repeat(leaf_ids, list(map(len, leaf_rows)))
                        * len(trees)
                        + field,
                        "visits": ~np.concatenate(is_primary),
                        "first": ids[row_indices],
                        "fingerprint": points[row_indices].view(np.int64),
                    }
                )


def _search_shards(
    bounds: list[HammingBound], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard's own points, which sort first, then stream its probes against the index."""
    for (shard_id, is_probe), runs in groupby(
        _split_batches_by_shard(batches), key=lambda run: run[0]
    ):
        shard_batches = (batch for _, batch in runs)
        if not is_probe:
            ids, points = _extract_ids_and_fingerprints(shard_batches)
            index = ShardIndex(
                ids, points, bounds[shard_id % len(bounds)], max_distance
            )
            yield pa.record_batch(list(index.links_within()), ["node", "first"])
            continue
        for probes in batched_by_size(
            shard_batches, len, max(len(ids), _ROUTING_BATCH_SIZE)
        ):
            edges = index.links_to(*_extract_ids_and_fingerprints(probes))
            yield pa.record_batch(list(edges), ["node", "first"])


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches where ``shard`` or ``visits`` changes, yielding ``((shard, visits), slice)``."""
    for batch in batches:
        keys = 2 * batch["shard"].to_numpy() + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield divmod(int(keys[start]), 2), batch[start:end]


def _extract_ids_and_fingerprints(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table["first"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
