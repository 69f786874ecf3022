"""Near-duplicate detection by Jaccard similarity, using MinHash LSH with tensored keys.

Each shingle set gets a few small *collections* of minhashes, each hashed into a *half key*. Every
pair of collections keys one LSH table (Andoni and Indyk, 2006), so the number of minhashes grows
only with the square root of the number of tables. Sets that share a bucket in any table are
candidates. They are verified on the full sets, without enumerating the pairs in a bucket:

1. Identical sets are deduplicated. Half keys that occur in only one set are dropped, as are sets
   with too many unique shingles to reach the similarity threshold.
2. Each set is compared with its *anchor*, the most representative set in any of its buckets. This
   connects most of a near-duplicate cluster of any size with one comparison per set.
3. The sets that match an anchor form one candidate group (the ``party`` column), and those that
   don't form another. Groups that share a bucket are compared in tiles of bounded size, which
   return only spanning edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.batches import iter_chunk_slices, map_texts
from radiolake.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_with_doc_key,
    deduplicate_by_doc_key,
    prefilter_by_bitmap,
)
from radiolake.llm.expressions import record, utf8_bytes
from radiolake.llm.graphs import (
    connected_components,
    join_salted,
    with_group_min,
    with_group_sums,
)
from radiolake.llm.kernels.shingles import (
    COLLECTION_BITS,
    shingle_sets,
    sketch,
    find_spanning_edges,
)
from radiolake.operators.arrow import map_groups
from radiolake.session import get_target_parallelism
from radiolake.sources.tables import materialize

# Fixed cost added to each set's shingle count, which limits the number of tiny sets per tile.
_SET_OVERHEAD = 256
# Minimum split size relative to the opposite side, which is replicated once per split.
_MIN_SPLIT_FRACTION = 1 / 8


@dataclass(frozen=True)
class Matching:
    """MinHash LSH settings for near-duplicate detection.

    Texts match if they share at least ``min_percent`` of their shingles of ``shingle_words`` words.
    A signature has ``collections`` groups of ``minhashes`` hashes each. By default, 72 minhashes
    give 276 tables and a false negative rate below one in a million at the threshold. Each task
    compares up to about ``tile_shingles`` shingles per side.
    """

    shingle_words: int = 5
    min_percent: int = 80
    collections: int = 24
    minhashes: int = 3
    tile_shingles: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.minhashes, self.tile_shingles) < 1:
            raise ValueError(
                "shingle_words, minhashes and tile_shingles must be positive"
            )
        if not (
            0 < self.min_percent <= 100 and 2 <= self.collections <= 2**COLLECTION_BITS
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, and collections from 2 to 64"
            )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no bucket."""
        match_prob = similarity**self.minhashes
        n_others = self.collections - 1
        return (1 - match_prob) ** n_others * (1 + n_others * match_prob)


def find_near_duplicate_groups(
    docs: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's group.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    counts as a single shingle. Null and blank texts have no shingles and match nothing. Long texts
    are not truncated, and shingles are compared by their 64-bit hashes.

    Returns one row per input row, including duplicates, so empty input gives empty output. Matching
    uses only the text, so rows with the same id may be in different groups. Null ids sort last.
    Other columns are ignored.
    """
    signatures = _compute_signatures(docs, matching)
    joined = join_salted(
        signatures, _find_representatives(docs, signatures, matching), "digest", "left"
    )
    component_id = F.when(F.isnull("digest"), F.col("doc_id")).otherwise(
        F.col("leader.doc_id")
    )
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, matching: Matching = Matching()) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group."""
    signatures = _compute_signatures(docs, matching)
    representatives = (
        _find_representatives(docs, signatures, matching)
        .select("leader.*")
        .select(*DOC_KEY_COLUMNS)
    )
    return deduplicate_by_doc_key(
        docs,
        signatures,
        representatives.union(
            signatures.filter(F.isnull("digest")).select(*DOC_KEY_COLUMNS)
        ),
    )


def _compute_signatures(docs: DataFrame, matching: Matching) -> DataFrame:
    shape = matching.collections, matching.minhashes
    multipliers = (
        np.random.default_rng(matching.seed).integers(2**64, size=shape, dtype="u8") | 1
    )

    def compute_sketches(texts: list[bytes]) -> list[tuple]:
        return [
            sketch(multipliers, shingles)
            for shingles in shingle_sets(matching.shingle_words, texts)
        ]

    schema = "struct<n_shingles: bigint, digest: string, halves: array<bigint>>"
    sketched = pack_with_doc_key(docs).withColumn(
        "sketch", map_texts(compute_sketches, schema, "row.text")
    )
    return materialize(
        sketched.select("row.doc_id", *DOC_KEY_COLUMNS, "sketch.*"), "minhashes"
    )


def _find_representatives(
    docs: DataFrame, rows: DataFrame, matching: Matching
) -> DataFrame:
    """Map each distinct set's ``digest`` to ``leader``, the first row of its connected component."""
    by_signature = rows.filter(F.isnotnull("digest")).groupBy(
        "digest", "n_shingles", "halves"
    )
    first_rows = by_signature.agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    )
    sets = materialize(
        first_rows.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )
    components = connected_components(
        _find_verified_edges(_find_candidates(docs, sets), matching)
    )
    labeled = sets.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives = with_group_min(
        labeled.select("digest", "root", "first"), "root", "first"
    )
    return representatives.select("digest", F.col("smallest").alias("leader"))


def _find_candidates(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return sets with at least two shared half keys, with only those ``halves`` and their ``text``."""

    def collection_bit(half_key: Column) -> Column:
        collection = F.pmod(half_key, F.lit(2**COLLECTION_BITS)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), collection)

    unique_masks = _summarize_unique_values(
        sets, F.col("halves"), F.bit_or(collection_bit(F.col("value")))
    )
    shared_keys = F.filter(
        "halves",
        lambda half_key: F.zeroifnull("unshared").bitwiseAND(collection_bit(half_key))
        == 0,
    )
    with_shared_keys = sets.join(unique_masks, "node", "left").withColumn(
        "halves", shared_keys
    )
    candidates = with_shared_keys.filter(F.size("halves") > 1).select(
        "node", "n_shingles", "halves", "first.*"
    )
    candidates = materialize(candidates, "shared-halves")
    prefiltered = prefilter_by_bitmap(pack_with_doc_key(docs), candidates, "doc")
    texts = prefiltered.groupBy(*DOC_KEY_COLUMNS).agg(
        F.first(F.col("row.text").cast("string")).alias("text")
    )
    return materialize(candidates.join(texts, DOC_KEY_COLUMNS), "suspect-texts")


def _summarize_unique_values(
    sets: DataFrame, values: Column, agg_expr: Column
) -> DataFrame:
    """Per ``node``, aggregate each ``value`` found in no other set into ``unshared``."""
    exploded = sets.select("node", F.explode(values).alias("value"))
    value_counts = exploded.groupBy("value").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    return (
        value_counts.filter(F.col("n") == 1)
        .groupBy("node")
        .agg(agg_expr.alias("unshared"))
    )


def _find_verified_edges(candidates: DataFrame, matching: Matching) -> DataFrame:
    """Return enough verified edges to connect every similar pair of nodes that shares a bucket."""
    members = materialize(_prune_candidates(candidates, matching), "linkable-sets")
    anchored = materialize(_with_anchors(members), "anchors")
    probe_nodes = anchored.filter(F.col("node") != F.col("anchor"))
    anchor_nodes = members.withColumn("anchor", F.col("node")).join(
        probe_nodes, "anchor", "left_semi"
    )
    assignments = probe_nodes.withColumn("visits", F.lit(True))
    assignments = assignments.unionByName(
        anchor_nodes.withColumn("visits", F.lit(False))
    )
    anchor_edges = _compare_candidates(
        assignments.withColumnRenamed("anchor", "host"), candidates, matching
    )

    anchor_results = anchored.join(anchor_edges, "node", "left")
    matches_anchor = F.isnotnull("partner") | (F.col("node") == F.col("anchor"))
    groups = anchor_results.withColumn(
        "party", record(anchor=F.col("anchor"), united=matches_anchor)
    )
    groups = materialize(
        with_group_sums(groups, "party", size=F.col("weight")), "parties"
    )
    assignments = join_salted(
        groups.select("node", "weight", "party"), _pair_groups(groups), "party"
    )
    return anchor_edges.union(_compare_candidates(assignments, candidates, matching))


def _prune_candidates(candidates: DataFrame, matching: Matching) -> DataFrame:
    """Drop candidates with too few shared shingles to match, such as those sharing only boilerplate."""

    def compute_signed_shingles(texts: list[bytes]) -> list[np.ndarray]:
        return [
            shingles.view(np.int64)
            for shingles in shingle_sets(matching.shingle_words, texts)
        ]

    unique_counts = _summarize_unique_values(
        candidates,
        map_texts(compute_signed_shingles, "array<bigint>", "text"),
        F.count("*"),
    )
    size = F.col("n_shingles")
    return (
        candidates.join(unique_counts, "node", "left")
        .filter(100 * (size - F.zeroifnull("unshared")) >= matching.min_percent * size)
        .select("node", "halves", (size + _SET_OVERHEAD).alias("weight"))
    )


def _assign_lsh_buckets(sets: DataFrame, *columns: str) -> DataFrame:
    """Emit one row per pair of a set's half keys, hashed into a ``bucket`` of one LSH table."""
    exploded = sets.select(
        *columns, "halves", F.posexplode("halves").alias("at", "one")
    )
    second_key = F.explode(F.slice("halves", F.col("at") + 2, F.size("halves"))).alias(
        "other"
    )
    pairs = exploded.select(*columns, "one", second_key)
    return pairs.select(*columns, F.xxhash64("one", "other").alias("bucket"))


def _with_anchors(members: DataFrame) -> DataFrame:
    """Add ``anchor``, preferring the set with the most shared half keys as the likely original."""
    ranked = members.withColumn(
        "rank", record(lack=-F.size("halves"), node=F.col("node"))
    )
    with_best_rank = with_group_min(
        _assign_lsh_buckets(ranked, "rank"), "bucket", "rank"
    )
    anchors = with_best_rank.groupBy("rank.node").agg(
        F.min("smallest")["node"].alias("anchor")
    )
    return members.join(anchors, "node")


def _pair_groups(groups: DataFrame) -> DataFrame:
    """Pair the groups that share a bucket, returning ``party``, ``host`` and ``visits``.

    The smaller group is the probe side (``visits`` is true), and the larger is the build side and
    its own ``host``. A group that didn't match its anchor is also compared with itself.
    """
    bucket_groups = (
        _assign_lsh_buckets(groups, "size", "party")
        .groupBy("bucket", "size", "party")
        .count()
    )
    build_groups = bucket_groups.select(
        "bucket", F.struct("size", "party").alias("host")
    )
    probe = F.struct("size", "party")
    build = F.col("host")
    needs_comparison = (probe < build) | (probe == build) & ~F.col("party.united") & (
        F.col("count") > 1
    )
    sides = F.array(
        record(party=F.col("party"), host=build["party"], visits=F.lit(True)),
        record(party=build["party"], host=build["party"], visits=F.lit(False)),
    )
    return (
        bucket_groups.join(build_groups, "bucket")
        .filter(needs_comparison)
        .select(F.inline(sides))
        .distinct()
    )


def _compare_candidates(
    assignments: DataFrame, candidates: DataFrame, matching: Matching
) -> DataFrame:
    """Return edges from probe nodes (``visits`` is true) to similar build nodes of the same ``host``.

    Both sides are split by ``weight``, and each pair of splits is a tile processed by one task. A
    side that exceeds the average load per task is split even if it would fit in one tile.
    """
    is_probe = F.col("visits")
    weight = F.col("weight")
    loads = with_group_sums(
        assignments.select("host", "visits", "node", "weight"),
        "host",
        visiting=F.when(is_probe, weight),
        at_home=F.when(~is_probe, weight),
    )
    loads = materialize(loads, "seats")
    load_per_task = loads.agg(F.zeroifnull(F.sum(weight))).first()[
        0
    ] / get_target_parallelism(assignments.sparkSession)

    def assign_splits(
        load_col: str, other_load_col: str, is_split_side: Column
    ) -> Column:
        target_load = F.greatest(
            F.lit(load_per_task), F.col(other_load_col) * _MIN_SPLIT_FRACTION
        )
        n_splits = F.ceil(
            F.col(load_col) / F.least(target_load, F.lit(matching.tile_shingles))
        )
        hashed_split = F.array(F.pmod(F.xxhash64("node"), n_splits))
        return F.explode(
            F.when(is_split_side, hashed_split).otherwise(
                F.sequence(F.lit(0), n_splits - 1)
            )
        )

    texts = prefilter_by_bitmap(
        candidates.select("node", utf8_bytes("text").alias("text")), loads, "node"
    )
    tiles = (
        loads.join(texts, "node")
        .withColumn("host_lane", assign_splits("at_home", "visiting", ~is_probe))
        .withColumn("guest_lane", assign_splits("visiting", "at_home", is_probe))
    )
    tile_keys = ["host", "host_lane", "guest_lane"]
    find_edges = partial(_find_tile_edges, matching)
    schema = "node bigint, partner bigint"
    edges = map_groups(
        tiles.select(*tile_keys, "visits", "node", "text"),
        tile_keys,
        find_edges,
        schema,
    )
    return materialize(edges.select("node", "partner"), "confirmed-links")


def _find_tile_edges(matching: Matching, tile: pa.Table) -> Iterator[tuple[int, int]]:
    def compute_shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
        chunks = (texts[rows].to_pylist() for rows in iter_chunk_slices(texts))
        return [
            shingles
            for chunk in chunks
            for shingles in shingle_sets(matching.shingle_words, chunk)
        ]

    is_probe = tile["visits"].to_numpy()
    build_rows = tile.filter(~is_probe)
    probe_rows = tile.filter(is_probe)
    if len(build_rows) and len(probe_rows):
        build_nodes = build_rows["node"].to_pylist()
        probe_nodes = probe_rows["node"].to_pylist()
        sides = compute_shingle_sets(build_rows["text"]), compute_shingle_sets(
            probe_rows["text"]
        )
        for probe_idx, build_idx in find_spanning_edges(*sides, matching.min_percent):
            yield probe_nodes[probe_idx], build_nodes[build_idx]
