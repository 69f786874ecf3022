"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Each group of related rows, such as duplicates of a text, is contracted to one weighted node. Nodes
with edges or multiple rows start in random shards. In each round, a node requests a move to the
shard containing most of its neighbours, and quotas accept the highest-gain requests subject to
shard capacity (Ugander and Backstrom, 2013). Whole nodes are then evicted from overfull shards and
packed sequentially, along with the singleton rows, into the remaining capacity. Only built-in Spark
functions are used.
"""

import logging
import math
from collections.abc import Callable
from itertools import accumulate as running_totals

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.functions.draws import seeded_hash, uniform
from radiolake.llm.documents import (
    DOC_KEY_COLUMNS,
    non_null_id,
    pack_rows,
    row_hash,
    unpack_rows,
    with_duplicate_salt,
)
from radiolake.llm.expressions import nested_literal, digest, record
from radiolake.llm.graphs import join_salted, with_group_min
from radiolake.operators import ordering
from radiolake.operators.skew import (
    LargeGroups,
    find_large_groups,
    skew_join_with_hot_keys,
)
from radiolake.sources.locations import Location
from radiolake.sources.tables import materialize, write_results

_ROW_COLUMNS = ["node", *DOC_KEY_COLUMNS, "weight"]
_ENTRY_COLUMNS = [*_ROW_COLUMNS, "copy"]
_LANE_KEY_COLUMNS = ["shard", "target", "gain", "lane"]
_MAX_IDLE_ROUNDS = 2
# Key tables are rewritten many times, so coalesce to this many rows per file to avoid small files.
_ROWS_PER_FILE = 2**13

_MaterializeFn = Callable[[DataFrame, str], DataFrame]
_log = logging.getLogger(__name__)


def build_edges_by_key(
    docs: DataFrame, key: ColumnOrName = "text", group: ColumnOrName | None = None
) -> DataFrame:
    """Return (``doc_id``, ``neighbour``) edges to the minimum id with the same non-null string key.

    If ``group`` is given (see ``assign_shards``), its values are used instead of document ids.
    """
    keyed = docs.select(
        _node_id(group).alias("doc_id"), F.hex(digest(key)).alias("key")
    )
    doc_keys = materialize(keyed, "link-keys").filter(F.isnotnull("key")).distinct()
    edges = with_group_min(doc_keys, "key", "doc_id").filter(
        F.col("doc_id") != F.col("smallest")
    )
    return edges.select("doc_id", F.col("smallest").alias("neighbour"))


def longest_line(text: ColumnOrName = "text") -> Column:
    """Return the longest line, a key shared by identical texts and most with the same main passage."""
    sized_lines = F.transform(
        F.split(text, "\n"), lambda line: record(n=F.octet_length(line), line=line)
    )
    return F.array_max(sized_lines)["line"]


def assign_shards(
    docs: DataFrame,
    edges: DataFrame,
    shards: int = 16,
    weight: ColumnOrName | None = None,
    rounds: int = 10,
    seed: int = 0,
    group: ColumnOrName | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position in a random ordering of its shard.

    Rows with the same integer ``group`` (default: the document id) are assigned together, and nulls
    form one group. ``edges`` has two columns of group ids. Without ``weight``, shard row counts
    differ by at most one. With a weight, such as text size in bytes, each shard's total differs
    from the mean by at most the largest weight. Balance takes priority over co-location, but at
    most ``shards - 1`` groups are split.

    Label propagation is a local search. It stops after ``rounds`` rounds, or after two consecutive
    rounds that don't reduce the edge cut. The best placement is kept and its cut size is logged.

    Every row gets a unique slot regardless of its text, including duplicate rows. Empty input
    returns no rows. Weights that are null or below 1 are treated as 1. Duplicate edges, self-loops
    and edges to unknown groups have no effect. Existing ``shard`` and ``slot`` columns are
    overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    weight = F.lit(1) if weight is None else F.greatest(as_column(weight), F.lit(1))
    rows = pack_rows(
        docs, doc=non_null_id(), node=_node_id(group), weight=weight.cast("bigint")
    )
    version = F.xxhash64(row_hash(rows), "node")
    rows = with_duplicate_salt(rows.withColumn("version", version), ["version"])
    rows = rows.withColumn(
        "version", F.col("version").bitwiseXOR(F.zeroifnull("repeat"))
    )

    copy_index = F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    entries = materialize(
        rows.groupBy(*_ROW_COLUMNS).count().select(*_ROW_COLUMNS, copy_index),
        "shard-entries",
    )
    row_count, total_weight = entries.agg(
        F.count("*"), F.zeroifnull(F.sum("weight"))
    ).first()
    capacities = [(total_weight + shard) // shards for shard in range(shards)]

    def materialize_keys(df: DataFrame, name: str) -> DataFrame:
        return materialize(df.coalesce(row_count // _ROWS_PER_FILE + 1), name)

    weights = entries.select(F.col("node").alias("doc"), "weight")
    placement = _run_label_propagation(
        weights, edges, capacities, rounds, seed, materialize_keys
    )
    assignments = materialize_keys(
        _finalize_assignments(entries, placement, capacities, seed, materialize_keys),
        "settled",
    )
    shuffled = ordering.shuffle_order(
        assignments, _ENTRY_COLUMNS, seed, "slot", by=["shard"]
    )
    position = record(shard=F.col("shard"), slot=F.col("place"))
    positions = shuffled.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(position)).alias("seats")
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("doc")
    )
    joined = rows.withColumn("copy", duplicate_rank).join(positions, DOC_KEY_COLUMNS)
    return unpack_rows(joined, F.element_at("seats", F.col("copy")))


def write_shards(sharded: DataFrame, table: Location) -> DataFrame:
    """Write the output of ``assign_shards`` partitioned by shard, with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_results(ordered, table, partition_by=["shard"])


def _node_id(group: ColumnOrName | None) -> Column:
    return non_null_id("doc_id" if group is None else group)


def _run_label_propagation(
    entries: DataFrame,
    raw_edges: DataFrame,
    capacities: list[int],
    rounds: int,
    seed: int,
    materialize_fn: _MaterializeFn,
) -> DataFrame:
    """Return the placement with the smallest edge cut found.

    Input node ids are in ``doc``. Each output node has its ``shard`` and ``attached``, the number
    of its neighbours in that shard. Isolated single rows and nodes too large for any shard are
    omitted.
    """
    src, dst = (raw_edges[i].cast("bigint") for i in (0, 1))
    bidirectional = F.array(
        record(doc=src, neighbour=dst), record(doc=dst, neighbour=src)
    )
    edges = materialize_fn(
        raw_edges.filter(src != dst).select(F.inline(bidirectional)).distinct(), "edges"
    )
    nodes = (
        entries.unionByName(edges.select("doc"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(
            F.sum("weight").alias("weight"),
            (F.count("*") > 1).alias("linked_or_repeated"),
        )
        .filter(F.col("linked_or_repeated") & (F.col("weight") <= max(capacities)))
    )
    initial_shard = F.pmod(
        seeded_hash(seed, "shard", "doc"), F.lit(len(capacities))
    ).cast("int")
    placement = nodes.select("doc", "weight", initial_shard.alias("shard"))

    hot_keys = find_large_groups(edges, ["neighbour"])
    best, best_cut, idle_rounds = None, math.inf, 0
    for round_num in range(rounds + 1):
        placement = materialize_fn(placement, "placement")
        state = materialize_fn(
            _with_move_requests(placement, edges, hot_keys, seed, round_num), "requests"
        )
        aggregates = F.sum("weight").alias("load"), F.sum("cut").alias("cut")
        shard_stats = state.groupBy("shard").agg(*aggregates).collect()
        cut = sum(row.cut for row in shard_stats)
        best, best_cut, idle_rounds = (
            (state, cut, 0) if cut < best_cut else (best, best_cut, idle_rounds + 1)
        )
        if cut == 0 or idle_rounds == _MAX_IDLE_ROUNDS:
            break
        free_capacities = _remaining_capacities(
            capacities, {row.shard: row.load for row in shard_stats}
        )
        placement = _apply_move_requests(state, free_capacities, seed)
    _log.info(
        "label propagation ends after %d rounds, cutting %d links",
        round_num,
        best_cut // 2,
    )
    return best.select(F.col("doc").alias("node"), "weight", "shard", "attached")


def _with_move_requests(
    placement: DataFrame,
    edges: DataFrame,
    hot_keys: LargeGroups | None,
    seed: int,
    round_num: int,
) -> DataFrame:
    """Add each node's ``attached`` and ``cut`` edge counts, ``target`` shard and move ``gain``.

    To stop neighbours from swapping shards indefinitely, the node with the larger id moves to the
    other's shard. The node with the smaller id moves only after the first round, with
    probability 0.5.
    """
    neighbour_shards = placement.select(F.col("doc").alias("neighbour"), "shard")
    votes = (
        skew_join_with_hot_keys(edges, neighbour_shards, "neighbour", hot_keys)
        .groupBy("doc", "shard")
        .agg(F.count("*").alias("n"), F.min("neighbour").alias("first"))
        .groupBy("doc")
        .agg(
            F.collect_list(
                F.struct("n", F.bitwise_not("first"), "first", "shard")
            ).alias("votes")
        )
    )

    def count_edges(same_shard: bool) -> Column:
        matching = F.filter(
            "votes", lambda vote: (vote["shard"] == F.col("shard")) == same_shard
        )
        return F.zeroifnull(
            F.aggregate(matching["n"], F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        )

    top_vote = F.array_max("votes")
    random_move = F.lit(round_num > 0) & (
        uniform(seed, f"round {round_num}", "doc") < 0.5
    )
    should_move = (top_vote["shard"] != F.col("shard")) & (
        (top_vote["first"] < F.col("doc")) | random_move
    )
    # Use a sort-merge join: votes grow with the corpus, and a broadcast join would preserve any
    # partition skew in the nodes.
    return placement.join(votes.hint("merge"), "doc", "left").select(
        *placement.columns,
        count_edges(True).alias("attached"),
        count_edges(False).alias("cut"),
        F.when(should_move, top_vote["shard"]).alias("target"),
        (top_vote["n"] - count_edges(True)).alias("gain"),
    )


def _apply_move_requests(
    state: DataFrame, free_capacities: list[int], seed: int
) -> DataFrame:
    """Apply the move requests that fit within their quota and return the new placement.

    Requests for each (source, target) shard pair are ordered by gain, then by a random value. That
    value also buckets them (``lane``), so no single task processes all of a pair's requests. The
    number of buckets doesn't affect which requests are accepted.
    """
    tiebreaker = uniform(seed, "queue", "doc")
    num_buckets = ordering.slice_count(state) // len(free_capacities) + 1
    requests = state.filter(F.isnotnull("target")).withColumn(
        "lane", F.floor(tiebreaker * num_buckets)
    )
    quotas = _compute_move_quotas(
        requests.groupBy(*_LANE_KEY_COLUMNS).agg(F.sum("weight").alias("demand")),
        free_capacities,
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*_LANE_KEY_COLUMNS).orderBy(tiebreaker, "doc")
    )
    new_shard = F.when(cumulative_weight <= F.col("quota"), F.col("target")).otherwise(
        F.col("shard")
    )
    # Use a sort-merge join: broadcasting the requests would leave the result partitioned like the
    # quotas, by target only.
    with_quotas = requests.join(quotas.hint("merge"), _LANE_KEY_COLUMNS)
    updated = with_quotas.select("doc", "weight", new_shard.alias("shard"))
    return updated.union(
        state.filter(F.isnull("target")).select("doc", "weight", "shard")
    )


def _compute_move_quotas(
    bucket_demand: DataFrame, free_capacities: list[int]
) -> DataFrame:
    """Compute each request bucket's ``quota`` from its ``demand``.

    Two shards can swap up to the smaller of their demands for each other. Beyond that, a shard's
    free capacity is allocated to the highest-gain requests.
    """

    def allocate(requested: Column, available: Column, window: WindowSpec) -> Column:
        prior_demand = (
            F.sum(requested).over(window.orderBy(F.desc("gain"), "shard", "lane"))
            - requested
        )
        return F.least(requested, F.greatest(available - prior_demand, F.lit(0)))

    demand = F.col("demand")
    exchanged = F.col("exchanged")
    pair_window = Window.partitionBy("pair")
    direction_window = Window.partitionBy("pair", "shard")
    forward_demand = F.sum(
        F.when(F.col("shard") < F.col("target"), demand).otherwise(0)
    ).over(pair_window)
    target_capacity = nested_literal(free_capacities, "array<bigint>")[F.col("target")]
    extra_quota = allocate(
        demand - exchanged, target_capacity, Window.partitionBy("target")
    )
    return (
        bucket_demand.withColumn("pair", F.sort_array(F.array("shard", "target")))
        .withColumn(
            "mutual",
            F.least(forward_demand, F.sum(demand).over(pair_window) - forward_demand),
        )
        .withColumn("exchanged", allocate(demand, F.col("mutual"), direction_window))
        .select(*_LANE_KEY_COLUMNS, (exchanged + extra_quota).alias("quota"))
    )


def _finalize_assignments(
    entries: DataFrame,
    placement: DataFrame,
    capacities: list[int],
    seed: int,
    materialize_fn: _MaterializeFn,
) -> DataFrame:
    """Assign each entry its node's ``shard``, packing unassigned entries into the free capacity.

    Unassigned entries are bucketed by cumulative weight. A node's entries are contiguous in the
    sort order, so at most one node is split at each shard boundary.
    """
    placement, free_capacities = _trim_overfull_shards(
        placement, capacities, seed, materialize_fn
    )
    node_shards = placement.select("node", "shard")
    joined = materialize_fn(join_salted(entries, node_shards, "node", "left"), "placed")
    assigned = joined.filter(F.isnotnull("shard"))
    unassigned = joined.filter(F.isnull("shard"))

    # Large nodes sort first. Each slice holds either part of one large node or many small nodes.
    num_slices = ordering.slice_count(joined)
    large_nodes = find_large_groups(unassigned, ["node"])
    node_order = uniform(seed, "line", "node") - (
        large_nodes.contain.cast("int") if large_nodes else 0
    )
    keyed = unassigned.withColumns(
        {"turn": node_order, "draw": uniform(seed, "settle", *_ENTRY_COLUMNS)}
    )
    large_node_slice = F.array("turn", F.floor(F.col("draw") * num_slices))
    slice_key = F.when(F.col("turn") < 0, large_node_slice).otherwise(
        F.array(F.floor(F.col("turn") * num_slices))
    )
    sort_columns = ["turn", "draw", *_ENTRY_COLUMNS]
    cumulative_weight = ordering.running_sum("weight")
    with_offsets = ordering.with_running_aggregates(
        keyed, [], sort_columns, slice_key, end=cumulative_weight
    )
    midpoint = F.col("end") - F.ceil(F.col("weight") / 2)
    shard = ordering.bucket_index(midpoint, list(running_totals(free_capacities[:-1])))
    return assigned.select(*_ENTRY_COLUMNS, "shard").union(
        with_offsets.select(*_ENTRY_COLUMNS, shard)
    )


def _trim_overfull_shards(
    placement: DataFrame,
    capacities: list[int],
    seed: int,
    materialize_fn: _MaterializeFn,
) -> tuple[DataFrame, list[int]]:
    """Evict overfull shards' least connected nodes and return the placement and free capacities."""
    free_capacities = _remaining_capacities(
        capacities, dict(placement.groupBy("shard").sum("weight").collect())
    )
    if min(free_capacities) >= 0:
        return placement, free_capacities
    ranked = placement.withColumn(
        "rank", uniform(seed, "trim", "node") - F.col("attached")
    )
    slices = ordering.slice_large_groups(ranked, ["shard"], "rank")
    load = ordering.running_sum("weight")
    loads = ordering.with_running_aggregates(
        ranked, ["shard"], ["rank", "node"], slices, load=load
    )
    retained = loads.filter(
        F.col("load") <= nested_literal(capacities, "array<bigint>")[F.col("shard")]
    )
    return _trim_overfull_shards(
        materialize_fn(retained.select(*placement.columns), "trimmed"),
        capacities,
        seed,
        materialize_fn,
    )


def _remaining_capacities(
    capacities: list[int], loads: dict[int | None, int]
) -> list[int]:
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]
