import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from radiolake.llm import queries, sharding
from radiolake.operators import skew
from tests.support.compare import collect_by_key, collect_rows


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_report_balances_shards_and_colocates_duplicates(spark, corpus, documents):
    rows = collect_by_key(queries.shard_assignment(spark, corpus), "doc_id")
    shards_by_text = defaultdict(set)
    assert len(rows) == len(documents)
    assert_balanced_and_contiguous(list(rows.values()), 16)
    for document in documents:
        row = rows[document["doc_id"]]
        text = document["text"]
        assert (row["size"], row["law"]) == (len((text or "").encode()) + 1, "rows")
        assert row["text_crc32"] == zlib.crc32((text or "").encode())
        assert row["grown_shard"] is None
        shards_by_text[text].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_builds_edges_by_longest_line(make_docs):
    docs = make_docs(
        ["a\nshared passage", "shared passage\nb", "a", None, None, "shared passage"]
    )
    assert sorted(
        sharding.build_edges_by_key(docs, sharding.longest_line()).collect()
    ) == [(1, 0), (5, 0)]


def test_finds_communities_when_shards_are_at_capacity(spark, make_docs):
    rng = random.Random(1)
    edges = [
        (node, rng.randrange(10) * 40 + node % 40)
        for node in range(400)
        for _ in range(5)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (3, None), (5, 9_999)], "one bigint, other bigint"
    )
    rows = collect_by_key(
        sharding.assign_shards(make_docs(["t"] * 400), edges_df, 4, rounds=5), "doc_id"
    )
    assert_balanced_and_contiguous(list(rows.values()), 4)
    # A random assignment would cut two thirds of these edges.
    assert sum(rows[a]["shard"] != rows[b]["shard"] for a, b in edges) < 0.2 * len(
        edges
    )


def test_splits_oversized_group_and_assigns_slots_to_null_and_duplicate_ids(
    make_docs, output
):
    input_rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id)) for doc_id in range(300)
    ]
    input_rows += [
        (1, "1"),
        (1, "1"),
        (1, "other"),
        (None, "a"),
        (None, None),
        (None, None),
    ]
    docs = make_docs(input_rows)
    sharded = sharding.assign_shards(
        docs, sharding.build_edges_by_key(docs), shards=8, rounds=1
    )
    rows = collect_rows(sharding.write_shards(sharded, output))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert_balanced_and_contiguous(rows, 8)
    shards_by_id = {
        doc_id: {row["shard"] for row in rows if row["doc_id"] == doc_id}
        for doc_id in (0, 1, None)
    }
    assert [len(shards) for shards in shards_by_id.values()] == [1, 1, 1]
    # The oversized group fills the shard that holds its first document.
    colocated_rows = [
        row
        for row in rows
        if row["shard"] in shards_by_id[0] and row["doc_id"] not in shards_by_id
    ]
    assert {row["text"] for row in colocated_rows} == {"hot"}
    assert (
        len(
            [
                name
                for name in (output / "version=1").names()
                if name.startswith("shard=")
            ]
        )
        == 8
    )


def test_balances_weights_regardless_of_partitioning(make_docs):
    rng = random.Random(2)
    docs = make_docs(
        [None, *(str(i % 350) * rng.choice([1, 1, 30]) for i in range(400))]
    )
    baseline, repartitioned = (
        collect_by_key(
            sharding.assign_shards(
                df, sharding.build_edges_by_key(df), 5, F.length("text"), 1
            ),
            "doc_id",
        )
        for df in (docs, docs.repartition(7))
    )
    assert baseline == repartitioned
    loads = Counter()
    for row in baseline.values():
        loads[row["shard"]] += len(row["text"] or " ")
    assert all(abs(loads[shard] - loads.total() / 5) <= 90 for shard in range(5))


def test_all_duplicate_corpus_splits_at_most_one_group_per_shard_boundary(
    make_docs, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 100)
    rng = random.Random(3)
    docs = make_docs([str(min(rng.randrange(600), 399)) for _ in range(8_000)])
    edges_df = sharding.build_edges_by_key(docs, group=F.xxhash64("text"))
    rows = collect_rows(
        sharding.assign_shards(docs, edges_df, group=F.xxhash64("text"))
    )
    assert_balanced_and_contiguous(rows, 16)
    assert len({(row["text"], row["shard"]) for row in rows}) <= 400 + 15


def test_edge_cut_matches_brute_force_on_small_graph_with_spare_capacity(
    spark, make_docs
):
    edges = [
        pair for clique in ((0, 2, 4), (1, 3, 5, 6)) for pair in combinations(clique, 2)
    ]

    def count_cut_edges(partition: set[int]) -> int:
        return sum((src in partition) != (dst in partition) for src, dst in edges)

    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    rows = collect_rows(
        sharding.assign_shards(make_docs(["t"] * 14), edges_df, shards=2)
    )
    first_shard_ids = {row["doc_id"] for row in rows if row["shard"] == 0}
    assert len(first_shard_ids) == 7
    assert count_cut_edges(first_shard_ids) == min(
        count_cut_edges(set(partition)) for partition in combinations(range(14), 7)
    )
