"""Data skew tests: hot keys are distributed across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from radiolake.llm import line_dedup, mixing, passages, queries, sharding
from radiolake.operators import skew
from radiolake.sources.tables import materialize
from tests.llm import corpora, slow
from tests.support.compare import collect_by_key, collect_rows

PASSAGE = " ".join(f"word{i}" for i in range(51))
TEXTS = [
    PASSAGE if i % 3 else f"the same first half of a line, then {i * 37:04d}"
    for i in range(150)
]


@pytest.fixture
def report(spark, tmp_path, monkeypatch, configure):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    documents = [
        {"doc_id": i, "text": text, "source": "one"} for i, text in enumerate(TEXTS)
    ]
    corpus = corpora.write_corpus(tmp_path, documents=documents)

    def collect_column(query, column: str) -> list:
        rows = collect_by_key(query(spark, corpus), "doc_id")
        return [rows[doc_id][column] for doc_id in range(len(TEXTS))]

    return collect_column


def test_line_dedup_with_hot_keys(report):
    assert report(queries.deduplicated_lines, "removed_lines") == slow.removed_lines(
        TEXTS, 1
    )


def test_passage_dedup_with_hot_keys(report):
    expected = [removed for _, removed in slow.find_repeated_passages(TEXTS, 50)]
    assert report(queries.deduplicated_passages, "removed") == expected


def test_simhash_components_with_hot_keys(report):
    roots = slow.hamming_components(dict(enumerate(map(slow.simhash, TEXTS))), 4)
    assert report(queries.near_duplicate_components, "component_id") == list(
        roots.values()
    )


@pytest.fixture
def crowded_docs(spark, monkeypatch, configure):
    """Return 1,200 three-word documents, half of them identical rows with a null doc_id."""
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(1_200, numPartitions=3).selectExpr(
        "if(id % 2 = 0, null, id) as doc_id",
        "'one two three' as text",
        "if(id % 4 = 1, 'b', 'a') as source",
        "map('k', id % 2) as `a.b`",
    )


def max_rows_per_task(rows: list[dict]) -> int:
    return max(Counter(row["task"] for row in rows if row["doc_id"] is None).values())


def test_slot_assignment_distributes_duplicate_rows_across_tasks(crowded_docs):
    edges = crowded_docs.select("doc_id", F.col("doc_id").alias("neighbour"))
    sharded = sharding.assign_shards(crowded_docs, edges, shards=4)
    rows = collect_rows(sharded.withColumn("task", F.spark_partition_id()))
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [divmod(i, 300) for i in range(1_200)]
    assert (
        max(Counter(row["shard"] for row in rows if row["doc_id"] is None).values())
        == 300
    )
    assert max_rows_per_task(rows) < 200


def test_mixing_distributes_duplicate_rows_independently_of_input_partitioning(
    crowded_docs,
):
    def mix_and_collect(docs) -> list[dict]:
        result = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
        return collect_rows(result.withColumn("task", F.spark_partition_id()))

    rows = mix_and_collect(crowded_docs)
    sampled_words = Counter()
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    assert len(rows) == 1_200 and sampled_words == {"a": 1_200, "b": 2_400}
    assert max_rows_per_task(rows) < 200
    assert sorted(map(str, mix_and_collect(crowded_docs.repartition(5)))) == sorted(
        map(str, rows)
    )


def test_moves_to_hot_shard_are_prioritized_by_gain_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    # 1,000 documents in shard 0 target shard 1, which has 100 free slots and 200 outbound requests.
    move_requests = spark.range(1_200).selectExpr(
        "id as doc",
        "1L as weight",
        "int(id >= 1000) as shard",
        "int(id < 1000) as target",
        "id % 4 as gain",
    )

    def collect_moved_ids(num_partitions: int) -> set[int]:
        configure("spark.sql.shuffle.partitions", num_partitions)
        placement = sharding._apply_move_requests(move_requests, [0, 100], seed=0)
        rows = collect_rows(placement.withColumn("task", F.spark_partition_id()))
        assert max(Counter(row["task"] for row in rows).values()) < 300
        return {row["doc"] for row in rows if row["shard"] == 1}

    moved_ids = collect_moved_ids(8)
    assert len(moved_ids) == 300 and set(range(3, 1_000, 4)) < moved_ids
    assert all(doc_id < 1_000 and doc_id % 4 >= 2 for doc_id in moved_ids)
    assert collect_moved_ids(31) == moved_ids


def test_hub_neighbours_are_colocated_up_to_shard_capacity(report):
    shards = report(queries.shard_assignment, "shard")
    assert {text for text, shard in zip(TEXTS, shards) if shard == shards[1]} == {
        PASSAGE
    }
    assert set(Counter(shards).values()) == {9, 10}


@pytest.fixture
def stored(monkeypatch) -> dict:
    """Capture the tables materialized by line and passage deduplication, keyed by purpose."""
    tables = {}

    def materialize_spy(df, purpose: str):
        tables[purpose] = materialize(df, purpose)
        return tables[purpose]

    for module in (line_dedup, passages):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return tables


def test_lines_of_duplicate_rows_are_compared_once(make_docs, stored):
    docs = make_docs([(7, "the same line\nthe same lime")] * 100)
    rows = collect_rows(line_dedup.remove_repeated_lines(docs))
    assert [row["text"] for row in rows] == ["the same line"] * 100
    assert stored["suspect-lines"].count() == 2


def test_anchors_of_duplicate_rows_are_emitted_once(make_docs, stored):
    docs = make_docs([(1, PASSAGE)] + [(7, PASSAGE)] * 100)
    rows = collect_rows(passages.remove_repeated_passages(docs))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == {
        (1, PASSAGE): 1,
        (7, ""): 100,
    }
    anchors_by_doc = collect_by_key(stored["shared-anchors"], "doc")
    assert len(anchors_by_doc[7]["anchors"]) == len(anchors_by_doc[1]["anchors"])
