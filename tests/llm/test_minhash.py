import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from radiolake.llm import graphs, minhash, queries
from radiolake.llm.kernels import shingles
from radiolake.llm.minhash import Matching
from radiolake.operators.arrow import map_groups
from radiolake.sources.tables import materialize
from tests.llm import corpora, slow
from tests.support.compare import assert_same_rows, collect_rows


def shingle_set(text: str | None, width: int) -> set:
    words = slow.split_on_whitespace(slow.lower_ascii(text))
    return set(slow.windows(words, min(width, len(words)))) if words else set()


def brute_force_clusters(
    texts: dict[int, str | None], width: int, min_percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= min_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    roots = slow.components(shingle_sets, edges)
    return [
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "the", f"new{rng.random()}"])
    return " ".join(words)


@pytest.fixture
def stored(monkeypatch) -> dict[str, list]:
    """Capture the tables materialized by the MinHash operator, keyed by purpose."""
    tables = defaultdict(list)

    def materialize_spy(df, purpose: str):
        tables[purpose].append(materialize(df, purpose))
        return tables[purpose][-1]

    monkeypatch.setattr(minhash, "materialize", materialize_spy)
    return tables


def test_report_matches_brute_force_and_sql_definition(spark, corpus, documents):
    rows = collect_rows(queries.similar_text_components(spark, corpus))
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in documents}, 4
    )
    assert_same_rows(
        rows, [(doc_id, size, root, doc_id == root) for doc_id, size, root in expected]
    )
    assert not all(row["kept"] for row in rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        sql_result = connection.sql(
            queries.get_report_sql(queries.similar_text_components)
        )
        assert_same_rows(rows, sql_result.to_arrow_table().to_pylist())


def test_chains_and_sparse_clusters_stay_connected_across_tiles(make_docs):
    rng = random.Random(4)
    original = corpora.random_text(rng, 120)
    chain = [corpora.random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(300)
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)), 5)
    assert 20 < len({root for _, _, root in expected}) < 300
    groups = minhash.find_near_duplicate_groups(
        make_docs(texts), Matching(tile_shingles=15_000)
    )
    assert_same_rows(groups, expected)


def test_threshold_is_inclusive_and_rows_are_matched_by_text(make_docs):
    rows = [
        (1, "a b c d e"),
        (2, "A b\tc\nd"),
        (3, "p q r s"),
        (4, "p q r"),
        (2, "A b\tc\nd"),
    ]
    rows += [(4, "z y"), (None, "y z y"), (None, "k"), (8, None), (9, " "), (9, " ")]
    docs = make_docs(rows)
    config = Matching(shingle_words=1)
    assert_same_rows(
        minhash.find_near_duplicate_groups(docs, config),
        [(1, 5, 1), (2, 4, 1), (3, 4, 3), (4, 3, 4), (2, 4, 1)]
        + [(4, 2, 4), (None, 2, 4), (None, 1, None), (8, 0, 8), (9, 0, 9), (9, 0, 9)],
    )
    expected = [rows[i] for i in (0, 2, 3, 5, 7, 8, 9)]
    assert_same_rows(minhash.drop_near_duplicates(docs, config), expected)


def test_large_cluster_and_shared_passage_need_one_comparison_per_text(
    make_docs, stored
):
    rng = random.Random(6)
    original = corpora.random_text(rng, 200)
    passage = corpora.random_text(rng, 70)
    duplicates = [original] * 100 + [f"{original} {i}" for i in range(400)]
    texts = duplicates + [
        f"{passage} {corpora.random_text(rng, 30)}" for _ in range(500)
    ]
    rows = collect_rows(minhash.find_near_duplicate_groups(make_docs(texts)))
    assert all(
        row["component_id"] == (row["doc_id"] >= 500) * row["doc_id"] for row in rows
    )
    assert stored["suspect-texts"][0].count() > 800
    assert [table.count() for table in stored["seats"]] == [401, 0]


def test_skewed_cluster_is_split_even_if_it_fits_in_one_tile(make_docs, monkeypatch):
    original = corpora.random_text(random.Random(7), 60)
    tile_sizes = []

    def map_groups_spy(df, tile_keys, *args):
        tile_sizes.extend(
            row["count"] for row in df.groupBy(*tile_keys).count().collect()
        )
        return map_groups(df, tile_keys, *args)

    monkeypatch.setattr(minhash, "map_groups", map_groups_spy)
    groups = minhash.find_near_duplicate_groups(
        make_docs([f"{original} {i}" for i in range(800)])
    )
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 800)])
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 900


def test_lsh_miss_rate_matches_prediction():
    assert Matching().miss_rate(0.8) < 1e-6
    config = Matching(collections=6)
    rng = np.random.default_rng(0)
    multipliers = rng.integers(2**64, size=(6, config.minhashes), dtype="u8") | 1
    misses = 0
    for trial in range(2_000):
        words = [b"%d-%d" % (trial, i) for i in range(50)]
        shingle_sets = shingles.shingle_sets(
            1, [b" ".join(words[:45]), b" ".join(words[5:])]
        )
        left, right = (
            shingles.sketch(multipliers, doc_shingles)[2]
            for doc_shingles in shingle_sets
        )
        misses += np.count_nonzero(left == right) < 2
    assert misses / 2_000 == pytest.approx(config.miss_rate(0.8), abs=0.02)


def test_salted_join_distributes_hot_key_and_preserves_duplicates(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 30)
    monkeypatch.setattr(graphs, "_REPEATS_AT_ONCE", 7)
    df = spark.range(1_000).selectExpr(
        "least(id, 970) as id", "if(id < 5, null, 'k') as key"
    )
    lookup = spark.createDataFrame([("k", 1), ("unused", 2)], "key string, value int")
    joined = graphs.join_salted(df, lookup, "key", "left")
    rows = collect_rows(joined.withColumn("task", F.spark_partition_id()))
    expected = [(min(i, 970), None if i < 5 else 1) for i in range(1_000)]
    assert sorted((row["id"], row["value"]) for row in rows) == expected
    assert max(Counter(row["task"] for row in rows).values()) < 400


def test_rejects_invalid_config():
    for settings in ({"shingle_words": 0}, {"min_percent": 0}, {"collections": 65}):
        with pytest.raises(ValueError):
            Matching(**settings)
