import random

import numpy as np
import pyarrow as pa
import pytest

from radiolake.llm import graphs, queries, simhash
from radiolake.llm.kernels import vantage
from tests.llm import slow
from tests.llm.corpora import random_text
from tests.support.compare import assert_same_rows


def test_report_matches_all_pairs_comparison(spark, corpus, documents):
    hashes = {row["doc_id"]: slow.simhash(row["text"]) for row in documents}
    roots = slow.hamming_components(hashes, 4)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in hashes.items()
    ]
    assert_same_rows(queries.near_duplicate_components(spark, corpus), expected)


@pytest.mark.parametrize("distance", [3, 4])
def test_finds_near_duplicates_across_shards(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value: int, n_flips: int, bits=range(64)) -> int:
        return value ^ sum(2**bit for bit in rng.sample(bits, n_flips))

    values = [rng.getrandbits(64) for _ in range(3_000)]
    values += [flip_bits(value, rng.randint(0, 6)) for value in values]
    values += [flip_bits(values[0], rng.randint(1, 5)) for _ in range(1_500)]
    values += [flip_bits(values[1], 10, range(44, 64)) for _ in range(1_500)]
    for _ in range(200):
        values.append(flip_bits(values[-1], distance))
    rng.shuffle(values)
    signed = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(values)), "fingerprint": signed})
    )
    groups = simhash.group_fingerprints(fingerprints_df, distance, shard_points=700)
    actual = dict(groups.select("doc_id", "component_id").collect())
    assert actual == slow.hamming_components(dict(enumerate(values)), distance)


def test_vantage_point_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, dtype=np.uint64)
    bounds = [
        vantage.HammingBound(2**22 - 1, 1),
        vantage.HammingBound(vantage.ALL_BITS, 4),
    ]
    leaves = list(
        vantage.route_to_leaves(
            vantage.build_tree(points, bounds, 256), points, resident=True
        )
    )
    assert sum(is_resident.sum() for _, _, is_resident in leaves) == len(points)
    n_comparisons = sum(
        len(routed_points) * is_resident.sum()
        for _, routed_points, is_resident in leaves
    )
    assert n_comparisons < 0.02 * len(points) ** 2


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(100, 1_100)),
        (7_000, 7_000),
    ]
    actual = dict(
        graphs.connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    roots = slow.components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_graph_excludes_duplicates_unless_their_id_connects_two_groups(
    spark, monkeypatch
):
    edge_counts = []

    def spy_connected_components(edges):
        edge_counts.append(edges.distinct().count())
        return graphs.connected_components(edges)

    monkeypatch.setattr(simhash, "connected_components", spy_connected_components)
    hash_a = 0xFFFF
    hash_b = 0xFFFF << 16
    hash_c = 0xFFFF << 32
    connected_rows = [(doc_id, hash_a) for doc_id in range(10, 500)] + [
        (doc_id, hash_b) for doc_id in range(499, 900)
    ]
    connected_rows += [(3, hash_b + 1), (None, hash_a)]
    disjoint_rows = [(doc_id, hash_c) for doc_id in range(900, 1_000)]
    fingerprints_df = spark.createDataFrame(
        connected_rows + disjoint_rows, "doc_id bigint, fingerprint bigint"
    )
    expected = [(*row, 3) for row in connected_rows] + [
        (*row, 900) for row in disjoint_rows
    ]
    assert_same_rows(simhash.group_fingerprints(fingerprints_df), expected)
    assert edge_counts == [3]


def test_keeps_one_row_per_near_duplicate_group(make_docs):
    rng = random.Random(6)
    long_text = random_text(rng, 3_000)
    text_a = random_text(rng, 50)
    text_b = random_text(rng, 50)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (9, long_text.upper().replace("É", "é").replace("Ö", "ö")),
    ]
    rows += [
        (4, text_a),
        (4, text_a),
        (5, None),
        (6, ""),
        (None, text_b),
        (None, text_b),
    ]
    assert_same_rows(
        simhash.drop_near_duplicates(make_docs(rows)),
        [(3, long_text + " more"), (4, text_a), (5, None), (None, text_b)],
    )
