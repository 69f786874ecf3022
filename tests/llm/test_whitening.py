import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiolake.llm import queries, whitening
from tests.llm import corpora
from tests.support.compare import collect_by_key, collect_rows

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def make_embedding_table(vectors: list) -> pa.Table:
    return pa.table([range(len(vectors)), vectors], SCHEMA)


def report(spark, directory, vectors: list) -> dict:
    pq.write_table(make_embedding_table(vectors), directory / "embeddings.parquet")
    return collect_by_key(
        queries.whitened_embeddings(spark, directory), "vec_id", "component"
    )


def on_grid(vector: list[float]) -> tuple[int, ...]:
    return tuple(math.floor(64 * value) + 1_000_000 for value in vector)


def assert_matches_direct_products(
    rows: dict, vectors: dict[int, tuple[int, ...]]
) -> None:
    distinct_vectors = np.array(sorted(set(vectors.values())))
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0).tolist()
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    components = range(1, min(16, len(sums)) + 1)
    assert set(rows) == {
        (vec_id, component) for vec_id in vectors for component in components
    }
    for component in components:
        component_rows = [rows[vec_id, component] for vec_id in vectors]
        centred = np.array(list(vectors.values())) - distinct_vectors.mean(axis=0)
        expected = (
            centred @ eigenvectors[:, -component] / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row["whitened"] for row in component_rows])
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-7
        )
        for row, vector in zip(component_rows, vectors.values()):
            assert row["n"] == n
            assert row["deviation"] == sum(
                (n * x - total) ** 2 for x, total in zip(vector, sums)
            )
            assert math.isclose(
                row["explained"], eigenvalues[-component] / eigenvalues.sum()
            )
            assert 0 < row["identity_error"] < 1e-10


def test_report_matches_numpy_reference(spark, data_dir):
    embeddings = corpora.read_rows(data_dir / "sf0.01", "embeddings")
    vectors = {
        row["vec_id"]: on_grid(row["embedding"])
        for row in embeddings
        if row["embedding"]
    }
    rows = collect_by_key(
        queries.whitened_embeddings(spark, data_dir / "sf0.01"), "vec_id", "component"
    )
    assert_matches_direct_products(rows, vectors)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    rng = random.Random(0)
    valid = [
        [rng.randint(-200, 200) / 128 * (dim + 1) for dim in range(5)]
        for _ in range(40)
    ]
    valid += [valid[0]] * 30 + [[value + 1 / 256 for value in valid[1]]]
    invalid = [
        [*valid[0][1:], value] for value in (None, math.nan, math.inf, -math.inf, 1e30)
    ]
    rows = report(spark, tmp_path, valid + invalid + [None, [], [1.0], [0.5] * 9])
    assert_matches_direct_products(rows, dict(enumerate(map(on_grid, valid))))
    assert rows[0, 1]["n"] == 40


def test_covariance_is_exact_beyond_64_bits_regardless_of_partitioning(spark):
    rng = random.Random(1)
    vectors = [[rng.randint(-(2**42), 2**42), 2**41 + i % 3, i % 7] for i in range(200)]
    sums = tuple(map(sum, zip(*vectors)))
    centred = [
        [x - Fraction(total, 200) for x, total in zip(vector, sums)]
        for vector in vectors
    ]
    expected = [
        [float(sum(x[i] * x[j] for x in centred) / 200) for j in range(3)]
        for i in range(3)
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<bigint>"
    )
    for n_partitions in (1, 7):
        assert (
            whitening.polarised_covariance(
                vectors_df.repartition(n_partitions), 200, sums
            ).tolist()
            == expected
        )


def test_overflowing_deviation_is_exact_in_operator_and_null_in_report(spark, tmp_path):
    vectors = [[2.0**30, 0.0], [-(2.0**30), 0.0]]
    assert {row["deviation"] for row in report(spark, tmp_path, vectors).values()} == {
        None
    }
    df = spark.createDataFrame(make_embedding_table(vectors))
    whitened = whitening.whiten(
        df, whitening.fit_whitening(whitening.distinct_vectors(df))
    )
    assert [row["deviation"] for row in collect_rows(whitened)] == [2**74] * 2


def test_zero_variance_components_are_null(spark, tmp_path):
    rows = report(spark, tmp_path, [[0.0, 1.0, 0.0], [1.0, 1.0, 1.0]])
    assert [rows[0, component]["whitened"] for component in (1, 2, 3)] == [
        pytest.approx(-1),
        None,
        None,
    ]
    assert [
        rows[1, component]["explained"] for component in (1, 2, 3)
    ] == pytest.approx([1, 0, 0])
    rows = report(spark, tmp_path, [[0.5, 0.25]] * 2).values()
    assert [(row["n"], row["deviation"], row["whitened"]) for row in rows] == [
        (1, 0, None)
    ] * 4


@pytest.mark.parametrize("vectors", [[], [None, [math.nan]]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    assert report(spark, tmp_path, vectors) == {}


def test_handles_tied_eigenvalues_null_ids_duplicates_and_column_collisions(spark):
    unit_vectors_df = spark.createDataFrame(
        make_embedding_table([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    )
    extra_columns = {name: F.lit(name) for name in ("x", "row", "a.b", "Whitened")}
    df = unit_vectors_df.union(unit_vectors_df.withColumn("vec_id", F.lit(None))).union(
        unit_vectors_df
    )
    df = df.withColumns(extra_columns)
    vectors = whitening.distinct_vectors(df)
    model = whitening.fit_whitening(vectors)
    assert model.explained.tolist() == [0.5, 0.5]
    assert whitening.identity_error(vectors, model) < 1e-12
    whitened = whitening.whiten(df, model)
    assert whitened.columns == [
        "vec_id",
        "embedding",
        "x",
        "row",
        "a.b",
        "deviation",
        "whitened",
    ]
    assert "Exchange" not in whitened._jdf.queryExecution().executedPlan().toString()
    norms = [
        math.hypot(*row["whitened"])
        for row in collect_rows(whitened)
        if row["x"] == "x"
    ]
    assert norms == pytest.approx([math.sqrt(2)] * 12)
