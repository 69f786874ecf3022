"""Test every operator on empty input, duplicate and null rows, and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from radiolake.llm import (
    decontamination,
    license_scan,
    line_dedup,
    minhash,
    mixing,
    passages,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from radiolake.llm.kernels.convnet import NetworkConfig
from tests.support.compare import collect_rows

NATIVE_OPERATORS = {
    "lines": line_dedup.remove_repeated_lines,
    "secrets": lambda docs: secret_scan.scan_secrets(
        docs,
        secret_scan.fit_models(secret_scan.generate_training_samples(docs, size=10)),
    ),
    "shards": lambda docs: sharding.assign_shards(
        docs, sharding.build_edges_by_key(docs), rounds=1
    ),
    "mix": lambda docs: mixing.mix_sources(docs, mixing.cyclic_weights(docs)),
    "licenses": license_scan.scan_licenses,
}
OPERATORS = NATIVE_OPERATORS | {
    "simhash": simhash.drop_near_duplicates,
    "minhash": minhash.drop_near_duplicates,
    "toxicity": lambda docs: toxicity.drop_toxic(
        docs,
        docs.withColumn("toxic", F.lit(0)),
        toxicity.TrainingConfig(design=NetworkConfig(buckets=64)),
    ),
    "benchmark": lambda docs: decontamination.find_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "quality": quality.check_repetition,
    "passages": passages.remove_repeated_passages,
}
# Column names the operators use internally, plus some that require quoting.
INTERNAL_COLUMN_NAMES = (
    "row doc version weight draw end count found cut _listed _slice a.b `q x".split()
)
OUTPUT_COLUMN_NAMES = "n_lines secrets SHARD size score n_words kept removed".split()


@pytest.fixture
def odd_docs(spark):
    long_text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, long_text, "en", "s"),
        (1, long_text, "en", "s"),
        (2, long_text, None, None),
        (None,) * 4,
    ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, lang string, source string"
    )
    names = INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    extra_columns = [F.create_map(F.lit(name), "doc_id").alias(name) for name in names]
    return docs.select("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = collect_rows(result)
    expected = [1, None] if name in ("simhash", "minhash") else [1, 1, 2, None]
    assert Counter(row["doc_id"] for row in rows) == Counter(expected)
    assert all(
        row[column] == [(column, row["doc_id"])]
        for row in rows
        for column in INTERNAL_COLUMN_NAMES
    )
    if name in NATIVE_OPERATORS:
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_returns_no_rows(odd_docs, name):
    assert collect_rows(OPERATORS[name](odd_docs.limit(0))) == []
