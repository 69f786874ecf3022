import hashlib
import random

import duckdb
import pytest

from radiolake.llm import decontamination, queries
from radiolake.llm.decontamination import drop_contaminated, find_contamination
from radiolake.sources.tables import materialize
from tests.llm import corpora, slow
from tests.support.compare import assert_same_rows


def test_report_matches_brute_force(spark, corpus, documents):
    ngram_index = slow.index_benchmark_ngrams(
        corpora.read_rows(corpus, "benchmark"), 13
    )
    expected = []
    lengths = set(map(len, ngram_index))
    for row in documents:
        hit_positions, item_ids = slow.contamination(row["text"], ngram_index, lengths)
        n_words = len(slow.normalize_and_tokenize(row["text"]))
        serialized_ids = ",".join(item_ids).encode()
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        digest = hashlib.sha256(serialized_ids).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                contaminated,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, corpus), expected)


def test_report_matches_sql_definition(spark, corpus):
    report = queries.benchmark_contamination
    with duckdb.connect() as connection:
        for table in corpora.SCHEMAS:
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = (
            connection.sql(queries.get_report_sql(report)).to_arrow_table().to_pylist()
        )
    assert_same_rows(report(spark, corpus), expected)


@pytest.mark.parametrize("part_bytes", [2**20, 600])
def test_finds_overlapping_variable_length_patterns_for_any_part_size(
    spark, make_docs, part_bytes
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 400))) for _ in range(60)] + [
        "z",
        "y z",
    ]
    items = [
        {"item_id": i, "text": "-".join(rng.choices("ABC", k=4 + i))} for i in range(25)
    ]
    items += [{"item_id": 100, "text": "z"}, {"item_id": 100, "text": "y z"}]
    ngram_index = slow.index_benchmark_ngrams(items, 8)
    expected = []
    for doc_id, text in enumerate(texts):
        hit_positions, item_ids = slow.contamination(
            text, ngram_index, set(map(len, ngram_index))
        )
        expected.append((doc_id, slow.positions_to_spans(hit_positions), item_ids))
    result = find_contamination(
        make_docs(texts), spark.createDataFrame(items), 8, 5, part_bytes
    )
    rows = (
        result.select("doc_id", "hits", "items").orderBy("doc_id").toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == expected


def test_drops_documents_at_five_percent_overlap(spark, make_docs):
    benchmark = spark.createDataFrame(
        [(None, "Key phrase")], "item_id bigint, text string"
    )
    at_limit = "key phrase" + " w" * 38
    below_limit = "key phrase" + " w" * 39
    rows = [
        (1, at_limit),
        (2, below_limit),
        (2, below_limit),
        (None, None),
        (3, "key"),
        (4, "phrase"),
    ]
    assert_same_rows(drop_contaminated(make_docs(rows), benchmark), rows[1:])
    assert_same_rows(drop_contaminated(make_docs(rows), benchmark.limit(0)), rows)


def test_additional_benchmark_parts_materialize_only_hits(
    spark, make_docs, monkeypatch
):
    materialized = []

    def materialize_spy(df, purpose: str):
        materialized.append(materialize(df, purpose))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark = spark.range(5).selectExpr("id as item_id", "concat('item', id) as text")
    rows = [
        (1, "item0 item3" + " w" * 38),
        (1, "item0" + " w" * 39),
        (None, "clean"),
        (2, None),
    ]
    assert_same_rows(
        drop_contaminated(make_docs(rows), benchmark, part_bytes=1), rows[1:]
    )
    assert [table.count() for table in materialized] == [2, 0, 0, 1, 2]
    assert all(
        table.columns[2:] in (["hits", "items"], ["earlier"]) for table in materialized
    )
    monkeypatch.setattr(decontamination, "MAX_TABLE_BYTES", 1_000)
    with pytest.raises(ValueError, match="too large"):
        drop_contaminated(make_docs(rows), benchmark)
