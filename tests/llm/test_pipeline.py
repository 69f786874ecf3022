"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from radiolake.llm.documents import read_table
from radiolake.sources.tables import materialize
from tests.llm import corpora, slow
from tests.support.compare import collect_rows


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(8)
    benchmark_text = corpora.random_text(rng, 30)
    long_text = corpora.random_text(rng, 3_000)
    clean = [corpora.random_text(rng, rng.randint(20, 60)) for _ in range(200)] + [
        long_text,
        None,
    ]
    toxic = [
        f"{corpora.random_text(rng, 30)} {rng.choice(corpora.TOXIC_WORDS)}"
        for _ in range(80)
    ]
    duplicates = [clean[0], clean[0], f"{long_text} more", ""]
    contaminated = [f"{corpora.random_text(rng, 40)} {benchmark_text}"]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "abc"[doc_id % 3],
            "n_chars": None,
        }
        for doc_id, text in enumerate(clean + toxic + duplicates + contaminated)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= len(clean))}
        for doc_id in range(40, len(clean) + 60)
    ]
    corpus = corpora.write_corpus(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    docs, outputs = read_table(spark, corpus), []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus), name)
        outputs.append(sorted(collect_rows(docs), key=lambda row: row["doc_id"]))
    non_toxic, deduplicated, decontaminated, mixed, sharded = outputs

    assert non_toxic == [row for row in documents if row["text"] not in toxic]
    assert deduplicated == documents[: len(clean)] + documents[-1:]
    assert decontaminated == documents[: len(clean)]
    available_words = Counter()
    sampled_words = Counter()
    for rows, word_counts in (
        (decontaminated, available_words),
        (mixed, sampled_words),
    ):
        for row in rows:
            word_counts[row["source"]] += len(slow.split_on_whitespace(row["text"]))
    targets = slow.compute_mixture_targets(
        available_words, {"a": 1, "b": 2, "c": 3}, available_words.total(), max_epochs=3
    )
    assert [sampled_words["a"], sampled_words["b"]] == pytest.approx(
        [targets["a"], targets["b"]], abs=60
    )
    assert all(row in decontaminated for row in mixed)
    assert [{name: row[name] for name in mixed[0]} for row in sharded] == mixed
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(mixed)
    doc_shard_pairs = {(row["doc_id"], row["shard"]) for row in sharded}
    assert (
        len(doc_shard_pairs)
        < len({row["doc_id"] for row in sharded}) + 10
        < len(sharded)
    )


def test_stages_filter_rows_regardless_of_id_length_or_extra_columns(spark, tmp_path):
    rng = random.Random(9)
    benchmark_text = corpora.random_text(rng, 30)
    long_text = corpora.random_text(rng, 30_000)
    labelled = [
        (doc_id, f"{corpora.random_text(rng, 30)} {'dolt' * (doc_id % 3 == 0)}")
        for doc_id in range(150)
    ]
    clean = [
        (rng.choice([None, 500]), corpora.random_text(rng, 30)) for _ in range(50)
    ] + [(None, long_text)]
    toxic = [(None, "you dolt"), (500, "dolt")]
    contaminated = [(None, benchmark_text)]
    rows = labelled + clean + toxic + contaminated + clean[:5]
    corpus = corpora.write_corpus(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        labels=[
            {"doc_id": doc_id, "toxic": int("dolt" in text)}
            for doc_id, text in labelled
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    extra_columns = "row doc score threshold rejected fingerprint hits size copies ring node a.b".split()
    docs = read_table(spark, corpus).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )
    outputs = []
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus), name)
        result = collect_rows(docs)
        assert all(row[column] == column for row in result for column in extra_columns)
        outputs.append(Counter((row["doc_id"], row["text"]) for row in result))

    non_toxic = [row for row in rows if "dolt" not in row[1]]
    decontaminated = Counter(set(non_toxic) - set(contaminated))
    assert outputs == [
        Counter(non_toxic),
        Counter(set(non_toxic)),
        decontaminated,
        decontaminated,
        decontaminated,
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == [*corpora.SCHEMAS["documents"].names, "shard", "slot"]
    assert result.isEmpty()
