import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from radiolake.llm import mixing, queries
from radiolake.operators import skew
from tests.llm import slow
from tests.support.compare import collect_by_key, collect_rows


def test_report_meets_capped_targets(spark, corpus, documents):
    rows = collect_by_key(queries.source_mix(spark, corpus), "doc_id")
    sizes = Counter()
    sampled_words = Counter()
    assert len(rows) == len(documents)
    for document in documents:
        sizes[document["source"]] += len(slow.split_on_whitespace(document["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = slow.compute_mixture_targets(sizes, weights, sizes.total(), max_epochs=3)
    for document in documents:
        row, source = rows[document["doc_id"]], document["source"]
        assert row["size"] == len(slow.split_on_whitespace(document["text"]))
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[source] += row["taken"]
    block_words = mixing.MixConfig().block_words
    assert all(
        abs(sampled_words[source] - target) <= block_words
        for source, target in targets.items()
    )


@pytest.mark.parametrize("blocks", [3, 1_000])
def test_quotas_match_sequential_sainte_lague_allocation(spark, blocks):
    votes = {
        "a": 53_000,
        "b": 24_000,
        "c": 23_000,
        "d": 23_000,
        "e": 8_000,
        "f": 70,
        "g": 1,
    }
    targets = spark.createDataFrame(
        [*votes.items(), ("none", 0)], "source string, target bigint"
    )
    quotas = collect_by_key(
        mixing.apportion_blocks(targets, blocks, shards=7), "source", "shard"
    )
    order = slow.sainte_lague(votes, blocks)
    for shard in range(7):
        expected = Counter(order[blocks * shard // 7 : blocks * (shard + 1) // 7])
        assert (
            Counter({source: quotas[source, shard]["quota"] for source in votes})
            == expected
        )


@pytest.fixture
def sources(spark):
    rng = random.Random(3)
    source_names = ["web"] * 200 + ["books"] * 30 + [None] * 5 + ["unlisted"] * 5
    rows = [
        (doc_id, "w " * rng.randint(1, 40), name)
        for doc_id, name in enumerate(source_names)
    ]
    rows += [rows[0], (None, "no id", "web"), (900, None, "web")]
    weights = [
        ("web", 2.0),
        ("books", 0.5),
        ("books", 0.5),
        (None, 5.0),
        ("absent", 9.0),
    ]
    return (
        spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
        spark.createDataFrame(weights, "source string, weight double"),
    )


def test_mixing_samples_words_evenly_and_balances_shards(sources):
    docs, weights = sources
    config = mixing.MixConfig(shards=4, block_words=8)
    rows = collect_rows(mixing.mix_sources(docs, weights, config))
    sample_counts, shard_sizes = {}, Counter()
    for row in rows:
        spans = [range(piece["start"], piece["end"]) for piece in row["pieces"]]
        counts = {
            sum(position in span for span in spans) for position in range(row["size"])
        }
        sample_counts.setdefault(row["source"], set()).update(counts)
        for piece, span in zip(row["pieces"], spans):
            shard_sizes[piece["shard"]] += len(span)
    assert sample_counts == {"web": {0, 1}, "books": {2, 3}, None: {3}, "unlisted": {0}}
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 16
    repartitioned_rows = collect_rows(
        mixing.mix_sources(docs.repartition(5), weights, config)
    )
    assert sorted(map(str, repartitioned_rows)) == sorted(map(str, rows))


def test_whole_document_mix_is_within_one_document_of_targets(sources):
    docs, weights = sources
    word_count = F.sum(F.regexp_count("text", F.lit(r"\S+")))
    sizes = dict(docs.groupBy("source").agg(word_count).collect())
    targets = slow.compute_mixture_targets(
        sizes, {"web": 2, "books": 1, None: 5}, sum(sizes.values()), 3
    )
    mixed = mixing.mix_whole_documents(docs, weights)
    assert mixed.columns == docs.columns
    sampled_words = dict(mixed.groupBy("source").agg(word_count).collect())
    assert sampled_words == pytest.approx(targets, abs=41)


@pytest.mark.parametrize("equal_rows", [0, 5_000])
def test_whole_document_mix_shuffles_only_to_disambiguate_duplicates(
    spark, sources, equal_rows
):
    docs, weights = sources
    docs = docs.union(spark.range(equal_rows).selectExpr("7L", "'w w'", "'books'"))
    expected_counts = Counter()
    for row in collect_rows(mixing.mix_sources(docs, weights)):
        expected_counts[row["doc_id"], row["text"], row["source"]] += row["copies"]
    mixed = mixing.mix_whole_documents(docs, weights)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in plan) == bool(equal_rows)
    assert Counter(map(tuple, mixed.collect())) == expected_counts


def test_meets_targets_with_highly_skewed_source_sizes(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 500)
    sizes = {f"host{i}": 30 + i % 7 * 45 for i in range(2_000)}
    sizes |= {"books": 10**9, "web": 3 * 10**12, None: 10**11}
    rows = [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, words bigint")
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    assert dict((weights_df := mixing.cyclic_weights(docs)).collect()) == weights
    mixed = mixing.mix_sources(docs, weights_df, size="words")
    targets = slow.compute_mixture_targets(
        sizes, weights, sum(sizes.values()), max_epochs=3
    )
    assert dict(mixed.select("source", "taken").collect()) == pytest.approx(
        targets, 1e-6, 2
    )
