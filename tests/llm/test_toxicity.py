"""Tests for the toxicity classifier. The toxic examples are synthetic."""

import random
import zlib

import numpy as np
import pytest

from radiolake.llm import queries, toxicity
from radiolake.llm.kernels import convnet
from tests.llm import corpora
from tests.support.compare import collect_by_key, collect_rows

SMALL_DESIGN = convnet.NetworkConfig(buckets=2**14, min_steps=100)


def test_held_out_f1_exceeds_minimum(spark, data_dir):
    rows = collect_by_key(queries.toxicity_scores(spark, data_dir / "sf0.1"), "doc_id")
    assert len(rows) == len(corpora.read_rows(data_dir / "sf0.1", "documents"))
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["rejected"] == (row["score"] >= row["threshold"])
    labels = corpora.read_rows(data_dir / "sf0.1", "labels")
    labelled = [(rows[label["doc_id"]], label["toxic"]) for label in labels]
    held_out = [(row, label) for row, label in labelled if row["held_out"]]
    for column in ("predicted", "rejected"):
        true_positives = sum(row[column] and label for row, label in held_out)
        assert (
            2 * true_positives / sum(row[column] + label for row, label in held_out)
            > 0.9
        )


def test_scores_ignore_held_out_labels_and_other_columns(
    spark, awkward_corpus, tmp_path
):
    tables = corpora.build_edge_case_tables()
    baseline = collect_by_key(queries.toxicity_scores(spark, awkward_corpus), "doc_id")
    for label in tables["labels"]:
        if baseline[label["doc_id"]]["held_out"]:
            label["toxic"] = int(not label["toxic"])
    tables["documents"] = [
        row | {"lang": "xx", "source": "y"} for row in tables["documents"][::-1]
    ]
    altered_corpus = corpora.write_corpus(tmp_path, **tables)
    rescored = collect_by_key(queries.toxicity_scores(spark, altered_corpus), "doc_id")
    assert {doc_id: row["score"] for doc_id, row in baseline.items()} == {
        doc_id: row["score"] for doc_id, row in rescored.items()
    }
    assert baseline[0]["score"] == baseline[2]["score"] < 0.5


def test_learns_word_order_and_detects_phrase_anywhere_in_long_text():
    rng = random.Random(0)

    def make_text(phrase: str, offset: int) -> bytes:
        return f"{corpora.random_text(rng, offset)} {phrase} {corpora.random_text(rng, 6)}".encode()

    phrases = ["you dolt", "dolt you", "", ""] * 150
    labels = np.array([phrase == "you dolt" for phrase in phrases], int)
    config = convnet.NetworkConfig(buckets=2**16, min_steps=400)
    network = convnet.fit(
        [make_text(phrase, 6) for phrase in phrases], labels, config, seed=0
    )
    held_out = [
        make_text(phrase, offset)
        for offset in (9, 2**14 - 1)
        for phrase in ("you dolt", "dolt you")
    ]
    assert (convnet.predict(network, held_out) >= 0.5).tolist() == [
        True,
        False,
        True,
        False,
    ]


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.9),
        "fr": (0.7, 0.8),
        None: (0.05, 0.205),
        "rare": (0.8, 0.9),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
        for _ in range(3 if lang == "rare" else 20)
    ]
    scored_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        ["doc_id", "lang", "score", "toxic"],
    )
    assert dict(toxicity.calibrate(scored_df, scored_df).collect()) == {
        "en": 0.5,
        "fr": 0.71,
        None: 0.2,
    }


def test_handles_duplicate_rows_and_invalid_labels(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (None, None, None), (2, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (2, 7), (8, 1)], "doc_id long, toxic int"
    )
    screened = collect_rows(
        toxicity.screen_toxicity(
            docs, labels, toxicity.TrainingConfig(design=SMALL_DESIGN)
        )
    )
    assert [row["rejected"] for row in screened] == [False] * 4


def test_training_skips_oversized_texts_and_raises_if_that_empties_a_class(make_docs):
    rng = random.Random(1)
    texts = [f"{corpora.random_text(rng, 8)} {'dolt' * (i % 2)}" for i in range(120)]
    texts += [
        f"{corpora.random_text(rng, 2_000)} {'dolt' * (i % 2)}" for i in range(120)
    ]
    docs = make_docs(texts)
    config = toxicity.TrainingConfig(max_bytes_per_class=8_000, design=SMALL_DESIGN)
    labels = docs.selectExpr("doc_id", "doc_id % 2 as toxic")
    scores_with_long, scores_without_long = (
        convnet.predict(
            toxicity.fit_classifier(docs, train_labels, config), [b"ka dolt", b"ka lo"]
        )
        for train_labels in (labels, labels.filter("doc_id < 120"))
    )
    assert (
        scores_with_long.tolist() == scores_without_long.tolist()
        and scores_with_long[0] > 0.5 > scores_with_long[1]
    )
    with pytest.raises(ValueError, match="max_bytes_per_class"):
        toxicity.fit_classifier(
            docs, labels.filter("toxic = 0 or doc_id > 120"), config
        )


def random_network() -> convnet.Network:
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.5, shape) for shape in [(16, 3), (3, 4, 3), 4, 4, 1]]
    return convnet.Network(np.arange(16), *weights)


def reference_score(network: convnet.Network, text: bytes) -> float:
    buckets, _ = convnet._encode([text], 16, 3)
    word_vectors = network.embeddings[buckets].sum(axis=0)
    logit = network.output_bias[0]
    for filter_index, (bias, weight) in enumerate(zip(network.biases, network.output)):
        responses = [
            sum(
                network.kernels[tap, filter_index] @ word_vectors[start + tap]
                for tap in range(3)
            )
            for start in range(len(word_vectors) - 2)
        ]
        logit += weight * max(max(responses) + bias, 0)
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(convnet, "_BLOCK_WORDS", 4)
    rng, network = random.Random(2), random_network()
    texts = [corpora.random_text(rng, n_words).encode() for n_words in range(15)]
    expected = [reference_score(network, text) for text in texts]
    assert convnet.predict(network, texts) == pytest.approx(expected, abs=1e-6)


def test_gradients_match_finite_differences():
    network = random_network()
    texts = [b"one two three four five", b"six seven"]

    def compute_loss() -> float:
        return -np.log(
            reference_score(network, texts[0])
            * (1 - reference_score(network, texts[1]))
        )

    encoded = convnet._encode(texts, 16, 3)
    dense_grads, row_indices, row_grads = convnet._backward(
        network, *encoded, labels=np.array([1, 0])
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for weights, gradient in zip(network[1:], (embedding_grads, *dense_grads)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )
            weights[index] -= 1e-7
