import random

import pytest

from radiolake.llm import queries
from radiolake.llm.passages import remove_repeated_passages
from tests.llm import slow
from tests.llm.corpora import random_text
from tests.support.compare import assert_same_rows, collect_by_key


def assert_matches_brute_force(
    result, texts: dict[int, str | None], length: int
) -> None:
    rows = collect_by_key(result, "doc_id")
    doc_ids = sorted(texts)
    assert sorted(rows) == doc_ids
    expected = slow.find_repeated_passages(
        [texts[doc_id] for doc_id in doc_ids], length
    )
    assert any(removed for _, removed in expected)
    for doc_id, (repeated, removed) in zip(doc_ids, expected):
        row, words = rows[doc_id], slow.split_on_whitespace(texts[doc_id])
        assert (row["repeated"], row["removed"]) == (repeated, removed)
        removed_positions = {
            i for span in removed for i in range(span["start"], span["end"])
        }
        assert row["n_removed_words"] == len(removed_positions)
        assert row["n_repeated_words"] == sum(
            span["end"] - span["start"] for span in repeated
        )
        assert slow.split_on_whitespace(row["text"]) == [
            w for i, w in enumerate(words) if i not in removed_positions
        ]
        assert removed or row["text"] == texts[doc_id]


def test_report_matches_brute_force(spark, corpus, documents):
    texts = {row["doc_id"]: row["text"] for row in documents}
    assert_matches_brute_force(queries.deduplicated_passages(spark, corpus), texts, 50)


@pytest.mark.parametrize(("length", "max_bucket"), [(1, 100), (14, 10**6), (14, 40)])
def test_finds_all_repeats_with_two_word_vocabulary(
    make_docs, configure, length, max_bucket
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(length)
    texts = [
        " ".join(rng.choices(["a", "é"], k=rng.randint(0, 120))) for _ in range(80)
    ]
    result = remove_repeated_passages(make_docs(texts), length, max_bucket)
    assert_matches_brute_force(result, dict(enumerate(texts)), length)


def test_removes_passages_with_null_and_duplicate_ids(make_docs):
    rng = random.Random(0)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    docs = make_docs(
        [
            (None, f"no id {passage}"),
            (2, f"before\n{passage}\n\nafter {short_passage} x"),
            (1, f"{passage} ! {short_passage}"),
            (1, f"{passage} ! {short_passage}"),
            (3, passage),
            (3, "another text"),
        ]
    )
    assert_same_rows(
        remove_repeated_passages(docs).select("doc_id", "text", "n_repeated_words"),
        [
            (None, "no id ", 50),
            (2, f"before\nafter {short_passage} x", 50),
            (1, f"{passage} ! {short_passage}", 50),
            (1, f"{passage} ! {short_passage}", 50),
            (3, "", 50),
            (3, "another text", 0),
        ],
    )


def test_distinguishes_words_with_31_bit_hash_collision(make_docs):
    rng = random.Random(1)
    prefixes = [random_text(rng, 49) for _ in range(20)]
    texts = [
        f"{prefix} {last_word}"
        for prefix in prefixes
        for last_word in ("w36779", "w144958")
    ]
    texts.append(texts[0])
    result = remove_repeated_passages(make_docs(texts))
    assert_matches_brute_force(result, dict(enumerate(texts)), 50)
