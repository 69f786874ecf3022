import random

import pytest

from radiolake.llm import queries
from radiolake.llm.line_dedup import remove_repeated_lines
from tests.llm import slow
from tests.support.compare import assert_same_rows, collect_by_key


def assert_matches_brute_force(
    result, texts: dict[int, str | None], edits: int
) -> None:
    rows = collect_by_key(result, "doc_id")
    ids = sorted(texts)
    assert sorted(rows) == ids
    for doc_id, removed in zip(
        ids, slow.removed_lines([texts[doc_id] for doc_id in ids], edits)
    ):
        lines = [] if texts[doc_id] is None else texts[doc_id].split("\n")
        expected_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        assert rows[doc_id] == {
            "doc_id": doc_id,
            "text": expected_text if lines else None,
            "n_lines": len(lines),
            "removed_lines": removed,
            "n_removed_lines": len(removed),
        }


def test_report_matches_brute_force(spark, corpus, documents):
    texts = {row["doc_id"]: row["text"] for row in documents}
    assert_matches_brute_force(
        queries.deduplicated_lines(spark, corpus), texts, edits=1
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dense_near_duplicates_match_brute_force(make_docs, edits):
    rng = random.Random(edits)
    lengths = range(1, 9 + 5 * edits)
    lines = ["".join(rng.choices("ab😀", k=rng.choice(lengths))) for _ in range(600)]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = remove_repeated_lines(make_docs(texts), edits)
    assert_matches_brute_force(result, dict(enumerate(texts)), edits)


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [(1, [*range(6, 12), 40, 200, 2_500] * 10), (2, [*range(12, 20), 64])],
)
def test_finds_near_duplicates_after_multiple_refinement_steps(
    make_docs, monkeypatch, edits, lengths
):
    monkeypatch.setattr("radiolake.llm.line_dedup._SHORT_CORE", 2)
    rng = random.Random(edits)

    def mutate(line: str) -> str:
        pos = rng.randint(0, len(line))
        return (
            line[:pos] + rng.choice(["", "a", "😀"]) + line[pos + rng.randint(0, 1) :]
        )

    texts = []
    for length in lengths:
        line = "".join(rng.choices("ab😀", k=length))
        texts += [
            line,
            mutate(mutate(line)),
            mutate(mutate(mutate(line))),
            mutate(line),
        ]
    result = remove_repeated_lines(make_docs(texts), edits)
    assert_matches_brute_force(result, dict(enumerate(texts)), edits)


def test_deduplicates_lines_with_null_and_duplicate_ids(make_docs):
    docs = make_docs(
        [
            (None, "colour\nlast"),
            (2, "color\n\ncolors\nocolr"),
            (1, "colour\ncolour\n"),
            (1, "colour\ncolour\n"),
            (3, "alpha"),
            (3, "omega"),
            (4, "alpha"),
        ]
    )
    # "colors" is two edits from the retained "colour", but one from the removed "color".
    assert_same_rows(
        remove_repeated_lines(docs).select("doc_id", "text"),
        [
            (None, "last"),
            (2, "\nocolr"),
            (1, "colour\n"),
            (1, "colour\n"),
            (3, "alpha"),
            (3, "omega"),
            (4, ""),
        ],
    )
