import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from radiolake.llm import queries
from radiolake.llm.__main__ import main
from radiolake.llm.kernels.suffixes import maximal_repeats, suffix_array
from radiolake.llm.quality import check_repetition
from radiolake.sources.tables import read_results
from tests.llm import slow
from tests.llm.corpora import random_text, read_rows
from tests.support.compare import collect_by_key


def test_report_matches_brute_force(spark, corpus, documents):
    rows = collect_by_key(queries.repetition_quality(spark, corpus), "doc_id")
    assert len(rows) == len(documents)
    for document in documents:
        row, text = rows[document["doc_id"]], document["text"] or ""
        words = slow.split_on_whitespace(text)
        lines = [line for line in text.split("\n") if slow.split_on_whitespace(line)]
        n_repeated = len(slow.find_repeated_word_positions(words, 5))
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeated,
            "base_failed": len(words) < 10 or 100 * n_repeated > 20 * len(words),
        }
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])
    kept_flags = [row["kept"] for row in rows.values() if not row["base_failed"]]
    assert sum(kept_flags) > 0.98 * len(kept_flags)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 6))
def test_suffix_array_and_maximal_repeats_match_brute_force(symbols, min_length):
    positions = range(len(symbols))
    order, _ = suffix_array(np.array(symbols, np.uint64))
    assert order.tolist() == sorted(positions, key=lambda start: symbols[start:])
    repeats = [
        (start, length)
        for start in positions
        for length in range(min_length, len(symbols) - start + 1)
        if slow.windows(symbols, length).count(tuple(symbols[start : start + length]))
        > 1
    ]
    maximal = [
        repeat
        for repeat in repeats
        if sum(other[0] <= repeat[0] and sum(other) >= sum(repeat) for other in repeats)
        == 1
    ]
    assert (
        list(zip(*maximal_repeats(np.array(symbols, np.uint64), min_length))) == maximal
    )


def test_length_and_coverage_thresholds_reject_independently(make_docs):
    rng = random.Random(0)
    long_passage = random_text(rng, 201)
    long_words = " ".join(letter * 40 for letter in "abcde")
    texts = [
        f"{long_passage} {random_text(rng, 5_000)} ! {long_passage}",
        f"{long_words} ? {random_text(rng, 100)} ! {long_words}",
        f"a b c d é ? {random_text(rng, 100)} ! a b c d é",
        None,
    ]
    rows = collect_by_key(check_repetition(make_docs(texts)), "doc_id")
    assert [rows[doc_id]["kept"] for doc_id in range(4)] == [False, False, True, True]
    assert [rows[doc_id]["longest_repeat"] for doc_id in range(4)] == [201, 5, 5, 0]
    assert rows[0]["covered_fraction"] < 0.2 < rows[1]["covered_fraction"]
    assert rows[2]["covered_fraction"] == 10 / rows[2]["word_chars"]
    assert rows[2]["repeats"] == [{"start": 0, "end": 5}, {"start": 107, "end": 112}]


def test_cli_writes_report(spark, awkward_corpus, output):
    main(["repetition_quality", awkward_corpus, output.path])
    assert read_results(output).count() == len(read_rows(awkward_corpus, "documents"))
