import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from radiolake.llm import queries
from radiolake.llm.license_rules import RULES, EvidenceType, Rule
from radiolake.llm.license_scan import scan_licenses
from tests.llm import slow
from tests.support.compare import collect_by_key

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Copyright (c) 2019 Example Ltd. All rights reserved.": ["copyright", "reserved"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "Dual licensed: MPL 2.0 or GPLv3 or later": ["gpl-3.0-or-later", "mpl-2.0"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Licensed under the Frobnicator Community License": ["unknown"],
    "Er kam mit dem Apache zur Lizenz, by and by.": [],
}


def brute_force_detections(text: str, rules) -> list[tuple]:
    normalized = f" {' '.join(slow.normalize_and_tokenize(text))} "
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f" (?:{slow.lower_ascii(rule.pattern)})(?= )", normalized
        )
        if not rule.after
        or re.search(f" {rule.after.lower()}$", normalized[: match.start()])
    ]

    def suppresses(hit: tuple, other: tuple) -> bool:
        priority_diff = rules[hit[2]].priority - rules[other[2]].priority
        if priority_diff:
            return priority_diff > 0 and hit[0] < other[1] and other[0] < hit[1]
        if hit[:2] == other[:2]:
            return hit[2] < other[2]
        return hit[0] <= other[0] and hit[1] >= other[1]

    return sorted((*hit, any(suppresses(other, hit) for other in hits)) for hit in hits)


def assert_matches_brute_force(docs, rules) -> None:
    for row in scan_licenses(docs, rules).collect():
        actual = sorted(
            (hit.start, hit.end, hit.rule, hit.suppressed) for hit in row.detections
        )
        assert actual == brute_force_detections(row.text, rules)


def test_report_counts_all_occurrences_of_common_phrases(spark, corpus, documents):
    rows = collect_by_key(queries.license_findings(spark, corpus), "doc_id")
    assert len(rows) == len(documents)
    for document in documents:
        row, words = rows[document["doc_id"]], slow.normalize_and_tokenize(
            document["text"]
        )
        ngrams = [
            pair for length in (2, 3) for pair in enumerate(slow.windows(words, length))
        ]
        labels_by_position = {
            start: PHRASES[ngram] for start, ngram in ngrams if ngram in PHRASES
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def test_known_notices_get_most_specific_label(make_docs):
    rows = scan_licenses(make_docs(NOTICES)).collect()
    assert {row.text: row.licenses for row in rows} == NOTICES
    assert_matches_brute_force(make_docs([*NOTICES, " ".join(NOTICES)]), RULES)


def test_detects_all_licenses_in_spdx_expression(make_docs):
    expressions = {
        "SSPL-1.0": ["sspl-1.0"],
        "BUSL-1.1": ["busl-1.1"],
        "LGPL-2.1-or-later": ["lgpl-2.1-or-later"],
        "MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "(GPL-2.0-only AND BSD-3-Clause) OR MIT-0": [
            "bsd-3-clause",
            "gpl-2.0",
            "mit-0",
        ],
        "Apache-2.0 WITH LLVM-exception OR Zlib": ["apache-2.0", "zlib"],
        "Frobnicate-9.9 OR ISC": ["isc", "unknown"],
        "MIT\nReads plain files or JSON, in Python and Ruby": ["mit"],
    }
    docs = make_docs([f"// SPDX-License-Identifier: {tag}" for tag in expressions])
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == list(expressions.values())
    assert_matches_brute_force(docs, RULES)


def test_suppression_matches_brute_force(make_docs):
    rng = random.Random(4)
    phrases = [" ".join(rng.choices("ABC", k=rng.randint(1, 4))) for _ in range(25)]
    rules = [Rule(phrase, phrase, rng.choice(list(EvidenceType))) for phrase in phrases]
    texts = [" ".join(rng.choices("abcx", k=rng.randint(0, 25))) for _ in range(80)]
    assert_matches_brute_force(make_docs(texts), rules)


def test_scans_document_with_many_notices(make_docs):
    (row,) = scan_licenses(make_docs(["é CC BY-SA 4.0\n" * 5_000])).collect()
    assert (len(row.detections), row.licenses, row.score) == (
        15_000,
        ["cc-by-sa-4.0"],
        0.9,
    )


@pytest.mark.parametrize("priority", EvidenceType)
def test_every_match_contains_rule_keywords(priority):
    for rule in (rule for rule in RULES if rule.priority == priority):
        full_pattern = f"{rule.after} ({rule.pattern})".lstrip()
        matches = st.from_regex(slow.lower_ascii(full_pattern), fullmatch=True)

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=HealthCheck,
        )
        @given(matches)
        def assert_contains_keywords(match):
            assert rule.keywords and set(rule.keywords) <= set(match.split(" "))

        assert_contains_keywords()
