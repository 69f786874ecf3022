"""Brute-force reference implementations of the operators, in plain Python."""

import re
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import groupby
from os.path import commonprefix

import numpy as np
from xxhash import xxh64_intdigest


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def normalize_and_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    runs = groupby(
        enumerate(sorted(set(positions))), key=lambda pair: pair[1] - pair[0]
    )
    run_positions = ([position for _, position in run] for _, run in runs)
    return [{"start": run[0], "end": run[-1] + 1} for run in run_positions]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits or left == right:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffixes = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return max_edits > 0 and any(
        is_within_edit_distance(a, b, max_edits - 1) for a, b in suffixes
    )


def removed_lines(texts: list[str | None], max_edits: int) -> list[list[int]]:
    seen_by_length, duplicates = {}, []
    for text in texts:
        duplicates.append([])
        for line_index, line in enumerate((text or "").split("\n")):
            if split_on_whitespace(line):
                lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
                candidates = (
                    other
                    for length in lengths
                    for other in seen_by_length.get(length, ())
                )
                if any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                ):
                    duplicates[-1].append(line_index)
                seen_by_length.setdefault(len(line), set()).add(line)
    return duplicates


def find_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def compute_mixture_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def sainte_lague(votes: dict[str, int], seats: int) -> list[str]:
    allocated, order = Counter(), []
    for _ in range(seats):
        order.append(
            min(
                votes,
                key=lambda name: (
                    -Fraction(votes[name], 2 * allocated[name] + 1),
                    name,
                ),
            )
        )
        allocated[order[-1]] += 1
    return order


def simhash(text: str | None, width: int = 4) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = windows(words, min(width, len(words))) if words else []
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            smaller, larger = sorted([groups[src], groups[dst]], key=len)
            larger |= smaller
            groups |= dict.fromkeys(smaller, larger)
    roots = {
        id(group): min(group) for group in {id(g): g for g in groups.values()}.values()
    }
    return {node: roots[id(group)] for node, group in groups.items()}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = (
        (int(src), dst)
        for src, value in zip(ids, values)
        for dst in ids[np.bitwise_count(values ^ value) <= max_distance].tolist()
    )
    return components(fingerprints, edges)


def index_benchmark_ngrams(items: list[dict], length: int) -> dict[tuple, set]:
    ngram_index = {}
    for item in items:
        if words := normalize_and_tokenize(item["text"]):
            for ngram in windows(words, min(length, len(words))):
                ngram_index.setdefault(ngram, set()).add(str(item["item_id"]))
    return ngram_index


def contamination(
    text: str | None, ngram_index: dict, lengths: set[int]
) -> tuple[set, list]:
    hit_positions, item_ids = set(), set()
    for length in lengths:
        for start, ngram in enumerate(windows(normalize_and_tokenize(text), length)):
            if ngram in ngram_index:
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[ngram]
    return hit_positions, sorted(item_ids)


def find_repeated_word_positions(words: list[str], length: int) -> set[int]:
    ngrams = windows(words, length)
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def find_repeated_passages(
    texts: list[str | None], length: int
) -> list[tuple[list, list]]:
    hashes_by_doc = [
        list(map(hash, windows(split_on_whitespace(text), length))) for text in texts
    ]
    counts = Counter(h for hashes in hashes_by_doc for h in hashes)
    seen = set()
    results = []
    for hashes in hashes_by_doc:
        repeated, removed = set(), set()
        for start, ngram_hash in enumerate(hashes):
            if counts[ngram_hash] > 1:
                repeated.update(range(start, start + length))
                if ngram_hash in seen:
                    removed.update(range(start, start + length))
                seen.add(ngram_hash)
        results.append((positions_to_spans(repeated), positions_to_spans(removed)))
    return results
