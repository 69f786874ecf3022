"""Hashed word shingles, MinHash sketches and exact Jaccard similarity checks."""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np

from radiolake.llm.kernels.words import (
    WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    split_words,
)

# The low bits of an LSH half key store the index of its MinHash collection.
COLLECTION_BITS = 6

_LOWERCASE_WORD_TABLE = WHITESPACE_TABLE.lower()
_SHINGLE_BATCH_SIZE = 1_024


def shingle_sets(width: int, texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(texts, _LOWERCASE_WORD_TABLE)
    counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_ends = np.repeat(words.bounds[1:], counts)
    word_hashes, hashes = np.append(words.hashes(), np.uint64(0)), np.zeros(
        len(starts), np.uint64
    )
    for offset in range(width):
        word_indices = np.where(starts + offset < text_ends, starts + offset, -1)
        hashes = mix64(hashes * GOLDEN_RATIO_64 + word_hashes[word_indices])
    return [
        _unique_sorted(np.sort(shingles))
        for shingles in np.split(hashes, np.cumsum(counts))[:-1]
    ]


def sketch(
    multipliers: np.ndarray, shingles: np.ndarray
) -> tuple[int, str | None, np.ndarray]:
    """Return a shingle set's size, its digest and one LSH half key per row of ``multipliers``.

    Multipliers must be odd, so that each permutes the hashes and produces one MinHash value. The
    digest of an empty set is ``None``.
    """
    if not len(shingles):
        return 0, None, np.empty(0, np.int64)
    batches = np.split(
        shingles, range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE)
    )
    minhashes = np.min(
        [(multipliers[..., None] * batch).min(axis=-1) for batch in batches], axis=0
    )
    collection_ids = np.arange(len(multipliers), dtype=np.uint64)
    half_keys = mix64(minhashes).sum(axis=1) << COLLECTION_BITS | collection_ids
    return (
        len(shingles),
        blake2b(shingles, digest_size=16).hexdigest(),
        half_keys.view(np.int64),
    )


def find_spanning_edges(
    indexed_sets: list[np.ndarray], query_sets: list[np.ndarray], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield just enough (query, indexed set) index pairs to connect all similar pairs.

    A pair is similar if its Jaccard similarity is at least ``min_percent`` percent. The symmetric
    difference of two sets equals that of their deltas from any reference set. Near-duplicates have
    small deltas from the majority shingles, so only those deltas go into the inverted index.
    """
    reference = _majority_shingles(indexed_sets + query_sets)
    deltas = [
        np.setxor1d(shingles, reference, assume_unique=True)
        for shingles in indexed_sets
    ]
    sizes = np.array(list(map(len, indexed_sets)))
    delta_sizes = np.array(list(map(len, deltas)))
    postings, roots = np.concatenate(deltas), np.arange(len(indexed_sets))
    order = np.argsort(postings)
    postings, set_ids = postings[order], np.repeat(roots, delta_sizes)[order]

    for query_idx, query in enumerate(query_sets):
        query_delta = np.setxor1d(query, reference, assume_unique=True)
        low, high = (
            np.searchsorted(postings, query_delta, side) for side in ("left", "right")
        )
        overlaps = np.bincount(
            set_ids[concat_ranges(low, high - low)], minlength=len(indexed_sets)
        )
        total_sizes = sizes + len(query)
        diff_sizes = delta_sizes + len(query_delta) - 2 * overlaps
        is_similar = 100 * (total_sizes - diff_sizes) >= min_percent * (
            total_sizes + diff_sizes
        )
        matched_roots = _unique_sorted(np.sort(roots[is_similar]))
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
        yield from ((query_idx, root) for root in matched_roots.tolist())


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(sets))
    half = len(sets) // 2
    return _unique_sorted(values[half:][values[half:] == values[: len(values) - half]])


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
