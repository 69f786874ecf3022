"""Suffix array construction by prefix doubling, and maximal repeat detection."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks after each doubling step.

    Two suffixes have the same rank at level ``j`` if their first ``2**j`` symbols match. Each
    step sorts only the suffixes that are still tied, which quickly become rare in natural language.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank = np.full(size + 1, -1, np.int32)
    rank_levels = []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * (size + 1)
            + rank[suffixes + 2 ** len(rank_levels)]
        )
        rank_levels.append(rank.copy())
    return order, rank_levels


def maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start positions and the lengths of repeats not contained in a longer one.

    Suffixes that share a prefix form an LCP (longest common prefix) interval of the suffix array.
    The depth of a suffix's innermost interval is the larger of its LCPs with its two neighbours,
    which is the length of the longest repeat starting there. That repeat is maximal unless the
    repeat starting one symbol earlier contains it.
    """
    order, rank_levels = suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    min_level = min_length.bit_length() - 1
    if min_level < len(rank_levels):
        candidates = np.flatnonzero(np.diff(rank_levels[min_level][order]) == 0)
        left = order[candidates]
        right = order[candidates + 1]
        lcp = np.zeros(len(candidates), np.int64)
        for level, rank in reversed(list(enumerate(rank_levels))):
            lcp += (rank[left + lcp] == rank[right + lcp]) * 2**level
        repeat_lengths[left] = lcp
        repeat_lengths[right] = np.maximum(repeat_lengths[right], lcp)
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]
