"""Wu-Manber multi-pattern search over words instead of characters."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from radiolake.llm.kernels.words import GOLDEN_RATIO_64, TokenizedTexts

_MAX_BLOCK_WORDS = 3
_MAX_SHIFT = 255
_SHIFT_ENTRIES_PER_BLOCK = 8
# The input is split into lanes of this many words, whose cursors advance in one vectorized step.
_LANE_WORDS = 128
_PREFIX_BITS = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class PatternTables:
    """Search tables for patterns of ``length`` words, which begin at ``starts`` in ``source``.

    ``shifts`` maps the hash of a block of words to the distance a cursor at the end of that block
    can skip. ``keys`` is sorted so that patterns with the same suffix block form a bucket, within
    which they are ordered by their prefix block's hash.
    """

    source: TokenizedTexts
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray


def compile_patterns(
    source: TokenizedTexts, starts: np.ndarray, length: int
) -> PatternTables:
    """Build the search tables for the patterns of ``length`` words that begin at ``starts``."""
    max_shift = min(length - _get_block_size(length) + 1, _MAX_SHIFT)
    distance_to_end = np.full(len(source), max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        distance_to_end[starts + length - 1 - shift] = shift
    block_ends = np.flatnonzero(distance_to_end < max_shift)

    table_size = max(_SHIFT_ENTRIES_PER_BLOCK * len(block_ends), 2**18)
    shifts = np.full(table_size, max_shift, np.uint8)
    slots = _block_hashes(source, block_ends, length) % len(shifts)
    np.minimum.at(shifts, slots, distance_to_end[block_ends])

    keys = _bucket_keys(source, starts, length)
    order = np.argsort(keys)
    return PatternTables(source, length, shifts, keys[order], starts[order])


def search(
    patterns: PatternTables, words: TokenizedTexts
) -> Iterator[tuple[int, list[int]]]:
    """Yield each match's starting word index and the source starts of all patterns matching there.

    Matches never cross text boundaries.
    """
    length = patterns.length
    starts = _find_candidate_ends(patterns, words) - length + 1
    starts = starts[words.text_of(starts) == words.text_of(starts + length - 1)]
    keys = _bucket_keys(words, starts, length)
    lows, highs = (
        np.searchsorted(patterns.keys, keys, side) for side in ("left", "right")
    )

    match_cache: dict[bytes, list[int]] = {}
    for start, low, high in np.column_stack([starts, lows, highs])[
        lows < highs
    ].tolist():
        phrase = words.phrase(start, length)
        if phrase not in match_cache:
            bucket = patterns.starts[low:high].tolist()
            match_cache[phrase] = [
                pos for pos in bucket if patterns.source.phrase(pos, length) == phrase
            ]
        if match_cache[phrase]:
            yield start, match_cache[phrase]


def _find_candidate_ends(patterns: PatternTables, words: TokenizedTexts) -> np.ndarray:
    """Find word indices where a pattern may end, without hashing blocks the shift table skips."""
    cursors = np.arange(patterns.length - 1, len(words), _LANE_WORDS)
    lane_ends = np.minimum(cursors + _LANE_WORDS, len(words))
    candidates = [cursors[:0]]
    while len(cursors):
        slots = _block_hashes(words, cursors, patterns.length) % len(patterns.shifts)
        shifts = patterns.shifts[slots]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < lane_ends
        cursors = cursors[is_active]
        lane_ends = lane_ends[is_active]
    return np.concatenate(candidates)


def _get_block_size(length: int) -> int:
    return min(_MAX_BLOCK_WORDS, length // 2 + 1)


def _block_hashes(words: TokenizedTexts, ends: np.ndarray, length: int) -> np.ndarray:
    hashes = words.hashes(ends)
    for offset in range(1, _get_block_size(length)):
        hashes = hashes * GOLDEN_RATIO_64 + words.hashes(ends - offset)
    return hashes


def _bucket_keys(words: TokenizedTexts, starts: np.ndarray, length: int) -> np.ndarray:
    suffix_hashes = _block_hashes(words, starts + length - 1, length)
    prefix_hashes = _block_hashes(words, starts + _get_block_size(length) - 1, length)
    return suffix_hashes & ~_PREFIX_BITS | prefix_hashes & _PREFIX_BITS
