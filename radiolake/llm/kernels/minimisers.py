"""Minimiser-based suffix sampling and match extension between sorted suffixes.

A *window* is a sequence of ``window`` words. Its *anchor* (minimiser) is the n-gram of ``anchor``
words in it with the smallest hash. Identical windows have the same anchor at the same offset,
wherever they occur. A window is identified by its anchor's position and its *lead*, the anchor's
word offset within the window.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from radiolake.llm.kernels.words import GOLDEN_RATIO_64, TokenizedTexts, mix64

_POSITION_BITS = np.uint64(2**32 - 1)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class WindowSpec(NamedTuple):
    """Window and anchor lengths, in words."""

    window: int
    anchor: int

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1


def select_anchors(
    words: TokenizedTexts, spec: WindowSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's position, hash and a bitmask of the leads of its windows."""
    starts = words.window_starts(spec.window)
    if not len(starts):
        return starts, starts, starts
    hashes = rolling_hashes(words.hashes(), spec.anchor)
    minima = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < spec.leads:
        step = min(width, spec.leads - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima[starts] & _POSITION_BITS).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    lead_masks = np.bitwise_or.reduceat(1 << (positions - starts), run_starts)
    return (
        positions[run_starts],
        hashes[positions[run_starts]].view(np.int64),
        lead_masks,
    )


def unpack_leads(masks: np.ndarray, spec: WindowSpec) -> np.ndarray:
    """Unpack bitmasks into a boolean matrix with one column per lead."""
    return (masks[:, None] >> np.arange(spec.leads) & 1).astype(bool)


def extract_contexts(
    hashes: np.ndarray, positions: np.ndarray, masks: np.ndarray, spec: WindowSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and the reversed left context at each position, as rows of 64-bit symbols.

    Both are truncated to the extent of the position's windows and zero-padded.
    """
    symbols = np.pad(np.maximum(hashes, 1), spec.window)
    flags = unpack_leads(masks, spec)
    min_lead = flags.argmax(axis=1)
    max_lead = spec.leads - 1 - flags[:, ::-1].argmax(axis=1)
    suffixes = sliding_window_view(symbols, spec.window)[positions + spec.window]
    left_contexts = sliding_window_view(symbols, spec.leads)[
        positions + spec.anchor - 1, ::-1
    ]
    return (
        suffixes * (np.arange(spec.window) < spec.window - min_lead[:, None]),
        left_contexts * (np.arange(spec.leads) < max_lead[:, None]),
    )


def match_windows(
    suffixes: np.ndarray,
    left_contexts: np.ndarray,
    masks: np.ndarray,
    oldest_first: np.ndarray,
    spec: WindowSpec,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row bitmasks of the windows found in no older row, and in no other row.

    ``suffixes`` must be sorted. Matches are extended right between adjacent suffixes, and left
    between rows that are adjacent when sorted by ``left_contexts``. Two rows share the window at a
    given lead if, in both orders, all adjacent pairs between them have a long enough common prefix.
    """
    right_lcp = _adjacent_lcp(suffixes)
    left_sort_keys = (
        np.ascontiguousarray(left_contexts).view(f"V{left_contexts[0].nbytes}").ravel()
    )
    left_order = np.argsort(left_sort_keys)
    left_lcp = _adjacent_lcp(left_contexts[left_order])

    first_seen_masks, unique_masks, left_runs = (
        np.zeros(len(masks), np.int64) for _ in range(3)
    )
    for lead in range(spec.leads):
        rows = oldest_first[masks[oldest_first] >> lead & 1 == 1]
        right_runs = np.cumsum(right_lcp < spec.window - lead)
        left_runs[left_order] = np.cumsum(left_lcp < lead)
        group_ids = right_runs[rows] * (len(masks) + 1) + left_runs[rows]
        _, first_indices, group_sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        first_seen_masks[rows[first_indices]] |= 1 << lead
        unique_masks[rows[first_indices[group_sizes == 1]]] |= 1 << lead
    return first_seen_masks, unique_masks


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``length`` values from prefix sums mod 2**64."""
    prefix_sums = np.cumsum(
        np.append(
            np.uint64(0), hashes * np.full(len(hashes), GOLDEN_RATIO_64).cumprod()
        )
    )
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mix64(
        window_sums * np.full(len(window_sums), _GOLDEN_RATIO_64_INVERSE).cumprod()
    )


def _adjacent_lcp(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    prefix_matches = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1)
    return np.append(0, prefix_matches.sum(axis=1))
