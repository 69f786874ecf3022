"""Vectorized word tokenization using offsets into one buffer to avoid per-word Python objects."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Byte translation tables that map every separator to a space. The first splits on ASCII whitespace.
# The second splits on all non-alphanumeric ASCII characters and lowercases A to Z.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
PUNCTUATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and the words of text ``t`` start at ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` consecutive words from index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def heads(self) -> np.ndarray:
        """Return up to eight leading bytes of each word as a little-endian integer."""
        return self._load(self.starts, self.ends)

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each given word, computed over all of its bytes."""
        starts = self.starts[word_indices]
        ends = self.ends[word_indices]
        hashes = mix64(
            self._load(starts, ends)
            + (ends - starts).astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(ends - starts > 8)
        chunk_counts = (ends[long_words] - starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        chunk_idx = concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        tail_chunks = self._load(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_chunks) + chunk_idx.astype(np.uint64))
        )
        return hashes

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words using one of the translation tables above."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            max_ends[np.append(has_gap, True)].tolist(),
        )
    )
