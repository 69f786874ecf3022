"""Quality filters for repetition within a document, measured with a suffix array."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from radiolake.llm.batches import map_texts
from radiolake.llm.documents import with_struct_fields
from radiolake.llm.kernels.suffixes import maximal_repeats
from radiolake.llm.kernels.words import (
    WHITESPACE_TABLE,
    GOLDEN_RATIO_64,
    merge_spans,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    repeats array<struct<start: bigint, end: bigint>>, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint, kept boolean
"""
# Removing whitespace and UTF-8 continuation bytes leaves one byte per non-whitespace character.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class RepetitionLimits:
    """Minimum repeat length in words, and the repetition thresholds a text must stay within."""

    min_repeat: int = 5
    max_repeat: int = 200
    max_covered: float = 0.2

    def __post_init__(self) -> None:
        if self.min_repeat < 1:
            raise ValueError("min_repeat must be at least 1")


def check_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and a pass/fail flag for each text, without a shuffle.

    Words are split on ASCII whitespace and are case-sensitive. A *repeat* is a sequence of at least
    ``min_repeat`` words that occurs more than once in the text. Occurrences may overlap.

    - ``repeats``: the merged spans of all occurrences of all repeats, as end-exclusive word offsets
    - ``n_repeat_words``, ``covered_fraction``: their word count and their share of ``word_chars``
    - ``longest_repeat``: the length of the longest repeat in words, or 0 if there is none
    - ``kept``: true if both the covered fraction and the longest repeat are within their limits
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``: counts of words, non-whitespace
      characters, ``SYMBOLS`` and non-blank lines that duplicate an earlier one, for other filters

    Null and empty texts score 0 on every metric and are kept. Each row is evaluated independently
    and in full, regardless of its id or any duplicates. Memory use grows only with the longest
    text. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs,
        map_texts(partial(_compute_quality_metrics, limits), _METRICS_SCHEMA, "text"),
    )


def _compute_quality_metrics(
    limits: RepetitionLimits, texts: list[bytes]
) -> list[dict]:
    words = split_words(texts, WHITESPACE_TABLE)
    # Salt the word hashes per text, so the batch can share one suffix array without cross-matches.
    salts = np.repeat(
        np.arange(len(texts), dtype=np.uint64) * GOLDEN_RATIO_64, words.counts()
    )
    starts, lengths = maximal_repeats(words.hashes() + salts, limits.min_repeat)
    repeat_ranges = pairwise(np.searchsorted(starts, words.bounds).tolist())

    results = []
    for text, (text_start, text_end), (lo, hi) in zip(
        texts, pairwise(words.bounds.tolist()), repeat_ranges
    ):
        spans = merge_spans(starts[lo:hi], starts[lo:hi] + lengths[lo:hi])
        word_chars = _count_characters(text)
        longest_repeat = int(lengths[lo:hi].max(initial=0))
        covered_fraction = sum(
            _count_characters(words.phrase(start, end - start)) for start, end in spans
        ) / max(word_chars, 1)
        lines = [line for line in text.split(b"\n") if line.strip()]
        results.append(
            {
                "n_words": text_end - text_start,
                "word_chars": word_chars,
                "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
                "n_dup_lines": len(lines) - len(set(lines)),
                "repeats": [
                    (start - text_start, end - text_start) for start, end in spans
                ],
                "n_repeat_words": sum(end - start for start, end in spans),
                "covered_fraction": covered_fraction,
                "longest_repeat": longest_repeat,
                "kept": covered_fraction <= limits.max_covered
                and longest_repeat <= limits.max_repeat,
            }
        )
    return results


def _count_characters(text: bytes) -> int:
    return len(text.translate(None, _IGNORED_BYTES))
