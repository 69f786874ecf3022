"""Blocked Bloom filters for prefiltering a table of large rows by key without shuffling it.

A filter is a table of blocks of eight 64-bit words. A key sets one bit in each word of one block
(Putze et al., 2007), so a row is tested against eight hashes with a single broadcast lookup.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.sources.tables import materialize

NUM_HASHES = 8
# Caps a filter at 64 MiB, enough for 33 million keys at the default false positive rate.
MAX_WORDS = 2**23
FALSE_POSITIVE_RATE = 0.001

_WORD_BITS = 64


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on column ``key``; ``keys`` and ``blocks`` are counts, ``words`` the bits."""

    key: str
    keys: int
    blocks: int
    words: DataFrame

    @property
    def size_in_bytes(self) -> int:
        """An upper bound on the filter size, since empty blocks are not stored."""
        return self.blocks * NUM_HASHES * _WORD_BITS // 8

    @property
    def pass_rate(self) -> float:
        """The expected false positive rate."""
        return _false_positive_rate(self.keys / self.blocks)

    def stored(self) -> "KeyFilter":
        """Materialize the filter so that reuse, e.g. in streaming, doesn't rescan the keys."""
        return replace(self, words=materialize(self.words, "key-filter"))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus false positives.

        The key column must have the same type as the one used to build the filter.
        """
        return self._probe(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block, masks = _block_and_masks(self.key, self.blocks)
        bit_checks = (mask.bitwiseAND(F.col(name)) != 0 for name, mask in masks.items())
        join_condition = reduce(and_, bit_checks, block == F.col("_block"))
        return df.join(F.broadcast(self.words), join_condition, how)


def key_filter(
    keys: DataFrame,
    key: str = "image_id",
    pass_rate: float = FALSE_POSITIVE_RATE,
    max_words: int = MAX_WORDS,
) -> KeyFilter:
    """Build the smallest filter for ``keys`` with a false positive rate of at most ``pass_rate``.

    The size is capped at ``max_words``, with a minimum of one block. A capped filter has a higher
    false positive rate, reported by its own ``pass_rate``, but still no false negatives. Null is
    treated as a regular key.
    """
    n_keys = keys.count()
    sizes = range(1, max(max_words // NUM_HASHES, 1))
    n_blocks = 1 + bisect_left(
        sizes, True, key=lambda size: _false_positive_rate(n_keys / size) <= pass_rate
    )
    block, masks = _block_and_masks(key, n_blocks)
    word_aggs = (F.bit_or(mask).alias(name) for name, mask in masks.items())
    return KeyFilter(
        key, n_keys, n_blocks, keys.groupBy(block.alias("_block")).agg(*word_aggs)
    )


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the index in the low six bits of ``value``."""
    bit_index = value.bitwiseAND(_WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _block_and_masks(key: str, n_blocks: int) -> tuple[Column, dict[str, Column]]:
    key_hash = F.xxhash64(key)
    word_hashes = (
        F.shiftrightunsigned(F.xxhash64(key_hash), 6 * word)
        for word in range(NUM_HASHES)
    )
    return F.pmod(key_hash, n_blocks), {
        f"_word_{i}": bit_mask(h) for i, h in enumerate(word_hashes)
    }


def _false_positive_rate(keys_per_block: float) -> float:
    """Estimate the rate by inclusion-exclusion over unset bits, assuming Poisson keys per block."""

    def prob_all_unset(n_words: int) -> float:
        return math.exp(keys_per_block * ((1 - 1 / _WORD_BITS) ** n_words - 1))

    return math.fsum(
        (-1) ** n * math.comb(NUM_HASHES, n) * prob_all_unset(n)
        for n in range(NUM_HASHES + 1)
    )
