"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.session import get_target_parallelism

# Below this row count, the overhead of splitting a group outweighs the benefit.
MIN_LARGE_ROWS = 20_000
MAX_LARGE_GROUPS = 8_192


class LargeGroups(NamedTuple):
    """A predicate that matches the rows of the skewed groups, and their total row count."""

    contain: Column
    rows: int


def find_large_groups(
    rows: DataFrame, by: Sequence[str], size: str | None = None
) -> LargeGroups | None:
    """Find the groups larger than an average shuffle partition, or return None if there are none.

    There are always fewer such groups than partitions, so the result is small. If ``size`` is
    given, each row is weighted by that column instead of counting as one.
    """
    num_partitions = min(get_target_parallelism(rows.sparkSession), MAX_LARGE_GROUPS)
    key_hash = F.xxhash64(*by) if by else F.lit(0).cast("bigint")
    counts_df = rows.groupBy(key_hash).agg(F.sum(size or F.lit(1)).alias("count"))
    top_groups = counts_df.orderBy(F.desc("count")).take(2 * num_partitions)
    skew_threshold = max(
        MIN_LARGE_ROWS, sum(count for _, count in top_groups) / num_partitions
    )
    skewed = {key: count for key, count in top_groups if count > skew_threshold}
    return (
        LargeGroups(key_hash.isin(list(skewed)), sum(skewed.values()))
        if skewed
        else None
    )


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, uses: str | None = None
) -> DataFrame:
    """Inner join ``rows`` to a lookup table with one row per key, handling skewed join keys.

    Hot keys use a broadcast join, so their rows are not shuffled. If the lookup table has a column
    with the row count for each key, pass its name as ``uses`` to avoid counting ``rows``.
    """
    keys_df = lookup_df if uses else rows.filter(F.isnotnull(key))
    return skew_join_with_hot_keys(
        rows, lookup_df, key, find_large_groups(keys_df, [key], uses)
    )


def skew_join_with_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot_keys: LargeGroups | None
) -> DataFrame:
    """Run ``skew_join`` with precomputed ``hot_keys``, for repeated joins on the same key."""
    rows = rows.filter(F.isnotnull(key))
    if hot_keys is None:
        return rows.join(lookup_df, key)
    hot_df = rows.filter(hot_keys.contain).join(
        F.broadcast(lookup_df.filter(hot_keys.contain)), key
    )
    return rows.filter(~hot_keys.contain).join(lookup_df, key).unionByName(hot_df)
