"""Skew-tolerant grouping and connected components, where a node may have a third of the edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.session import get_target_parallelism
from radiolake.sources.tables import materialize

_REPEATS_AT_ONCE = 2**16


def with_group_min(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add a ``smallest`` column with the minimum ``value`` for each non-null ``key``.

    Groups are salted by value, with enough salts to evenly distribute a hot key that holds a third
    of all rows. The final aggregation processes only one row per key and salt.
    """
    salted_df = _with_salt(rows, value)
    partial_df = salted_df.groupBy(key, "salt").agg(F.min(value).alias("smallest"))
    min_df = partial_df.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy(key))
    )
    return salted_df.join(min_df, [key, "salt"]).drop("salt")


def with_group_sums(rows: DataFrame, key: str, **values: Column) -> DataFrame:
    """Add the sums of ``values`` for each non-null ``key``, salted as in ``with_group_min``."""
    salted_df = _with_salt(rows, *rows.columns)
    key_window = Window.partitionBy(key)
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    totals_df = partial_df.withColumns(
        {name: F.sum(name).over(key_window) for name in values}
    )
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join narrow ``rows`` that may be skewed on the join key or all be identical.

    Duplicate rows are collapsed before the join and restored afterwards. Distinct rows are salted,
    and ``lookup_df`` is replicated only for the salts that occur for each key.
    """
    salted_df = _with_salt(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("equals")), *rows.columns
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    joined_df = salted_df.join(salted_lookup_df, [key, "salt"], how)
    # Explode in two steps to keep the arrays small, regardless of the number of duplicates.
    remaining_count = F.explode(
        F.sequence("equals", F.lit(1), F.lit(-_REPEATS_AT_ONCE))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("equals", F.lit(_REPEATS_AT_ONCE)))
    )
    return (
        joined_df.withColumn("equals", remaining_count)
        .withColumn("salt", copy_index)
        .drop("equals", "salt")
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links_df`` is an edge list with two integer columns. Large-star and small-star steps alternate
    until only stars remain (Kiveris et al., 2014), which takes few iterations even on long chains
    and never increases the edge count. Each step is materialized, so losing an executor requires
    recomputing at most one step.
    """
    node = F.greatest(*links_df.columns)
    root = F.least(*links_df.columns)
    directed_df = links_df.filter(node != root).select(
        node.alias("node"), root.alias("root")
    )
    edges_df = materialize(directed_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "stars")), "links"
        )
    return edges_df


def _with_salt(rows: DataFrame, *by: str) -> DataFrame:
    num_salts = get_target_parallelism(rows.sparkSession) // 3 + 1
    return rows.withColumn("salt", F.pmod(F.xxhash64(*by), F.lit(num_salts)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = edges_df.toDF("centre", "node").union(
        edges_df.select("root", "node")
    )
    larger_df = with_group_min(neighbours_df, "centre", "node").filter(
        F.col("node") > F.col("centre")
    )
    return larger_df.select("node", F.least("centre", "smallest").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_df = with_group_min(edges_df, "node", "root")
    return with_min_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("larger", "end")
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        ((F.max("larger") == 1) & (F.count("*") > 1)).alias("inner")
    )
    return nodes_df.filter(F.col("inner")).isEmpty()
