"""Ranks and running aggregates that stay parallel on skewed groups.

A plain window sorts each group in a single task. Here a large group is range-partitioned by its
sort order into *slices*, and each slice gets its own window. Two boundary rows per slice summarise
the rest of the group: one aggregates all earlier slices and the other all later ones.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.functions.draws import seeded_hash
from radiolake.operators.skew import find_large_groups
from radiolake.session import get_target_parallelism

MAX_SLICES = 8_192
SAMPLED_ROWS_PER_SLICE = 50
# Sort keys that place the boundary rows before and after the data rows in a slice's window.
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that can also be applied to its own partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    value: Column


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum for ``with_running_aggregates``."""
    return RunningAggregate(F.sum, as_column(value))


def running_count() -> RunningAggregate:
    """Define a running row count for ``with_running_aggregates``."""
    return running_sum(F.lit(1))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, ignoring nulls, for ``with_running_aggregates``."""
    return RunningAggregate(F.min, as_column(value))


def slice_large_groups(rows: DataFrame, by: Sequence[str], order: str) -> Column | None:
    """Build an expression that assigns slice IDs within groups too large for one task.

    The expression is null for rows in other groups. Returns None if no group is large. The split
    points are sample quantiles, so values concentrated in a narrow range are still divided evenly.
    They only affect partitioning, and are literals so that a retried task sees the same ones.
    """
    large_groups = find_large_groups(rows, by)
    if large_groups is None:
        return None
    sample_size = slice_count(rows) * SAMPLED_ROWS_PER_SLICE
    sample = (
        rows.filter(large_groups.contain)
        .select(order)
        .sample(min(1.0, sample_size / large_groups.rows), seed=0)
    )
    values = sorted(value for (value,) in sample.collect())
    split_points = sorted(set(values[SAMPLED_ROWS_PER_SLICE::SAMPLED_ROWS_PER_SLICE]))
    return F.when(large_groups.contain, bucket_index(F.col(order), split_points))


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    slice_id: Column | None,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate's running value as ``<name>`` and its group total as ``<name>_total``.

    Running values include the current row. ``order`` must be unique within a group, and
    ``slice_id`` must be non-decreasing in ``order``. Groups whose ``slice_id`` is null are not
    sliced; pass None to disable slicing for all groups.
    """
    direction = F.desc if descending else F.asc
    columns = rows.columns
    rows = rows.withColumns(
        {f"_{name}": spec.value for name, spec in aggregates.items()}
    )
    if slice_id is None:
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
    else:
        rows = rows.withColumns({"_slice": slice_id, "_side": F.lit(_INSIDE)})
        boundary_rows = _slice_boundary_rows(rows, by, descending, aggregates)
        rows = rows.unionByName(boundary_rows, allowMissingColumns=True)
        window = Window.partitionBy(*by, "_slice").orderBy(
            "_side", *map(direction, order)
        )

    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    results = {
        f"{name}{suffix}": spec.aggregate(f"_{name}").over(frame)
        for name, spec in aggregates.items()
        for suffix, frame in (("", running_frame), ("_total", total_frame))
    }
    rows = rows.withColumns(results)
    if slice_id is not None:
        rows = rows.filter(F.col("_side") == _INSIDE)
    return rows.select(*columns, *results)


def shuffle_order(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    purpose: str,
    by: Sequence[str] = (),
    small_groups: bool = False,
) -> DataFrame:
    """Add ``place``, the row's 0-based position in a deterministic random order of its group.

    Set ``small_groups`` to skip slicing if all groups are known to be small; the order is the same.
    """
    slice_bits = slice_count(rows).bit_length() - 1
    hashed = rows.withColumn("_draw", seeded_hash(seed, purpose, *by, *keys))
    slice_id = None if small_groups else F.shiftright("_draw", 64 - slice_bits)
    ranked = with_running_aggregates(
        hashed, by, ["_draw", *keys], slice_id, place=running_count()
    )
    return ranked.select(*rows.columns, (F.col("place") - 1).alias("place"))


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to 1,000 Spark also applies the limit map-side, so each task shuffles at most
    ``k`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_per_group(rows, keys, order, 1).drop("place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``version`` columns, treating null as oldest."""
    return first_per_key(rows, keys, [F.desc(name) for name in version])


def with_previous(
    rows: DataFrame, by: Sequence[str], order: str, value: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each group; ``order`` must be a unique key."""
    slice_id = slice_large_groups(rows, by, order)
    if slice_id is None:
        group_window = Window.partitionBy(*by).orderBy(order)
        return rows.withColumn("previous", F.lag(value).over(group_window))
    sliced = rows.withColumn("_slice", slice_id)
    boundary_rows = (
        sliced.filter(F.isnotnull("_slice"))
        .groupBy(*by, "_slice")
        .agg(F.max_by(value, order).alias(value))
        .withColumn(value, F.lag(value).over(Window.partitionBy(*by).orderBy("_slice")))
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy(F.asc_nulls_first(order))
    combined = sliced.unionByName(boundary_rows, allowMissingColumns=True)
    lagged = combined.withColumn("previous", F.lag(value).over(slice_window))
    return lagged.filter(F.isnotnull(order)).drop("_slice")


def pushdown_filter_for_values(
    rows: DataFrame, column: str, num_ranges: int = 128
) -> Column:
    """Build a pushdown predicate that matches every non-null value of ``column`` in ``rows``.

    With fewer than ``num_ranges`` distinct values it matches them exactly; otherwise it matches
    about ``num_ranges`` ranges that cover them.
    """
    values = rows.select(column).dropna().distinct()
    sampled = (
        values.orderBy(F.xxhash64(column))
        .limit(num_ranges)
        .toArrow()[column]
        .to_pylist()
    )
    bounds = [(value, value) for value in sampled]
    if len(sampled) == num_ranges:
        buckets = values.groupBy(bucket_index(F.col(column), sorted(sampled)))
        _, lows, highs = buckets.agg(F.min(column), F.max(column)).toArrow().columns
        bounds = zip(lows.to_pylist(), highs.to_pylist())
    predicates = [F.col(column).between(low, high) for low, high in bounds] or [
        F.lit(False)
    ]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


def first_rows(
    rows: DataFrame, n: int = 5, order: Sequence[str] = ("image_id",)
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, for previews."""
    return rows.orderBy(*order).limit(n)


def slice_count(rows: DataFrame) -> int:
    """Return the target slice count: several per task, so hash partitioning balances the load."""
    return min(4 * get_target_parallelism(rows.sparkSession), MAX_SLICES)


def _slice_boundary_rows(
    rows: DataFrame,
    by: Sequence[str],
    descending: bool,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Build two rows per slice, holding the aggregates of the preceding and following slices."""
    agg_functions = {f"_{name}": spec.aggregate for name, spec in aggregates.items()}
    per_slice = (
        rows.filter(F.isnotnull("_slice"))
        .groupBy(*by, "_slice")
        .agg(
            *[aggregate(name).alias(name) for name, aggregate in agg_functions.items()]
        )
    )

    def build_boundary_row(side: int, reverse: bool) -> Column:
        window = Window.partitionBy(*by).orderBy(
            F.desc("_slice") if reverse else "_slice"
        )
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        values = [
            aggregate(name).over(window).alias(name)
            for name, aggregate in agg_functions.items()
        ]
        return F.struct(F.lit(side).alias("_side"), *values)

    boundaries = F.array(
        build_boundary_row(_BEFORE, descending),
        build_boundary_row(_AFTER, not descending),
    )
    return per_slice.withColumn("_both", boundaries).select(
        *by, "_slice", F.inline("_both")
    )


def bucket_index(value: Column, split_points: list) -> Column:
    """Count the sorted ``split_points`` less than or equal to ``value``, using binary search."""
    if not split_points:
        return F.lit(0)
    split_array = F.lit(split_points)
    steps = [2**bit for bit in reversed(range(len(split_points).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(split_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
