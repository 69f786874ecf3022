"""Exact-size random samples, splits and batches.

All randomness is derived from a seed and the row's key, so results are deterministic across runs,
partitionings and task retries. Inputs must have one row per key.
"""

from collections.abc import Hashable, Sequence
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolake.functions.draws import seeded_hash
from radiolake.operators.cleaning import collect_bounded
from radiolake.operators.ordering import shuffle_order
from radiolake.operators.skew import MIN_LARGE_ROWS
from radiolake.protocol import (
    DEFAULT_SEED,
    TRAINING_NEGATIVE_RATIO,
    VALIDATION_FRACTION,
    VALIDATION_NEGATIVE_RATIO,
)
from radiolake.session import get_target_parallelism

TRAIN = "train"
VALIDATION = "validation"
UNUSED = "unused"
MAX_CLASSES = 1_000
# Samples up to this size use a top-k heap per task; larger ones need a distributed ranking.
MAX_TOP_ROWS = 10_000


def sample_rows(
    rows: DataFrame, n: int, seed: int = DEFAULT_SEED, key: str = "image_id"
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer."""
    if n <= MAX_TOP_ROWS:
        return rows.orderBy(seeded_hash(seed, "sample", key), key).limit(n)
    return (
        shuffle_order(rows, [key], seed, "sample")
        .filter(F.col("place") < n)
        .drop("place")
    )


def training_quotas(
    class_sizes: dict[Hashable, int], validation_fraction: float
) -> dict[Hashable, int]:
    """Allocate training rows to classes proportionally, using the largest remainder method.

    Ties go to the class that comes first in ``class_sizes``.
    """
    if not 0 <= validation_fraction <= 1:
        raise ValueError(
            f"validation_fraction must lie from 0 to 1, not {validation_fraction}"
        )
    total = sum(class_sizes.values())
    train_size = floor(total * (1 - Fraction(str(validation_fraction))))
    quotas = {label: train_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: -(train_size * class_sizes[label] % total)
    )
    for label in by_remainder[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    label: str = "label",
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Add ``split`` (train or validation), preserving class proportions in both splits.

    Class sizes are collected to the driver, so more than ``max_classes`` classes raises an error.
    """
    class_sizes = _class_sizes(rows, label, max_classes)
    quotas = training_quotas(class_sizes, validation_fraction)
    allocations = {value: [(TRAIN, quota)] for value, quota in quotas.items()}
    return _assign_splits(
        _shuffle_within_classes(rows, label, class_sizes, key, seed),
        label,
        allocations,
        rest=VALIDATION,
    )


def grouped_split(
    rows: DataFrame,
    group: str = "patient_id",
    label: str = "label",
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Split by group, stratified by each group's maximum label; adds ``group_label`` and ``split``.

    A row with a null group is treated as its own group. Assignments are joined back to the rows
    with a salted join, so a skewed group, such as a placeholder ID, is spread across all tasks.
    """
    salted = rows.withColumns(
        {
            "_group": F.struct(
                group, F.when(F.col(group).isNull(), F.col(key)).alias("_alone")
            ),
            "_salt": F.pmod(F.xxhash64(key), get_target_parallelism(rows.sparkSession)),
        }
    )
    groups = salted.groupBy("_group").agg(
        F.max(label).alias("group_label"), F.collect_set("_salt").alias("_salts")
    )
    group_splits = stratified_split(
        groups, "group_label", validation_fraction, seed, "_group", max_classes
    )
    salted_splits = group_splits.select(
        "_group", F.explode("_salts").alias("_salt"), "group_label", "split"
    )
    return salted.join(salted_splits, ["_group", "_salt"]).drop("_group", "_salt")


def sample_negatives(
    rows: DataFrame,
    ratio: int,
    label: str = "label",
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
) -> DataFrame:
    """Keep all positives and sample exactly ``ratio`` negatives per positive."""
    class_sizes = _class_sizes(rows, label)
    num_positives = class_sizes.get(1, 0)
    _require_negatives("the sample", ratio * num_positives, class_sizes.get(0, 0))
    is_sampled_negative = (F.col(label) == 0) & (F.col("place") < ratio * num_positives)
    shuffled = _shuffle_within_classes(
        rows, label, class_sizes, key, seed, purpose="negatives"
    )
    return shuffled.filter((F.col(label) == 1) | is_sampled_negative).drop("place")


def balanced_splits(
    rows: DataFrame,
    label: str = "label",
    validation_fraction: float = VALIDATION_FRACTION,
    training_negatives: int = TRAINING_NEGATIVE_RATIO,
    validation_negatives: int = VALIDATION_NEGATIVE_RATIO,
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
) -> DataFrame:
    """Split like ``stratified_split``, undersampling to a fixed number of negatives per positive.

    Surplus negatives are assigned to the ``unused`` split. One random order per class drives both
    splitting and undersampling: each split takes the first negatives from its range of that order.
    """
    class_sizes = _class_sizes(rows, label)
    quotas = training_quotas(class_sizes, validation_fraction)
    train_counts = [quotas.get(value, 0) for value in (0, 1)]
    validation_counts = [
        class_sizes.get(value, 0) - train_counts[value] for value in (0, 1)
    ]
    num_train_negatives = training_negatives * train_counts[1]
    num_validation_negatives = validation_negatives * validation_counts[1]
    _require_negatives("the training set", num_train_negatives, train_counts[0])
    _require_negatives(
        "the validation set", num_validation_negatives, validation_counts[0]
    )
    allocations = {
        1: [(TRAIN, train_counts[1]), (VALIDATION, validation_counts[1])],
        0: [
            (TRAIN, num_train_negatives),
            (UNUSED, train_counts[0] - num_train_negatives),
            (VALIDATION, num_validation_negatives),
        ],
    }
    return _assign_splits(
        _shuffle_within_classes(rows, label, class_sizes, key, seed),
        label,
        allocations,
        rest=UNUSED,
    )


def assign_batches(
    rows: DataFrame, batch_size: int, seed: int = DEFAULT_SEED, key: str = "image_id"
) -> DataFrame:
    """Shuffle the rows of each ``epoch`` independently and add ``batch_id`` and ``slot``."""
    position = F.col("place")
    return shuffle_order(rows, [key], seed, "batches", by=["epoch"]).select(
        *rows.columns,
        F.floor(position / batch_size).alias("batch_id"),
        (position % batch_size).cast("int").alias("slot"),
    )


def join_batch_contents(
    batches: DataFrame,
    contents: DataFrame,
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
) -> DataFrame:
    """Join the output of ``assign_batches`` to large rows, returning them in batch order.

    The join keys are the common columns, which must include ``epoch`` and ``key``. Each row can
    recompute its seeded hash, so a single range shuffle on that hash serves both join and sort.
    """
    join_keys = [name for name in contents.columns if name in batches.columns]
    batch_columns = [name for name in batches.columns if name not in join_keys]
    assignments = batches.select(*join_keys, F.struct(*batch_columns).alias("_ticket"))
    row_hash = seeded_hash(seed, "batches", "epoch", key)
    num_partitions = get_target_parallelism(batches.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright("_draw", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    join_window = Window.partitionBy("_part", "_draw", *join_keys).orderBy(
        F.isnull("_ticket")
    )
    return (
        contents.unionByName(assignments, allowMissingColumns=True)
        .withColumn("_draw", row_hash)
        .withColumn("_part", partition_id)
        .repartitionById(num_partitions, "_part")
        .withColumn("_ticket", F.lag("_ticket").over(join_window))
        .filter(F.isnotnull("_ticket"))
        .select(*contents.columns, "_ticket.*")
    )


def assign_folds(
    rows: DataFrame,
    num_folds: int,
    group: str = "patient_id",
    seed: int = DEFAULT_SEED,
    key: str = "image_id",
) -> DataFrame:
    """Add a random ``fold`` per group; rows with a null group are assigned independently."""
    group_hash = seeded_hash(
        seed, "folds", group, F.when(F.col(group).isNull(), F.col(key))
    )
    return rows.withColumn("fold", F.pmod(group_hash, num_folds).cast("int"))


def _class_sizes(
    rows: DataFrame, label: str, max_classes: int = MAX_CLASSES
) -> dict[Hashable, int]:
    """Return the row count per class, sorted by label with null first."""
    class_sizes = collect_bounded(rows.groupBy(label).count(), max_classes, "classes")
    return dict(sorted(class_sizes, key=lambda row: (row[0] is not None, row[0])))


def _require_negatives(subset_name: str, required: int, available: int) -> None:
    if required > available:
        raise ValueError(
            f"too few negatives: {subset_name} needs {required} but has only {available}"
        )


def _shuffle_within_classes(
    rows: DataFrame,
    label: str,
    class_sizes: dict[Hashable, int],
    key: str,
    seed: int,
    purpose: str = "split",
) -> DataFrame:
    all_small = all(size <= MIN_LARGE_ROWS for size in class_sizes.values())
    return shuffle_order(rows, [key], seed, purpose, by=[label], small_groups=all_small)


def _assign_splits(
    shuffled: DataFrame,
    label: str,
    allocations: dict[Hashable, Sequence[tuple[str, int]]],
    rest: str,
) -> DataFrame:
    """Assign each class's rows, in ``place`` order, to its ``(split, count)`` allocations.

    Any remaining rows are assigned to ``rest``.
    """
    split_expr = F.when(F.lit(False), rest)
    for value, split_counts in allocations.items():
        in_class = F.col(label).eqNullSafe(value)
        cumulative_count = 0
        for split_name, count in split_counts:
            cumulative_count += count
            split_expr = split_expr.when(
                in_class & (F.col("place") < cumulative_count), split_name
            )
    return shuffled.withColumn("split", split_expr.otherwise(rest)).drop("place")
