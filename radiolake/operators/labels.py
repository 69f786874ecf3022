"""Vocabulary, encoding and frequency of the findings in ``finding_labels``."""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radiolake.functions.labels import parse_disease_labels, has_label, parse_labels
from radiolake.operators.cleaning import collect_bounded
from radiolake.operators.ordering import (
    with_running_aggregates,
    running_count,
    slice_large_groups,
    top_per_group,
    with_previous,
)
from radiolake.operators.profiling import value_counts

# Multi-hot encoding stores one flag per label for every image, so the vocabulary must be bounded.
MAX_FLAGS = 100_000


def explode_labels(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per image and ``label``, keeping ``columns``."""
    return df.select(*columns, F.explode(parse_labels()).alias("label"))


def class_index(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based alphabetical ``index`` and the group ``size`` to distinct class names."""
    slices = slice_large_groups(df, by, column)
    numbered = with_running_aggregates(df, by, [column], slices, number=running_count())
    return numbered.select(
        *df.columns,
        (F.col("number") - 1).cast("int").alias("index"),
        F.col("number_total").cast("int").alias("size"),
    )


def label_vocabulary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each ``label``, its ``label_index`` in code point order and ``vocabulary_size``."""
    indexed = class_index(explode_labels(df, *by).distinct(), "label", by)
    return indexed.withColumnsRenamed(
        {"index": "label_index", "size": "vocabulary_size"}
    )


def flag_vocabulary(df: DataFrame, max_flags: int = MAX_FLAGS) -> list[str]:
    """Collect the sorted distinct labels for ``multi_hot``; raise if they exceed ``max_flags``."""
    labels = collect_bounded(explode_labels(df).distinct(), max_flags, "labels to flag")
    return sorted(label for (label,) in labels)


def vocabulary_table(spark: SparkSession, vocabulary: Sequence[str]) -> DataFrame:
    """Build a lookup table from each ``label_index`` of a ``flags`` array to its ``label``."""
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        F.posexplode(_string_array_literal(vocabulary)).alias("label_index", "label")
    )


def multi_hot(
    df: DataFrame,
    vocabulary: Sequence[str] | None = None,
    match: Literal["token", "substring"] = "token",
) -> DataFrame:
    """Add ``flags``, a multi-hot encoding over ``vocabulary`` (by default the labels in ``df``).

    The flags form an array rather than columns, since labels are case-sensitive and column
    names are not. With ``match="substring"``, ``Pneumonia_Old`` also sets ``Pneumonia``.
    """
    if match == "token":
        findings, contains = parse_labels(), F.array_contains
    elif match == "substring":
        findings, contains = F.coalesce("finding_labels", F.lit("")), F.contains
    else:
        raise ValueError(f"match must be 'token' or 'substring', not {match!r}")
    labels = _string_array_literal(
        flag_vocabulary(df) if vocabulary is None else vocabulary
    )

    def encode(image_findings: Column) -> Column:
        return F.transform(
            labels, lambda label: contains(image_findings, label).cast("int")
        )

    # Bind the findings to a lambda argument so they are split once per image, not once per label.
    return df.withColumn("flags", F.get(F.transform(F.array(findings), encode), 0))


def label_totals(
    df: DataFrame, vocabulary: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count the images with each ``label``, as ``n``.

    If given, a ``vocabulary`` with the columns ``by`` and ``label`` determines the output rows,
    including those with a zero count.
    """
    totals = value_counts(explode_labels(df, *by), "label", by)
    if vocabulary is None:
        return totals
    return (
        vocabulary.select(*by, "label")
        .join(totals, [*by, "label"], "left")
        .fillna({"n": 0})
    )


def top_label_combinations(
    df: DataFrame, label: str | None = None, k: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` full label strings by count for ``label``, or for each label if None."""
    if label is None:
        counts = value_counts(df, "finding_labels", by)
        counts = explode_labels(counts, *counts.columns)
    else:
        counts = value_counts(df.filter(has_label(label)), "finding_labels", by)
        counts = counts.withColumn("label", F.lit(label))
    ranked = top_per_group(counts, [*by, "label"], [F.desc("n"), "finding_labels"], k)
    return ranked.select(*by, "label", "place", "finding_labels", "n")


def label_cooccurrence(df: DataFrame) -> DataFrame:
    """Compute image count ``n``, ``share`` and ``lift`` per disease pair ``(label, other)``.

    Images are pre-aggregated by their set of diseases, so each distinct set is exploded only once.
    """
    set_counts = df.groupBy(
        F.sort_array(parse_disease_labels()).alias("diseases")
    ).count()
    total_images = set_counts.agg(F.sum("count")).scalar()
    exploded = set_counts.withColumn("label", F.explode("diseases"))
    totals = exploded.groupBy("label").agg(F.sum("count").alias("with_label"))
    pair_counts = (
        exploded.withColumn(
            "other", F.explode(F.array_remove("diseases", F.col("label")))
        )
        .groupBy("label", "other")
        .agg(F.sum("count").alias("n"))
    )
    share = F.col("n") / F.col("with_label")
    lift = share * total_images / F.col("with_other")
    return (
        pair_counts.join(totals, "label")
        .join(totals.toDF("other", "with_other"), "other")
        .select("label", "other", "n", share.alias("share"), lift.alias("lift"))
    )


def label_transitions(images: DataFrame) -> DataFrame:
    """Count transitions from ``from_label`` to ``to_label`` across a patient's consecutive images.

    Images are ordered by ``follow_up``, then ID; those with a null patient or follow-up are dropped.
    ``n`` counts transitions and ``patients`` distinct patients. ``share`` is the fraction of all
    transitions from ``from_label``, including those to an image without labels.
    """
    # Build a single sort key so that a heavily skewed patient can be split into slices.
    padded_follow_up = F.lpad(
        (F.col("follow_up").cast("bigint") + 2**31).cast("string"), 10, "0"
    )
    visits = images.dropna(subset=["patient_id", "follow_up"]).select(
        "patient_id",
        F.concat(padded_follow_up, "image_id").alias("visit"),
        parse_labels().alias("labels"),
    )
    transitions = (
        with_previous(visits, ["patient_id"], "visit", "labels")
        .withColumn("from_label", F.explode("previous"))
        .select(
            "patient_id",
            "from_label",
            F.posexplode_outer("labels").alias("place", "to_label"),
        )
        .groupBy("from_label", "to_label")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(F.zeroifnull("place") == 0).alias("steps"),
        )
    )
    share = F.col("n") / F.sum("steps").over(Window.partitionBy("from_label"))
    return (
        transitions.withColumn("share", share)
        .filter(F.isnotnull("to_label"))
        .drop("steps")
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
