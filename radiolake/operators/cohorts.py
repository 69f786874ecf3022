"""Cohorts: named, possibly overlapping sets of images, with one row per ``cohort`` and image."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.labels import has_label
from radiolake.operators.labels import label_totals
from radiolake.operators.ordering import top_per_group
from radiolake.protocol import CONTRAST_LABELS, HEALTHY_LABEL, TARGET_LABEL


def filter_cohort(df: DataFrame, label: str, present: bool = True) -> DataFrame:
    """Keep the images that have ``label``, or those that lack it if ``present`` is false."""
    return df.filter(has_label(label) == present)


def assign_cohorts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Explode each row into one row per matching cohort rule, in a single pass."""
    cohort_names = F.array(*[F.when(rule, name) for name, rule in rules.items()])
    return df.select(F.explode(cohort_names).alias("cohort"), "*").filter(
        F.col("cohort").isNotNull()
    )


def contrast_cohorts(
    df: DataFrame,
    target: str = TARGET_LABEL,
    others: Sequence[str] = CONTRAST_LABELS,
    controls: Sequence[str] = (),
) -> DataFrame:
    """Build the target cohort and, for each label in ``others``, a cohort excluding the target.

    The target and ``controls`` cohorts keep all their images, regardless of any other labels.
    """
    without_target = ~has_label(target)
    rules = {label: has_label(label) for label in (target, *controls)}
    rules |= {label: has_label(label) & without_target for label in others}
    return assign_cohorts(df, rules)


def comorbid_labels(df: DataFrame, target: str = TARGET_LABEL, k: int = 5) -> list[str]:
    """Return the ``k`` diseases that most often co-occur with the target, most frequent first."""
    totals = label_totals(filter_cohort(df, target)).filter(
        ~F.col("label").isin(target, HEALTHY_LABEL)
    )
    return [row.label for row in totals.orderBy(F.desc("n"), "label").take(k)]


def cohort_examples(cohorts: DataFrame, n: int = 20, offset: int = 0) -> DataFrame:
    """Return ``n`` images per cohort in ID order, skipping ``offset``; ``place`` is 1-based."""
    ranked = top_per_group(cohorts, ["cohort"], ["image_id"], offset + n)
    return ranked.filter(F.col("place") > offset)
