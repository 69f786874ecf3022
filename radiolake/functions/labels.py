"""Finding labels, stored as one delimited string per image. Matching is exact, without trimming."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.protocol import HEALTHY_LABEL, LABEL_SEPARATOR, TARGET_LABEL


def parse_labels(
    text: ColumnOrName = "finding_labels", separator: str = LABEL_SEPARATOR
) -> Column:
    """Return the distinct non-empty labels in first-seen order, or an empty array for null text."""
    tokens = F.split(F.coalesce(text, F.lit("")), re.escape(separator))
    return F.array_distinct(F.array_remove(tokens, ""))


def parse_disease_labels(text: ColumnOrName = "finding_labels") -> Column:
    """Return the parsed labels, excluding ``HEALTHY_LABEL``."""
    return F.array_remove(parse_labels(text), HEALTHY_LABEL)


def has_label(label: str, text: ColumnOrName = "finding_labels") -> Column:
    """Check whether the text contains ``label`` as a whole token. Never returns null."""
    sep = F.lit(LABEL_SEPARATOR)
    return F.concat_ws("", sep, text, sep).contains(
        f"{LABEL_SEPARATOR}{label}{LABEL_SEPARATOR}"
    )


def label_flag(
    label: str = TARGET_LABEL, text: ColumnOrName = "finding_labels"
) -> Column:
    """Return 1 if the image has the label, else 0."""
    return has_label(label, text).cast("int")


def class_name(flag: ColumnOrName) -> Column:
    """Map a 0/1 target flag to its class name."""
    return F.when(as_column(flag) == 1, "Positive").otherwise("Negative")
