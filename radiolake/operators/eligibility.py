"""Eligibility checks that decide whether the model may be used on a DICOM file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.protocol import ELIGIBILITY_RULES

UNREADABLE = "unreadable"


def check_eligibility(
    files: DataFrame, rules: Mapping[str, Sequence[str]] = ELIGIBILITY_RULES
) -> DataFrame:
    """Add ``reject_reasons``, the columns that violate their rule, and an ``eligible`` flag.

    ``rules`` maps each tag column to its allowed values. Values must match exactly and a missing
    tag fails. A file with an ``error`` has the single reason ``unreadable``.
    """
    violations = [
        F.when(F.col(name).isin(list(allowed)), None).otherwise(name)
        for name, allowed in rules.items()
    ]
    reasons = F.when(F.col("error").isNull(), F.array_compact(F.array(*violations)))
    checked = files.withColumn("reject_reasons", reasons.otherwise(F.lit([UNREADABLE])))
    return checked.withColumn("eligible", F.size("reject_reasons") == 0)
