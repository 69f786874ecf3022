"""Selecting, filtering and deduplicating rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName
from radiolake.functions.ages import in_range
from radiolake.protocol import ADULT_AGE, IMPLAUSIBLE_AGE_THRESHOLD, MAX_TRUSTED_AGE


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Keep or drop columns by name. Unlike ``DataFrame.drop``, raise on an unknown column."""
    columns = df.columns
    keep = columns if keep is None else keep
    if unknown := [name for name in (*keep, *drop) if name not in columns]:
        raise ValueError(f"no such columns: {', '.join(unknown)}")
    return df.select(*[name for name in keep if name not in drop])


def deduplicate_images(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per image with ``columns``, assuming duplicates are exact copies."""
    return df.select("image_id", *columns).distinct()


def filter_range(
    df: DataFrame,
    column: str = "age",
    lo: float | None = ADULT_AGE,
    hi: float | None = IMPLAUSIBLE_AGE_THRESHOLD,
    keep_null: bool = True,
) -> DataFrame:
    """Keep rows with ``lo <= column < hi``. The defaults keep adults and unknown ages."""
    return df.filter(in_range(column, lo, hi, keep_null))


def nullify_outliers(
    df: DataFrame,
    column: str = "age",
    max_value: float = MAX_TRUSTED_AGE,
    also: Sequence[str] = (),
) -> DataFrame:
    """Set values of ``column`` that exceed ``max_value`` to null, keeping their rows.

    In the columns listed in ``also``, any value equal to one of those outliers is set to null too.
    """
    outliers = (
        df.filter(F.col(column) > max_value)
        .select(F.col(column).alias("_outlier"))
        .distinct()
    )
    columns = df.columns
    for other_column in also:
        joined = df.join(outliers, F.col(other_column) == F.col("_outlier"), "left")
        df = joined.withColumn(other_column, F.nullif(other_column, "_outlier")).select(
            *columns
        )
    return df.withColumn(column, F.when(F.col(column) <= max_value, F.col(column)))


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate beyond ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} {description}, but there are more"
        )
    return rows
