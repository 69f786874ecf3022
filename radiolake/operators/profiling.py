"""Data profiling: row counts, ranges and distributions for exploratory charts."""

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.operators.cleaning import union_rows


def table_shape(
    rows: DataFrame,
    by: Sequence[str] = (),
    repeats: str | None = None,
    **measures: Column
) -> DataFrame:
    """Compute ``row_count``, the list of ``columns`` and any extra aggregates in a single pass.

    If ``repeats`` names a column, each row is counted that many times.
    """
    return rows.groupBy(*by).agg(
        (F.zeroifnull(F.sum(repeats)) if repeats else F.count("*")).alias("row_count"),
        F.lit([name for name in rows.columns if name != repeats]).alias("columns"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def min_max_aggregates(
    column: str, min_alias: str = "least", max_alias: str = "greatest"
) -> dict[str, Column]:
    """Return a column's min and max aggregates by alias; both are null if it has no values."""
    return {min_alias: F.min(column), max_alias: F.max(column)}


def column_range(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a column's minimum and maximum as ``least`` and ``greatest``."""
    return table_shape(rows, by, **min_max_aggregates(column)).select(
        *by, "least", "greatest"
    )


def value_counts(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each non-null value of a column."""
    return (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"))
    )


def unpivot_attributes(
    rows: DataFrame, attributes: dict[str, ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to non-null ``(attribute, value)`` rows, so one pass can group by every attribute."""
    values = [
        as_column(value).cast("string").alias(name)
        for name, value in attributes.items()
    ]
    unpivoted = rows.select(*keep, *values).unpivot(
        list(keep), list(attributes), "attribute", "value"
    )
    return unpivoted.filter(F.col("value").isNotNull())


def histogram(
    rows: DataFrame,
    column: str,
    bins: int = 10,
    weight: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute an equal-width histogram over the column's range, as ``(bin, lo, hi, n)``.

    Bins are half-open, except that the last includes its upper edge. Empty bins are kept and nulls
    are ignored. With a single distinct value, the range is that value plus or minus 0.5. The column
    should have low cardinality, like ages or grey levels: rows are first counted per value, and
    only those counts are binned.
    """
    counts = (
        rows.dropna(subset=[column])
        .groupBy(*by, F.col(column).cast("double").alias("value"))
        .agg(F.sum(weight or F.lit(1)).alias("n"))
    )
    window = Window.partitionBy(*by)
    min_value = F.min("value").over(window)
    max_value = F.max("value").over(window)
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    start = F.col("start")
    span = F.col("span")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.floor((F.col("value") - start) * bins / span), F.lit(bins - 1)
    )
    bin_counts = (
        counts.withColumns(
            {"start": min_value - margin, "span": max_value - min_value + 2 * margin}
        )
        .groupBy(*by, "start", "span", assigned_bin.cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*by, "start", "span")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled"))
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    return bin_counts.withColumn("bin", all_bins).select(
        *by,
        "bin",
        (start + span * bin_index / bins).alias("lo"),
        (start + span * (bin_index + 1) / bins).alias("hi"),
        F.zeroifnull(F.try_element_at("filled", "bin")).alias("n"),
    )


def filter_funnel(rows: DataFrame, filters: Sequence[Column]) -> DataFrame:
    """Count the rows ``remaining`` after and ``removed`` by each cleaning ``step``, in one pass.

    Step 0 is the input, step 1 drops duplicate rows, and later steps apply ``filters`` in order.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    remaining_counts = [
        F.count_if(predicate) for predicate in accumulate(filters, and_)
    ]
    totals = distinct.agg(
        F.array(F.zeroifnull(F.sum("_copies")), F.count("*"), *remaining_counts).alias(
            "totals"
        )
    )
    steps = totals.select("totals", F.posexplode("totals").alias("step", "remaining"))
    removed = F.get("totals", F.col("step") - 1) - F.col("remaining")
    return steps.select("step", "remaining", F.zeroifnull(removed).alias("removed"))


def demographic_profile(
    rows: DataFrame, by: str, groups: Sequence[str], attributes: dict[str, ColumnOrName]
) -> DataFrame:
    """Return each group's size, age histogram and attribute counts.

    The output columns are ``by`` and ``(section, item, n, lo, hi)``. Every group in ``groups`` gets
    a size row, even if it is empty.
    """
    sections = unpivot_attributes(
        rows, {"total": F.lit("images"), **attributes}, keep=[by]
    )
    zero_totals = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(groups))), F.lit("total"), F.lit("images"), F.lit(0)
    )
    counts = (
        sections.withColumn("n", F.lit(1))
        .union(zero_totals)
        .groupBy(by, F.col("attribute").alias("section"), F.col("value").alias("item"))
        .agg(F.sum("n").alias("n"))
    )
    bin_labels = F.lit("age").alias("section"), F.col("bin").cast("string").alias(
        "item"
    )
    age_histogram = histogram(rows, "age", by=[by]).select(
        by, *bin_labels, "n", "lo", "hi"
    )
    return union_rows(age_histogram, counts)
