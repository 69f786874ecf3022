"""Per-group score calibration with Platt scaling (Platt, 1999).

Groups within a size limit are each fitted in a single task. Larger groups stay distributed and
are fitted together, with one pass per Newton step. Both paths converge to the same minimum.
"""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from radiolake.functions.metrics import clip_score, is_valid_prediction, log_odds
from radiolake.kernels.newton import (
    OptimizationResult,
    logistic_terms,
    minimize,
    term_count,
)
from radiolake.operators.arrow import map_groups, sum_over_batches
from radiolake.operators.cleaning import union_rows
from radiolake.sources.tables import cached, materialize

MAX_ROWS_IN_ONE_TASK = 250_000
LARGE_GROUPS_PER_PASS = 100_000
_FIT_SCHEMA = "n bigint, slope double, intercept double, loss double, converged boolean"


def calibrate(
    scores: DataFrame, by: Sequence[str], task_rows: int = MAX_ROWS_IN_ONE_TASK
) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` on each group's log-odds that minimise its ``loss``.

    Targets are smoothed by the class counts, so a minimum exists even for separable classes.
    Groups with only one class or only one distinct score are omitted.
    """
    valid_df = scores.filter(is_valid_prediction()).select(
        F.struct(*by).alias("group"), "label", "score"
    )
    large_groups = _summarize_groups(valid_df).filter(F.col("n") > task_rows)
    fits = []
    for group_rows in batched(large_groups.toLocalIterator(), LARGE_GROUPS_PER_PASS):
        group_indices = F.broadcast(_assign_group_indices(valid_df, group_rows))
        fits.append(_fit_distributed(valid_df.join(group_indices, "group"), group_rows))
        valid_df = valid_df.join(group_indices, "group", "left_anti")
    fits.append(
        map_groups(_points(valid_df, "group"), ["group"], _fit_in_task, _FIT_SCHEMA)
    )
    return union_rows(*fits).select("group.*", *StructType.fromDDL(_FIT_SCHEMA).names)


def _summarize_groups(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(
        F.count("*").alias("n"),
        F.sum("label").alias("positives"),
        F.min(log_odds()).alias("least"),
        F.max(log_odds()).alias("greatest"),
    )


def _points(df: DataFrame, key: str) -> DataFrame:
    """Count rows and positives per ``key`` and distinct log-odds value."""
    counts = df.groupBy(key, clip_score().alias("score")).agg(
        F.sum("label").alias("pos"), F.count("*").alias("rows")
    )
    return counts.select(key, log_odds().alias("z"), "pos", "rows")


def _fit_in_task(group: pa.Table) -> list[tuple]:
    z, pos, rows = (group[name].to_numpy() for name in ("z", "pos", "rows"))
    summary = np.array([rows.sum(), pos.sum(), z.min(), z.max()])
    if not _can_fit(*summary):
        return []
    result = minimize(
        lambda params: _loss_terms(z, pos, rows, summary, params[0])[None],
        np.zeros((1, 2)),
    )
    return [_to_result_row(summary, result)]


def _assign_group_indices(df: DataFrame, group_rows: Sequence[Row]) -> DataFrame:
    schema = StructType([df.schema["group"]]).add("number", "integer")
    group_indices = [(row.group, i) for i, row in enumerate(group_rows)]
    return df.sparkSession.createDataFrame(group_indices, schema)


def _fit_distributed(indexed_df: DataFrame, group_rows: Sequence[Row]) -> DataFrame:
    summaries = np.array([row[1:] for row in group_rows], np.float64)
    fittable = np.array([_can_fit(*summary) for summary in summaries])

    def compute_loss_terms(params: np.ndarray) -> np.ndarray:
        def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            group_indices, *columns = (
                column.to_numpy() for column in batch.sort_by("number").columns
            )
            unique_indices, starts = np.unique(group_indices, return_index=True)
            for i, *group_cols in zip(
                unique_indices, *(np.split(values, starts[1:]) for values in columns)
            ):
                if fittable[i]:
                    total[i] += _loss_terms(*group_cols, summaries[i], params[i])

        return sum_over_batches(points, add_batch, (len(group_rows), term_count(2)))

    with cached(_points(indexed_df, "number")) as points:
        result = minimize(compute_loss_terms, np.zeros((len(group_rows), 2)))
    fits = [
        (row.group, *_to_result_row(summaries[i], result, i))
        for i, row in enumerate(group_rows)
        if fittable[i]
    ]
    schema = StructType([indexed_df.schema["group"], *StructType.fromDDL(_FIT_SCHEMA)])
    return materialize(
        indexed_df.sparkSession.createDataFrame(fits, schema), "calibration"
    )


def _can_fit(n: float, positives: float, least: float, greatest: float) -> bool:
    return 0 < positives < n and least < greatest


def _loss_terms(
    z: np.ndarray,
    pos: np.ndarray,
    rows: np.ndarray,
    summary: np.ndarray,
    params: np.ndarray,
) -> np.ndarray:
    """Compute these points' contribution to the mean loss, with log-odds min-max scaled by group."""
    n, positives, least, greatest = summary
    design_matrix = np.column_stack([(z - least) / (greatest - least), np.ones(len(z))])
    targets = pos * ((positives + 1) / (positives + 2)) + (rows - pos) / (
        n - positives + 2
    )
    return logistic_terms(design_matrix, targets / n, rows / n, params)


def _to_result_row(
    summary: np.ndarray, result: OptimizationResult, model: int = 0
) -> tuple:
    """Build one model's output row, converting its coefficients back to the log-odds scale."""
    (n, _, least, greatest), (scaled_slope, scaled_intercept) = (
        summary.tolist(),
        result.parameters[model].tolist(),
    )
    slope = scaled_slope / (greatest - least)
    loss = result.loss[model].item()
    converged = result.converged[model].item()
    return int(n), slope, scaled_intercept - slope * least, loss, converged
