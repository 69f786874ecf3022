"""Ridge-penalised logistic regression on ``(label, features)`` rows.

A Newton step needs only a sum over the rows, so a fit is a series of distributed passes, shared by
all cross-validation folds and penalties. The Hessian is evaluated along a fixed number of
directions, so time and memory are linear in the number of features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.kernels.network import Layer, sigmoid
from radiolake.kernels.newton import logistic_terms, minimize_in_subspaces, term_count
from radiolake.operators.arrow import to_matrix, sum_over_batches

DIRECTIONS = 40
MAX_PASSES = 1_000


class LogisticFit(NamedTuple):
    """A fitted logistic model. ``parameters`` holds the weights followed by the intercept."""

    held_out: int | None
    penalty: float
    parameters: np.ndarray
    objective: float
    converged: bool

    def as_layer(self) -> Layer:
        """Convert the model to a dense layer that can be scored and saved like any network."""
        weights = self.parameters[:-1, None]
        bias = self.parameters[-1:]
        return Layer("logistic", "head", "dense", 0, "sigmoid", weights, bias)


def fit_logistic(
    examples: DataFrame,
    num_features: int,
    penalties: Sequence[float],
    folds: int | None = None,
) -> list[LogisticFit]:
    """Minimise mean cross-entropy plus ``penalty / 2`` times the squared weights, per penalty.

    With ``folds``, each penalty is fitted once per held-out value of the ``fold`` column. A fit is
    skipped if its training rows lack a class, since no minimum exists.
    """
    fold = F.col("fold") if folds else F.lit(0)
    df = examples.select(fold.alias("fold"), "label", "features")
    class_counts = np.zeros((folds or 1, 2))
    for fold_id, label, count in df.groupBy("fold", "label").count().collect():
        class_counts[fold_id, label] = count
    train_counts = (
        dict(enumerate(class_counts.sum(axis=0) - class_counts))
        if folds
        else {None: class_counts[0]}
    )
    train_counts = {
        held_out: counts for held_out, counts in train_counts.items() if counts.all()
    }
    models = [(held_out, penalty) for held_out in train_counts for penalty in penalties]
    if not models:
        return []

    num_params = num_features + 1
    num_directions = min(num_features + 1, DIRECTIONS)

    def compute_terms(parameters: np.ndarray, bases: np.ndarray) -> np.ndarray:
        def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            fold_ids = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy()
            design = _design_matrix(batch["features"])
            for model_terms, (held_out, _), coefs, basis in zip(
                total, models, parameters, bases
            ):
                weight = (fold_ids != held_out) / train_counts[held_out].sum()
                model_terms += logistic_terms(
                    design, labels * weight, weight, coefs, basis
                )

        terms = sum_over_batches(
            df, add_batch, (len(models), term_count(num_params, num_directions))
        )
        for model_terms, (_, penalty), coefs, basis in zip(
            terms, models, parameters[:, :-1], bases[:, :-1]
        ):
            model_terms += penalty * np.hstack(
                [coefs @ coefs / 2, coefs, 0, (basis.T @ basis).ravel()]
            )
        return terms

    initial_params = np.zeros((len(models), num_params))
    initial_params[:, -1] = [
        np.log(train_counts[held_out][1] / train_counts[held_out][0])
        for held_out, _ in models
    ]
    solution = minimize_in_subspaces(
        compute_terms, initial_params, num_directions, MAX_PASSES
    )
    return [
        LogisticFit(*model, parameters, float(objective), bool(converged))
        for model, parameters, objective, converged in zip(models, *solution)
    ]


def held_out_scores(
    examples: DataFrame, fits: Sequence[LogisticFit], penalties: Sequence[float]
) -> DataFrame:
    """Return out-of-fold scores, with one row per example and ``penalty``."""

    @F.arrow_udf("array<double>")
    def score_all(fold_ids: pa.Array, features: pa.Array) -> pa.Array:
        design = _design_matrix(features)
        scores = np.full((len(features), len(penalties)), np.nan)
        for fit in fits:
            is_held_out = fold_ids.to_numpy() == fit.held_out
            scores[is_held_out, penalties.index(fit.penalty)] = sigmoid(
                design[is_held_out] @ fit.parameters
            )
        return pa.array(list(scores), pa.list_(pa.float64()), from_pandas=True)

    scored = examples.withColumns(
        {
            "penalty": F.lit([float(p) for p in penalties]),
            "score": score_all("fold", "features"),
        }
    )
    passthrough_columns = [name for name in examples.columns if name != "features"]
    return scored.select(
        *passthrough_columns, F.inline(F.arrays_zip("penalty", "score"))
    )


def _design_matrix(features: pa.ListArray) -> np.ndarray:
    return np.column_stack([to_matrix(features), np.ones(len(features))])
