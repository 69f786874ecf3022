"""Batched Newton's method for fitting multiple logistic regression models at once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_PASSES = 60
# A fit has converged once a full step would reduce its loss by less than this fraction.
_TOLERANCE = 1e-13
# Relative loss increases below this are treated as floating-point noise from summation order.
_NOISE_TOLERANCE = 1e-11
# Convergence also requires that no entry of the gradient outside the subspace exceeds this.
_MIN_CURVATURE = 1e-10


class OptimizationResult(NamedTuple):
    """One row of ``parameters``, one ``loss`` and one ``converged`` flag per model."""

    parameters: np.ndarray
    loss: np.ndarray
    converged: np.ndarray


def term_count(num_params: int, subspace_dim: int | None = None) -> int:
    """Return the length of the ``logistic_terms`` vector for the given dimensions."""
    return 1 + num_params + (subspace_dim or num_params) ** 2


def logistic_terms(
    design_matrix: np.ndarray,
    positive_weights: np.ndarray,
    sample_weights: np.ndarray | float,
    parameters: np.ndarray,
    basis: np.ndarray | None = None,
) -> np.ndarray:
    """Return the cross-entropy, gradient and Hessian, summed over rows, as one flat vector.

    ``sample_weights`` is each row's total weight, of which ``positive_weights`` belongs to class 1.
    Results are additive across disjoint sets of rows. If ``basis`` is given, the Hessian is
    projected onto its columns.
    """
    logits = design_matrix @ parameters
    softplus = np.logaddexp(0, logits)
    probability = np.exp(logits - softplus)
    loss = np.sum(sample_weights * softplus - positive_weights * logits)
    gradient = (sample_weights * probability - positive_weights) @ design_matrix
    projected = design_matrix if basis is None else design_matrix @ basis
    hessian = (
        projected.T * (sample_weights * probability * (1 - probability))
    ) @ projected
    return np.concatenate([[loss], gradient, hessian.ravel()])


def minimize(
    objective: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    max_passes: int = MAX_PASSES,
) -> OptimizationResult:
    """Minimise the loss of each low-dimensional model from ``x0``, halving steps that overshoot.

    ``objective`` maps one row of parameters per model to one row of ``logistic_terms`` per model,
    so a single pass over the data evaluates all models.
    """
    return minimize_in_subspaces(
        lambda params, _: objective(params), x0, x0.shape[1], max_passes
    )


def minimize_in_subspaces(
    objective: Callable[[np.ndarray, np.ndarray], np.ndarray],
    x0: np.ndarray,
    subspace_dim: int,
    max_passes: int,
) -> OptimizationResult:
    """Minimise with sequential subspace optimisation (Narkiss and Zibulevsky, 2005).

    Like ``minimize``, but with cost linear in the number of parameters: each Newton step is
    restricted to ``subspace_dim`` directions spanned by the latest gradients and steps.
    ``objective`` also receives each model's subspace basis.
    """
    num_models, num_params = x0.shape
    best_params = x0.astype(np.float64)
    step = np.zeros((num_models, num_params))
    best_loss = np.full(num_models, np.inf)
    converged = np.zeros(num_models, bool)
    bases = np.tile(np.eye(num_params, subspace_dim), (num_models, 1, 1))
    for _ in range(max_passes):
        loss, gradients, hessians = np.split(
            objective(best_params + step, bases), [1, 1 + num_params], axis=1
        )
        improved = ~converged & (loss[:, 0] <= best_loss * (1 + _NOISE_TOLERANCE))
        step[~converged & ~improved] /= 2
        best_params[improved] += step[improved]
        best_loss[improved] = loss[improved, 0]
        for model in np.flatnonzero(improved):
            basis, gradient = bases[model], gradients[model]
            inv_hessian = np.linalg.pinv(
                hessians[model].reshape(subspace_dim, -1), hermitian=True
            )
            step[model] = -basis @ (inv_hessian @ (gradient @ basis))
            decrement = -step[model] @ gradient / 2
            residual = gradient - basis @ (gradient @ basis)
            if np.abs(residual).max() > _MIN_CURVATURE:
                search_directions = np.column_stack([residual, step[model], basis])
                bases[model], _ = np.linalg.qr(search_directions[:, :subspace_dim])
            else:
                converged[model] = decrement <= _TOLERANCE * best_loss[model]
        if converged.all():
            break
    return OptimizationResult(
        best_params + step * converged[:, None], best_loss, converged
    )
