"""Multinomial logistic regression using Newton's method.

The objective is the summed log loss plus the L2 penalty ||w||^2 / (2 C); intercepts are not regularized. Spark
aggregates the loss, gradient and Hessian in one pass per iteration. With nearly collinear features this converges in
about ten passes, whereas MLlib's L-BFGS solver needs well over a hundred. L-BFGS is the fallback when the model has
too many coefficients for a full Hessian. Both solvers report convergence using the same criterion.

Coefficients are stored as a matrix with one row per class: the weights followed by the intercept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tabprep.config import LogisticSettings
from tabprep.models.estimators import LinearClassifier, log_softmax
from tabprep.models.examples import Examples, FitResult, Measure, passes_over

MAX_NEWTON_COEFFICIENTS = 1024

# Convergence tolerance: the gradient must bound the remaining improvement to this fraction of the objective.
_TOLERANCE = 1e-6

# Relative floating-point error allowed in sums over many rows, which depend on summation order.
_ROUNDING = 1e-12


class SolverState(NamedTuple):
    """The best coefficients so far, their objective value, and the next step to try."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    iterations: int = 0
    converged: bool = False


def loss_and_derivatives(
    coefficients: np.ndarray,
    features: np.ndarray,
    classes: np.ndarray,
    with_hessian: bool = True,
) -> np.ndarray:
    """Return a block's log loss, gradient and optional Hessian, concatenated into one flat array."""
    design = np.column_stack([features, np.ones(len(classes))])
    true_class_idx = (np.arange(len(classes)), classes)
    log_probs = log_softmax(design @ coefficients.T)
    probs = np.exp(log_probs)
    hessian = _compute_hessian(design, probs).ravel() if with_hessian else []
    probs[true_class_idx] -= 1
    return np.concatenate(
        [[-log_probs[true_class_idx].sum()], (probs.T @ design).ravel(), hessian]
    )


def _compute_hessian(design: np.ndarray, shares: np.ndarray) -> np.ndarray:
    n_classes = shares.shape[1]
    n_columns = design.shape[1]
    weighted = (shares[:, :, None] * design[:, None, :]).reshape(len(design), -1)
    hessian = -(weighted.T @ weighted).reshape(
        n_classes, n_columns, n_classes, n_columns
    )
    diagonal = np.arange(n_classes)
    hessian[diagonal, :, diagonal, :] += (weighted.T @ design).reshape(
        n_classes, n_columns, n_columns
    )
    return hessian


def _evaluate_objective(
    point: np.ndarray, sums: np.ndarray, settings: LogisticSettings
) -> tuple[float, np.ndarray, bool]:
    """Return the regularized objective, its gradient and a convergence flag at ``point``.

    The L2 penalty alone contributes curvature 1 / C, so no weight update can reduce the objective by more than
    C ||gradient||^2 / 2.
    """
    weights = np.column_stack([point[:, :-1], np.zeros(len(point))]).ravel()
    objective = float(sums[0] + weights @ weights / (2 * settings.C))
    gradient = sums[1 : 1 + point.size] + weights / settings.C
    return (
        objective,
        gradient,
        bool(settings.C * (gradient @ gradient) / 2 <= _TOLERANCE * objective),
    )


def advance_solver(
    state: SolverState, sums: np.ndarray, settings: LogisticSettings
) -> SolverState:
    """Accept the step and compute the next Newton step, or halve the step if the objective increased.

    ``sums`` holds the loss and derivatives evaluated at ``state.point + state.step``.
    """
    point = state.point + state.step
    size = state.point.size
    objective, gradient, converged = _evaluate_objective(point, sums, settings)
    if not objective <= state.objective * (1 + _ROUNDING):
        return state._replace(step=state.step / 2, iterations=state.iterations + 1)

    is_weight = np.ones_like(point)
    is_weight[:, -1] = 0
    # The loss is invariant to a common shift of the intercepts; the outer product constrains them to sum to 0.
    hessian = sums[1 + size :].reshape(size, size) + np.diag(
        is_weight.ravel() / settings.C
    )
    step = -np.linalg.solve(hessian + np.outer(1 - is_weight, 1 - is_weight), gradient)
    return SolverState(
        point, step.reshape(point.shape), objective, state.iterations + 1, converged
    )


def minimize(
    total: Callable[[Measure], np.ndarray],
    n_features: int,
    n_classes: int,
    settings: LogisticSettings,
) -> SolverState:
    """Minimize the objective, starting from zero coefficients. ``total`` sums a ``Measure`` over the training rows."""
    zeros = np.zeros((n_classes, n_features + 1))
    state = SolverState(zeros, zeros)
    while not state.converged and state.iterations < settings.max_iter:
        state = advance_solver(
            state,
            total(partial(loss_and_derivatives, state.point + state.step)),
            settings,
        )
    return state


def fit_logistic(examples: Examples, settings: LogisticSettings) -> FitResult:
    if examples.n_classes * (examples.n_features + 1) > MAX_NEWTON_COEFFICIENTS:
        return _fit_with_mllib(examples, settings)
    with passes_over(examples) as total:
        state = minimize(total, examples.n_features, examples.n_classes, settings)
    report = {
        "objective": state.objective,
        "iterations": state.iterations,
        "converged": state.converged,
    }
    return FitResult(
        LinearClassifier(state.point[:, -1], state.point[:, :-1]),
        {"solver": "newton", **report},
    )


def _fit_with_mllib(examples: Examples, settings: LogisticSettings) -> FitResult:
    """Fit with MLlib's L-BFGS. It minimizes the mean loss, so the penalty is divided by the row count to match."""
    mllib_model = LogisticRegression(
        labelCol="class_index",
        family="multinomial",
        regParam=1 / (settings.C * examples.n_rows),
        standardization=False,
        maxIter=settings.max_iter,
        tol=_ROUNDING,
    ).fit(examples.rows.withColumn("features", array_to_vector("features")))
    point = np.column_stack(
        [mllib_model.coefficientMatrix.toArray(), mllib_model.interceptVector.toArray()]
    )
    with passes_over(examples) as total:
        sums = total(partial(loss_and_derivatives, point, with_hessian=False))
    objective, _, converged = _evaluate_objective(point, sums, settings)
    report = {
        "objective": objective,
        "iterations": mllib_model.summary.totalIterations,
        "converged": converged,
    }
    return FitResult(
        LinearClassifier(point[:, -1], point[:, :-1]), {"solver": "l-bfgs", **report}
    )
