"""One-vs-rest support vector classifiers, with all classes fitted in the same passes over the data.

The hinge loss is minimized in the primal using Newton's method (Chapelle, "Training a Support Vector Machine in the
Primal", 2007). The hinge is smoothed over a band whose width shrinks as the solver progresses. A large table takes
about ten passes for all classes together, whereas MLlib's LinearSVC takes hundreds per class.

The RBF kernel is approximated with the Nystroem method: the decision function is a linear combination of kernels
centered on a fixed number of landmark rows. Every row still contributes to the loss.

Coefficients are stored as one vector per class: the weights followed by the intercept, which is not regularized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from tabprep.config import SvmSettings
from tabprep.models.estimators import KernelMachine, LinearClassifier, rbf_kernel
from tabprep.models.examples import Examples, FitResult, passes_over

# The smoothing width decays by this factor until the duality gap is at most this fraction of the objective.
_SMOOTHING_DECAY = 0.5
_SMOOTHING_TOLERANCE = 1e-2

# The solver then stops once the next step's predicted decrease is at most this fraction of the objective.
_STEP_TOLERANCE = 1e-3

# Absolute tolerance: with a single class the optimum is 0, so a relative tolerance alone would never be met.
_NEGLIGIBLE = 1e-6

# Line search step sizes. Each pass evaluates the loss at all of them in case the full step overshoots.
_STEP_FRACTIONS = 0.6 ** np.arange(16)

# Keep the Hessian nonsingular when landmarks nearly coincide or no row falls in the smoothing band.
_JITTER = 1e-8
_INTERCEPT_CURVATURE = 1e-2


class _SolverState(NamedTuple):
    """The best coefficients so far, their objective value at smoothing ``width``, and the next step to try."""

    point: np.ndarray
    step: np.ndarray
    objective: float = np.inf
    width: float = np.inf
    next_width: float = 1.0
    converged: bool = False


def fit_svm(examples: Examples, settings: SvmSettings) -> FitResult:
    if settings.kernel == "linear":
        return _fit_one_vs_rest(
            examples, _build_linear_design, np.eye(examples.n_features), settings
        )

    landmarks = _sample_landmarks(examples, settings)
    gamma = _resolve_gamma(examples, settings)
    penalty = rbf_kernel(landmarks, landmarks, gamma) + _JITTER * np.eye(len(landmarks))
    classifier, report = _fit_one_vs_rest(
        examples, _make_rbf_feature_map(landmarks, gamma), penalty, settings
    )
    approximation = {
        "method": "nystroem",
        "n_landmarks": len(landmarks),
        "gamma": gamma,
    }
    return FitResult(
        KernelMachine(*classifier, landmarks, gamma),
        {**report, "kernel_approximation": approximation},
    )


def _build_linear_design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _make_rbf_feature_map(
    landmarks: np.ndarray, gamma: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps rows to their ``rbf_kernel`` values plus a trailing intercept column of ones.

    A single matrix product computes all exponents; the intercept column's exponent is 0.
    """
    factors = gamma * np.vstack(
        [2 * landmarks.T, -np.square(landmarks).sum(axis=1), -np.ones(len(landmarks))]
    )
    factors = np.pad(factors, ((0, 0), (0, 1)))

    def build_design(features: np.ndarray) -> np.ndarray:
        exponents = (
            np.column_stack(
                [features, np.ones(len(features)), np.square(features).sum(axis=1)]
            )
            @ factors
        )
        return np.exp(exponents, out=exponents)

    return build_design


def _sample_landmarks(examples: Examples, settings: SvmSettings) -> np.ndarray:
    shuffled_df = examples.rows.orderBy(
        F.xxhash64(F.lit(settings.random_state), "draw")
    )
    return np.unique(
        [
            row.features
            for row in shuffled_df.select("features").take(settings.n_landmarks)
        ],
        axis=0,
    )


def _resolve_gamma(examples: Examples, settings: SvmSettings) -> float:
    if settings.gamma == "auto":
        return 1 / examples.n_features
    if settings.gamma == "scale":
        variance = (
            examples.rows.select(F.explode("features").alias("value"))
            .agg(F.var_pop("value"))
            .first()[0]
        )
        return 1 / (examples.n_features * variance) if variance else 1.0
    return float(settings.gamma)


def _fit_one_vs_rest(
    examples: Examples,
    expand: Callable[[np.ndarray], np.ndarray],
    penalty: np.ndarray,
    settings: SvmSettings,
) -> FitResult:
    """Minimize the hinge loss on ``expand(features)`` plus ``w' penalty w / (2 C)`` for each class.

    The last column of ``expand(features)`` must be all ones, for the intercept.
    """
    penalty = np.pad(penalty, (0, 1)) / settings.C
    zeros = np.zeros(len(penalty))
    states = [_SolverState(zeros, zeros)] * examples.n_classes
    n_passes = 0
    with passes_over(examples) as total:
        while n_passes < settings.max_iter and not all(
            state.converged for state in states
        ):
            active_states = [
                (index, state)
                for index, state in enumerate(states)
                if not state.converged
            ]
            sums = total(partial(_compute_step_sums, expand, active_states)).reshape(
                len(active_states), -1
            )
            for (index, state), class_sums in zip(active_states, sums):
                states[index] = _advance_solver(state, class_sums, penalty)
            n_passes += 1
    coefficients = np.array([state.point for state in states])
    report = {
        "iterations": n_passes,
        "converged": all(state.converged for state in states),
    }
    return FitResult(
        LinearClassifier(coefficients[:, -1], coefficients[:, :-1]), report
    )


def _smoothed_hinge_loss(slack: np.ndarray, width: float) -> float:
    clipped = np.clip(slack, 0, width)
    return clipped @ (slack - clipped / 2) / width


def _compute_step_sums(
    expand: Callable[[np.ndarray], np.ndarray],
    searches: Sequence[tuple[int, _SolverState]],
    features: np.ndarray,
    classes: np.ndarray,
) -> np.ndarray:
    """Return a block's line search losses and full-step sums for each class, concatenated into one flat array.

    The line search losses use the current smoothing width. The full-step sums use the next width and consist of the
    loss, the duality gap due to smoothing, the gradient and the Hessian's upper triangle.
    """
    design = expand(features)
    signs = np.where(classes == np.array([[index] for index, _ in searches]), 1.0, -1.0)
    directions = np.array([(state.point, state.step) for _, state in searches]).reshape(
        -1, design.shape[1]
    )
    margins = signs[:, None] * (directions @ design.T).reshape(len(searches), 2, -1)
    upper_mask = ~np.tri(design.shape[1], k=-1, dtype=bool)
    gram_cache = {}
    sums = []
    for (_, state), sign, (margin, margin_delta) in zip(searches, signs, margins):
        initial_slack, width = 1 - margin, state.next_width
        slack = initial_slack - margin_delta
        slope = np.clip(slack / width, 0, 1)
        in_band = (slack > 0) & (slack <= width)
        # Cache the Gram matrix: in the first pass all classes share the same band, which contains every row.
        if (band_key := in_band.tobytes()) not in gram_cache:
            band_rows = design.compress(in_band, axis=0)
            gram_cache[band_key] = (band_rows.T @ band_rows)[upper_mask]
        sums += [
            [
                _smoothed_hinge_loss(
                    initial_slack - fraction * margin_delta, state.width
                )
                for fraction in _STEP_FRACTIONS
            ],
            [_smoothed_hinge_loss(slack, width), np.maximum(slack, 0) @ (1 - slope)],
            -(sign * slope) @ design,
            gram_cache[band_key] / width,
        ]
    return np.concatenate(sums)


def _advance_solver(
    state: _SolverState, sums: np.ndarray, penalty: np.ndarray
) -> _SolverState:
    """Accept the step and compute the next one, or backtrack to the best step size if the objective increased."""
    size = len(state.point)
    losses, (loss, gap), gradient, hessian_upper = np.split(
        sums, np.cumsum([len(_STEP_FRACTIONS), 2, size])
    )
    candidates = state.point + np.outer(_STEP_FRACTIONS, state.step)
    reg_terms = (candidates @ penalty * candidates).sum(axis=1) / 2
    if not losses[0] + reg_terms[0] <= state.objective:
        return state._replace(
            step=state.step * _STEP_FRACTIONS[1:][np.argmin((losses + reg_terms)[1:])]
        )

    objective = loss + reg_terms[0]
    gradient = gradient + penalty @ candidates[0]
    hessian = np.empty((size, size))
    upper_idx = np.triu_indices(size)
    hessian[upper_idx] = hessian.T[upper_idx] = hessian_upper
    hessian += penalty
    hessian[-1, -1] += _INTERCEPT_CURVATURE
    step = -np.linalg.solve(hessian, gradient)
    width = state.next_width
    predicted_decrease = -gradient @ step / 2
    is_gap_small = gap <= _SMOOTHING_TOLERANCE * objective + _NEGLIGIBLE
    # Shrinking the width helps only once the duality gap outweighs the predicted decrease from further steps.
    next_width = (
        width if is_gap_small or predicted_decrease > gap else width * _SMOOTHING_DECAY
    )
    converged = bool(
        is_gap_small and predicted_decrease <= _STEP_TOLERANCE * objective + _NEGLIGIBLE
    )
    return _SolverState(candidates[0], step, objective, width, next_width, converged)
