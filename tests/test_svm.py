"""Test the sums computed in a single pass of the SVM solver."""

import tracemalloc

import numpy as np
import pytest

from tabprep.models import svm


@pytest.mark.parametrize("spread", [0, 1], ids=["one_band", "own_bands"])
def test_step_sums_include_gradient_and_hessian_per_class(spread):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3))
    classes = rng.integers(4, size=200)
    solver_states = [
        (class_index, svm._SolverState(*spread * rng.normal(size=(2, 6))))
        for class_index in (0, 2, 3)
    ]
    sums = svm._compute_step_sums(
        svm._make_rbf_feature_map(features[:5], 0.3), solver_states, features, classes
    ).reshape(3, -1)
    design_matrix = np.column_stack(
        [
            np.exp(-0.3 * np.square(features[:, None] - features[:5]).sum(axis=2)),
            np.ones(200),
        ]
    )
    for (class_index, state), class_sums in zip(solver_states, sums):
        sign = np.where(classes == class_index, 1, -1)
        slack = 1 - sign * (design_matrix @ (state.point + state.step))
        quadratic_rows = design_matrix[(slack > 0) & (slack <= 1)]
        expected = np.append(
            -(sign * slack.clip(0, 1)) @ design_matrix,
            (quadratic_rows.T @ quadratic_rows)[np.triu_indices(6)],
        )
        assert class_sums[-len(expected) :] == pytest.approx(expected, rel=1e-11)


def test_step_sums_do_not_copy_kernel_matrix():
    features = np.random.default_rng(0).normal(size=(4096, 3))
    weights = np.append(np.zeros(256), 2)
    tracemalloc.start()
    svm._compute_step_sums(
        svm._make_rbf_feature_map(features[:256], 0.3),
        [(0, svm._SolverState(weights, 0 * weights))],
        features,
        np.zeros(4096, int),
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * len(features) * weights.nbytes
