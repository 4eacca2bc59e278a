"""Slow, single-machine reference solvers used to verify the distributed training implementations."""

from typing import NamedTuple

import numpy as np

from tabprep.sources.tables import FEATURES


def standardize(rows, train_pdf=None):
    """Standardize a pandas DataFrame's features using the statistics of ``train_pdf``, or its own if omitted."""
    train_pdf = (rows if train_pdf is None else train_pdf)[FEATURES]
    return (
        (rows[FEATURES] - train_pdf.mean())
        / train_pdf.std(ddof=0).where(train_pdf.min() != train_pdf.max(), 1)
    ).to_numpy()


class LogisticProblem:
    """Logistic regression with C = 1. The last coefficient of each class is its intercept."""

    def __init__(self, rows):
        self.design = np.column_stack([standardize(rows), np.ones(len(rows))])
        self.is_own = rows.target.to_numpy()[:, None] == np.unique(rows.target)

    def _log_shares(self, coefficients):
        logits = self.design @ coefficients.T
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def objective(self, coefficients):
        return (
            np.square(coefficients[:, :-1]).sum() / 2
            - self._log_shares(coefficients)[self.is_own].sum()
        )

    def minimum(self):
        """Return the minimum objective value, found by accelerated gradient descent with a fixed Hessian bound."""
        inverse_hessian_bound = np.linalg.inv(
            self.design.T @ self.design / 2 + np.eye(self.design.shape[1])
        )
        coefficients = lookahead = np.zeros(
            (self.is_own.shape[1], self.design.shape[1])
        )
        for iteration in range(600):
            gradient = (
                np.exp(self._log_shares(lookahead)) - self.is_own
            ).T @ self.design
            gradient[:, :-1] += lookahead[:, :-1]
            previous = coefficients
            coefficients = lookahead - gradient @ inverse_hessian_bound
            lookahead = coefficients + iteration / (iteration + 3) * (
                coefficients - previous
            )
        return self.objective(coefficients)


class SvmSolution(NamedTuple):
    row_weights: np.ndarray
    intercept: float
    objective: float


def solve_exact_svm(kernel, signed_labels):
    """Solve the SVM dual with C = 1 using sequential minimal optimization (SMO) on the maximal violating pair."""
    weights = np.zeros(len(signed_labels))
    lower = np.minimum(signed_labels, 0)
    upper = np.maximum(signed_labels, 0)
    while True:
        gradient = signed_labels - kernel @ weights
        i = np.where(weights < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(weights > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return SvmSolution(
                weights, gradient[i], weights @ (signed_labels + gradient) / 2
            )
        unclipped_step = (gradient[i] - gradient[j]) / max(
            kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12
        )
        step = min(unclipped_step, upper[i] - weights[i], weights[j] - lower[j])
        weights[[i, j]] += step, -step
