"""Gradient-boosted symmetric trees for binary classification, calibrated on a holdout set."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_N_BINS = 32


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``precision`` is the target holdout precision used to choose the threshold."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.4
    l2: float = 1.0
    precision: float = 0.98


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Symmetric tree ensemble. All nodes on a level share one split, which sets one bit of the leaf index."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    def margins(self, features: np.ndarray) -> np.ndarray:
        leaf_ids = sum(
            (features[:, self.columns[level]] > self.cuts[level]) << level
            for level in range(len(self.cuts))
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.intercept)


def _fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-feature quantile histograms."""
    n_features = features.shape[1]
    shape = (settings.depth, settings.n_trees)
    edges = np.array(
        [
            np.quantile(np.unique(column), np.arange(_N_BINS - 1) / (_N_BINS - 1))
            for column in features.T
        ]
    )
    bins = (features[:, :, None] > edges).sum(axis=2)
    flat_bins = bins + _N_BINS * np.arange(n_features)
    margins = np.zeros(len(features))
    trees = BoostedTrees(
        np.zeros(shape, int),
        np.zeros(shape),
        np.zeros((settings.n_trees, 2**settings.depth)),
    )
    for tree in range(settings.n_trees):
        predicted, leaf_ids = _sigmoid(margins), np.zeros(len(features), int)
        derivatives = labels - predicted, predicted * (1 - predicted)
        for level in range(settings.depth):
            index = (flat_bins + leaf_ids[:, None] * n_features * _N_BINS).ravel()
            neg_grad, hess = (
                np.bincount(
                    index, np.repeat(values, n_features), n_features * _N_BINS << level
                ).reshape(-1, n_features, _N_BINS)
                for values in derivatives
            )
            neg_grad, hess = neg_grad.cumsum(axis=2), hess.cumsum(axis=2)
            child_sums = (neg_grad, hess), (
                neg_grad[..., -1:] - neg_grad,
                hess[..., -1:] - hess,
            )
            gain = sum(
                np.square(neg_grad) / (hess + settings.l2)
                for neg_grad, hess in child_sums
            ).sum(axis=0)[:, :-1]
            column, split_bin = np.unravel_index(gain.argmax(), gain.shape)
            trees.columns[level, tree], trees.cuts[level, tree] = (
                column,
                edges[column, split_bin],
            )
            leaf_ids += (bins[:, column] > split_bin) << level
        neg_grad, hess = (
            np.bincount(leaf_ids, values, 2**settings.depth) for values in derivatives
        )
        trees.leaves[tree] = settings.learning_rate * neg_grad / (hess + settings.l2)
        margins += trees.leaves[tree, leaf_ids]
    return trees


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to probabilities. Platt's smoothed targets keep both finite."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = _sigmoid(inputs @ coefficients)
        hess = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hess, inputs.T @ (targets - predicted))
    return coefficients


def fit_calibrated_trees(
    features: np.ndarray,
    labels: np.ndarray,
    held_out: np.ndarray,
    settings: BoostingSettings,
) -> BoostedTrees:
    """Train on the rows outside the ``held_out`` mask and calibrate on the held-out rows.

    The decision threshold is the lowest probability of at least 0.5 that meets the target precision on the holdout
    set. If none does, the threshold is infinite and no row is classified as positive.
    """
    trees = _fit_boosted_trees(features[~held_out], labels[~held_out], settings)
    features = features[held_out]
    labels = labels[held_out]
    slope, intercept = _fit_platt_scaling(trees.margins(features), labels)
    trees = replace(trees, slope=slope, intercept=intercept)
    thresholds = np.arange(50, 100) / 100
    is_selected = trees.probabilities(features) >= thresholds[:, None]
    meets_precision = (is_selected & labels).sum(
        axis=1
    ) >= settings.precision * np.maximum(is_selected.sum(axis=1), 1)
    return replace(
        trees, threshold=float(thresholds[meets_precision].min(initial=np.inf))
    )
