"""Fitted classifiers as plain arrays. ``decide`` maps a batch of scaled rows to one score per row and class."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs traversed per batch; their node indices should fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_384

# Only for indices known to be valid: "clip" mode is faster than bounds checking.
take = partial(np.ndarray.take, axis=0, mode="clip")


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-softmax, subtracting each row's largest logit to avoid overflow."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def rbf_kernel(rows: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * squared distance) between each row and each landmark."""
    exponent = rows @ (2 * gamma * landmarks.T)
    exponent -= gamma * np.square(rows).sum(axis=1)[:, None]
    exponent -= gamma * np.square(landmarks).sum(axis=1)
    return np.exp(exponent, out=exponent)


class LinearClassifier(NamedTuple):
    """A linear model with an intercept and a row of weights per class."""

    intercepts: np.ndarray
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights.T + self.intercepts


class KernelMachine(NamedTuple):
    """A linear classifier on RBF kernel features computed against a fixed set of landmarks."""

    intercepts: np.ndarray
    weights: np.ndarray
    landmarks: np.ndarray
    gamma: float

    def decide(self, rows: np.ndarray) -> np.ndarray:
        return (
            rbf_kernel(rows, self.landmarks, self.gamma) @ self.weights.T
            + self.intercepts
        )


class Forest(NamedTuple):
    """The nodes of all trees in breadth-first order, starting with the roots.

    A right child follows its left sibling. A leaf is its own left child and has an infinite threshold, so traversal
    can run for ``depth`` steps in every tree without checking for leaves.
    """

    n_trees: int
    depth: int
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Forest:
        """Build a forest from rows of the tree_nodes table, dropping nodes unreachable from a root."""
        tree, node_no, left, right, feature = (
            nodes[name].to_numpy().astype(np.int64)
            for name in (
                "tree_no",
                "node_no",
                "left_node",
                "right_node",
                "feature_index",
            )
        )
        node_keys = (tree << 32) + node_no
        key_order = np.argsort(node_keys)
        levels = [key_order[node_no[key_order] == 0]]
        if not 0 < len(levels[0]) == len(np.unique(tree)):
            raise ValueError("a forest needs trees, each with one root")
        while len(parents := levels[-1][left[levels[-1]] >= 0]):
            child_keys = (
                (tree[parents, None] << 32)
                + np.column_stack([left[parents], right[parents]])
            ).ravel()
            levels.append(
                key_order.take(
                    np.searchsorted(node_keys, child_keys, sorter=key_order),
                    mode="clip",
                )
            )
            if (node_keys[levels[-1]] != child_keys).any() or sum(
                map(len, levels)
            ) > len(node_keys):
                raise ValueError("a tree lacks a node or has a cycle")

        order = np.concatenate(levels)
        is_split = left[order] >= 0
        return cls(
            n_trees=len(levels[0]),
            depth=len(levels) - 1,
            tree=tree[order],
            feature=np.where(is_split, feature[order], 0),
            threshold=np.where(is_split, nodes["threshold"].to_numpy()[order], np.inf),
            left=np.where(
                is_split,
                len(levels[0]) + 2 * (np.cumsum(is_split) - 1),
                np.arange(len(order)),
            ),
            shares=to_matrix(nodes["class_shares"])[order],
        )

    def to_nodes(self) -> pa.Table:
        """Convert the forest to rows of the tree_nodes table, without ``model_id``."""
        tree_order = np.argsort(self.tree, kind="stable")
        node_no = (
            np.argsort(tree_order) - np.searchsorted(self.tree[tree_order], self.tree)
        ).astype(np.int32)
        is_split = self.left != np.arange(len(self.left))
        return pa.table(
            {
                "tree_no": self.tree.astype(np.int32),
                "node_no": node_no,
                "feature_index": np.where(is_split, self.feature, -1).astype(np.int32),
                "threshold": np.where(is_split, self.threshold, 0.0),
                "left_node": np.where(is_split, node_no[self.left], -1),
                "right_node": np.where(is_split, node_no[self.left] + 1, -1),
                "class_shares": matrix_to_list_array(self.shares),
            }
        )

    def decide(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf class probabilities, averaged over all trees."""
        if not 0 <= self.feature.min() <= self.feature.max() < rows.shape[1]:
            raise ValueError("a tree splits on a feature that the model does not have")
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // self.n_trees)
        sums = [
            self._leaf_sums(rows[start : start + batch_size])
            for start in range(0, len(rows), batch_size)
        ]
        return np.concatenate(sums) / self.n_trees

    def _leaf_sums(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        node = np.repeat(np.arange(self.n_trees)[:, None], len(rows), axis=1)
        for _ in range(self.depth):
            goes_right = take(values, take(self.feature, node) + row_starts) > take(
                self.threshold, node
            )
            node = take(self.left, node) + goes_right
        return take(self.shares, node).sum(axis=0)


Estimator = LinearClassifier | KernelMachine | Forest
