"""Random forest training: all trees grow level by level from one binned copy of the rows.

Each level is one Spark query. Tasks count the classes per open node, candidate feature and bin; the counts are
shuffled by node to choose the best Gini split; only those splits are collected. Bootstrap weights are derived from row
ids and counts are integers, so the forest does not depend on partitioning or row order. MLlib's does, because it
samples by position, and its bookkeeping between levels is single-threaded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.config import ForestSettings
from tabprep.limits import TASK_ROWS, group_rows
from tabprep.models.estimators import Forest, take, matrix_to_list_array, to_matrix
from tabprep.models.examples import Examples, FitResult
from tabprep.models.store import check_node_limit
from tabprep.operators.lookup import checkpoint, union
from tabprep.operators.statistics import (
    explode_array_cells,
    describe_large_groups,
    describe_small_groups,
)
from tabprep.session import broadcast_model

# Binned rows are packed into binary buffers. A task gets about this many bytes and never holds more than twice that.
_TASK_BYTES = 32 << 20
_PACKS_PER_TASK = 64

# Trees are split into groups only until every core has about this many tasks per pass.
_MAX_WAVES = 8

# Number of rows per tree traversal block; their node indices should fit in the CPU cache.
_BLOCK_ROWS = 1 << 16

# Number of histogram cells searched for splits at a time.
_PART_CELLS = 1 << 19

# Entries are counted in a dense array if it is within these limits on total cells and cells per entry.
# Otherwise they are counted by sorting, _SORTED_BLOCKS blocks at a time.
_DENSE_CELLS = 1 << 22
_CELLS_PER_ENTRY = 4
_SORTED_BLOCKS = 16

_SPLITS_SCHEMA = "place bigint, tried bigint, cut bigint, is_useful boolean, left array<double>, right array<double>"


class _Block(NamedTuple):
    """A block of binned rows. ``bins`` has one row per feature."""

    draws: np.ndarray
    classes: np.ndarray
    bins: np.ndarray


class _Level(NamedTuple):
    """Training state for one level: the partial ``Forest``, with bin indices as thresholds, and the nodes to evaluate.

    ``place`` indexes the open nodes from 0 and is -1 for all others; ``tried`` has each open node's candidate features.
    """

    trees: Forest
    place: np.ndarray
    tried: np.ndarray
    tree_keys: np.ndarray
    n_bins: int

    @property
    def shape(self) -> tuple[int, int, int, int]:
        """The histogram shape for one partition of the open nodes: (nodes, candidate features, classes, bins)."""
        node_shape = self.tried.shape[1], self.trees.shares.shape[1], self.n_bins
        return max(1, _PART_CELLS // math.prod(node_shape)), *node_shape

    def count(self, blocks: Sequence[_Block], trees: range) -> Iterator[pa.RecordBatch]:
        """Yield the non-zero histogram cells and their counts for the given trees."""
        part_cells = math.prod(self.shape)
        node_cells = math.prod(self.shape[1:])
        poisson = _build_poisson_table()
        n_entries = self.tried.shape[1] * sum(len(block.draws) for block in blocks)
        # The open nodes of a tree have consecutive indices.
        bounds = np.searchsorted(
            self.trees.tree[self.place >= 0], np.arange(self.trees.n_trees + 1)
        )
        for tree in trees:
            open_nodes = slice(*bounds[tree : tree + 2])
            if open_nodes.start == open_nodes.stop:
                continue
            entries = self._entries(blocks, tree, open_nodes, poisson)
            for cells, counts in _sum_cell_weights(
                entries, n_entries, (open_nodes.stop - open_nodes.start) * node_cells
            ):
                part, cells = np.divmod(
                    open_nodes.start * node_cells + cells, part_cells
                )
                starts = np.flatnonzero(np.diff(part, prepend=-1))
                chunks = np.split(
                    np.column_stack([cells, counts]).astype(np.int32), starts[1:]
                )
                yield pa.record_batch(
                    {
                        "part": np.int32(part[starts]),
                        "counts": [chunk.tobytes() for chunk in chunks],
                    }
                )

    def _entries(
        self,
        blocks: Sequence[_Block],
        tree: int,
        open_nodes: slice,
        poisson: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield histogram cell indices and weights for a tree's bootstrap sample, per block and candidate feature."""
        (_, n_candidates, n_classes, n_bins), trees = self.shape, self.trees
        nodes = np.flatnonzero(trees.tree == tree)
        feature = trees.feature[nodes]
        slots = self.place[nodes] - open_nodes.start
        candidates = self.tried[open_nodes].T.copy()
        # A bin above the threshold carries over into the upper bits, which turns the left child into the right one.
        transitions = (
            ((np.searchsorted(nodes, trees.left[nodes]) + 1) << 32)
            - 1
            - trees.threshold[nodes]
        )
        for row_hashes, classes, bins in blocks:
            weight = take(
                poisson,
                ((row_hashes * self.tree_keys[tree]).view(np.uint64) >> 48).view(
                    np.int64
                ),
            )
            row = np.flatnonzero(weight > 0)
            feature_offsets = feature * len(row_hashes)
            values = bins.ravel()
            node = (transitions[0] + take(bins[feature[0]], row).astype(np.int64)) >> 32
            for _ in range(1, trees.depth):
                flat_indices = take(feature_offsets, node)
                node = take(transitions, node)
                flat_indices += row
                node += take(values, flat_indices)
                node >>= 32
            row_slots = take(slots, node)
            if row_slots.min(initial=0) < 0:
                active_rows = np.flatnonzero(row_slots >= 0)
                row = take(row, active_rows)
                row_slots = take(row_slots, active_rows)
            cell_offsets = row_slots * (n_candidates * n_classes) + take(classes, row)
            weight = take(weight, row).astype(np.int32)
            cell_offsets *= n_bins
            for candidate_offsets in candidates * len(row_hashes):
                flat_indices = take(candidate_offsets, row_slots)
                flat_indices += row
                yield cell_offsets + take(values, flat_indices), weight
                cell_offsets += n_classes * n_bins

    def best_splits(
        self, batches: Iterator[pa.RecordBatch], min_leaf: int
    ) -> pa.RecordBatch:
        """Sum one partition's histograms and choose each node's highest-gain split, taking the first on ties."""
        histogram = np.zeros(math.prod(self.shape))
        for batch in batches:
            for pairs in batch["counts"]:
                cells, counts = (
                    np.frombuffer(pairs.as_buffer(), np.int32).reshape(-1, 2).T
                )
                np.add.at(histogram, cells, counts.astype(float))
        node_offset = batch["part"][0].as_py() * self.shape[0]
        left = (
            histogram.reshape(self.shape)[: len(self.tried) - node_offset]
            .cumsum(axis=3)
            .swapaxes(2, 3)
            .copy()
        )
        right = left[:, :, -1:] - left
        sizes = [np.einsum("...c->...", side) for side in (left, right)]
        purity = sum(
            np.einsum("...c,...c", side, side) / np.maximum(n, 1)
            for side, n in zip((left, right), sizes)
        )
        gain = np.where(
            np.minimum(*sizes) >= max(min_leaf, 1), purity - purity[:, :, -1:], 0
        ).reshape(len(left), -1)
        node, (candidate, split_bin) = np.arange(len(left)), np.divmod(
            gain.argmax(axis=1), self.n_bins
        )
        splits = {
            "place": node_offset + node,
            "tried": candidate,
            "cut": split_bin,
            "is_useful": gain.max(axis=1) > 1e-9,
        }
        child_counts = {
            "left": matrix_to_list_array(left[node, candidate, split_bin]),
            "right": matrix_to_list_array(right[node, candidate, split_bin]),
        }
        return pa.record_batch(splits | child_counts)


def _sum_cell_weights(
    entries: Iterable[tuple[np.ndarray, np.ndarray]], n_entries: int, n_cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of sorted, distinct cell indices with their summed weights. Only the sparse path needs a sort."""
    if n_cells > min(_DENSE_CELLS, _CELLS_PER_ENTRY * n_entries):
        repeated = filter(
            len, (np.repeat(cells, weights) for cells, weights in entries)
        )
        yield from (
            np.unique(np.concatenate(chunk), return_counts=True)
            for chunk in batched(repeated, _SORTED_BLOCKS)
        )
        return
    counts = np.zeros(n_cells, np.int32)
    for cells, weights in entries:
        np.add.at(counts, cells, weights)
    if len(nonzero_cells := np.flatnonzero(counts > 0)):
        yield nonzero_cells, take(counts, nonzero_cells)


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table from 16 random bits to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _compute_quantiles(examples: Examples, n_bins: int) -> np.ndarray:
    """Compute the exact quantiles that divide each feature into ``n_bins`` equal-frequency bins."""
    df = examples.rows.select(F.col("features").alias("values"))
    n_rows = examples.n_rows
    # Use the midpoint between two ranks so that rounding cannot move a quantile past a value.
    probabilities = {
        f"q{i}": min(1, (i * n_rows // n_bins + 0.5) / max(n_rows - 1, 1))
        for i in range(1, n_bins)
    }
    if n_rows <= group_rows(df, examples.n_features):
        summary = describe_small_groups(
            explode_array_cells(df, "values"), [], probabilities
        )
    else:
        summary = describe_large_groups(
            explode_array_cells(df, "values"), df, [], probabilities
        )
    return np.array(
        [
            row[1:]
            for row in sorted(summary.select("field_index", *probabilities).collect())
        ],
        float,
    )


def _select_boundary_values(
    values: np.ndarray, quantiles: np.ndarray, n_bins: int
) -> np.ndarray:
    """Select the distinct values around the quantiles, plus enough of the smallest to tell if each can have a bin.

    Results are mergeable: applying this to the combined per-partition results gives the result for the full dataset.
    """
    distinct = np.unique(values)
    neighbours = np.searchsorted(distinct, quantiles, "right")[:, None] + np.arange(
        -2, 1
    )
    return distinct[
        np.unique(
            np.append(neighbours, np.arange(n_bins + 1)).clip(0, len(distinct) - 1)
        )
    ]


def _compute_split_points(examples: Examples, n_bins: int) -> np.ndarray:
    """Compute each feature's upper bin edges as midpoints between adjacent values, padded with infinity.

    Uses all rows. A value that spans several quantiles gets its own bin, however few rows differ from it.
    """
    quantiles = _compute_quantiles(examples, n_bins)
    schema = "feature bigint, values array<double>"

    def select_partition_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundaries = [np.empty(0)] * len(quantiles)
        for batch in filter(len, batches):
            columns = map(np.append, boundaries, to_matrix(batch["features"]).T)
            boundaries = [
                _select_boundary_values(values, q, n_bins)
                for values, q in zip(columns, quantiles)
            ]
        if len(boundaries[0]):
            yield pa.record_batch(
                {"feature": np.arange(len(boundaries)), "values": boundaries}
            )

    def merge_boundaries(table: pa.Table) -> pa.Table:
        feature = table["feature"][0].as_py()
        values = pc.list_flatten(table["values"]).to_numpy()
        return pa.table(
            {
                "feature": [feature],
                "values": [_select_boundary_values(values, quantiles[feature], n_bins)],
            }
        )

    boundaries_df = examples.rows.select("features").mapInArrow(
        select_partition_boundaries, schema
    )
    split_points = np.full((examples.n_features, n_bins), np.inf)
    for feature, values in (
        boundaries_df.groupBy("feature")
        .applyInArrow(merge_boundaries, schema)
        .collect()
    ):
        distinct = np.array(values)
        n_spanned = np.bincount(
            np.searchsorted(distinct, quantiles[feature], "right") - 1,
            minlength=len(distinct),
        )
        lower_indices = np.flatnonzero(
            (n_spanned[:-1] > 0) | (n_spanned[1:] > 1) | (len(distinct) <= n_bins)
        )
        split_points[feature, : len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return split_points


def _build_record_dtype(n_features: int, n_bins: int) -> np.dtype:
    """Build the structured dtype of a binned row, with the same fields as ``_Block``."""
    bins = np.min_scalar_type(n_bins - 1), (n_features,)
    return np.dtype([("draws", np.int64), ("classes", np.int32), ("bins", *bins)])


def _binned(examples: Examples, split_points: np.ndarray) -> tuple[DataFrame, int]:
    """Return the binned rows, packed into buffers that Python reads without conversion, and the partition count."""
    record_dtype = _build_record_dtype(*split_points.shape)
    task_rows = min(
        TASK_ROWS.of(examples.rows), math.ceil(_TASK_BYTES / record_dtype.itemsize)
    )
    n_partitions = math.ceil(examples.n_rows / task_rows)
    pack_rows = math.ceil(task_rows / _PACKS_PER_TASK)

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            records = np.empty(len(batch), record_dtype)
            records["draws"], records["classes"] = (
                batch["draw"].to_numpy(),
                batch["class_index"].to_numpy(),
            )
            records["bins"] = np.column_stack(
                list(map(np.searchsorted, split_points, to_matrix(batch["features"]).T))
            )
            packs = np.array_split(records, math.ceil(len(batch) / pack_rows))
            yield pa.record_batch({"pack": [pack.tobytes() for pack in packs]})

    df = examples.rows.select("features", "class_index", "draw")
    return (
        checkpoint(
            df.mapInArrow(bin_and_pack, "pack binary").repartition(n_partitions)
        ),
        n_partitions,
    )


def _unpack_blocks(packs: Iterable[pa.Buffer], record_dtype: np.dtype) -> list[_Block]:
    records = np.frombuffer(b"".join(packs), record_dtype)
    blocks = np.array_split(records, math.ceil(len(records) / _BLOCK_ROWS))
    return [
        _Block(*(block[name].T.copy() for name in _Block._fields)) for block in blocks
    ]


def _choose_tree_group_count(n_trees: int, n_partitions: int, n_cores: int) -> int:
    """Return the number of tree groups that minimizes the fraction of idle cores in a pass."""
    choices = range(1, min(n_trees, math.ceil(_MAX_WAVES * n_cores / n_partitions)) + 1)
    return min(
        choices,
        key=lambda n_groups: math.ceil(n_groups * n_partitions / n_cores) / n_groups,
    )


def _choose_splits(
    binned: DataFrame,
    record_dtype: np.dtype,
    level: _Level,
    n_groups: int,
    min_leaf: int,
) -> pa.Table:
    """Find a level's best splits in one pass. Each partition is read by ``n_groups`` tasks, one per tree group."""
    broadcast = broadcast_model(binned.sparkSession, level)
    n_parts = math.ceil(len(level.tried) / level.shape[0])

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch["group"].to_pylist(), batch["pack"]) for batch in batches
        )
        for group, rows_in_group in groupby(rows, itemgetter(0)):
            trees = range(group, broadcast.value.trees.n_trees, n_groups)
            for packs in batched(
                (pack.as_buffer() for _, pack in rows_in_group), 2 * _PACKS_PER_TASK
            ):
                yield from broadcast.value.count(
                    _unpack_blocks(packs, record_dtype), trees
                )

    def find_best_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield broadcast.value.best_splits(batches, min_leaf)

    replicated = union(
        binned.withColumn("group", F.lit(group)) for group in range(n_groups)
    )
    n_tasks = min(n_parts, binned.sparkSession.sparkContext.defaultParallelism)
    histograms = replicated.mapInArrow(
        build_histograms, "part int, counts binary"
    ).repartitionById(n_tasks, F.col("part"))
    splits = (
        histograms.groupBy("part")
        .applyInArrow(find_best_splits, _SPLITS_SCHEMA)
        .toArrow()
        .sort_by("place")
    )
    broadcast.destroy()
    return splits


def _grow_level(level: _Level, splits: pa.Table, settings: ForestSettings) -> Forest:
    """Append child nodes for the splits that reduce impurity. During training, ``shares`` holds class counts."""
    trees, (slot, candidate, split_bin, has_gain) = level.trees, (
        column.to_numpy() for column in splits.columns[:4]
    )
    node = np.flatnonzero(level.place >= 0)[slot]
    child_counts = np.stack(list(map(to_matrix, splits.columns[4:])), axis=1)
    trees.shares[node] = child_counts.sum(axis=1)
    is_split = (
        has_gain
        & (child_counts.sum(axis=(1, 2)) >= settings.min_samples_split)
        & (trees.depth < settings.max_depth)
    )
    parents = node[is_split]
    children = len(trees.left) + np.arange(2 * is_split.sum())
    trees.feature[parents] = level.tried[slot, candidate][is_split]
    trees.threshold[parents], trees.left[parents] = split_bin[is_split], children[::2]
    return trees._replace(
        depth=trees.depth + bool(len(parents)),
        tree=np.append(trees.tree, np.repeat(trees.tree[parents], 2)),
        feature=np.append(trees.feature, np.zeros_like(children)),
        threshold=np.append(trees.threshold, np.full_like(children, level.n_bins - 1)),
        left=np.append(trees.left, children),
        shares=np.vstack(
            [trees.shares, child_counts[is_split].reshape(-1, child_counts.shape[2])]
        ),
    )


def fit_forest(examples: Examples, settings: ForestSettings) -> FitResult:
    """Grow Gini trees on bootstrap samples of all rows, considering sqrt(n_features) features at each node."""
    n_trees = settings.n_estimators
    n_bins = settings.max_bins
    max_leaves = min(2**settings.max_depth, examples.n_rows)
    check_node_limit(examples.rows, n_trees * (2 * max_leaves - 1), examples.n_classes)
    split_points = _compute_split_points(examples, n_bins)
    (binned, n_partitions), record_dtype = _binned(
        examples, split_points
    ), _build_record_dtype(*split_points.shape)
    n_groups = _choose_tree_group_count(
        n_trees, n_partitions, binned.sparkSession.sparkContext.defaultParallelism
    )

    rng = np.random.default_rng(settings.random_state)
    roots = np.arange(n_trees)
    tree_keys = rng.integers(2**63, size=n_trees) | 1
    counts = np.zeros((n_trees, examples.n_classes))
    trees = Forest(
        n_trees,
        0,
        roots,
        np.zeros_like(roots),
        np.full_like(roots, n_bins - 1),
        roots.copy(),
        counts,
    )
    is_open = np.ones(n_trees, bool)
    while is_open.any():
        shuffled = rng.random((is_open.sum(), examples.n_features), np.float32).argsort(
            axis=1, kind="stable"
        )
        candidates = shuffled[:, : math.ceil(math.sqrt(examples.n_features))].copy()
        level = _Level(
            trees,
            np.where(is_open, np.cumsum(is_open) - 1, -1),
            candidates,
            tree_keys,
            n_bins,
        )
        splits = _choose_splits(
            binned, record_dtype, level, n_groups, settings.min_samples_leaf
        )
        trees = _grow_level(level, splits, settings) if len(splits) else trees
        can_split = ((trees.shares > 0).sum(axis=1) > 1) & (
            trees.shares.sum(axis=1) >= settings.min_samples_split
        )
        is_open = (
            can_split
            & (np.arange(len(can_split)) >= len(is_open))
            & (trees.depth < settings.max_depth)
        )

    # With very few rows a bootstrap sample may be empty; that tree is a single leaf with the pooled class distribution.
    pooled_counts = trees.shares[:n_trees].sum(axis=0)
    counts = np.where(
        trees.shares.any(axis=1, keepdims=True),
        trees.shares,
        pooled_counts if pooled_counts.any() else 1,
    )
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    forest = trees._replace(
        threshold=split_points[trees.feature, trees.threshold], shares=probabilities
    )
    return FitResult(
        forest, {"n_trees": n_trees, "n_nodes": len(forest.left), "depth": forest.depth}
    )
