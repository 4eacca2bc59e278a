"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.limits import TASK_ROWS
from tabprep.operators.lookup import checkpoint, checkpoint_and_measure

EDGE_SCHEMA = "node bigint, parent bigint"


def _contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract about ``buffer_size`` edges at a time, linking each node to the smallest node in its local component."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        if len(batch[0]):
            buffer.append(np.stack(batch))
            n_buffered += len(batch[0])
        if n_buffered >= buffer_size:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its root, the smallest node in its component, as ``parent``.

    Each iteration contracts the edges within every task, points each node at its smallest neighbour, relinks its other
    neighbours to that one, and halves all paths. A path of n nodes therefore needs about log n iterations. No task
    collects a whole component or all neighbours of a high-degree node: edges are grouped by their larger endpoint, and
    the only join on the smaller endpoint is between checkpointed tables, so adaptive query execution can handle skew.
    """
    rows_per_task = TASK_ROWS.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (
                (batch["node"].to_numpy(), batch["parent"].to_numpy())
                for batch in batches
            ),
            rows_per_task,
        )

    edges, metrics = checkpoint_and_measure(
        edges.select("node", "parent"), n_links="count(1)", n_moved="count(1)"
    )
    while metrics["n_moved"]:
        n_partitions = math.ceil(metrics["n_links"] / rows_per_task)
        forests = (
            edges.select("node", "parent")
            .coalesce(n_partitions)
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        nodes = forests.groupBy("node").agg(
            F.min("parent").alias("parent"), F.collect_set("parent").alias("all")
        )
        nodes = checkpoint(nodes.coalesce(n_partitions))
        relinked = nodes.selectExpr(
            "explode(array_remove(all, parent)) AS node", "parent", "true AS moved"
        )
        halved = nodes.join(
            nodes.selectExpr("node AS parent", "parent AS grandparent"),
            "parent",
            "left",
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS moved",
        )
        edges, metrics = checkpoint_and_measure(
            halved.unionByName(relinked), n_links="count(1)", n_moved="count_if(moved)"
        )
    return edges.select("node", "parent")
