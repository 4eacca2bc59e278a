"""Training examples and helpers for aggregating over them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabprep.models.estimators import Estimator, to_matrix
from tabprep.operators.vectors import sum_over_tasks

# Maximum number of rows passed to a measure per call.
BLOCK_ROWS = 4096

# Maps a block of rows (their features and class indices) to a vector of sums.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Examples:
    """A training set. ``rows`` has scaled ``features``, a zero-based ``class_index``, and ``draw``, a row id hash."""

    rows: DataFrame
    n_rows: int
    n_features: int
    n_classes: int


class FitResult(NamedTuple):
    """A fitted classifier and its training summary."""

    estimator: Estimator
    report: dict[str, Any]


def sum_blocks(
    measure: Measure, features: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    starts = range(0, len(classes), BLOCK_ROWS)
    return sum(
        measure(
            features[start : start + BLOCK_ROWS], classes[start : start + BLOCK_ROWS]
        )
        for start in starts
    )


@contextmanager
def passes_over(examples: Examples) -> Iterator[Callable[[Measure], np.ndarray]]:
    """Cache the examples and yield a function that sums a measure over all of them, in one Spark query per call."""
    cached_df = examples.rows.select("features", "class_index").persist()
    n_partitions = cached_df.rdd.getNumPartitions()

    def aggregate(measure: Measure) -> np.ndarray:
        def sum_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            blocks = (
                (to_matrix(batch["features"]), batch["class_index"].to_numpy())
                for batch in batches
            )
            return sum(sum_blocks(measure, *block) for block in blocks)

        vector_size = len(measure(np.zeros((1, examples.n_features)), np.zeros(1, int)))
        return sum_over_tasks(cached_df, n_partitions, sum_partition, vector_size)

    try:
        yield aggregate
    finally:
        cached_df.unpersist()
