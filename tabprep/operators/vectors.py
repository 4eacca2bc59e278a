"""Element-wise sums of long numeric vectors, such as gradients, computed across many tasks.

Each vector is stored as an array in the ``total`` column; one row per element would be ten times larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Number of vectors summed per group at each level of the tree aggregation.
FAN_IN = 32

# Long vectors are split into chunks of this many elements, which are summed independently.
PIECE_SIZE = 1 << 17

# Up to this many elements in total, per-task vectors are collected directly to the driver to avoid a shuffle.
_MAX_COLLECT_ELEMENTS = 1 << 22


def _sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total = sum(
            (
                vector.values.to_numpy().astype(float, copy=False)
                for vector in batch["total"]
            ),
            total,
        )
    yield batch[:1].set_column(
        batch.schema.get_field_index("total"), "total", pa.array([total])
    )


def tree_sum(vectors: DataFrame, keys: Sequence[str], n_parts: int) -> DataFrame:
    """Sum vectors per key as doubles using tree aggregation. The ``part`` column must be in ``[0, n_parts)``."""
    output_schema = vectors.withColumn(
        "total", F.col("total").cast("array<double>")
    ).schema
    while n_parts > 1:
        groups = vectors.withColumn("part", F.expr(f"part div {FAN_IN}")).groupBy(
            *keys, "part"
        )
        vectors = groups.applyInArrow(_sum_group, output_schema)
        n_parts = math.ceil(n_parts / FAN_IN)
    return vectors.drop("part")


def sum_over_tasks(
    rows: DataFrame,
    n_tasks: int,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``compute_vector`` to each of about ``n_tasks`` partitions and sum the resulting length-``size`` vectors.

    The driver collects one vector or at most 32 MB, regardless of the task count. A task may return a scalar 0.
    Vectors are serialized as ``dtype``, which should match the type they are computed in, and summed as doubles.
    """
    chunk_size = PIECE_SIZE
    schema = pa.schema(
        {"start": pa.int64(), "total": pa.list_(pa.from_numpy_dtype(dtype))}
    )

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.ravel(compute_vector(batches))
        for start in range(0, size if vector.any() else 0, chunk_size):
            chunk = vector[start : start + chunk_size].astype(dtype)
            yield pa.record_batch({"start": [start], "total": [chunk]}, schema=schema)

    chunks = rows.mapInArrow(compute_chunks, from_arrow_schema(schema))
    if n_tasks * size > _MAX_COLLECT_ELEMENTS or n_tasks > FAN_IN:
        chunks = tree_sum(
            chunks.withColumn("part", F.spark_partition_id().cast("long")),
            ["start"],
            n_tasks,
        )
    collected = chunks.toArrow()
    total = np.zeros(size)
    for start, chunk in zip(collected["start"].to_pylist(), collected["total"]):
        total[start : start + chunk_size] += chunk.values.to_numpy()
    return total
