"""Utilities for shuffling large numbers of tiny records, such as one per word of a corpus.

As Spark rows they would be several times larger than the text. Each task therefore emits one row per shard, holding all
its records for that shard as a compressed NumPy record array. Records are mostly emitted in document order, so a
``doc_id`` field is delta-encoded before compression. The deltas stay small regardless of the number of shards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.arrays import binary_array, flatten_bytes, mix64, find_run_offsets

BLOCK_SCHEMA = "shard int, compressed boolean, records binary"

# Smaller blocks gain nothing from compression, and uncompressed blocks can be sliced in one vectorized step.
_MIN_COMPRESSION_BYTES = 1024


def records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a record array from columns. The first column determines the length."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def pack(values: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Serialize records into one block per offset range and return the ``compressed`` and ``records`` columns."""
    n_blocks = len(offsets) - 1
    should_compress = values.nbytes > n_blocks * _MIN_COMPRESSION_BYTES
    if should_compress:
        if "doc_id" in values.dtype.names:
            doc_ids, values = values["doc_id"], values.copy()
            values["doc_id"][1:] -= doc_ids[:-1]
            values["doc_id"][offsets[:-1]] = doc_ids[offsets[:-1]]
        # Adjacent records often match at the same byte position, so transpose into byte planes before compressing.
        compressor = zstandard.ZstdCompressor(level=1)
        matrix = values.view(np.uint8).reshape(len(values), -1)
        blocks = pa.array(
            [
                compressor.compress(block.T.tobytes())
                for block in np.split(matrix, offsets[1:-1])
            ]
        )
    else:
        blocks = binary_array(values, offsets)
    return {"compressed": pa.repeat(should_compress, n_blocks), "records": blocks}


def unpack_blocks(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize blocks into one record array. Each block's records stay contiguous and in order."""
    decompressor = zstandard.ZstdDecompressor()
    uncompressed, _ = flatten_bytes(
        blocks["records"].filter(pc.invert(blocks["compressed"]))
    )
    parts = [uncompressed.reshape(-1, dtype.itemsize)]
    for block in blocks["records"].filter(blocks["compressed"]).to_pylist():
        parts.append(
            np.frombuffer(decompressor.decompress(block), np.uint8)
            .reshape(dtype.itemsize, -1)
            .T
        )
    result = np.empty(sum(map(len, parts)), dtype)
    np.concatenate(parts, out=result.view(np.uint8).reshape(-1, dtype.itemsize))
    if "doc_id" in dtype.names:
        for start, stop in pairwise(accumulate(map(len, parts))):
            result["doc_id"][start:stop] = result["doc_id"][start:stop].cumsum()
    return result


@dataclass(frozen=True)
class Shards:
    """A partitioning of keys into ``count`` shards across ``n_tasks`` tasks. Each shard fits in a task's memory."""

    count: int
    n_tasks: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        total_size: float,
        shard_size: float,
        shards_per_task: int = 1,
    ) -> Shards:
        """Derive the shard count from a measured workload size, with at least one shard per shuffle partition."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(math.ceil(total_size / shard_size), shuffle_partitions)
        return cls(
            n_shards, max(math.ceil(n_shards / shards_per_task), shuffle_partitions)
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys) % np.uint64(self.count)

    def of_column(self, column_name: str) -> Column:
        return (
            F.pmod(F.xxhash64(column_name), F.lit(self.count))
            .cast("int")
            .alias("shard")
        )

    def deal(self, values: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
        """Partition records by ``shard_ids`` and return one ``BLOCK_SCHEMA`` row per target shard."""
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        sorted_ids = shard_ids.take(order).astype(np.int32)
        offsets = find_run_offsets(sorted_ids)
        return pa.table(
            {"shard": sorted_ids[offsets[:-1]], **pack(values.take(order), offsets)}
        )

    def gather(self, df: DataFrame) -> GroupedData:
        """Repartition and group by ``shard``. Hash partitioning would give some tasks several shards and others none."""
        return df.repartitionById(self.n_tasks, F.col("shard")).groupBy("shard")
