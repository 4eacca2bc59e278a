"""Checkpointing, observed metrics and skew-aware lookup joins for intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs, quoted
from tabprep.limits import BROADCAST_BYTES, TASK_ROWS
from tabprep.sources.storage import get_checkpoint_folder

# After removing the N most frequent keys, no remaining key accounts for more than 1/N of the rows.
MAX_SKEWED_KEYS = 20_000

# Range of rows per core in which repartitioning is worth the shuffle.
_MIN_ROWS_PER_TASK = 10_000
_MAX_REPARTITION_ROWS = 300_000

_ROW_BYTES = "octet_length(to_json(struct(*))) + 32L"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared checkpoint directory so that they survive executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint rows and evaluate global aggregates in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *alias_exprs(**aggregates))),
        observation.get,
    )


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(rows: DataFrame, n_rows: int, id_cols: Sequence[str] = ()) -> DataFrame:
    """Repartition and checkpoint a reused DataFrame if it is small enough that it may be a single row group.

    A larger table already has enough partitions for every core and is returned unchanged. Partitioning by
    ``id_cols`` avoids the sort that round-robin repartitioning requires.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(cores, n_rows // _MIN_ROWS_PER_TASK)
    if n_tasks < 2 or n_rows > cores * _MAX_REPARTITION_ROWS:
        return rows
    return checkpoint(rows.repartition(n_tasks, *map(quoted, id_cols)))


class Lookup:
    """A lookup table with one row per non-null join key, checkpointed and measured to choose a join strategy.

    ``size`` is an expression over the lookup table that gives each key's left-side row count. Without it, joining
    a table too large to broadcast requires counting those rows first.
    ``aggregates`` are evaluated while checkpointing and stored in ``measures``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        size: str | None = None,
        **aggregates: str,
    ):
        self.keys = list(keys)
        checkpointed_df, self.measures = checkpoint_and_measure(
            table.withColumn("_size", F.expr(size)) if size else table,
            total_bytes=f"coalesce(sum({_ROW_BYTES}), 0)",
            widest_row=f"max({_ROW_BYTES})",
            **aggregates,
        )
        self.table = checkpointed_df.drop("_size")
        self._sizes = checkpointed_df if size else None
        self.is_small = self.measures["total_bytes"] <= BROADCAST_BYTES.of(table)

    def join_evenly(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) with the lookup table, assuming the join keys are not skewed."""
        return rows.join(
            F.broadcast(self.table) if self.is_small else self.table, self.keys, how
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) with the lookup table without shuffling a skewed key into a single task.

        A table within the broadcast limit is broadcast in full. Otherwise, the entries for the most skewed keys
        are broadcast, as many as the limit allows, and only the remaining keys are shuffled.
        """
        skewed_keys = None if self.is_small else self._heavy_keys(rows)
        if skewed_keys is None:
            return self.join_evenly(rows, how)
        skewed_lookup_df = F.broadcast(
            self.table.join(skewed_keys, self.keys, "left_semi")
        )
        skewed_df = rows.join(skewed_keys, self.keys, "left_semi").join(
            skewed_lookup_df, self.keys, how
        )
        return skewed_df.unionByName(
            self.join_evenly(rows.join(skewed_keys, self.keys, "left_anti"), how)
        )

    def _heavy_keys(self, rows: DataFrame) -> DataFrame | None:
        counts_df = (
            rows.groupBy(*self.keys).agg(*alias_exprs(_size="count(1)"))
            if self._sizes is None
            else self._sizes
        )
        max_keys = min(
            MAX_SKEWED_KEYS,
            max(1, BROADCAST_BYTES.of(rows) // self.measures["widest_row"]),
        )
        top_keys_df = (
            counts_df.filter(f"_size > {TASK_ROWS.of(rows)}")
            .orderBy(F.desc("_size"))
            .limit(max_keys)
        )
        keys_df, metrics = checkpoint_and_measure(
            top_keys_df.select(*self.keys), n_keys="count(1)"
        )
        return F.broadcast(keys_df) if metrics["n_keys"] else None
