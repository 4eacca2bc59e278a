"""Versioned outputs with atomic commits.

A job writes to a new subfolder of its output and then adds a small numbered commit file to ``_commits``. Readers
use the latest commit. A rerun therefore supersedes earlier output, an interrupted job leaves the previous version
current, and no version is ever deleted. Each output supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabprep.functions.sql import alias_exprs, quoted, struct_from_columns
from tabprep.sources import storage

# Tiered compaction: this many parts in one tier are merged into a single part in the next. A table appended to every
# minute still has only a few dozen parts after years, and each row is rewritten only a few times.
MERGED_PARTS = 16

RECLAIM_SETTING = "spark.tabprep.reclaimMergedParts"


def _commit_path(output: str, number: int) -> str:
    return f"{output}/_commits/{number:012d}.json"


def get_latest_version_number(spark: SparkSession, output: str) -> int:
    """Return the latest version number, or 0 if none. Commit numbers are contiguous, so no listing is needed."""

    def is_uncommitted(number: int) -> bool:
        return not storage.exists(spark, _commit_path(output, number))

    upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
    return bisect_left(range(1, upper_bound), True, key=is_uncommitted)


def _read_latest_commit(spark: SparkSession, output: str) -> dict[str, Any]:
    number = get_latest_version_number(spark, output)
    return (
        storage.read_json(spark, _commit_path(output, number))
        if number
        else {"number": 0, "parts": []}
    )


def _generate_part_name(previous: dict[str, Any]) -> str:
    return f"v{previous['number'] + 1:06d}-{uuid.uuid4().hex[:8]}"


def _commit(
    spark: SparkSession, output: str, previous: dict[str, Any], **changes: Any
) -> None:
    number = previous["number"] + 1
    storage.write_json(
        spark, _commit_path(output, number), {**previous, **changes, "number": number}
    )


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new folder and commit it as the current version of ``output`` if the block succeeds."""
    previous = _read_latest_commit(spark, output)
    part = _generate_part_name(previous)
    yield f"{output}/{part}"
    _commit(spark, output, previous, parts=[part])


def publish_table(
    rows: DataFrame, output: str, partition_by: str | None = None
) -> DataFrame:
    """Publish ``rows`` as the current version of ``output`` and return a DataFrame that reads it back."""
    with new_version(rows.sparkSession, output) as folder:
        return storage.write_table(rows, folder, partition_by)


def version_folder(spark: SparkSession, output: str, number: int) -> str:
    """Return the folder for the given version of ``output``. Version numbers start at 1."""
    if not number:
        raise FileNotFoundError(f"nothing has been published at {output}")
    return f"{output}/{storage.read_json(spark, _commit_path(output, number))['parts'][-1]}"


def current_version_folder(spark: SparkSession, output: str) -> str:
    """Return the folder for the current version of ``output``."""
    return version_folder(spark, output, get_latest_version_number(spark, output))


class VersionedTable:
    """A Parquet table written incrementally through atomic commits.

    Without ``keys``, rows are appended. With ``keys``, rows are upserted using merge-on-read, so only the new rows
    are written. ``schema`` allows the table to be read before its first commit. Files are sorted by ``sorted_by``
    to enable data skipping for filters on that column.

    If the session's ``RECLAIM_SETTING`` is true, parts written by this instance are deleted one commit after they
    are compacted. This is intended for streaming jobs whose readers finish within one micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys, self.sorted_by = list(keys), sorted_by
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        return self._read(_read_latest_commit(self.spark, self.folder)["parts"])

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= _read_latest_commit(self.spark, self.folder).get(
            "batch_id", -1
        )

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit ``rows``, which must have at most one row per key. No-op if ``batch_id`` is already committed."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        previous = _read_latest_commit(self.spark, self.folder)
        parts = [*previous["parts"], self._write(rows, previous)]
        compaction_interval = MERGED_PARTS
        while (previous["number"] + 1) % compaction_interval == 0:
            parts[-MERGED_PARTS:] = [
                self._write(self._read(parts[-MERGED_PARTS:]), previous)
            ]
            compaction_interval *= MERGED_PARTS
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        _commit(self.spark, self.folder, previous, parts=parts, **batch_metadata)
        for part in self._written - {*parts, *previous["parts"]}:
            self._written.remove(part)
            if self.spark.conf.get(RECLAIM_SETTING, "false") == "true":
                storage.delete_temp_folder(self.spark, f"{self.folder}/{part}")

    def _write(self, rows: DataFrame, previous: dict[str, Any]) -> str:
        part = _generate_part_name(previous)
        versioned_df = rows.selectExpr(
            *map(quoted, self.schema.names), f"{previous['number'] + 1}L AS _commit"
        )
        if self.sorted_by:
            versioned_df = versioned_df.sortWithinPartitions(self.sorted_by)
        versioned_df.write.parquet(f"{self.folder}/{part}")
        self._written.add(part)
        return part

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        versioned_schema = StructType([*self.schema.fields]).add("_commit", "long")
        df = self.spark.read.schema(versioned_schema).parquet(
            *(f"{self.folder}/{part}" for part in parts)
        )
        if not self.keys or len(parts) < 2:
            return df.drop("_commit")
        value_struct = struct_from_columns(
            name for name in self.schema.names if name not in self.keys
        )
        latest_df = df.groupBy(*self.keys).agg(
            *alias_exprs(newest=f"max_by({value_struct}, _commit)")
        )
        return latest_df.select(*self.keys, "newest.*").select(
            *map(quoted, self.schema.names)
        )
