"""File and folder utilities for the cluster's shared file system.

Writes never overwrite existing data, and a folder is only deleted by the code that created it, in the same run.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession

from tabprep.functions.sql import alias_exprs


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and working tables, as named by ``spark.checkpoint.dir``.

    Only a local session, whose executors all see this machine's disk, gets a temporary folder in its place.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tabprep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder for tables that are only read inside the block, and delete it on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        delete_temp_folder(spark, folder)


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Only use on folders the caller created under a unique, random name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return path


def is_smaller_than(spark: SparkSession, path: str, n_files: int, n_bytes: int) -> bool:
    """Return whether ``path`` is below both the file count and size limits. Listing stops once either is reached."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    file_statuses = fs.listFiles(hadoop_path, True)
    while n_files > 0 and n_bytes > 0 and file_statuses.hasNext():
        n_files = n_files - 1
        n_bytes = n_bytes - file_statuses.next().getLen()
    return n_files > 0 and n_bytes > 0


def list_input_files(rows: DataFrame) -> DataFrame:
    """Return the input file URIs of ``rows`` as a ``file_path`` column, without transferring them to Python."""
    spark = rows.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file_path")


def get_modification_time(spark: SparkSession, uri: str) -> datetime:
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, require(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def copy_if_exists(
    spark: SparkSession, source: str, names: Iterable[str], target: str
) -> None:
    """Copy the named small files or folders from ``source`` to ``target``, skipping any that do not exist."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name in names:
        if exists(spark, f"{source}/{name}"):
            copy(
                *_get_filesystem_and_path(spark, f"{source}/{name}"),
                *_get_filesystem_and_path(spark, f"{target}/{name}"),
                False,
                False,
                hadoop_conf,
            )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    ``partition_by`` writes one partition per value in a single pass, e.g. to separate accepted and rejected rows.
    """
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_measure(
    rows: DataFrame, path: str, partition_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a table with ``write_table`` and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        write_table(
            rows.observe(observation, *alias_exprs(**aggregates)), path, partition_by
        ),
        observation.get,
    )
