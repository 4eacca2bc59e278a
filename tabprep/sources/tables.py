"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.config import ColumnRule, feature_names
from tabprep.functions.sql import alias_exprs
from tabprep.limits import MAX_RULES, Limit
from tabprep.sources import storage

FEATURES = feature_names(20)
DATA_COLUMNS = [*FEATURES, "target"]

# Metadata columns added to the samples table at load time.
LOAD_METADATA_COLUMNS = ("sample_id", "run_id", "loaded_at")

# Expected length of the features array in labelled_vectors.
VECTOR_WIDTH = 8

SCHEMAS = {
    "samples": "sample_id bigint, run_id bigint, loaded_at timestamp_ntz, "
    + "".join(f"{name} double, " for name in FEATURES)
    + "target bigint",
    "labelled_vectors": "vector_id bigint, features array<double>, label string",
    "csv_files": "file_id bigint, feed_id bigint, arrived_at timestamp_ntz, file_path string",
    "csv_lines": "file_id bigint, line_no bigint, line string",
    "column_rules": "column_name string, expected boolean, expected_dtype string, required boolean,"
    " min_value double, max_value double",
    "saved_baselines": "baseline_id bigint, feed_id bigint, saved_at timestamp_ntz, body string",
    "saved_results": "result_id bigint, feed_id bigint, saved_at timestamp_ntz, body string",
    "stored_models": "model_id bigint, model_name string, algorithm string, trained_at timestamp_ntz,"
    " classes array<bigint>, feature_names array<string>, scaler_mean array<double>, scaler_scale array<double>,"
    " intercepts array<double>, weights array<array<double>>,"
    # Optional: kernel parameters for a support vector classifier, and class labels for a string target.
    " gamma double, landmarks array<array<double>>, labels array<string>",
    "tree_nodes": "model_id bigint, tree_no int, node_no int, feature_index int, threshold double,"
    " left_node int, right_node int, class_shares array<double>",
    "score_requests": "request_id bigint, received_at timestamp_ntz, model_id bigint, body string",
    "access_log": "call_id bigint, called_at timestamp_ntz, instance_name string, endpoint string,"
    " status_code int, duration_s double",
}

# Each Parquet row group is read by one task, so a table with fewer row groups than cores leaves cores idle.
# Repartitioning is worth the shuffle up to this many bytes per core.
_REPARTITION_BYTES = 32 * 1024 * 1024


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, if it has one."""
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(table_path(folder, name))


def read_samples(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Read the samples table with an inferred schema, so its actual columns and types can be validated.

    Set ``spread`` for compute-heavy jobs: a table too small to use every core is then repartitioned by
    ``sample_id``. Larger tables are never repartitioned here.
    """
    path = table_path(folder, "samples")
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if spread and storage.is_smaller_than(
        spark, path, n_cores, n_cores * _REPARTITION_BYTES
    ):
        return df.repartition(n_cores, "sample_id")
    return df


def read_files_and_lines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "csv_files"), read_table(
        spark, folder, "csv_lines"
    )


def expand_feature_array(vectors_df: DataFrame, width: int) -> DataFrame:
    """Keep rows whose ``features`` array has ``width`` elements and expand it into columns. NaN becomes null."""
    feature_exprs = {
        name: f"nanvl(double(get(features, {index})), NULL)"
        for index, name in enumerate(feature_names(width))
    }
    return (
        vectors_df.where(f"array_size(features) = {int(width)}")
        .select("*", *alias_exprs(**feature_exprs))
        .drop("features")
    )


def read_labelled_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled vectors of the expected length, with one column per feature."""
    return expand_feature_array(
        read_table(spark, folder, "labelled_vectors"), VECTOR_WIDTH
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table's files as a stream with the declared schema. Any backlog is split into micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    storage.require(spark, table_path(folder, name))
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(table_path(folder, "{" + name + "}"))


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or parameters. Uses Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: Limit, description: str) -> list[Row]:
    """Collect a settings or parameter table to the driver, raising instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit.of(df) + 1).collect()
    limit.require(df, len(rows), description)
    return rows


def read_rules(spark: SparkSession, folder: str) -> tuple[ColumnRule, ...]:
    """Read the rules that define the expected schema from the column_rules table."""
    rows = collect_at_most(
        read_table(spark, folder, "column_rules"), MAX_RULES, "column rules"
    )
    return tuple(ColumnRule(**row.asDict()) for row in rows)
