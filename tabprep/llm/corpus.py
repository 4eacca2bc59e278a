"""Shared helpers for document tables: text UDFs, sampling, filtering by id and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.sql import quoted
from tabprep.llm.arrays import slice_by_text_bytes
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.session import session_settings
from tabprep.sources.storage import scratch_folder

_BATCH_BYTES = 1 << 20
_SAMPLE_HASH_RANGE = 1 << 53


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of about one megabyte."""

    @F.arrow_udf(return_type)
    def map_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_text_bytes(texts, _BATCH_BYTES):
                yield func(texts[batch_slice])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return map_texts.asNondeterministic()(F.col("text").cast("string"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            name: struct_df[temp_name][name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def select_documents_with_id(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns`` from the documents with a non-null id."""
    df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )
    return df.filter("doc_id IS NOT NULL")


def count_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def only(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return _filter_by_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``."""
    return _filter_by_ids(documents, ids, "left_anti")


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return (
        Lookup(ids.select("doc_id"), ["doc_id"])
        .join_evenly(documents, how)
        .select(*map(quoted, documents.columns))
    )


def sample_texts(
    documents: DataFrame, max_documents: int, seed: int, among: DataFrame | None = None
) -> DataFrame:
    """Return a reproducible random sample of up to ``max_documents`` documents, one text per id, for model fitting.

    If given, ``among`` has one row per eligible ``doc_id``; its other columns are included in the result.
    """
    documents = select_documents_with_id(documents)
    ids = (
        documents.select("doc_id")
        if among is None
        else among.join(documents, "doc_id", "left_semi")
    )
    sample_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SAMPLE_HASH_RANGE))
    # Prefilter so that the final top-n does not receive n rows from every partition.
    candidate_ids = ids.filter(
        sample_hash
        < _SAMPLE_HASH_RANGE * min(1.0, (2 * max_documents + 100) / max(ids.count(), 1))
    )
    sampled_ids = checkpoint(
        candidate_ids.distinct().orderBy(sample_hash, "doc_id").limit(max_documents)
    )
    return (
        documents.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy(*sampled_ids.columns)
        .agg(F.min("text").alias("text"))
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write an intermediate table to Parquet, by default in the shared scratch folder, and read it back."""
    spark = df.sparkSession
    path = path or scratch_folder(spark, "corpus")
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
