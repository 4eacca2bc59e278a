"""Reader for statistics documents and validation reports stored as individual JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.functions.sql import alias_exprs
from tabprep.sources import storage
from tabprep.sources.csv import feed_id, file_id


def read_json_files(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Recursively read the ``*.json`` files under ``path`` into the saved_baselines or saved_results schema.

    Each document shares the ``feed_id`` of the CSV files in its folder. ``saved_at`` is its modification time.
    """
    raw_df = spark.read.text(
        storage.require(spark, path),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    column_exprs = {
        id_column: file_id("_metadata.file_path"),
        "feed_id": feed_id("_metadata.file_path"),
        "saved_at": "CAST(_metadata.file_modification_time AS timestamp_ntz)",
        "body": "value",
    }
    return raw_df.select(*alias_exprs(**column_exprs))
