"""Queries for column profiling and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import duplicates, statistics
from tabprep.plans.baselines import backfill_history, get_profile_history_table
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import DATA_COLUMNS, FEATURES, read_samples, read_table


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each data column of ``samples``."""
    return statistics.describe(read_samples(spark, folder), DATA_COLUMNS)


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each data column in a single pass, using approximate quartiles with a rank error of 0.001."""
    return statistics.describe_approximately(
        read_samples(spark, folder, spread=True), DATA_COLUMNS
    )


def profile_mixed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ``lineitem``, a mixed-type table with no declared column rules."""
    return statistics.describe_table(read_table(spark, folder, "lineitem"))


def profile_wide_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each embedding dimension as a feature column."""
    return statistics.describe_vectors(
        read_table(spark, folder, "embeddings"), "embedding"
    )


def profile_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class summary statistics, including the exact median, for each feature."""
    labelled = read_samples(spark, folder).filter("target IS NOT NULL")
    profile = statistics.describe(labelled, FEATURES, ["target"], {"median": 0.5})
    stat_columns = ["mean", "std", "min_value", "median", "max_value"]
    return profile.selectExpr(
        "target", "column_name", "n + n_missing AS n_rows", "n_missing", *stat_columns
    )


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's distinct count per run and overall, to help detect constant features."""
    return statistics.estimate_distinct_counts(
        read_samples(spark, folder), DATA_COLUMNS, "run_id"
    )


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, duplicate rows and missing values per run."""
    return duplicates.compute_quality_counts(
        read_samples(spark, folder), DATA_COLUMNS, "run_id"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List groups of duplicate rows and the number of runs each group spans."""
    groups = duplicates.find_duplicate_groups(
        read_samples(spark, folder), DATA_COLUMNS, "sample_id", "run_id"
    )
    return groups.withColumnRenamed("n_keys", "n_runs")


def resume_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the per-run statistics history in two calls: the first stops halfway and the second resumes."""
    samples = read_samples(spark, folder)
    output_dir = scratch_folder(spark, "history")
    backfill_history(samples, DATA_COLUMNS, output_dir, n_steps=2, stop_after=1)
    backfill_history(samples, DATA_COLUMNS, output_dir, n_steps=1)
    return get_profile_history_table(spark, output_dir).read()
