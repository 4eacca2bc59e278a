"""Queries over the statistics documents and validation reports saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import baselines, gate
from tabprep.operators.deliveries import Deliveries
from tabprep.plans.baselines import CurrentBaselines, import_documents
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import read_files_and_lines, read_table


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Determine from each feed's latest report whether the feed may proceed to preparation."""
    return gate.evaluate_gate(read_table(spark, folder, "saved_results"))


def validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each feed's reports: failures, issues, drift and the longest period blocked by the quality gate."""
    return gate.summarize_gate_history(read_table(spark, folder, "saved_results"))


def baseline_import(spark: SparkSession, folder: str) -> DataFrame:
    """Save the statistics documents as a table with one row per document and column."""
    return import_documents(
        read_table(spark, folder, "saved_baselines"), scratch_folder(spark, "imported")
    )


def merge_saved_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pool each feed's statistics documents into one long-term baseline."""
    return baselines.compute_pooled_statistics(
        baselines.parse_documents(read_table(spark, folder, "saved_baselines"))
    )


def baseline_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the current baselines table from the documents, then upsert baselines from the delivered files."""
    current_baselines = CurrentBaselines(spark, scratch_folder(spark, "baselines"))
    current_baselines.add_documents(read_table(spark, folder, "saved_baselines"))
    current_baselines.add_files(*read_files_and_lines(spark, folder))
    return current_baselines.read()


def drift_saved_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each delivered file's drift against the statistics document in effect at its arrival time."""
    profile = Deliveries.read(*read_files_and_lines(spark, folder)).column_profile()
    documents = baselines.parse_documents(read_table(spark, folder, "saved_baselines"))
    return baselines.compute_drift_from_documents(profile, documents)
