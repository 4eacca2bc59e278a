"""Queries for generating raw data and for ingesting and validating delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import GeneratorSettings
from tabprep.operators import feeds, gate, reports
from tabprep.operators.deliveries import Deliveries, check_headers, read_headers
from tabprep.plans import ingestion, loading, undeclared, validation
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import (
    VECTOR_WIDTH,
    read_files_and_lines,
    read_rules,
    read_table,
)
from tabprep.sources.versions import publish_table


def _read_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    return Deliveries.read(*read_files_and_lines(spark, folder))


def generate_raw_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a seeded dataset with the same row count as ``samples`` and save it as the raw CSV."""
    settings = GeneratorSettings(n_samples=read_table(spark, folder, "samples").count())
    return loading.generate(spark, scratch_folder(spark, "raw"), settings)


def load_matrix_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the well-formed labelled vectors to CSV with named columns, then read them back."""
    vectors = read_table(spark, folder, "labelled_vectors")
    return loading.load_matrix(vectors, VECTOR_WIDTH, scratch_folder(spark, "raw"))


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered rows that match the declared schema into a single typed table."""
    return ingestion.ingest(
        _read_deliveries(spark, folder), scratch_folder(spark, "ingested")
    ).rows


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered rows that fail ingestion, with the rejection reason and raw text."""
    return ingestion.quarantine(
        _read_deliveries(spark, folder), scratch_folder(spark, "quarantine")
    )


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's header with the expected columns."""
    return check_headers(
        read_headers(*read_files_and_lines(spark, folder)), read_rules(spark, folder)
    )


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each readable file's column dtypes from all values and compare them with the declared dtypes."""
    return feeds.compare_dtypes(
        _read_deliveries(spark, folder).column_profile(), read_rules(spark, folder)
    )


def validation_issues(spark: SparkSession, folder: str) -> DataFrame:
    """List each readable file's column rule violations in report order."""
    rules = read_rules(spark, folder)
    profile = _read_deliveries(spark, folder).column_profile(rules)
    return reports.list_issues(
        reports.run_checks(profile, ["file_id"], rules), "file_id"
    )


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation stage on all deliveries and summarize each file's report."""
    validated = validation.validate_deliveries(
        _read_deliveries(spark, folder),
        read_rules(spark, folder),
        scratch_folder(spark, "validation"),
    )
    return validated.selectExpr(
        "file_id",
        "status",
        "schema_valid",
        "n_rows",
        "n_cols",
        "n_missing",
        "if(status = 'readable', size(issues), NULL) AS n_issues",
        "drift_analysis.drift_score",
        "drift_analysis.drift_detected",
    )


def schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive deliveries of a feed."""
    return feeds.schema_changes(_read_deliveries(spark, folder).column_profile())


def infer_schema_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Infer and save the strictest column rules that each feed's deliveries satisfy."""
    rules = feeds.infer_rules(_read_deliveries(spark, folder).column_profile())
    return publish_table(rules, scratch_folder(spark, "rules"))


def validate_with_derived_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each feed's latest file against rules inferred from its earlier files."""
    return validation.validate_with_derived_rules(
        _read_deliveries(spark, folder), scratch_folder(spark, "derived")
    )


def prepare_undeclared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Split and scale each file independently, taking features from its header and label-encoding string targets."""
    return undeclared.prepare_files(
        _read_deliveries(spark, folder), scratch_folder(spark, "undeclared")
    )


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unreadable, incomplete, out-of-range, drifted and clean files per feed."""
    return feeds.build_scorecard(
        _read_deliveries(spark, folder), read_rules(spark, folder)
    )


def gate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all deliveries, then evaluate the quality gate on each feed's latest saved report."""
    output_dir = scratch_folder(spark, "validation")
    validation.validate_deliveries(
        _read_deliveries(spark, folder), read_rules(spark, folder), output_dir
    )
    gate_results = gate.evaluate_gate(validation.load_saved_reports(spark, output_dir))
    return gate_results.selectExpr(
        "feed_id", "result_id AS file_id", "may_proceed", "size(issues) AS n_issues"
    )
