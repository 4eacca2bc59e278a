"""Per-run data quality checks and drift detection on the typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import checks, drift
from tabprep.operators.distribution import compute_ks_distances
from tabprep.operators.duplicates import find_duplicate_ids
from tabprep.plans import validation
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import (
    DATA_COLUMNS,
    FEATURES,
    LOAD_METADATA_COLUMNS,
    read_rules,
    read_samples,
    read_table,
)


def validate_sample_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every run and summarize each report. Only value-level issues are counted."""
    samples_df = read_samples(spark, folder)
    rules = read_rules(spark, folder)
    columns = [name for name in samples_df.columns if name not in LOAD_METADATA_COLUMNS]
    return validation.validate_runs(
        samples_df, columns, "run_id", rules, scratch_folder(spark, "validation")
    ).selectExpr(
        "run_id",
        "n_rows",
        "n_missing",
        "size(array_compact(findings.n_cells)) AS n_issues",
        "baseline.run_id AS baseline_run_id",
        "drift_analysis.drift_score",
        "drift_analysis.drift_detected",
    )


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Check each run's missing values against the missing-rate threshold and the required columns."""
    samples_df = read_samples(spark, folder)
    return checks.missing_values(
        samples_df, DATA_COLUMNS, "run_id", read_rules(spark, folder)
    )


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values outside their declared range per run and column, and report the worst violation."""
    samples_df = read_samples(spark, folder)
    return checks.find_range_violations(
        samples_df, DATA_COLUMNS, "run_id", read_rules(spark, folder)
    )


def check_row_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each run's row count is below, above or within the allowed bounds."""
    return checks.check_row_counts(read_samples(spark, folder), "run_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order line keys in ``lineitem`` and report whether their rows conflict."""
    return find_duplicate_ids(
        read_table(spark, folder, "lineitem"), ["l_orderkey", "l_linenumber"]
    )


def rule_breaking_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the rows with missing required values or out-of-range values."""
    samples_df = read_samples(spark, folder, spread=True)
    rules = read_rules(spark, folder)
    quarantined_df = validation.quarantine_invalid_rows(
        samples_df, DATA_COLUMNS, rules, scratch_folder(spark, "screened")
    )
    return quarantined_df.select(
        "sample_id", "run_id", "missing_required", "out_of_range"
    )


def anomaly_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag runs in which more than 5% of any column's values are missing, stuck at one value or outliers."""
    return checks.detect_anomalies(read_samples(spark, folder), DATA_COLUMNS, "run_id")


def drift_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drift of each column's mean relative to the previous run."""
    return drift.compute_rolling_drift(
        read_samples(spark, folder), DATA_COLUMNS, "run_id"
    )


def drift_pinned_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all runs against each column's first mean to detect gradual drift that run-to-run checks miss."""
    return drift.compute_fixed_baseline_drift(
        read_samples(spark, folder), DATA_COLUMNS, "run_id"
    )


def distribution_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance from the previous run."""
    return compute_ks_distances(read_samples(spark, folder), FEATURES, "run_id")
