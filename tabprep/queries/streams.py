"""Queries that run a streaming job over all currently available data and return its persisted output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import ColumnRule, Config
from tabprep.models.store import load_models, load_scalers
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import DATA_COLUMNS, read_rules, read_table, stream_table
from tabprep.streaming.retraining import Retrainer
from tabprep.streaming.serving import DriftAlerts, MinuteMetrics, RequestScorer
from tabprep.streaming.validation import FileGate, RunningProfile, RunValidator


def stream_gate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality gate to incoming files and append the rows of those that pass."""
    read_lines = partial(read_table, spark, folder, "csv_lines")
    job = FileGate(
        spark, scratch_folder(spark, "gate"), read_rules(spark, folder), read_lines
    )
    job.start(stream_table(spark, folder, "csv_files")).awaitTermination()
    return job.read()


def stream_validate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each run's validation results and drift as rows arrive."""
    job = RunValidator(
        spark, scratch_folder(spark, "runs"), DATA_COLUMNS, read_rules(spark, folder)
    )
    job.start(stream_table(spark, folder, "samples")).awaitTermination()
    return job.read()


def stream_running_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the global column statistics and scaler parameters as rows arrive."""
    job = RunningProfile(spark, scratch_folder(spark, "profile"), DATA_COLUMNS)
    job.start(stream_table(spark, folder, "samples")).awaitTermination()
    return job.read()


def stream_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the served random forest on the latest trainable run and return its predictions for that run."""
    rules = tuple(ColumnRule(name, expected=True) for name in DATA_COLUMNS)
    job = Retrainer(spark, scratch_folder(spark, "retraining"), Config(rules))
    job.start(stream_table(spark, folder, "samples")).awaitTermination()
    return job.read()


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score each incoming request once, routing rejected requests to a separate output."""
    job = RequestScorer(
        spark, scratch_folder(spark, "scoring"), load_models(spark, folder)
    )
    job.start(stream_table(spark, folder, "score_requests")).awaitTermination()
    return job.read()


def stream_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the service's per-minute request counts and latency histograms."""
    job = MinuteMetrics(spark, scratch_folder(spark, "metrics"))
    job.start(stream_table(spark, folder, "access_log")).awaitTermination()
    return job.read()


def stream_drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly alerts for request features that have drifted from their training means."""
    job = DriftAlerts(
        spark, scratch_folder(spark, "alerts"), load_scalers(spark, folder)
    )
    job.start(stream_table(spark, folder, "score_requests")).awaitTermination()
    return job.read()
