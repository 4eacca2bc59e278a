"""Request count and latency metrics computed from the scoring service's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.functions.sql import alias_exprs
from tabprep.functions.values import hour_start
from tabprep.operators import service
from tabprep.sources.tables import read_table


def _read_prediction_calls(spark: SparkSession, folder: str) -> DataFrame:
    return service.extract_prediction_calls(read_table(spark, folder, "access_log"))


def service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the request counter and latency histogram for each service instance."""
    metrics = service.compute_request_metrics(
        _read_prediction_calls(spark, folder), "instance_name"
    )
    return metrics.withColumnRenamed("n_requests", "requests_total")


def latency_quantiles_from_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly latency percentiles from histogram buckets."""
    calls = _read_prediction_calls(spark, folder).select(
        "*", *alias_exprs(hour_start=hour_start("called_at"))
    )
    return service.quantiles_from_buckets(
        service.compute_request_metrics(calls, "hour_start"), "hour_start"
    )


def latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each service instance's latency percentiles from the raw durations."""
    return service.estimate_latency(
        _read_prediction_calls(spark, folder), "instance_name"
    )
