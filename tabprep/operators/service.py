"""Request counters and latency histograms of the scoring service, rebuilt from its access log."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from tabprep.functions.sql import array, double, alias_exprs
from tabprep.operators.duplicates import deduplicate_by_id
from tabprep.operators.statistics import approx_quantile_exprs

# Inclusive upper bounds of the latency histogram buckets, in seconds. A final +Inf bucket is implicit.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def extract_prediction_calls(log_df: DataFrame) -> DataFrame:
    """Return deduplicated calls that reached scoring, from a table or stream. Failed calls have a null ``latency``."""
    calls_df = log_df.filter(
        "endpoint = '/predict' AND status_code IN (200, 500)"
    ).selectExpr(
        "call_id",
        "called_at",
        "instance_name",
        "status_code = 500 AS has_failed",
        "if(status_code = 200, nanvl(duration_s, NULL), NULL) AS latency",
    )
    return deduplicate_by_id(calls_df, "call_id")


def compute_request_metrics(calls_df: DataFrame, key: str) -> DataFrame:
    """Compute request counts and a cumulative latency histogram per key."""
    buckets = [
        *(f"count_if(latency <= {double(bound)})" for bound in LATENCY_BOUNDS),
        "count(latency)",
    ]
    return calls_df.groupBy(key).agg(
        *alias_exprs(
            n_requests="count(1)",
            n_failed="count_if(has_failed)",
            latency_count="count(latency)",
            latency_sum="coalesce(sum(latency), 0D)",
            buckets=array(buckets),
        )
    )


def quantiles_from_buckets(
    metrics_df: DataFrame, key: str, quantiles: Mapping[str, float] = LATENCY_QUANTILES
) -> DataFrame:
    """Estimate quantiles from cumulative histograms as dashboards do, interpolating linearly in the rank's bucket."""
    lower_bounds = array(map(double, (0, *LATENCY_BOUNDS)))
    upper_bounds = array(map(double, (*LATENCY_BOUNDS, LATENCY_BOUNDS[-1])))

    def build_quantile_expr(q: float) -> str:
        numerator, denominator = Fraction(str(q)).as_integer_ratio()
        bucket = f"size(filter(buckets, reached -> reached * {denominator} < latency_count * {numerator}))"
        count_before = f"coalesce(get(buckets, {bucket} - 1), 0)"
        fraction = f"(latency_count * {numerator} / {denominator} - {count_before}) / (buckets[{bucket}] - {count_before})"
        return f"{lower_bounds}[{bucket}] + ({upper_bounds}[{bucket}] - {lower_bounds}[{bucket}]) * {fraction}"

    quantile_exprs = {name: build_quantile_expr(q) for name, q in quantiles.items()}
    return metrics_df.filter("latency_count > 0").select(
        key, *alias_exprs(n="latency_count", **quantile_exprs)
    )


def estimate_latency(
    calls_df: DataFrame,
    key: str,
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate latency quantiles per key using a mergeable sketch, along with the exact count and maximum."""
    quantile_exprs = approx_quantile_exprs("latency", quantiles, rank_error)
    return (
        calls_df.filter("latency IS NOT NULL")
        .groupBy(key)
        .agg(*alias_exprs(n="count(1)", **quantile_exprs, max_s="max(latency)"))
    )
