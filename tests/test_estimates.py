"""Test that approximate results match brute-force results within their documented error bounds."""

import numpy as np
import pytest

from tabprep.queries.monitoring import latency_quantiles_approx
from tabprep.queries.profiling import describe_approx, distinct_counts_approx
from tabprep.sources.tables import DATA_COLUMNS
from tests.support import load


def assert_rank_error_within(values, estimates, relative_error):
    for q, estimate in estimates.items():
        assert (values < estimate).sum() <= (q + relative_error) * len(values) + 1
        assert (values <= estimate).sum() >= (q - relative_error) * len(values) - 1
    assert np.all(np.diff([values.min(), *estimates.values(), values.max()]) >= 0)


def test_approx_quartiles_within_error_bounds(spark, any_tables):
    samples = load(any_tables, "samples").to_pandas()
    stats = describe_approx(spark, any_tables).collect()
    assert sorted(row.column_name for row in stats) == sorted(DATA_COLUMNS)
    for row in stats:
        values = samples[row.column_name].dropna()
        exact = (len(values), values.mean(), values.std(), values.min(), values.max())
        assert (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact, rel=1e-9)
        assert_rank_error_within(
            values, {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}, 0.001
        )


def test_approx_distinct_counts_within_error_bounds(spark, any_tables):
    samples = load(any_tables, "samples").to_pandas()
    estimates = distinct_counts_approx(spark, any_tables).collect()
    runs = samples.groupby("run_id")
    counts = runs.count()
    distinct_by_run = runs.nunique()
    distinct_overall = samples.nunique()
    assert len(estimates) == len(counts) * len(DATA_COLUMNS)
    n_within_tolerance = 0
    for row in estimates:
        exact = distinct_by_run.at[row.run_id, row.column_name]
        assert row.n == counts.at[row.run_id, row.column_name]
        assert min(row.n, 1) <= row.n_distinct <= row.n
        assert row.n_distinct == pytest.approx(exact, rel=0.15, abs=2)
        assert row.n_distinct_overall == pytest.approx(
            distinct_overall[row.column_name], rel=0.15, abs=2
        )
        n_within_tolerance += row.n_distinct == pytest.approx(exact, rel=0.05, abs=2)
    assert n_within_tolerance >= 0.9 * len(estimates)


def test_approx_latency_quantiles_within_error_bounds(spark, any_tables):
    log = load(any_tables, "access_log").to_pandas().drop_duplicates("call_id")
    latencies = (
        log.query("endpoint == '/predict' and status_code == 200")
        .dropna()
        .groupby("instance_name")
        .duration_s
    )
    estimates = latency_quantiles_approx(spark, any_tables).collect()
    assert sorted(row.instance_name for row in estimates) == sorted(latencies.groups)
    for row in estimates:
        values = latencies.get_group(row.instance_name)
        assert (row.n, row.max_s) == (len(values), values.max())
        assert_rank_error_within(
            values, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, 0.002
        )
