"""Test that Kolmogorov-Smirnov (KS) distances are exact and keep shuffle volume low."""

import numpy as np
import pyarrow as pa

from tabprep.limits import GROUP_ROWS
from tabprep.operators.distribution import compute_ks_distances
from tests.support import settings, stage_totals


def reference_distances(table):
    """Compute KS distances between consecutive runs, treating null-key rows as an empty first dataset."""
    keys, results = table["run"].to_numpy(), []
    runs = sorted(
        set(table["run"].to_pylist()), key=lambda run: -np.inf if run is None else run
    )
    for baseline, run in zip(runs, runs[1:]):
        for name in table.column_names[1:]:
            values = table[name].to_numpy()
            new, old = (
                np.sort(values[np.isfinite(values) & (keys == key)])
                for key in (run, baseline)
            )
            ecdfs = [
                np.searchsorted(sample, [*new, *old], "right") / max(len(sample), 1)
                for sample in (new, old)
            ]
            distance = (
                float(np.abs(ecdfs[0] - ecdfs[1]).max())
                if len(new) and len(old)
                else None
            )
            results.append((run, name, baseline, len(new), len(old), distance))
    return sorted(results)


def compute_spark_distances(spark, table):
    df = spark.createDataFrame(table).coalesce(2)
    return sorted(
        map(tuple, compute_ks_distances(df, table.column_names[1:], "run").collect())
    )


def test_distances_are_exact_with_ties_skew_missing_values_and_duplicates(spark):
    rng = np.random.default_rng(0)
    run_sizes = {None: 30, -5: 1, 0: 900, 3: 700, 4: 20, 5: 2, 6: 40, 9: 400}
    runs = [run for run, size in run_sizes.items() for _ in range(size)]
    n = len(runs)
    max_float = np.finfo(float).max
    keys = np.array(runs, float)
    columns = {
        "alike": rng.normal(size=n),
        "shifted": rng.normal(size=n) + keys,
        "lopsided": np.exp(10 * rng.normal(size=n)),
        "tied": rng.choice([-0.0, 0.0, 1.0, 2.0], n),
        "mostly_zero": rng.normal(size=n) * 1e-9 * (rng.random(n) < 0.1),
        "adjacent": 1 + rng.integers(3, size=n) * np.finfo(float).eps,
        "extreme": rng.choice(
            [-max_float, -1e300, -5e-324, 0.0, 5e-324, 1e300, max_float], n
        ),
        "tiny": rng.choice([0.0, 5e-324, 1e-320, max_float], n, p=[0.4, 0.3, 0.2, 0.1]),
        "stuck": np.zeros(n),
        "patchy": pa.array(
            rng.choice([np.nan, np.inf, -np.inf, 1.0, 2.0], n), mask=keys == 3
        ),
        "absent": pa.nulls(n, pa.float64()),
    }
    table = pa.table({"run": runs, **columns})
    table = pa.concat_tables([table, table[::7]])
    for limit in (10, 500, 4_000, 100_000):
        with settings(spark, {GROUP_ROWS.setting: str(limit)}):
            assert compute_spark_distances(spark, table) == reference_distances(table)


def test_returns_no_distances_for_fewer_than_two_datasets(spark, split_up):
    table = pa.table({"run": [1] * 50, "value": np.arange(50.0)})
    assert (
        compute_spark_distances(spark, table)
        == compute_spark_distances(spark, table[:0])
        == []
    )


def test_shuffles_less_than_half_the_values_of_large_dataset(spark):
    rng = np.random.default_rng(0)
    runs = np.repeat([1, 2], [19_000, 500])
    table = pa.table(
        {"run": runs, **{name: rng.normal(1e6, 1, len(runs)) for name in "abc"}}
    )
    with settings(spark, {GROUP_ROWS.setting: "1000"}), stage_totals(
        spark, "shuffleWriteRecords"
    ) as metrics:
        assert compute_spark_distances(spark, table) == reference_distances(table)
    assert 0 < metrics["shuffleWriteRecords"] < 3 * len(runs) / 2


def test_shuffles_most_small_datasets_once_for_both_comparisons(spark):
    runs = np.repeat(np.arange(100), 200)
    table = pa.table(
        {"run": runs, "value": np.random.default_rng(0).normal(size=len(runs))}
    )
    with stage_totals(spark, "shuffleWriteRecords") as metrics:
        assert compute_spark_distances(spark, table) == reference_distances(table)
    assert len(runs) <= metrics["shuffleWriteRecords"] < 1.1 * len(runs)
