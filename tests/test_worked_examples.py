"""Query tests on small synthetic inputs, with expected results calculated by hand, independently of any SQL."""

import json
import math
from datetime import datetime

import pytest

from tabprep.queries import all_queries
from tabprep.sources.tables import FEATURES
from tests.support import (
    add_deliveries,
    add_parquet_file,
    as_table,
    assert_same_rows,
    load,
)


def at(hour, minute=0):
    return datetime(2025, 1, 1, hour, minute)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            add_parquet_file(tmp_path, table_name, as_table(table_name, rows))
        return all_queries()[query_name](spark, str(tmp_path)).collect()

    return run_query


@pytest.fixture
def delivered(tmp_path):
    """Write CSV deliveries for three feeds.

    Feed 1 has two valid files, a malformed file and a file with a changed schema.
    Feed 2 has a single file. The latest file of feed 3 is empty.
    """
    files = [
        (1, "a,b,c\n1,2,x\n3,,y"),
        (1, "b,a\n4,2.5"),
        (1, "a\n1,2"),
        (1, "a,d,c\n0,1,z\n,1,z\n9,1,z"),
    ]
    files += [(2, "a\n5"), (3, "a\n1"), (3, "")]
    add_deliveries(
        tmp_path,
        [(i, feed_id, at(i), text) for i, (feed_id, text) in enumerate(files, start=1)],
    )


def test_schema_changes(run, delivered):
    assert_same_rows(
        run("schema_changes"),
        [
            (2, "a", 1, 1, "retyped", "int64", "float64"),
            (2, "b", 1, 1, "retyped", "float64", "int64"),
            (2, "c", 1, 1, "dropped", "object", None),
            (4, "b", 1, 2, "dropped", "int64", None),
            (4, "c", 1, 2, "added", None, "object"),
            (4, "d", 1, 2, "added", None, "int64"),
        ],
    )


def test_infer_schema_rules(run, delivered):
    assert_same_rows(
        run("infer_schema_rules"),
        [
            (1, "a", 3, True, False, "float64", 0.0, 9.0),
            (1, "b", 2, False, False, "float64", 2.0, 4.0),
            (1, "c", 2, False, True, "object", None, None),
            (1, "d", 1, False, True, "int64", 1.0, 1.0),
            (2, "a", 1, True, True, "int64", 5.0, 5.0),
            (3, "a", 1, True, True, "int64", 1.0, 1.0),
        ],
    )


def test_validate_with_derived_rules(run, delivered):
    assert_same_rows(
        run("validate_with_derived_rules"),
        [
            (1, 4, 2, "failed", ["b"], ["c", "d"], [], ["a"], 2),
            (2, 5, 0, "no_rules", *[None] * 5),
            (3, 7, 1, "unreadable", *[None] * 5),
        ],
    )


def baseline(baseline_id, feed_id, hour, **column_stats):
    body = json.dumps({"numeric_stats": column_stats})
    return {
        "baseline_id": baseline_id,
        "feed_id": feed_id,
        "saved_at": at(hour),
        "body": body,
    }


def test_drift_saved_baseline(run, delivered):
    baselines = [
        baseline(10, 1, 2, a={"mean": 2.4}, b={"mean": 2}),
        baseline(11, 1, 9, a={"mean": 1}),
    ]
    baselines += [
        baseline(12, 2, 0, a={"mean": 5}),
        {**baseline(13, 2, 1), "body": '{"cut'},
    ]
    assert_same_rows(
        run("drift_saved_baseline", saved_baselines=baselines),
        [
            (1, "a", None, 2.0, None, None, "no_baseline"),
            (1, "b", None, 2.0, None, None, "no_baseline"),
            (2, "a", 10, 2.5, 2.4, 1 / 24, "stable"),
            (2, "b", 10, 4.0, 2.0, 1.0, "drifted"),
            (4, "a", 10, 4.5, 2.4, 0.875, "drifted"),
            (4, "d", 10, 1.0, None, None, "no_reference"),
            (5, "a", 13, 5.0, None, None, "unreadable_baseline"),
            (6, "a", None, 1.0, None, None, "no_baseline"),
        ],
    )


def test_merge_saved_profiles(run):
    # Merging [1, 2, 3] and [10] gives a mean of 4 and a sum of squared deviations of 50.
    stats_1 = {"count": 3, "mean": 2, "std": 1, "min": 1, "max": 3}
    stats_2 = {"count": 1, "mean": 10, "std": math.nan, "min": 10, "max": 10}
    baselines = [
        baseline(1, 1, 0, a=stats_1, b={"count": 0, "mean": math.nan}),
        baseline(2, 1, 0, a=stats_2, b=stats_2),
    ]
    assert_same_rows(
        run("merge_saved_profiles", saved_baselines=baselines),
        [
            (1, "a", 2, 4, 4.0, math.sqrt(50 / 3), 1.0, 10.0),
            (1, "b", 1, 1, 10.0, None, 10.0, 10.0),
        ],
    )


def test_validation_history(run):
    bodies = [
        '{"schema_valid": false, "issues": ["x", "y"]}',
        '{"schema_valid": true, "issues": ["z"], "drift_analysis": {"drift_detected": true, "drift_score": 0.5}}',
        '{"schema_valid": false, "drift_analysis": {"drift_detected": false, "drift_score": NaN}}',
        '{"schema_valid": true, "issues": ["cut off"',
        '{"issues": ["no verdict"]}',
        '{"schema_valid": true, "drift_analysis": {"drift_detected": false, "drift_score": -0.1}}',
    ]
    rows = [
        {"result_id": -hour, "feed_id": 1, "saved_at": at(hour), "body": body}
        for hour, body in enumerate(bodies)
    ]
    assert_same_rows(
        run("validation_history", saved_results=rows), [(1, 6, 2, 2, 3, 1, 0.2, 3)]
    )


def test_drift_pinned_baseline(run):
    means = {1: None, 2: -10.0, 3: -10.5, 4: -13.0, 5: math.nan, 6: -8.0}
    samples = [
        {"sample_id": run_id, "run_id": run_id, "feature_0": mean}
        for run_id, mean in means.items()
    ]
    rows_by_column = {
        row.column_name: row for row in run("drift_pinned_baseline", samples=samples)
    }
    assert_same_rows(
        [rows_by_column["feature_0"], rows_by_column["target"]],
        [
            ("feature_0", 2, -10.0, 3, 2, 4, 0.3, 0.2),
            ("target", None, None, 0, 0, None, None, None),
        ],
    )


def test_anomaly_check(run):
    def make_samples(run_id, overrides):
        base_rows = (
            {**dict.fromkeys(FEATURES, float(index)), "target": index % 2}
            for index in range(20)
        )
        return [
            {"sample_id": 0, "run_id": run_id, **row, **overrides(index)}
            for index, row in enumerate(base_rows)
        ]

    samples = [
        *make_samples(1, lambda index: {"feature_1": None} if index == 0 else {}),
        *make_samples(2, lambda index: {"feature_2": 9.0}),
        *make_samples(3, lambda index: {"feature_3": 1000.0} if index < 3 else {}),
    ]
    assert_same_rows(
        run("anomaly_check", samples=samples),
        [
            (1, 20, 1, 0, [], "feature_1", 0.05, False),
            (2, 20, 0, 0, ["feature_2"], "feature_2", 1.0, True),
            (3, 20, 0, 3, [], "feature_3", 0.15, True),
        ],
    )


def test_anomaly_check_flags_all_runs_with_constant_features_at_largest_scale(
    spark, tables
):
    data_dir = tables.replace("sf0.01", "sf0.1")
    runs = load(data_dir, "samples").to_pandas().groupby("run_id")[FEATURES]
    has_constant_feature = ((runs.count() >= 20) & (runs.nunique() == 1)).any(axis=1)
    flagged = {
        row.run_id
        for row in all_queries()["anomaly_check"](spark, data_dir)
        .where("is_anomalous")
        .collect()
    }
    assert (
        has_constant_feature.any()
        and set(has_constant_feature.index[has_constant_feature]) <= flagged
    )


def test_prediction_mix(run):
    # The logits are 0 and (x - 1) / 2 * ln 3, so the odds are 3:1 for x = 3 and 1:9 for x = -3.
    model = {
        "model_id": 1,
        "algorithm": "logistic_regression",
        "classes": [4, 7],
        "feature_names": ["feature_0"],
    }
    model |= {
        "scaler_mean": [1],
        "scaler_scale": [2],
        "intercepts": [0, 0],
        "weights": [[0], [math.log(3)]],
    }
    request_data = [
        (1, at(8, 5), 1, [3]),
        (1, at(8, 5), 1, [3]),
        (2, at(8, 59), 1, [-3]),
        (3, at(8), 1, [1]),
    ]
    request_data += [(4, at(8), 1, [1, 2]), (5, at(9), 1, None), (6, at(9), 2, [1])]
    requests = [
        {
            "request_id": request_id,
            "received_at": ts,
            "model_id": model_id,
            "body": json.dumps({"features": features}),
        }
        for request_id, ts, model_id, features in request_data
    ]
    assert_same_rows(
        run("prediction_mix", stored_models=[model], score_requests=requests),
        [
            (1, at(8), 4, 1, [2, 1], (0.75 + 0.9 + 0.5) / 3),
            (1, at(9), 1, 1, [0, 0], None),
        ],
    )


def test_latency_quantiles_from_buckets(run):
    # Of 20 calls, 16 fall in the <= 0.005 bucket, 3 in the (0.25, 0.5] bucket and 1 in the overflow bucket.
    calls = [
        *[(200, 0.005)] * 16,
        *[(200, 0.3)] * 3,
        (200, 60.0),
        (500, 1.0),
        (200, None),
    ]
    log_rows = [
        {
            "call_id": i,
            "called_at": at(3, i),
            "endpoint": "/predict",
            "status_code": status,
            "duration_s": duration_s,
        }
        for i, (status, duration_s) in enumerate(calls)
    ]
    rows = run("latency_quantiles_from_buckets", access_log=[*log_rows, log_rows[-3]])
    assert_same_rows(rows, [(at(3), 20, 0.005 * 10 / 16, 0.5, 10.0)])
