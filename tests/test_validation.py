import os
from pathlib import Path

import pandas as pd
import pytest

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.limits import GROUP_ROWS
from tabprep.operators.deliveries import Deliveries
from tabprep.operators.drift import compute_rolling_drift
from tabprep.operators.feeds import build_scorecard
from tabprep.operators.gate import GateClosed, evaluate_gate, require_passed
from tabprep.plans import validation
from tabprep.queries import checks
from tabprep.sources.tables import (
    DATA_COLUMNS,
    read_files_and_lines,
    read_rules,
    read_samples,
    read_table,
)
from tabprep.sources.versions import current_version_folder
from tests.odd_tables import at
from tests.support import (
    add_parquet_file,
    as_table,
    deliver_file,
    read_json_lines,
    load,
    settings,
)

RULES = [ColumnRule("x", True, "float64", True, 0, 5), ColumnRule("y", True, "int64")]


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that overwrites the feed's only file, validates it and returns its report."""
    path = tmp_path / "feed" / "data.csv"
    mtimes = iter(range(1_700_000_000, 1_800_000_000, 60))
    path.parent.mkdir()

    def write_and_validate(text, rules=RULES, settings=ValidationSettings()):
        path.write_text(text)
        os.utime(path, (0, next(mtimes)))
        validation.validate_folder(spark, str(path.parent), rules, output, settings)
        [report] = read_json_lines(f"{current_version_folder(spark, output)}/reports")
        return report

    return write_and_validate


def test_report_lists_issues_warnings_and_statistics(deliver, tmp_path):
    report = deliver("x,y,z\n-1,1.5,a\n,2,b\n6,3,\n5,7,c\n")
    assert report["schema_valid"] and "drift_analysis" not in report
    assert report["issues"] == [
        "Extra columns: z",
        "y is float64 instead of int64",
        "x is required but lacks 1 values",
        "x has 1 values under 0.0",
        "x has 1 values over 5.0",
    ]
    assert report["warnings"] == ["Rows: too few", "Too many missing values: x, z"]
    df = pd.read_csv(tmp_path / "feed" / "data.csv")
    assert report["stats"] == {
        "n_rows": 4,
        "n_cols": 3,
        "missing_values": dict(df.isna().sum()),
        "data_types": {name: str(dtype) for name, dtype in df.dtypes.items()},
        "numeric_stats": {
            name: pytest.approx(dict(column)) for name, column in df.describe().items()
        },
    }


def test_drift_baseline_is_last_readable_file(spark, deliver, output):
    deliver("x,y\n2.0,-2\n")
    # Synthetic malformed file: the row has more fields than the header.
    assert deliver("x,y\n1,2,3\n")["issues"] == ["The file is malformed"]
    with pytest.raises(GateClosed, match="malformed"):
        require_passed(validation.load_saved_reports(spark, output))

    expected_drift = {
        "drift_detected": True,
        "drift_score": -0.25,
        "column_drifts": {"x": 0.5, "y": -1.0},
    }
    assert deliver("x,y\n3.0,-4\n")["drift_analysis"] == expected_drift
    require_passed(validation.load_saved_reports(spark, output))

    assert deliver("x\n3.0\n")["drift_analysis"]["column_drifts"] == {"x": 0.0}
    with pytest.raises(GateClosed, match="Missing columns: y"):
        require_passed(validation.load_saved_reports(spark, output))


def test_feed_is_blocked_when_latest_file_is_empty(spark, tmp_path, output):
    deliver_file(tmp_path / "in" / "good.csv", "x,y\n1.0,2\n", minute=1)
    deliver_file(tmp_path / "in" / "100% empty.csv", "", minute=2)
    reports = validation.validate_folder(spark, str(tmp_path / "in"), RULES, output)
    assert [row.status for row in reports.orderBy("arrived_at").collect()] == [
        "readable",
        "empty",
    ]
    with pytest.raises(GateClosed, match="empty"):
        require_passed(validation.load_saved_reports(spark, output))


def test_failed_feed_stays_blocked_until_valid_file_arrives(spark, tmp_path, output):
    def deliver_and_evaluate_gate(feed, text, minute):
        deliver_file(tmp_path / feed / "data.csv", text, minute)
        validation.validate_folder(spark, str(tmp_path / feed), RULES, output)
        return sorted(
            row.may_proceed
            for row in evaluate_gate(
                validation.load_saved_reports(spark, output)
            ).collect()
        )

    assert deliver_and_evaluate_gate("a", "x\n1.0\n", 1) == [False]
    assert (
        deliver_and_evaluate_gate("b", "x,y\n1.0,2\n", 2)
        == deliver_and_evaluate_gate("b", "x,y\n1.0,2\n", 3)
        == [False, True]
    )
    assert deliver_and_evaluate_gate("a", "x,y\n1.0,2\n", 4) == [True, True]


def test_drift_report_is_unchanged_on_revalidation(spark, deliver, tmp_path, output):
    deliver("x,y\n2.0,1\n")
    report = deliver("x,y\n3.0,1\n")
    for _ in range(2):
        validation.validate_folder(spark, str(tmp_path / "feed"), RULES, output)
        assert read_json_lines(f"{current_version_folder(spark, output)}/reports") == [
            report
        ]
    assert report["drift_analysis"]["drift_detected"]


def test_sample_validation_checks_actual_table_schema(
    spark, odd, tmp_path, output, monkeypatch
):
    samples = load(odd, "samples")
    add_parquet_file(
        tmp_path,
        "samples",
        samples.drop_columns("feature_3").append_column("extra", samples["run_id"]),
    )
    add_parquet_file(tmp_path, "column_rules", load(odd, "column_rules"))
    monkeypatch.setattr(checks, "scratch_folder", lambda spark, purpose: output)
    checks.validate_sample_runs(spark, str(tmp_path))
    reports = read_json_lines(f"{current_version_folder(spark, output)}/reports")
    schema_results = {
        (report["schema_valid"], *report["issues"][:2]) for report in reports
    }
    assert schema_results == {
        (False, "Missing columns: feature_3", "Extra columns: extra")
    }


def test_large_file_adds_one_source_scan_regardless_of_pass_count(spark, output):
    files = as_table(
        "csv_files",
        [
            {"file_id": file_id, "feed_id": 0, "arrived_at": at(file_id)}
            for file_id in (0, 1)
        ],
    )
    line_expr = "if(id < 2, 'x', string(exp(id / 9))) AS line"
    lines = spark.range(900).selectExpr(
        "bigint(id % 99 = 0) AS file_id", "id AS line_no", line_expr
    )
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    deliveries = Deliveries.read(
        spark.createDataFrame(files), lines.mapInArrow(count_rows, lines.schema)
    )
    initial_count = n_rows_read.value
    with settings(spark, {GROUP_ROWS.setting: "20"}):
        validation.validate_deliveries(deliveries, RULES, output)
    assert n_rows_read.value - initial_count == 2 * 900


def test_empty_rules_accept_file_and_report_all_columns_as_extra(deliver):
    report = deliver("b,a\n1,2\n", rules=[])
    assert (report["schema_valid"], report["issues"]) == (True, ["Extra columns: a, b"])


def test_validation_gate_checks_single_feed(spark, odd):
    saved_results = read_table(spark, odd, "saved_results")
    require_passed(saved_results, 0)
    for feed_id, message in {
        1: "unreadable",
        2: "failed report .*: absent",
        99: "no validation report",
    }.items():
        with pytest.raises(GateClosed, match=message):
            require_passed(saved_results, feed_id)


def test_run_validation_checks_schema_and_replaces_reports_on_rerun(spark, output):
    df = spark.createDataFrame(
        [(1, 1, "a"), (2, 2, "a"), (2, 4, "a")], "run_id bigint, x bigint, name string"
    )
    settings = ValidationSettings(
        min_samples=1, uniqueness_check=True, id_columns=("name",)
    )
    results = []
    for _ in range(2):
        validation.validate_runs(df, ["x", "name"], "run_id", RULES, output, settings)
        results.append(
            {
                row["run_id"]: row
                for row in read_json_lines(
                    f"{current_version_folder(spark, output)}/reports"
                )
            }
        )
    assert results[0] == results[1] and results[0].keys() == {1, 2}

    latest_report = results[0][2]
    assert latest_report["issues"] == [
        "Missing columns: y",
        "Extra columns: name",
        "x is int64 instead of float64",
    ]
    assert (latest_report["schema_valid"], latest_report["warnings"]) == (
        False,
        ["Repeated identifiers: 1"],
    )
    assert latest_report["drift_analysis"]["column_drifts"] == {"x": 2.0}
    [baseline] = spark.read.parquet(
        f"{current_version_folder(spark, output)}/baselines"
    ).collect()
    assert (baseline.run_id, baseline.stats.numeric_stats["x"]["50%"]) == (2, 3.0)


@pytest.mark.parametrize(
    ("switch", "column"),
    [
        ("completeness_check", "n_incomplete"),
        ("range_check", "n_out_of_range"),
        ("distribution_check", "n_drifted"),
    ],
)
def test_each_check_can_be_disabled(spark, odd, switch, column):
    deliveries = Deliveries.read(*read_files_and_lines(spark, odd))
    totals = (
        build_scorecard(
            deliveries, read_rules(spark, odd), ValidationSettings(**{switch: False})
        )
        .toPandas()
        .sum()
    )
    assert {
        name
        for name in ("n_incomplete", "n_out_of_range", "n_drifted")
        if totals[name] == 0
    } == {column}


def test_only_unsigned_score_detects_drift_in_negative_mean(spark):
    df = spark.createDataFrame([(1, -2.0), (2, -3.0)], "run_id bigint, x double")
    for signed, expected in {True: (-0.5, False), False: (0.5, True)}.items():
        drift_df = compute_rolling_drift(
            df, ["x"], "run_id", ValidationSettings(signed_drift=signed)
        )
        assert (
            tuple(drift_df.where("run_id = 2").select("score", "drifted").first())
            == expected
        )


def test_every_row_is_either_clean_or_quarantined(spark, odd, output):
    samples = read_samples(spark, odd)
    quarantined_df = validation.quarantine_invalid_rows(
        samples, DATA_COLUMNS, read_rules(spark, odd), output
    ).toPandas()
    clean_df = pd.read_parquet(
        Path(current_version_folder(spark, output), "outcome=clean")
    )
    assert len(clean_df) and sorted(
        [*clean_df.sample_id, *quarantined_df.sample_id]
    ) == sorted(samples.toPandas().sample_id)
