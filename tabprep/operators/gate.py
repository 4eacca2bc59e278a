"""Quality gate between validation and preparation, based on saved reports (``result_id``, ``feed_id``, ``saved_at``,
JSON ``body``). Only an invalid schema or an unparseable report blocks a feed; issues and drift do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabprep.functions.documents import parse_json_object
from tabprep.functions.sql import alias_exprs
from tabprep.functions.values import present
from tabprep.operators.ordered import with_running_sums

REPORT_SCHEMA = "schema_valid boolean, issues array<string>, drift_analysis struct<drift_detected: boolean, drift_score: double>"


class GateClosed(RuntimeError):
    """Raised when the validation gate blocks data from preparation."""


def _with_parsed_report(reports_df: DataFrame) -> DataFrame:
    """Add the ``report`` struct, which is null unless the body is a complete JSON object with ``schema_valid`` set."""
    parsed_df = reports_df.selectExpr(
        "*", f"{parse_json_object('body', REPORT_SCHEMA, allow_nan=True)} AS parsed"
    )
    return parsed_df.selectExpr(
        "*", "nvl2(parsed.schema_valid, parsed, NULL) AS report"
    )


def filter_passing_reports(reports_df: DataFrame) -> DataFrame:
    """Return the reports that passed schema validation."""
    return reports_df.filter(
        f"{parse_json_object('body', 'schema_valid boolean', allow_nan=True)}.schema_valid"
    )


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    latest_df = reports_df.groupBy("feed_id").agg(
        *alias_exprs(newest="max(struct(saved_at, result_id, body))")
    )
    return latest_df.select("feed_id", "newest.*")


def evaluate_gate(reports_df: DataFrame) -> DataFrame:
    """Return each feed's gate outcome. Only the latest report is parsed, as there is no fallback to older ones."""
    outcome_cols = alias_exprs(
        outcome="CASE report.schema_valid WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'unreadable' END",
        may_proceed="report.schema_valid IS TRUE",
        issues="report.issues",
    )
    return _with_parsed_report(get_latest_reports(reports_df)).select(
        "feed_id", "result_id", *outcome_cols
    )


def require_passed(reports_df: DataFrame, feed_id: int | None = None) -> None:
    """Raise ``GateClosed``, listing the issues, unless the given feed (by default, every feed) passes."""
    filtered_df = (
        reports_df
        if feed_id is None
        else reports_df.filter(reports_df.feed_id == feed_id)
    )
    worst = evaluate_gate(filtered_df).orderBy("may_proceed", "feed_id").first()
    if worst is None:
        raise GateClosed("there is no validation report")
    if not worst.may_proceed:
        issues = "; ".join(map(str, worst.issues or ["no issues are listed"]))
        raise GateClosed(
            f"feed {worst.feed_id} is stopped by {worst.outcome} report {worst.result_id}: {issues}"
        )


def summarize_gate_history(reports_df: DataFrame) -> DataFrame:
    """Summarize gate failures, the longest streak of blocking reports and drift for each feed."""
    history_df = _with_parsed_report(reports_df).selectExpr(
        "feed_id",
        "saved_at",
        "result_id",
        "report.schema_valid",
        "coalesce(array_size(report.issues), 0) AS n_issues",
        "report.drift_analysis.drift_detected",
        f"{present('report.drift_analysis.drift_score')} AS drift_score",
    )
    count_exprs = {
        "n_reports": "count(1)",
        "n_unreadable": "count_if(schema_valid IS NULL)",
        "n_failed": "count_if(NOT schema_valid)",
        "n_issues": "sum(n_issues)",
        "n_drifted": "count_if(drift_detected)",
    }
    # Gaps and islands: blocking reports are consecutive exactly when they share the same running count of passes.
    running_df = with_running_sums(
        history_df, ["feed_id"], ["saved_at", "result_id"], passes="int(schema_valid)"
    )
    streaks_df = running_df.groupBy("feed_id", "passes_before").agg(
        *alias_exprs(
            **count_exprs, score_sum="sum(drift_score)", n_scores="count(drift_score)"
        )
    )
    return streaks_df.groupBy("feed_id").agg(
        *alias_exprs(
            **{name: f"sum({name})" for name in count_exprs},
            mean_drift_score="try_divide(sum(score_sum), sum(n_scores))",
            longest_stop="max(n_unreadable + n_failed)",
        )
    )
