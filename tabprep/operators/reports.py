"""Validation reports built from column profiles of either delivered files or the runs of a typed table.

A profile has one row per dataset and column, so the size of every collected list is bounded by the column count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.functions.rules import (
    find_missing_columns,
    build_rule_map,
    find_unexpected_columns,
)
from tabprep.functions.sql import (
    array,
    double,
    alias_exprs,
    struct_from_columns,
    struct,
    text,
)
from tabprep.functions.values import is_numeric
from tabprep.operators.baselines import DOCUMENT_STATISTIC_KEYS
from tabprep.operators.checks import row_count_status_expr
from tabprep.operators.drift import MEANS_BY_NAME


class _Check(NamedTuple):
    fails: str
    n_cells: str
    message: str


# Checks for columns that exist in the dataset, in the order their findings appear in a report.
_CHECKS = {
    "wrong_dtype": _Check(
        "dtype != rule.expected_dtype",
        "bigint(NULL)",
        "concat(' is ', dtype, ' instead of ', rule.expected_dtype)",
    ),
    "required_missing": _Check(
        "rule.required AND n_missing > 0",
        "n_missing",
        "concat(' is required but lacks ', n_missing, ' values')",
    ),
    "below_min": _Check(
        "n_below > 0",
        "n_below",
        "concat(' has ', n_below, ' values under ', rule.min_value)",
    ),
    "above_max": _Check(
        "n_above > 0",
        "n_above",
        "concat(' has ', n_above, ' values over ', rule.max_value)",
    ),
}
RANGE_KINDS = ("below_min", "above_max")

# Aggregates a full profile into the ``columns`` array required by ``with_report``.
COLUMN_LIST = "sort_array(collect_list({}))".format(
    struct_from_columns(
        ["field_index", "column_name", "dtype", "n_missing", *DOCUMENT_STATISTIC_KEYS]
    )
)


def with_rule(profile_df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add each column's ``rule`` struct, or null if the column has no rule."""
    return profile_df.selectExpr(
        "*", f"try_element_at({build_rule_map(rules)}, column_name) AS rule"
    )


def run_checks(
    profile_df: DataFrame,
    keys: Sequence[str],
    rules: Sequence[ColumnRule],
    settings: ValidationSettings = ValidationSettings(),
    **extra_aggregates: str,
) -> DataFrame:
    """Run the enabled checks and return one row per dataset with its size, means, findings and ``extra_aggregates``.

    Only missing expected columns invalidate the schema; all other findings are reported but non-blocking.
    """
    findings = []
    for kind, check in _CHECKS.items():
        if settings.range_check or kind not in RANGE_KINDS:
            message = f"concat(column_name, {check.message})"
            finding = struct(
                column_name="column_name",
                kind=text(kind),
                n_cells=check.n_cells,
                message=message,
            )
            findings.append(
                f"sort_array(collect_list({finding}) FILTER (WHERE {check.fails}))"
            )

    column_names = "collect_list(column_name)"
    aggregates = alias_exprs(
        n_rows="max(n_rows)",
        n_cols="int(count(1))",
        n_missing="sum(n_missing)",
        missing_columns=find_missing_columns(
            column_names, rules if settings.completeness_check else ()
        ),
        extra_columns=find_unexpected_columns(column_names, rules),
        findings=f"concat({', '.join(findings)})",
        means=MEANS_BY_NAME,
        **extra_aggregates,
    )
    results_df = with_rule(profile_df, rules).groupBy(*keys).agg(*aggregates)
    return results_df.selectExpr("*", "size(missing_columns) = 0 AS schema_valid")


def list_issues(results_df: DataFrame, key: str) -> DataFrame:
    """Return one numbered row per finding, in order: missing columns, extra columns, dtypes, required values, ranges."""

    def build_issues_expr(
        source: str, kind: str, column_name: str, n_cells: str = "bigint(NULL)"
    ) -> str:
        return f"transform({source}, found -> {struct(kind=kind, column_name=column_name, n_cells=n_cells)})"

    issue_arrays = [
        build_issues_expr("missing_columns", "'missing_column'", "found"),
        build_issues_expr("extra_columns", "'extra_column'", "found"),
        build_issues_expr(
            "findings", "found.kind", "found.column_name", "found.n_cells"
        ),
    ]
    exploded_df = results_df.selectExpr(
        key, f"posexplode(concat({', '.join(issue_arrays)})) AS (position, issue)"
    )
    return exploded_df.selectExpr(key, "issue.*", "position + 1 AS issue_no")


def with_report(
    results_df: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Replace the ``columns`` array with the JSON report fields ``issues``, ``warnings`` and ``stats``.

    Issues are column rule violations. Warnings cover the row count and the fraction of missing values.
    """

    def build_message_expr(title: str, names: str) -> str:
        return f"if(size({names}) > 0, concat({text(title + ': ')}, array_join({names}, ', ')), NULL)"

    def build_column_map(value: str, columns: str = "columns") -> str:
        return f"map_from_entries(transform({columns}, c -> struct(c.column_name, {value})))"

    column_issues = [
        build_message_expr("Missing columns", "missing_columns"),
        build_message_expr("Extra columns", "extra_columns"),
    ]
    exceeds_missing_threshold = (
        f"try_divide(c.n_missing, n_rows) > {double(settings.missing_value_threshold)}"
    )
    warnings = [
        f"concat('Rows: ', replace(nullif({row_count_status_expr(settings)}, 'ok'), '_', ' '))",
        build_message_expr(
            "Too many missing values",
            f"filter(columns, c -> {exceeds_missing_threshold}).column_name",
        ),
    ]
    numeric_stats = struct(
        **{key: f"double(c.{name})" for name, key in DOCUMENT_STATISTIC_KEYS.items()}
    )
    stats = struct(
        n_rows="n_rows",
        n_cols="n_cols",
        missing_values=build_column_map("c.n_missing"),
        data_types=build_column_map("c.dtype"),
        numeric_stats=build_column_map(
            numeric_stats, f"filter(columns, c -> {is_numeric('c.dtype')})"
        ),
    )
    issues = f"concat(array_compact({array(column_issues)}), findings.message)"
    report_cols = alias_exprs(
        issues=issues, warnings=f"array_compact({array(warnings)})", stats=stats
    )
    return results_df.select("*", *report_cols).drop("columns")
