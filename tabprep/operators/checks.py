"""Data quality checks on a typed table containing multiple datasets, identified by a key such as ``run_id``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.functions.rules import get_column_rules
from tabprep.functions.sql import (
    any_of,
    array,
    double,
    alias_exprs,
    quoted,
    struct,
    text,
    texts,
)
from tabprep.functions.values import present
from tabprep.operators import statistics

# Tukey's "far out" fences: this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3.0

# Minimum number of values for a constant column to be flagged as stuck, provided its overall IQR is nonzero.
STUCK_VALUE_THRESHOLD = 20


def _bound_exprs(columns: Sequence[str], rules: Sequence[ColumnRule]) -> dict[str, str]:
    """Return SQL expressions that look up a column's configured bounds by ``field_index``."""
    rules = get_column_rules(rules, columns)
    lower_bounds = array(double(rule.min_value) for rule in rules)
    upper_bounds = array(double(rule.max_value) for rule in rules)
    return {
        "low": f"{lower_bounds}[field_index]",
        "high": f"{upper_bounds}[field_index]",
    }


def range_count_exprs(
    columns: Sequence[str], rules: Sequence[ColumnRule]
) -> dict[str, str]:
    """Return aggregates counting out-of-range values in unpivoted ``columns``. Null bounds and values are ignored."""
    bounds = _bound_exprs(columns, rules)
    return {
        "n_below": f"count_if(value < {bounds['low']})",
        "n_above": f"count_if(value > {bounds['high']})",
    }


def column_profile(
    df: DataFrame, columns: Sequence[str], key: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Compute the metrics that a validation report needs for each dataset and column."""
    summary_df = statistics.describe_columns(
        df, columns, [key], **range_count_exprs(columns, rules)
    )
    profile_df = statistics.with_dtypes(summary_df, df, columns).selectExpr(
        "*", "n + n_missing AS n_rows"
    )
    metric_exprs = statistics.numeric_only_exprs(
        ["n", *statistics.SUMMARY_STATISTICS, "n_below", "n_above"]
    )
    return profile_df.selectExpr(
        quoted(key),
        "field_index",
        "column_name",
        "dtype",
        "n_rows",
        "n_missing",
        *metric_exprs,
    )


def missing_values(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    rules: Sequence[ColumnRule],
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Count missing values per dataset and column, and flag missing-rate and required-column violations."""
    count_structs = (
        struct(
            column_name=text(rule.column_name),
            n_missing=f"count(1) - count({present(quoted(rule.column_name))})",
            required=str(rule.required),
        )
        for rule in get_column_rules(rules, columns)
    )
    counts_df = df.groupBy(key).agg(
        *alias_exprs(n_rows="count(1)", columns=array(count_structs))
    )
    check_cols = alias_exprs(
        missing_rate="n_missing / n_rows",
        over_limit=f"n_missing / n_rows > {double(settings.missing_value_threshold)}",
        breaks_required="required AND n_missing > 0",
    )
    return counts_df.selectExpr("*", "inline(columns)").select(
        key, "column_name", "n_rows", "n_missing", *check_cols
    )


def _is_out_of_range(value: str, rule: ColumnRule) -> str:
    """Return a SQL predicate that is true when ``value`` is outside the rule's bounds.

    Whole-number bounds use integer literals, because casting an integer column would prevent predicate pushdown.
    """
    return any_of(
        f"{value} {op} {int(bound) if abs(bound) < 2**53 and bound % 1 == 0 else double(bound)}"
        for op, bound in {"<": rule.min_value, ">": rule.max_value}.items()
        if bound is not None
    )


def find_range_violations(
    df: DataFrame, columns: Sequence[str], key: str, rules: Sequence[ColumnRule]
) -> DataFrame:
    """Return out-of-range counts and the most extreme values for each dataset and column with violations."""
    # Simple comparisons are pushed down to the scan, which skips row groups that are entirely within bounds.
    candidates_df = df.filter(
        any_of(
            _is_out_of_range(quoted(rule.column_name), rule)
            for rule in get_column_rules(rules, columns)
        )
    )
    unpivoted_df = statistics.unpivot_columns(candidates_df, columns, [key]).select(
        "*", *alias_exprs(**_bound_exprs(columns, rules))
    )
    agg_exprs = {
        **range_count_exprs(columns, rules),
        "lowest": "min(value) FILTER (WHERE value < low)",
        "highest": "max(value) FILTER (WHERE value > high)",
    }
    violations_df = (
        unpivoted_df.filter("value < low OR value > high")
        .groupBy(key, "field_index")
        .agg(*alias_exprs(**agg_exprs))
    )
    return statistics.with_column_names(violations_df, columns, [key]).select(
        key, "column_name", *agg_exprs
    )


def check_row_counts(
    df: DataFrame, key: str, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Check each dataset's row count against the configured minimum and maximum."""
    return (
        df.groupBy(key)
        .agg(*alias_exprs(n_rows="count(1)"))
        .select("*", *alias_exprs(verdict=row_count_status_expr(settings)))
    )


def row_count_status_expr(settings: ValidationSettings) -> str:
    return f"""CASE
        WHEN n_rows < {int(settings.min_samples)} THEN 'too_few'
        WHEN n_rows > {int(settings.max_samples)} THEN 'too_many'
        ELSE 'ok'
    END"""


def with_rule_violations(
    df: DataFrame, columns: Sequence[str], rules: Sequence[ColumnRule]
) -> DataFrame:
    """Add ``missing_required`` and ``out_of_range``: sorted arrays of the columns that fail each check in a row."""

    def failed_columns_expr(predicates: Mapping[str, str]) -> str:
        names = array(
            f"if({predicate}, {text(name)}, NULL)"
            for name, predicate in predicates.items()
        )
        return f"array_compact(CAST({names} AS array<string>))"

    rules_by_name = {
        rule.column_name: rule for rule in get_column_rules(rules, sorted(columns))
    }
    null_checks = {
        name: f"{present(quoted(name))} IS NULL"
        for name, rule in rules_by_name.items()
        if rule.required
    }
    range_checks = {
        name: _is_out_of_range(present(quoted(name)), rule)
        for name, rule in rules_by_name.items()
    }
    return df.select(
        "*",
        *alias_exprs(
            missing_required=failed_columns_expr(null_checks),
            out_of_range=failed_columns_expr(range_checks),
        ),
    )


def detect_anomalies(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Flag datasets in which any column's fraction of anomalous values exceeds ``anomaly_threshold``.

    A value is anomalous if it is missing, falls outside the column's Tukey fences (computed across all datasets), or
    belongs to a stuck column. A column is stuck if it is constant within a dataset, with at least
    ``STUCK_VALUE_THRESHOLD`` values, although its overall IQR is nonzero. This detects stuck values, level shifts,
    spikes and missing data without configured ranges.
    """
    fences, varying_columns = [], []
    for stats in statistics.describe(df, columns).filter("n > 0").collect():
        margin = IQR_MULTIPLIER * (stats.p75 - stats.p25)
        fences.append(
            ColumnRule(
                stats.column_name,
                min_value=stats.p25 - margin,
                max_value=stats.p75 + margin,
            )
        )
        if margin:
            varying_columns.append(stats.column_name)

    summary_df = statistics.summarize(
        statistics.unpivot_columns(df, columns, [key]),
        [key],
        **range_count_exprs(columns, fences),
    )
    is_stuck = f"n >= {STUCK_VALUE_THRESHOLD} AND min_value = max_value AND array_contains({texts(varying_columns)}, column_name)"
    counts_df = statistics.with_column_names(summary_df, columns, [key]).select(
        "*", *alias_exprs(is_stuck=is_stuck)
    )
    rate_expr = "max(n_anomalous / (n + n_missing))"
    agg_exprs = alias_exprs(
        n_rows="max(n + n_missing)",
        n_missing="sum(n_missing)",
        n_outlying="sum(n_below + n_above)",
        stuck_columns="sort_array(collect_list(column_name) FILTER (WHERE is_stuck))",
        worst_column="max_by(column_name, struct(n_anomalous, -field_index)) FILTER (WHERE n_anomalous > 0)",
        anomaly_rate=rate_expr,
        is_anomalous=f"{rate_expr} > {double(settings.anomaly_threshold)}",
    )
    n_anomalous = "n_missing + if(is_stuck, n, n_below + n_above) AS n_anomalous"
    return counts_df.selectExpr("*", n_anomalous).groupBy(key).agg(*agg_exprs)
