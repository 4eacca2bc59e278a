"""Feed-level schema inference, schema change detection and data quality checks, based on per-file column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.functions.sql import alias_exprs, struct_from_columns, struct, texts
from tabprep.operators.deliveries import ARRIVAL_ORDER, FILE_KEYS, Deliveries
from tabprep.operators.drift import with_drift
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.operators.ordered import with_previous, with_running_sums
from tabprep.operators.reports import RANGE_KINDS, run_checks, with_rule

# From narrowest to widest: each dtype can hold the values of those before it.
DTYPES = ("int64", "float64", "object")


def compare_dtypes(profile: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Compare each file's inferred dtypes with the declared ones."""
    comparison_exprs = alias_exprs(
        expected_dtype="rule.expected_dtype",
        mismatch="coalesce(dtype != rule.expected_dtype, false)",
    )
    return with_rule(profile, rules).select(
        "file_id", "column_name", "field_index", "dtype", "n_missing", *comparison_exprs
    )


def schema_changes(profile: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped since the feed's previous readable file."""
    dtypes = "map_from_entries(collect_list(struct(column_name, dtype)))"
    schemas = profile.groupBy(*FILE_KEYS).agg(*alias_exprs(dtypes=dtypes))
    paired = with_previous(
        schemas, ["feed_id"], ARRIVAL_ORDER, "struct(file_id, dtypes)", "previous"
    )
    dtype_pairs = f"map_zip_with(previous.dtypes, dtypes, (name, old, new) -> {struct(old='old', new='new')})"
    changed = paired.selectExpr(
        "*", f"explode({dtype_pairs}) AS (column_name, dtype)"
    ).filter("NOT dtype.old <=> dtype.new")
    return changed.selectExpr(
        "file_id",
        "column_name",
        "feed_id",
        "previous.file_id AS previous_file_id",
        "CASE WHEN dtype.old IS NULL THEN 'added' WHEN dtype.new IS NULL THEN 'dropped' ELSE 'retyped' END AS change",
        "dtype.old AS old_dtype",
        "dtype.new AS new_dtype",
    )


def infer_rules(profile: DataFrame, with_feed_size: bool = False) -> DataFrame:
    """Infer the strictest column rules satisfied by all of a feed's readable files that have data rows.

    ``with_feed_size`` adds ``feed_files``, the number of those files.
    """
    widest_dtype = (
        f"element_at({texts(DTYPES)}, int(max(array_position({texts(DTYPES)}, dtype))))"
    )
    rule_aggs = alias_exprs(
        n_files="count(1)",
        n_leading="count_if(field_index = 0)",
        required="sum(n_missing) = 0",
        expected_dtype=widest_dtype,
        min_value=f"if({widest_dtype} = 'object', NULL, min(min_value))",
        max_value=f"if({widest_dtype} = 'object', NULL, max(max_value))",
    )
    column_rules = (
        profile.filter("n_rows > 0").groupBy("feed_id", "column_name").agg(*rule_aggs)
    )
    # Every file has exactly one column at index 0, so summing n_leading gives the feed's file count.
    rules_with_totals = with_running_sums(
        column_rules, ["feed_id"], ["column_name"], files="n_leading"
    )
    return rules_with_totals.selectExpr(
        "feed_id",
        "column_name",
        "n_files",
        "n_files = files_total AS expected",
        "required",
        "expected_dtype",
        "min_value",
        "max_value",
        *(["files_total AS feed_files"] if with_feed_size else []),
    )


def split_latest_files(deliveries: Deliveries) -> tuple[Deliveries, Deliveries]:
    """Split the deliveries into the latest file of each feed and all earlier files."""
    latest_files = deliveries.headers.groupBy("feed_id").agg(
        *alias_exprs(file_id=f"max({struct_from_columns(ARRIVAL_ORDER)}).file_id")
    )
    return deliveries.only(latest_files), deliveries.only(
        deliveries.headers.join(latest_files, "file_id", "left_anti")
    )


def _count_out_of_range_cells(
    deliveries: Deliveries, profile_with_rules: DataFrame
) -> DataFrame:
    """Count out-of-range cells per file. Only files whose profiled min or max violates a rule are read again."""
    violations = profile_with_rules.filter(
        "min_value < rule.min_value OR max_value > rule.max_value"
    )
    bounds = alias_exprs(
        bounds="collect_list(struct(field_index, rule.min_value, rule.max_value))",
        size="max(n_rows)",
    )
    bounds = Lookup(
        violations.groupBy("file_id").agg(*bounds), ["file_id"], size="size"
    )
    rows = bounds.join(deliveries.only(bounds.table).cell_rows("names"))
    is_out_of_range = "double(cells[field_index]) NOT BETWEEN min_value AND max_value"
    return (
        rows.selectExpr("*", "inline(bounds)")
        .groupBy("file_id")
        .agg(*alias_exprs(n_outside=f"count_if({is_out_of_range})"))
    )


def validate_latest_files(latest_files: Deliveries, rules: DataFrame) -> DataFrame:
    """Validate one file per feed against that feed's rules from ``infer_rules(..., with_feed_size=True)``.

    ``outcome`` is 'unreadable', 'no_rules', 'failed' (an expected column is missing) or 'passed'. The last two also
    report missing and extra columns, dtype mismatches, required columns with missing values, and the number of
    out-of-range cells.
    """

    def collect_column_names(condition: str) -> str:
        return f"sort_array(collect_list(column_name) FILTER (WHERE {condition}))"

    rule = struct(**{name: name for name in rules.columns})
    rules = rules.select("feed_id", "column_name", *alias_exprs(rule=rule))
    profile_with_rules = checkpoint(
        latest_files.column_profile().join(rules, ["feed_id", "column_name"], "full")
    )
    violation_aggs = {
        "missing_columns": collect_column_names("rule.expected AND dtype IS NULL"),
        "extra_columns": collect_column_names(
            "rule.expected IS NOT TRUE AND dtype IS NOT NULL"
        ),
        "wrong_dtype": collect_column_names("dtype != rule.expected_dtype"),
        "required_missing": collect_column_names("rule.required AND n_missing > 0"),
    }
    violations = profile_with_rules.groupBy("feed_id").agg(
        *alias_exprs(n_earlier="max(rule.feed_files)", **violation_aggs)
    )
    outcome = """CASE
        WHEN status != 'readable' THEN 'unreadable'
        WHEN n_earlier IS NULL THEN 'no_rules'
        WHEN size(missing_columns) > 0 THEN 'failed'
        ELSE 'passed'
    END"""
    detail_exprs = {
        **{name: name for name in violation_aggs},
        "n_out_of_range": "coalesce(n_outside, 0)",
    }
    return (
        latest_files.headers.join(violations, "feed_id", "left")
        .join(
            _count_out_of_range_cells(latest_files, profile_with_rules),
            "file_id",
            "left",
        )
        .select(
            "feed_id",
            "file_id",
            *alias_exprs(
                n_earlier="coalesce(n_earlier, 0)", outcome=outcome, **detail_exprs
            ),
        )
        .withColumns(
            {
                name: F.expr(f"if(outcome IN ('failed', 'passed'), {name}, NULL)")
                for name in detail_exprs
            }
        )
    )


def build_scorecard(
    deliveries: Deliveries,
    rules: Sequence[ColumnRule],
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Count each feed's files that fail the completeness, range and distribution checks. Disabled checks never fail."""
    check_results = run_checks(
        deliveries.column_profile(rules), FILE_KEYS, rules, settings
    )
    out_of_range = f"arrays_overlap(findings.kind, {texts(RANGE_KINDS)})"
    file_results = check_results.select(
        *FILE_KEYS, "means", "schema_valid", *alias_exprs(out_of_range=out_of_range)
    )
    if settings.distribution_check:
        file_results = with_drift(file_results, ["feed_id"], ARRIVAL_ORDER, settings)
    else:
        file_results = file_results.selectExpr("*", "false AS drift_detected")
    unreadable = deliveries.headers.filter("status != 'readable'").select("feed_id")
    count_aggs = alias_exprs(
        n_files="count(1)",
        n_unreadable="count_if(schema_valid IS NULL)",
        n_incomplete="count_if(NOT schema_valid)",
        n_out_of_range="count_if(out_of_range)",
        n_drifted="count_if(drift_detected)",
        n_clean="count_if(schema_valid AND NOT out_of_range AND drift_detected IS NOT TRUE)",
    )
    return (
        file_results.unionByName(unreadable, allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(*count_aggs)
    )
