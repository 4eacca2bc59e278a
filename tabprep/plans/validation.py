"""The validation stage: check datasets against the declared schema, profile them and compute drift scores.

Each output version contains ``reports`` (one JSON line per input dataset), ``baselines`` (the latest statistics per
series) and ``compared`` (the means last compared for each series). The next call resumes from the latter two, so
datasets can be validated incrementally and repeating a call produces the same reports.
For files, ``carried`` retains each feed's latest report from earlier calls, so the quality gate covers every feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import ColumnRule, ValidationSettings
from tabprep.functions.sql import alias_exprs, struct_from_columns
from tabprep.operators import checks
from tabprep.operators.deliveries import ARRIVAL_ORDER, FILE_KEYS, Deliveries
from tabprep.operators.drift import with_drift
from tabprep.operators.duplicates import find_duplicate_ids
from tabprep.operators.feeds import (
    validate_latest_files,
    infer_rules,
    split_latest_files,
)
from tabprep.operators.gate import get_latest_reports
from tabprep.operators.lookup import checkpoint, union
from tabprep.operators.reports import COLUMN_LIST, run_checks, with_report
from tabprep.sources import storage
from tabprep.sources.versions import (
    current_version_folder,
    new_version,
    publish_table,
    version_folder,
    get_latest_version_number,
)

_REPORT_COLUMNS = ["schema_valid", "issues", "warnings", "stats", "drift_analysis"]

# Spark defaults to millisecond precision, which may not distinguish a feed's latest file from the previous one.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _previous_version_folder(
    spark: SparkSession, output_path: str, version: int | None = None
) -> str | None:
    version = (
        get_latest_version_number(spark, output_path) if version is None else version
    )
    return version_folder(spark, output_path, version) if version else None


def validate_deliveries(
    deliveries: Deliveries,
    rules: Sequence[ColumnRule],
    output_path: str,
    settings: ValidationSettings = ValidationSettings(),
    previous_version: int | None = None,
) -> DataFrame:
    """Return a validation report per file. Empty or malformed files are invalid and do not update the feed's baseline.

    ``previous_version`` is the version to resume from. It defaults to the current version; 0 starts from scratch.
    """
    profile_df = deliveries.column_profile(rules, quartiles=True)
    spark = profile_df.sparkSession
    previous_folder = _previous_version_folder(
        profile_df.sparkSession, output_path, previous_version
    )
    checked_df = with_report(
        run_checks(profile_df, FILE_KEYS, rules, settings, columns=COLUMN_LIST),
        settings,
    )
    result_exprs = {
        "schema_valid": F.expr("schema_valid IS TRUE"),
        "issues": F.expr("coalesce(issues, array(concat('The file is ', status)))"),
    }
    with new_version(spark, output_path) as folder:
        drift_df = _compute_drift_and_save_baselines(
            checked_df, ["feed_id"], ARRIVAL_ORDER, previous_folder, folder, settings
        )
        files_df = deliveries.headers.select(*FILE_KEYS, "file_path", "status")
        reports_df = files_df.join(
            drift_df.drop("feed_id", "arrived_at"), "file_id", "left"
        ).withColumns(result_exprs)
        reports_df.select(*files_df.columns, *_REPORT_COLUMNS).write.options(
            **_TIMESTAMP_OPTIONS
        ).json(f"{folder}/reports")
        if previous_folder:
            validated_ids_df = files_df.selectExpr("file_id AS result_id")
            retained_reports_df = get_latest_reports(
                _read_reports(spark, previous_folder).join(
                    validated_ids_df, "result_id", "left_anti"
                )
            )
            retained_reports_df.select("body").write.text(f"{folder}/carried")
    return reports_df


def validate_folder(
    spark: SparkSession,
    input_path: str,
    rules: Sequence[ColumnRule],
    output_path: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Validate the CSV files under ``input_path``, which must exist."""
    with Deliveries.in_folder(spark, input_path) as deliveries:
        return validate_deliveries(deliveries, rules, output_path, settings)


def load_saved_reports(
    spark: SparkSession, output_path: str, carried: bool = True
) -> DataFrame:
    """Load the last call's reports, and optionally those carried forward, keyed by file ID for the quality gate."""
    return _read_reports(spark, current_version_folder(spark, output_path), carried)


def _read_reports(spark: SparkSession, folder: str, carried: bool = True) -> DataFrame:
    subfolders = (
        ["reports", "carried"]
        if carried and storage.exists(spark, f"{folder}/carried")
        else ["reports"]
    )
    raw_df = spark.read.text([f"{folder}/{subfolder}" for subfolder in subfolders])
    keys_expr = (
        "from_json(value, 'file_id bigint, feed_id bigint, arrived_at timestamp_ntz')"
    )
    return raw_df.selectExpr("value AS body", f"{keys_expr} AS keys").selectExpr(
        "keys.file_id AS result_id",
        "keys.feed_id",
        "keys.arrived_at AS saved_at",
        "body",
    )


def validate_with_derived_rules(deliveries: Deliveries, output_path: str) -> DataFrame:
    """Validate each feed's latest file against the strictest rules that its earlier files satisfy.

    Each output version contains the inferred ``rules`` and the ``findings``. Return the findings.
    """
    latest_files, earlier_files = split_latest_files(deliveries)
    with new_version(deliveries.headers.sparkSession, output_path) as folder:
        rules_df = storage.write_table(
            infer_rules(earlier_files.column_profile(), with_feed_size=True),
            f"{folder}/rules",
        )
        return storage.write_table(
            validate_latest_files(latest_files, rules_df), f"{folder}/findings"
        )


def validate_runs(
    df: DataFrame,
    columns: Sequence[str],
    run_key: str,
    rules: Sequence[ColumnRule],
    output_path: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Validate ``columns`` for each run of a typed table. A larger ``run_key`` value means a later run."""
    profile_df = checks.column_profile(df, columns, run_key, rules)
    checked_df = with_report(
        run_checks(profile_df, [run_key], rules, settings, columns=COLUMN_LIST),
        settings,
    )
    if settings.uniqueness_check:
        duplicate_counts_df = (
            find_duplicate_ids(df, [run_key, *settings.id_columns])
            .groupBy(run_key)
            .count()
        )
        warnings_expr = "array_compact(array_append(warnings, concat('Repeated identifiers: ', count)))"
        checked_df = (
            checked_df.join(duplicate_counts_df, run_key, "left")
            .withColumn("warnings", F.expr(warnings_expr))
            .drop("count")
        )
    previous_folder = _previous_version_folder(df.sparkSession, output_path)
    with new_version(df.sparkSession, output_path) as folder:
        reports_df = _compute_drift_and_save_baselines(
            checked_df, [], [run_key], previous_folder, folder, settings
        )
        reports_df.select(run_key, *_REPORT_COLUMNS).write.json(f"{folder}/reports")
    return reports_df


def _compute_drift_and_save_baselines(
    checked_df: DataFrame,
    series_keys: list[str],
    order_columns: list[str],
    previous_folder: str | None,
    folder: str,
    settings: ValidationSettings,
) -> DataFrame:
    """Add ``drift_analysis``, resuming from the state in ``previous_folder``, and write the new state to ``folder``."""
    spark = checked_df.sparkSession
    dataset_keys = [*series_keys, *order_columns]
    unchanged_dfs = []
    history_df = checked_df.selectExpr("*", "false AS is_stored")
    if previous_folder:
        history_df = checkpoint(history_df)
        baselines_df, previous_means_df = (
            spark.read.parquet(f"{previous_folder}/{table}")
            for table in ("baselines", "compared")
        )
        unchanged_dfs = (
            [
                previous_means_df.join(
                    history_df.select(*series_keys).distinct(), series_keys, "left_anti"
                )
            ]
            if series_keys
            else []
        )
        stored_df = baselines_df.unionByName(
            previous_means_df.join(baselines_df, dataset_keys, "left_anti"),
            allowMissingColumns=True,
        )
        # Revalidating a dataset replaces its stored state.
        stored_df = stored_df.join(history_df, dataset_keys, "left_anti").selectExpr(
            "*", "true AS is_stored"
        )
        history_df = history_df.unionByName(stored_df, allowMissingColumns=True)

    drift_df = with_drift(
        history_df, series_keys, [*order_columns, "is_stored"], settings
    )
    latest_exprs = alias_exprs(
        last=f"max_by({struct_from_columns([*dataset_keys, 'means', 'stats'])}, {struct_from_columns(order_columns)})"
    )
    drift_df.groupBy(*series_keys).agg(*latest_exprs).filter("last IS NOT NULL").select(
        "last.*"
    ).write.parquet(f"{folder}/baselines")
    current_and_baseline_expr = f"array({struct_from_columns([*order_columns, 'is_stored', 'means'])}, if(baseline.is_stored, baseline, NULL))"
    compared_means_df = (
        drift_df.filter("NOT is_stored")
        .selectExpr(*series_keys, f"inline(array_compact({current_and_baseline_expr}))")
        .drop("is_stored")
    )
    union([compared_means_df, *unchanged_dfs]).write.parquet(f"{folder}/compared")

    has_analysis_expr = f"{settings.distribution_check} AND baseline IS NOT NULL"
    analysis_expr = f"if({has_analysis_expr}, struct(drift_detected, drift_score, column_drifts), NULL)"
    return drift_df.filter("NOT is_stored").select(
        *checked_df.columns, "baseline", *alias_exprs(drift_analysis=analysis_expr)
    )


def quarantine_invalid_rows(
    df: DataFrame, columns: Sequence[str], rules: Sequence[ColumnRule], output_path: str
) -> DataFrame:
    """Write each row to ``outcome=clean`` or, with its reasons, to ``outcome=quarantined``; return the latter."""
    outcome_expr = "if(size(missing_required) + size(out_of_range) > 0, 'quarantined', 'clean') AS outcome"
    checked_df = checks.with_rule_violations(df, columns, rules).selectExpr(
        "*", outcome_expr
    )
    return (
        publish_table(checked_df, output_path, "outcome")
        .filter("outcome = 'quarantined'")
        .drop("outcome")
    )
