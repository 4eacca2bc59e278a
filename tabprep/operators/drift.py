"""Detect drift in column means. Each dataset is first aggregated to a map of means; only those maps are compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.config import ValidationSettings
from tabprep.functions.sql import (
    double,
    create_map,
    alias_exprs,
    quoted,
    struct_from_columns,
    text,
)
from tabprep.functions.values import drift_score, present
from tabprep.operators.lookup import checkpoint
from tabprep.operators.ordered import with_previous
from tabprep.operators.statistics import with_column_names

# Aggregates a dataset's (column_name, mean) rows into a map of means.
MEANS_BY_NAME = "map_from_entries(sort_array(collect_list(struct(column_name, mean))))"


def compute_column_means(
    rows: DataFrame, columns: Sequence[str], key: str, **extra_aggs: str
) -> DataFrame:
    """Return one row per dataset with ``means``, a map from column name to mean, and any ``extra_aggs``."""
    means = create_map(
        {text(name): f"avg({present(quoted(name))})" for name in columns}
    )
    return rows.groupBy(key).agg(*alias_exprs(means=means, **extra_aggs))


def with_drift(
    datasets: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Compare each dataset's ``means`` with those of the previous dataset in its ``partition_by`` group.

    Adds ``baseline`` (the previous dataset's ``order_by`` columns and ``means``), ``column_drifts``,
    ``drifted_columns``, ``drift_score`` and ``drift_detected``. All are null for the first dataset in a group.
    """
    paired = with_previous(
        datasets,
        partition_by,
        order_by,
        struct_from_columns([*order_by, "means"]),
        "baseline",
    )
    score = drift_score("now", "before", settings.signed_drift)
    scores = f"map_zip_with(means, baseline.means, (name, now, before) -> {score})"
    drifted_columns = f"map_keys(map_filter(column_drifts, (name, score) -> score > {double(settings.drift_threshold)}))"
    score_sum = (
        "aggregate(map_values(column_drifts), 0D, (so_far, score) -> so_far + score)"
    )
    return (
        paired.selectExpr(
            "*",
            f"map_filter({scores}, (name, score) -> score IS NOT NULL) AS column_drifts",
        )
        .selectExpr("*", f"sort_array({drifted_columns}) AS drifted_columns")
        .selectExpr(
            "*",
            f"{score_sum} / greatest(size(column_drifts), 1) AS drift_score",
            "array_size(drifted_columns) > 0 AS drift_detected",
        )
    )


def with_drift_score(means: DataFrame, settings: ValidationSettings) -> DataFrame:
    """Add ``score`` and ``drifted`` to rows that have a ``mean`` and a ``baseline_mean``."""
    score = drift_score("mean", "baseline_mean", settings.signed_drift)
    has_drifted = f"coalesce({score} > {double(settings.drift_threshold)}, false)"
    return means.select("*", *alias_exprs(score=score, drifted=has_drifted))


def compute_rolling_drift(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Score the drift of each column of each dataset against the previous dataset in key order."""
    paired = with_previous(
        compute_column_means(rows, columns, key), (), [key], "means", "baseline"
    )
    by_column = paired.selectExpr("*", "explode(means) AS (column_name, mean)")
    means = by_column.select(
        key, "column_name", "mean", *alias_exprs(baseline_mean="baseline[column_name]")
    )
    return with_drift_score(means, settings)


def compute_fixed_baseline_drift(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Summarize each column's drift from a fixed baseline: the first dataset in which its mean is not null.

    Scores are relative to the absolute baseline mean, so both gradual drift and drift in columns with a negative
    mean are detected.
    """
    by_column = compute_column_means(rows, columns, key).selectExpr(
        f"{quoted(key)} AS id", "posexplode(map_values(means)) AS (field_index, mean)"
    )
    means = checkpoint(by_column.filter("mean IS NOT NULL"))
    baselines = means.groupBy("field_index").agg(
        *alias_exprs(baseline_id="min(id)", baseline_mean="min_by(mean, id)")
    )
    score = drift_score("mean", "baseline_mean", signed=False)
    scored = means.join(F.broadcast(baselines), "field_index").selectExpr(
        "*", f"if(id > baseline_id, {score}, NULL) AS score"
    )
    has_drifted = f"score > {double(settings.drift_threshold)}"
    summary_aggs = {
        f"baseline_{key}": "min(baseline_id)",
        "baseline_mean": "min(baseline_mean)",
        "n_compared": "count(score)",
        "n_drifted": f"count_if({has_drifted})",
        f"first_drifted_{key}": f"min(id) FILTER (WHERE {has_drifted})",
        "max_score": "max(score)",
        "latest_score": "max_by(score, id)",
    }
    summary = with_column_names(
        scored.groupBy("field_index").agg(*alias_exprs(**summary_aggs)), columns
    )
    return summary.select("column_name", *summary_aggs).fillna(
        0, ["n_compared", "n_drifted"]
    )
