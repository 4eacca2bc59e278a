"""Evaluate model predictions. Rows are first aggregated to confusion counts, from which the metrics are derived.

Confusion counts have ``model_id``, ``actual``, ``predicted`` and ``n_rows``. A null in either class marks skipped rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tabprep.config import ValidationSettings
from tabprep.functions.sql import array, alias_exprs, quoted, struct
from tabprep.functions.values import divide_or_zero
from tabprep.models.store import Model
from tabprep.operators.drift import compute_column_means, with_drift
from tabprep.operators.lookup import checkpoint
from tabprep.operators.scoring import (
    score_rows,
    get_model_input_columns,
    with_predictions,
)
from tabprep.sources.tables import create_small_table

CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

_IS_SCORED = "actual IS NOT NULL AND predicted IS NOT NULL"


def confusion_counts(predictions: DataFrame, target: str) -> DataFrame:
    label_columns = alias_exprs(actual=quoted(target), predicted="prediction")
    return predictions.groupBy("model_id", *label_columns).agg(
        *alias_exprs(n_rows="count(1)")
    )


def count_predictions(
    rows: DataFrame, models: Sequence[Model], target: str
) -> DataFrame:
    """Compute each model's confusion counts on a labelled table. Every model appears, even if the table is empty."""
    counts = confusion_counts(
        score_rows(rows, models, [target], ["prediction"]), target
    )
    zero_counts = [{"model_id": model.model_id, "n_rows": 0} for model in models]
    placeholders = create_small_table(
        rows.sparkSession, zero_counts, "model_id bigint, n_rows bigint"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Build each model's square confusion matrix over its actual and predicted classes, including zero counts."""
    counts = checkpoint(counts.filter(_IS_SCORED))
    classes = "array_union(collect_set(actual), collect_set(predicted))"
    model_classes = counts.groupBy("model_id").agg(*alias_exprs(classes=classes))
    cells = model_classes.selectExpr("*", "explode(classes) AS actual").selectExpr(
        "*", "explode(classes) AS predicted"
    )
    return (
        cells.drop("classes")
        .join(counts, ["model_id", "actual", "predicted"], "left")
        .fillna(0, ["n_rows"])
    )


def _compute_class_metrics(counts: DataFrame) -> DataFrame:
    """Compute per-class metrics. Skipped rows are counted as the support of the null class."""
    true_positives = "if(actual = predicted, n_rows, 0L)"
    actual_struct = struct(
        label=f"if({_IS_SCORED}, actual, NULL)",
        hits=true_positives,
        support="n_rows",
        chosen="0L",
    )
    predicted_struct = struct(
        label=f"if({_IS_SCORED}, predicted, NULL)",
        hits="0L",
        support="0L",
        chosen="n_rows",
    )
    metric_aggs = alias_exprs(
        hits="sum(hits)",
        support="sum(support)",
        precision_score=divide_or_zero("sum(hits)", "sum(chosen)"),
        recall_score=divide_or_zero("sum(hits)", "sum(support)"),
        f1_score=divide_or_zero("2 * sum(hits)", "sum(support + chosen)"),
    )
    label_counts = counts.selectExpr(
        "model_id", f"inline({array([actual_struct, predicted_struct])})"
    )
    return label_counts.groupBy("model_id", "label").agg(*metric_aggs)


def classification_report(counts: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus the macro and support-weighted averages."""
    entries = "stack(3, string(label), 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)"
    average_aggs = alias_exprs(
        **{metric: f"sum({metric} * weight) / sum(weight)" for metric in CLASS_METRICS},
        support="sum(support)",
    )
    class_metrics = _compute_class_metrics(counts).filter("label IS NOT NULL")
    return (
        class_metrics.selectExpr("*", entries)
        .groupBy("model_id", "entry")
        .agg(*average_aggs)
    )


def compute_overall_metrics(counts: DataFrame) -> DataFrame:
    """Return one row of metrics per model. The metrics are null for a model with no scored rows."""

    def exclude_null_label(agg_expr: str) -> str:
        return f"{agg_expr} FILTER (WHERE label IS NOT NULL)"

    n_scored = exclude_null_label("sum(support)")
    metric_aggs = alias_exprs(
        n_scored=f"coalesce({n_scored}, 0)",
        n_skipped=f"sum(support) - coalesce({n_scored}, 0)",
        accuracy=f"sum(hits) / {n_scored}",
        macro_precision=exclude_null_label("avg(precision_score)"),
        macro_recall=exclude_null_label("avg(recall_score)"),
        macro_f1=exclude_null_label("avg(f1_score)"),
        weighted_f1=f"sum(f1_score * support) / {n_scored}",
    )
    return _compute_class_metrics(counts).groupBy("model_id").agg(*metric_aggs)


def compute_model_agreement(
    rows: DataFrame, models: Sequence[Model], target: str
) -> DataFrame:
    """Compute pairwise model agreement on rows that both models can score, and how often only one is correct.

    Rows with the same target and predictions are aggregated before being expanded into model pairs.
    """
    scored = with_predictions(rows, get_model_input_columns(models), ["prediction"])
    prediction_counts = scored.groupBy(
        *alias_exprs(actual=quoted(target), votes="answers.prediction")
    ).count()
    placeholder = create_small_table(rows.sparkSession, [{"count": 0}], "count bigint")
    pairs = array(
        struct(
            model_a=f"{a.model_id}L",
            model_b=f"{b.model_id}L",
            a=f"votes[{i}]",
            b=f"votes[{j}]",
        )
        for (i, a), (j, b) in combinations(enumerate(models), 2)
    )
    pair_type = "array<struct<model_a: bigint, model_b: bigint, a: bigint, b: bigint>>"
    conditions = {
        "n_both": "a IS NOT NULL AND b IS NOT NULL",
        "n_agree": "a = b",
        "only_a_right": "a = actual AND b != actual",
        "only_b_right": "b = actual AND a != actual",
    }
    return (
        prediction_counts.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("actual", "count", f"inline(CAST({pairs} AS {pair_type}))")
        .groupBy("model_a", "model_b")
        .agg(
            *alias_exprs(
                **{
                    name: f"sum(if({condition}, count, 0))"
                    for name, condition in conditions.items()
                }
            )
        )
        .selectExpr("*", "try_divide(n_agree, n_both) AS agreement")
    )


def compute_calibration(
    rows: DataFrame, models: Sequence[Model], target: str, n_bands: int = 10
) -> DataFrame:
    """Compute accuracy per model and confidence band, plus cumulative accuracy over that band and all higher ones."""
    labelled = rows.filter(f"{quoted(target)} IS NOT NULL")
    scored = score_rows(
        labelled, models, [target], ["prediction", "confidence"]
    ).filter("confidence IS NOT NULL")
    bands = scored.groupBy(
        "model_id",
        *alias_exprs(band=f"int(least(floor({n_bands} * confidence), {n_bands - 1}))"),
    ).agg(
        *alias_exprs(
            n_rows="count(1)",
            mean_confidence="avg(confidence)",
            hits=f"count_if(prediction = {quoted(target)})",
        )
    )
    window = "OVER (PARTITION BY model_id ORDER BY band DESC)"
    accuracy_exprs = alias_exprs(
        accuracy="hits / n_rows",
        accuracy_from_band=f"sum(hits) {window} / sum(n_rows) {window}",
    )
    return bands.select("*", *accuracy_exprs).drop("hits")


def compute_accuracy_and_drift(
    rows: DataFrame,
    model: Model,
    columns: Sequence[str],
    target: str,
    key: str,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Compute model accuracy, mean confidence and whether any of ``columns`` drifted, per dataset, in a single scan."""
    scored = score_rows(rows, [model], rows.columns, ["prediction", "confidence"])
    is_correct = f"int(prediction = {quoted(target)})"
    metric_aggs = {
        "n_scored": f"count({is_correct})",
        "accuracy": f"avg({is_correct})",
        "mean_confidence": f"avg(nvl2({quoted(target)}, confidence, NULL))",
    }
    drift_results = with_drift(
        compute_column_means(scored, columns, key, **metric_aggs), (), [key], settings
    )
    return drift_results.selectExpr(
        quoted(key), *metric_aggs, "drift_detected IS TRUE AS drift_detected"
    )
