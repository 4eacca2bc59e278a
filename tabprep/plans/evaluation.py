"""Evaluation stage: score labelled rows and write classification metrics.

Each output version contains ``metrics`` and ``class_report`` (JSON) and ``confusion`` (confusion matrix counts).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tabprep.models.store import Model
from tabprep.operators import evaluation
from tabprep.operators.scaler import Scaler
from tabprep.operators.scoring import DEFAULT_PREDICTION_FIELDS, with_predictions
from tabprep.plans.preparation import PreparedDataset
from tabprep.sources.storage import write_table
from tabprep.sources.versions import new_version


def predict(
    prepared_rows: DataFrame,
    models: Sequence[Model],
    fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Return each model's predictions for rows whose ``features`` are already scaled."""
    models_without_scaling = [
        replace(model, scaler=Scaler.identity(model.feature_names)) for model in models
    ]
    feature_exprs = {
        model: [f"get(features, {index})" for index in range(len(model.feature_names))]
        for model in models_without_scaling
    }
    scored_rows = with_predictions(prepared_rows, feature_exprs, fields)
    return scored_rows.selectExpr("*", "inline(answers)").drop(
        "answers", "features", "class_index"
    )


def write_reports(counts: DataFrame, folder: str) -> DataFrame:
    """Write the confusion counts and the reports derived from them, and return each model's metrics."""
    counts = write_table(counts, f"{folder}/confusion")
    evaluation.classification_report(counts).write.json(f"{folder}/class_report")
    metrics = evaluation.compute_overall_metrics(counts)
    metrics.write.json(f"{folder}/metrics")
    return counts.sparkSession.read.schema(metrics.schema).json(f"{folder}/metrics")


def evaluate_models(
    rows: DataFrame, models: Sequence[Model], output: str, target: str = "target"
) -> DataFrame:
    """Evaluate models on a table of raw features, and return their metrics."""
    with new_version(rows.sparkSession, output) as folder:
        return write_reports(evaluation.count_predictions(rows, models, target), folder)


def evaluate_prepared(
    dataset: PreparedDataset,
    model: Model,
    output: str,
    fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Write and return ``predictions`` for the train and test sets, and write reports for the test set only."""
    if model.scaler != dataset.scaler:
        raise ValueError("the model was trained on rows that were scaled differently")
    with new_version(dataset.rows.sparkSession, output) as folder:
        predictions = write_table(
            predict(dataset.rows, [model], fields), f"{folder}/predictions"
        )
        write_reports(
            evaluation.confusion_counts(predictions.filter("split = 'test'"), "target"),
            folder,
        )
    return predictions
