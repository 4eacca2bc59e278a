"""Queries for batch scoring, evaluation and request serving with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.models.store import (
    describe_models,
    load_current_model,
    load_models,
    load_scalers,
)
from tabprep.operators import evaluation, requests
from tabprep.plans import serving
from tabprep.plans.evaluation import evaluate_models
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import DATA_COLUMNS, read_samples, read_table


def _read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_samples(spark, folder, spread=True)


def _score_samples(spark: SparkSession, folder: str, algorithm: str) -> DataFrame:
    models = load_models(spark, folder, algorithm)
    return serving.score_table(
        _read_samples(spark, folder),
        "sample_id",
        models,
        scratch_folder(spark, "unscored"),
    )


def _compute_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.count_predictions(
        _read_samples(spark, folder), load_models(spark, folder), "target"
    )


def batch_score_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``samples`` with every stored logistic regression model."""
    return _score_samples(spark, folder, "logistic_regression")


def batch_score_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``samples`` with every stored random forest model."""
    return _score_samples(spark, folder, "random_forest")


def evaluate_stored_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run the evaluation stage for every stored model and return the metrics."""
    output_dir = scratch_folder(spark, "evaluation")
    return evaluate_models(
        _read_samples(spark, folder), load_models(spark, folder), output_dir
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored model's full confusion matrix on the labelled samples."""
    return evaluation.confusion_matrix(_compute_confusion_counts(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored model's per-class and average precision, recall and F1."""
    return evaluation.classification_report(_compute_confusion_counts(spark, folder))


def accuracy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current model's accuracy and the drift flag for each run."""
    model = load_current_model(spark, folder)
    return evaluation.compute_accuracy_and_drift(
        _read_samples(spark, folder), model, DATA_COLUMNS, "target", "run_id"
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise agreement between stored models on the rows that both can score."""
    return evaluation.compute_model_agreement(
        _read_samples(spark, folder), load_models(spark, folder), "target"
    )


def confidence_vs_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute calibration (accuracy per confidence bin) for each stored logistic regression model."""
    models = load_models(spark, folder, "logistic_regression")
    return evaluation.compute_calibration(
        _read_samples(spark, folder), models, "target"
    )


def model_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's type and features, and whether it is the current model."""
    return describe_models(read_table(spark, folder, "stored_models"))


def serve_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score or reject each pending request."""
    pending_requests = read_table(spark, folder, "score_requests")
    responses = serving.serve(
        pending_requests,
        load_models(spark, folder, named_in=pending_requests),
        scratch_folder(spark, "served"),
    )
    return responses.select(
        "request_id", "status", "prediction", "probability", "confidence"
    )


def prediction_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each model's hourly traffic: rejections, predicted classes and confidence."""
    score_requests = read_table(spark, folder, "score_requests")
    return requests.summarize_hourly_requests(
        score_requests, load_models(spark, folder, named_in=score_requests)
    )


def serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drift of request features from each model's training means."""
    score_requests = read_table(spark, folder, "score_requests")
    return requests.compute_request_drift(
        score_requests, load_scalers(spark, folder, named_in=score_requests)
    )
