"""Queries for model training, algorithm comparison and end-to-end training and serving pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import (
    Config,
    ModelSettings,
    PreparationSettings,
    RetrySettings,
    SvmSettings,
    feature_names,
)
from tabprep.plans import training
from tabprep.plans.chain import Chain
from tabprep.plans.preparation import prepare
from tabprep.plans.schedule import run_schedule
from tabprep.plans.serving import serve_published
from tabprep.sources import tables
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import FEATURES, read_samples


def _train_on_samples(
    spark: SparkSession, folder: str, model: ModelSettings, fields: Sequence[str]
) -> DataFrame:
    samples = read_samples(spark, folder)
    output_dir = scratch_folder(spark, "training")
    predictions = training.train_and_evaluate(
        samples, ["sample_id"], FEATURES, output_dir, Config(model=model), fields
    )
    return predictions.select("sample_id", "split", "target", *fields)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate the default random forest, and return its train and test predictions."""
    return _train_on_samples(
        spark, folder, ModelSettings(), ["prediction", "probability"]
    )


def train_svm_rbf(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate a support vector classifier with an RBF kernel."""
    return _train_on_samples(
        spark, folder, ModelSettings(algorithm="svm"), ["prediction"]
    )


def train_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate a linear support vector classifier, and return its predictions and margins."""
    settings = ModelSettings(algorithm="svm", svm=SvmSettings(kernel="linear"))
    return _train_on_samples(spark, folder, settings, ["prediction", "margins"])


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a logistic regression on all trainable samples; return coefficients if it has at least two classes."""
    schema = "target bigint, term string, coefficient double, objective double"
    settings = ModelSettings(algorithm="logistic_regression")
    output_dir = scratch_folder(spark, "model")
    try:
        model, report = training.train_on_all(
            read_samples(spark, folder), ["sample_id"], FEATURES, output_dir, settings
        )
    except training.NoTrainingRowsError:
        return tables.create_small_table(spark, [], schema)
    coefficients = [
        {
            "target": target,
            "term": term,
            "coefficient": value,
            "objective": report["objective"],
        }
        for target, intercept, weights in zip(model.classes, *model.estimator)
        for term, value in zip(["intercept", *FEATURES], [intercept, *weights])
    ]
    return tables.create_small_table(
        spark, coefficients if len(model.classes) > 1 else [], schema
    )


def train_each_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save one logistic regression for every run that has at least two classes."""
    output_dir = scratch_folder(spark, "models")
    models = training.train_per_dataset(
        read_samples(spark, folder), "run_id", "sample_id", FEATURES, output_dir
    )
    return models.select(
        "run_id", "n_rows", "classes", "intercepts", "weights", "objective"
    )


def compare_algorithms(spark: SparkSession, folder: str) -> DataFrame:
    """Train all three algorithms on the same split, save the best model and return each test accuracy."""
    trainable_rows = training.filter_trainable_rows(
        read_samples(spark, folder), FEATURES
    )
    output_dir = scratch_folder(spark, "comparison")
    return training.train_and_select_best(
        prepare(trainable_rows, ["sample_id"], f"{output_dir}/prepared", FEATURES),
        f"{output_dir}/best",
    )


def train_text_label_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest on the labelled vectors and decode its predictions to the original labels."""
    predictions = training.train_and_evaluate(
        tables.read_labelled_matrix(spark, folder),
        ["vector_id"],
        feature_names(tables.VECTOR_WIDTH),
        scratch_folder(spark, "training"),
        Config(preparation=PreparationSettings(target_column="label")),
        ["prediction", "predicted_label", "confidence"],
    )
    return predictions.select(
        "vector_id", "split", "label", "predicted_label", "confidence"
    )


def _build_pipeline_config(spark: SparkSession, folder: str) -> Config:
    return Config(
        tables.read_rules(spark, folder),
        tuple(FEATURES),
        False,
        retry=RetrySettings(retry_delay_s=1),
    )


def retrain_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from delivered files to an evaluated model, retrying a failed stage after one second."""
    output_dir = scratch_folder(spark, "chain")
    config = _build_pipeline_config(spark, folder)
    predictions = Chain(
        *tables.read_files_and_lines(spark, folder), output_dir, config
    ).run()
    return predictions.select("file_id", "line_no", "split", "target", "prediction")


def retrain_on_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline on each month's files in order and report validation, drift, training and serving status."""
    output_dir = scratch_folder(spark, "schedule")
    config = _build_pipeline_config(spark, folder)
    runs = run_schedule(*tables.read_files_and_lines(spark, folder), output_dir, config)
    return runs.withColumnsRenamed(
        {"period_start": "month_start", "served_period": "served_month"}
    )


def train_then_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a random forest fitted on all trainable samples, then reload it and serve the pending requests."""
    output_dir = scratch_folder(spark, "handover")
    training.train_on_all(
        read_samples(spark, folder), ["sample_id"], FEATURES, f"{output_dir}/model"
    )
    requests = tables.read_table(spark, folder, "score_requests")
    responses = serve_published(requests, f"{output_dir}/model", f"{output_dir}/served")
    return responses.select(
        "request_id", "status", "prediction", "probability", "confidence"
    )
