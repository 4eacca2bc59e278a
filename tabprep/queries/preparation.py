"""Queries for label encoding, class balance, train/test splitting and feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import PreparationSettings
from tabprep.models.store import load_scalers
from tabprep.operators import classes, scaler, split
from tabprep.plans.preparation import PreparedDataset, prepare, prepare_per_dataset
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import (
    FEATURES,
    expand_feature_array,
    read_labelled_matrix,
    read_samples,
    read_table,
)
from tabprep.sources.versions import publish_table


def _prepare_samples(
    spark: SparkSession, folder: str, settings: PreparationSettings
) -> PreparedDataset:
    return prepare(
        read_samples(spark, folder),
        ["sample_id"],
        scratch_folder(spark, "prepared"),
        FEATURES,
        settings,
    )


def prepare_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Create a stratified split of ``samples``, standardize with training statistics, and save the splits and scaler."""
    prepared = _prepare_samples(spark, folder, PreparationSettings())
    return prepared.rows.select("sample_id", "split", "target", "features")


def prepare_unscaled(spark: SparkSession, folder: str) -> DataFrame:
    """Create the same split as ``prepare_training_data`` without scaling the features."""
    prepared = _prepare_samples(
        spark, folder, PreparationSettings(scale_features=False)
    )
    return prepared.rows.select("sample_id", "split", "target", "features")


def prepared_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature statistics per saved split; train has mean 0 and std 1, and test should be close."""
    prepared = _prepare_samples(spark, folder, PreparationSettings())
    statistics = scaler.feature_statistics(
        expand_feature_array(prepared.rows, len(FEATURES)), FEATURES, ["split"]
    )
    return statistics.selectExpr(
        "split", "feature_name", "n", "mean", "population_std AS std"
    )


def prepare_text_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the labelled vectors, encoding their string labels."""
    matrix = read_labelled_matrix(spark, folder)
    settings = PreparationSettings(target_column="label")
    prepared = prepare(
        matrix, ["vector_id"], scratch_folder(spark, "prepared"), settings=settings
    )
    return prepared.rows.select("vector_id", "label", "target", "split", "features")


def prepare_each_run(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare each run independently and report which runs were rejected and why."""
    samples = read_samples(spark, folder)
    return prepare_per_dataset(
        samples, "run_id", ["sample_id"], FEATURES, scratch_folder(spark, "prepared")
    )


def label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Save the index, row count and proportion of each string label."""
    label_index = classes.build_label_index(
        read_table(spark, folder, "labelled_vectors"), "label"
    )
    return publish_table(label_index, scratch_folder(spark, "labels"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's class distribution and balance status."""
    return classes.class_balance(read_samples(spark, folder), "target", "run_id")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split ``orders`` 80/20, stratified by priority with exact per-class counts."""
    orders = read_table(spark, folder, "orders").selectExpr(
        "o_orderkey", "o_orderpriority AS target"
    )
    return split.stratified_split(orders, ["o_orderkey"], "target").select(
        "o_orderkey", "target", "split"
    )


def split_target_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per class index in the train and test splits, zero-filling gaps in the index range."""
    return split.dense_split_counts(read_samples(spark, folder), "target")


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on all samples and save it as a table."""
    scaler_stats = scaler.feature_statistics(read_samples(spark, folder), FEATURES)
    columns = ["feature_name", "feature_index", "n", "mean", "scale", "sample_std"]
    return publish_table(scaler_stats.select(columns), scratch_folder(spark, "scaler"))


def scale_each_run(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize each run with a scaler fitted on that run alone."""
    scalers = scaler.fit_scalers(read_samples(spark, folder), FEATURES, "run_id")
    scaled = scaler.apply_scalers(
        read_samples(spark, folder, spread=True), FEATURES, scalers
    )
    return scaled.select("sample_id", "run_id", "features")


def scaled_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each stored scaler on the current data; scaled means near 0 indicate it is still valid."""
    return scaler.evaluate_scalers(
        read_samples(spark, folder), load_scalers(spark, folder), FEATURES
    )
