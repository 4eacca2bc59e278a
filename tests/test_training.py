"""Test the accuracy of trained models on held-out data."""

import random

import numpy as np
import pandas as pd
import pytest

from tabprep.queries import scoring, training
from tabprep.queries.sql import reference_queries
from tabprep.sources.tables import FEATURES
from tests.brute_force import solve_exact_svm, standardize
from tests.odd_tables import sample
from tests.support import (
    add_parquet_file,
    as_table,
    assert_stratified,
    connect,
    load,
    filter_splittable_rows,
)


def compute_accuracy_over_baseline(
    predictions, target_col="target", prediction_col="prediction"
):
    """Return the test accuracy minus the accuracy of the majority-class baseline."""
    test_df = predictions[predictions.split == "test"]
    return (test_df[prediction_col] == test_df[target_col]).mean() - test_df[
        target_col
    ].value_counts(normalize=True).max()


def get_sample_predictions(query, spark, folder):
    samples = filter_splittable_rows(
        load(folder, "samples").to_pandas().dropna(), "target"
    ).sort_values("sample_id")
    predictions = query(spark, folder).toPandas().sort_values("sample_id")
    assert (list(predictions.sample_id), list(predictions.target)) == (
        list(samples.sample_id),
        list(samples.target),
    )
    assert_stratified(predictions, "target")
    return predictions, samples


def test_random_forest(spark, tables):
    predictions, samples = get_sample_predictions(
        training.train_random_forest, spark, tables
    )
    probabilities = np.stack(predictions.probability)
    assert compute_accuracy_over_baseline(predictions) > 0.35
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert list(np.unique(samples.target)[probabilities.argmax(axis=1)]) == list(
        predictions.prediction
    )


def test_rbf_svm(spark, tables):
    assert (
        compute_accuracy_over_baseline(
            get_sample_predictions(training.train_svm_rbf, spark, tables)[0]
        )
        > 0.4
    )


def test_linear_svm(spark, tables):
    predictions, samples = get_sample_predictions(
        training.train_linear_svm, spark, tables
    )
    margins = np.stack(predictions.margins)
    design_matrix = samples[FEATURES].assign(constant=1).to_numpy()
    assert compute_accuracy_over_baseline(predictions) > 0.25
    assert list(np.unique(samples.target)[margins.argmax(axis=1)]) == list(
        predictions.prediction
    )
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, margins)[0], margins, atol=1e-6
    )


@pytest.mark.parametrize(
    "query", [training.train_random_forest, training.train_svm_rbf]
)
def test_fits_edge_case_data_and_predicts_duplicates_consistently(spark, odd, query):
    predictions, samples = get_sample_predictions(query, spark, odd)
    assert (predictions.target == predictions.prediction)[
        predictions.split == "test"
    ].mean() > 0.9
    assert (
        samples.assign(prediction=predictions.prediction.to_numpy())
        .groupby(FEATURES)
        .prediction.nunique()
        .max()
        == 1
    )


def test_linear_svm_agrees_with_exact_solver_on_edge_case_data(spark, odd):
    """Accuracy is uninformative here: one class lies between two others and is not linearly separable."""
    predictions, samples = get_sample_predictions(training.train_linear_svm, spark, odd)
    train_df = samples[predictions.split.to_numpy() == "train"]
    classes = np.unique(samples.target)
    train_features = standardize(train_df)
    margins = []
    for target in classes:
        solution = solve_exact_svm(
            train_features @ train_features.T,
            np.where(train_df.target == target, 1.0, -1.0),
        )
        margins.append(
            standardize(samples, train_df) @ train_features.T @ solution.row_weights
            + solution.intercept
        )
    assert (classes[np.argmax(margins, axis=0)] == predictions.prediction).mean() > 0.97


def test_comparison_selects_most_accurate_algorithm(spark, any_tables):
    ranking = (
        training.compare_algorithms(spark, any_tables)
        .toPandas()
        .set_index("algorithm")
        .sort_index()
    )
    samples = filter_splittable_rows(
        load(any_tables, "samples").to_pandas().dropna(), "target"
    )
    assert list(ranking.index) == ["logistic_regression", "random_forest", "svm"]
    assert set(ranking.n_train + ranking.n_test) == {len(samples)}
    assert (
        list(ranking.accuracy) == list(ranking.n_correct / ranking.n_test)
        and ranking.accuracy.min() > 0.7
    )
    assert list(ranking.index[ranking.is_best]) == [ranking.accuracy.idxmax()]
    if ranking.n_test.min() >= 1000:
        assert (
            ranking.accuracy - samples.target.value_counts(normalize=True).max()
            >= [0.25, 0.35, 0.4]
        ).all()


def test_predictions_preserve_original_text_labels(spark, any_tables):
    predictions = training.train_text_label_classifier(spark, any_tables).toPandas()
    labels = (
        load(any_tables, "labelled_vectors").to_pandas().set_index("vector_id").label
    )
    assert list(predictions.label) == list(labels[predictions.vector_id])
    assert set(predictions.predicted_label) <= set(predictions.label)
    assert predictions.confidence.between(0, 1, inclusive="right").all()
    assert_stratified(predictions, "label")
    assert compute_accuracy_over_baseline(predictions, "label", "predicted_label") > 0.3


def test_retrain_from_csv_uses_complete_rows_of_valid_files(spark, tables):
    connection = connect(tables)
    queries = reference_queries()
    passed_file_ids = (
        connection.sql(queries["stream_gate_files"])
        .df()
        .query("outcome == 'passed'")
        .file_id
    )
    complete_df = connection.sql(queries["ingest_csv_files"]).df().dropna()
    expected_df = filter_splittable_rows(
        complete_df[complete_df.file_id.isin(passed_file_ids)], "target"
    )
    predictions = training.retrain_from_csv(spark, tables).toPandas()
    columns = ["file_id", "line_no", "target"]
    assert sorted(predictions[columns].to_numpy().tolist()) == sorted(
        expected_df[columns].to_numpy().tolist()
    )
    assert_stratified(predictions, "target")
    assert compute_accuracy_over_baseline(predictions) > 0.3


def test_retrained_forest_mostly_agrees_with_stored_model(spark, tables):
    new_responses, old_responses = (
        query(spark, tables).toPandas().set_index("request_id")
        for query in (training.train_then_serve, scoring.serve_predictions)
    )
    forests = (
        load(tables, "stored_models").to_pandas().query("algorithm == 'random_forest'")
    )
    requests = load(tables, "score_requests").to_pandas().drop_duplicates("request_id")
    request_ids = requests[
        requests.model_id == forests.sort_values("trained_at").model_id.iloc[-1]
    ].request_id
    assert sorted(new_responses.index) == sorted(requests.request_id)
    pd.testing.assert_series_equal(
        new_responses.status[request_ids], old_responses.status[request_ids]
    )
    assert (
        new_responses.prediction[request_ids].dropna()
        == old_responses.prediction[request_ids].dropna()
    ).mean() > 0.75


@pytest.mark.parametrize(
    ("targets", "n_predictions"), [([], 0), ([None, 1], 0), ([3, 3], 2)]
)
def test_training_with_fewer_than_two_classes(spark, tmp_path, targets, n_predictions):
    rows = [
        sample(index, 1, target, random.Random(index))
        for index, target in enumerate(targets)
    ]
    add_parquet_file(tmp_path, "samples", as_table("samples", rows))
    assert training.train_logistic_regression(spark, str(tmp_path)).collect() == []
    assert [
        row.prediction
        for row in training.train_linear_svm(spark, str(tmp_path)).collect()
    ] == [3] * n_predictions
