import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabprep.limits import MAX_MODELS
from tabprep.models.estimators import LinearClassifier
from tabprep.models.store import Model, load_models
from tabprep.operators import scoring
from tabprep.operators.requests import score_requests
from tabprep.operators.scaler import Scaler
from tabprep.plans.evaluation import evaluate_models
from tabprep.plans.serving import score_table, serve
from tabprep.sources.tables import read_samples, read_table
from tabprep.sources.versions import current_version_folder
from tests.support import (
    add_parquet_file,
    as_table,
    assert_matches_sql,
    read_json_lines,
    load,
    settings,
)


def test_rejected_requests_include_reason_and_are_counted(spark, odd, output):
    requests = read_table(spark, odd, "score_requests")
    serve(requests, load_models(spark, odd), output)
    folder = Path(current_version_folder(spark, output))
    answered, refused = (
        pd.read_parquet(folder / f"responses/outcome={name}")
        for name in ("answered", "refused")
    )
    assert json.loads((folder / "counts.json").read_text()) == {
        "n_answered": len(answered),
        "n_refused": len(refused),
    }
    assert len(answered) + len(refused) == requests.distinct().count()
    assert set(refused.status) == {"bad_body", "no_model", "wrong_length"}
    assert list(
        refused.query("model_id == 1 and received_length == 3000").expected_length
    ) == [3]


def test_extreme_doubles_produce_valid_probabilities(spark, odd, output):
    body = json.dumps({"features": [1.7e308, -1.7e308] * 10})
    request = read_table(spark, odd, "score_requests").selectExpr(
        "0L AS request_id", "received_at", "3L AS model_id", f"'{body}' AS body"
    )
    [response] = serve(request, load_models(spark, odd), output).collect()
    assert (response.status, sum(response.probability), response.confidence) == (
        "ok",
        1,
        1,
    )


def make_linear_model(model_id, algorithm="logistic_regression"):
    weights = np.array([[0.0, 0.0], [1.0, 3.0], [2.0, 0.0]])
    scaler = Scaler(("a", "b"), (1.0, -1.0), (0.5, 0.25))
    return Model(
        model_id,
        "m",
        algorithm,
        datetime(2025, 1, 1),
        (10, 11, 12),
        scaler,
        LinearClassifier(np.zeros(3), weights),
    )


def make_score_requests(spark, model_inputs):
    rows = [
        {
            "request_id": index,
            "model_id": model_id,
            "body": json.dumps({"features": features}),
        }
        for index, (model_id, features) in enumerate(model_inputs)
    ]
    return spark.createDataFrame(as_table("score_requests", rows))


@pytest.mark.parametrize("algorithm", ["logistic_regression", "svm"])
@pytest.mark.parametrize("inline_weights", [120, 0], ids=["inline", "arrow"])
def test_predictions_for_extreme_inputs_match_exact_arithmetic(
    spark, monkeypatch, algorithm, inline_weights
):
    monkeypatch.setattr(scoring, "MAX_INLINE_WEIGHTS", inline_weights)
    expected = {
        (1e300, 1e291): 12,
        (1e291, 1e300): 11,
        (1.7e308, 1.7e308): 11,
        (1e308, -1e308): 12,
        (-1e308, 0): 10,
    }
    requests = make_score_requests(spark, [(1, features) for features in expected])
    responses = sorted(
        score_requests(
            requests, [make_linear_model(1, algorithm)], ["prediction", "confidence"]
        ).collect()
    )
    assert [response.prediction for response in responses] == list(expected.values())
    assert {response.confidence for response in responses} == {
        None if algorithm == "svm" else 1
    }


def test_score_table_handles_extreme_values(spark, output):
    df = spark.createDataFrame(
        [(0, 1e308, 1e308), (1, 1e308, -1e308)], "id int, a double, b double"
    )
    scored = (
        score_table(df, "id", [make_linear_model(1)], output).orderBy("id").collect()
    )
    assert [row.probability for row in scored] == [[0, 1, 0], [0, 0, 1]]


def test_serving_large_catalog_loads_only_requested_models(spark, odd, tmp_path):
    [model_row] = [
        row for row in load(odd, "stored_models").to_pylist() if row["model_id"] == 1
    ]
    add_parquet_file(
        tmp_path,
        "stored_models",
        as_table(
            "stored_models", [{**model_row, "model_id": key} for key in range(90)]
        ),
    )
    requests = make_score_requests(
        spark, [(model_id, [1, 2, 3]) for model_id in [*range(65), 500]]
    )
    with settings(spark, {MAX_MODELS.setting: "70"}):
        models = load_models(spark, str(tmp_path), named_in=requests)
        with pytest.raises(ValueError, match="maxModels"):
            load_models(spark, str(tmp_path))
    responses = score_requests(requests, models).toPandas().sort_values("request_id")
    assert (
        list(responses.status) == ["ok"] * 65 + ["no_model"]
        and np.ptp(responses.confidence[:65]) < 1e-12
    )


def test_every_row_is_scored_or_reported(spark, odd, output):
    samples = read_samples(spark, odd)
    models = load_models(spark, odd)
    scored = [
        (row.model_id, row.sample_id)
        for row in score_table(samples, "sample_id", models, output).collect()
    ]
    unscored = spark.read.parquet(current_version_folder(spark, output)).collect()
    reported = [
        (model_id, row.sample_id) for row in unscored for model_id in row.model_ids
    ]
    assert all(row.missing_features for row in unscored)
    assert sorted(scored + reported) == sorted(
        (m.model_id, row.sample_id) for row in samples.collect() for m in models
    )


def test_evaluation_writes_all_reports(spark, odd, output):
    evaluate_models(read_samples(spark, odd), load_models(spark, odd), output)
    folder = current_version_folder(spark, output)
    columns = [
        "model_id",
        "entry",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
    ]
    assert_matches_sql(
        spark.read.json(f"{folder}/class_report").select(columns),
        "classification_report",
        odd,
    )
    scored_counts = (
        pd.read_parquet(f"{folder}/confusion").dropna().groupby("model_id").n_rows.sum()
    )
    assert {
        metrics["model_id"]: metrics["n_scored"]
        for metrics in read_json_lines(f"{folder}/metrics")
    } == dict(scored_counts)
