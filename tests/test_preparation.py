import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tabprep.config import PreparationSettings
from tabprep.plans.preparation import load_prepared, prepare, prepare_per_dataset
from tabprep.queries import preparation as queries
from tabprep.sources.tables import FEATURES, read_samples
from tabprep.sources.versions import current_version_folder
from tests.support import (
    assert_same_rows,
    assert_stratified,
    load,
    filter_splittable_rows,
)


def assert_standardized(prepared, raw):
    """Assert that features are standardized using training set statistics.

    ``raw`` holds the unscaled features of the prepared rows, in the same order.
    """
    train = raw[prepared.split.to_numpy() == "train"]
    expected = (raw - train.mean()) / train.std(ddof=0).where(
        train.min() != train.max(), 1
    )
    np.testing.assert_allclose(
        np.stack(prepared.features), expected, rtol=1e-9, atol=1e-9
    )


def test_split_is_identical_with_and_without_scaling(spark, any_tables):
    valid_pdf = filter_splittable_rows(
        load(any_tables, "samples").to_pandas(), "target"
    ).sort_values("sample_id")
    scaled = (
        queries.prepare_training_data(spark, any_tables)
        .toPandas()
        .sort_values("sample_id")
    )
    unscaled = (
        queries.prepare_unscaled(spark, any_tables).toPandas().sort_values("sample_id")
    )
    assert (list(scaled.sample_id), list(scaled.target)) == (
        list(valid_pdf.sample_id),
        list(valid_pdf.target),
    )
    assert_stratified(scaled, "target")
    assert_standardized(scaled, valid_pdf[FEATURES])
    assert list(unscaled.split) == list(scaled.split)
    np.testing.assert_array_equal(np.stack(unscaled.features), valid_pdf[FEATURES])


def test_prepared_feature_stats_match_pandas(spark, odd):
    features_by_split = (
        queries.prepare_training_data(spark, odd).toPandas().groupby("split").features
    )
    expected = [
        (
            split,
            name,
            int(values.count()),
            float(values.mean()),
            float(values.std(ddof=0)),
        )
        for split, features in features_by_split
        for name, values in pd.DataFrame(np.stack(features), columns=FEATURES).items()
    ]
    assert_same_rows(queries.prepared_feature_stats(spark, odd).collect(), expected)


def test_text_labels_are_encoded_in_code_point_order(spark, any_tables, either_plan):
    vectors = load(any_tables, "labelled_vectors").to_pandas()
    valid_pdf = filter_splittable_rows(
        vectors[vectors.features.str.len() == 8], "label"
    ).sort_values("vector_id")
    prepared = (
        queries.prepare_text_labels(spark, any_tables)
        .toPandas()
        .sort_values("vector_id")
    )
    assert (list(prepared.vector_id), list(prepared.label)) == (
        list(valid_pdf.vector_id),
        list(valid_pdf.label),
    )
    assert list(prepared.target) == [
        sorted(set(valid_pdf.label)).index(label) for label in valid_pdf.label
    ]
    assert_stratified(prepared, "target")
    assert_standardized(prepared, pd.DataFrame(np.stack(valid_pdf.features)))


def test_each_run_has_its_own_split_and_scaler(spark, odd, output):
    summary = prepare_per_dataset(
        read_samples(spark, odd), "run_id", ["sample_id"], FEATURES, output
    ).toPandas()
    version_dir = current_version_folder(spark, output)
    samples = load(odd, "samples").to_pandas().set_index("sample_id")
    output_pdf = pd.read_parquet(f"{version_dir}/rows")
    prepared_run_ids = set(summary.query("status == 'prepared'").run_id)
    assert (
        set(output_pdf.run_id)
        == set(pd.read_parquet(f"{version_dir}/scalers").run_id)
        == prepared_run_ids
        != set()
    )
    for _, run in output_pdf.groupby("run_id"):
        assert_stratified(run, "target")
        assert_standardized(run, samples.loc[run.sample_id, FEATURES])


@pytest.fixture
def table(spark):
    """Return a DataFrame whose column names collide with the preparation stage's own columns or need quoting."""
    features = ["double(id) AS split", "id % 3 AS `a.b`", "double(NULL) AS n_rows"]
    return spark.range(21).selectExpr(
        "id", *features, "CASE WHEN id < 16 THEN 0 WHEN id < 20 THEN 1 END AS target"
    )


def test_summary_reports_class_balance_and_feature_stats(spark, table, output):
    prepare(table, ["id"], output)
    prepared = load_prepared(spark, output)
    expected = {
        "n_set_aside": 1,
        "n_train": 16,
        "n_test": 4,
        "ratio": 0.25,
        "verdict": "moderately imbalanced",
    }
    assert expected.items() <= prepared.summary.items()
    assert (
        prepared.scaler.feature_names == ("split", "a.b", "n_rows")
        and prepared.scaler.mean[2] is None
    )

    pdf = prepared.rows.toPandas()
    for entry in (
        entry
        for entry in prepared.summary["feature_statistics"]
        if entry["feature_name"] == "split"
    ):
        split_pdf = pdf[pdf.split == entry["split"]]
        scaled = np.stack(split_pdf.features)[:, 0]
        reported = [
            entry[name]
            for name in ("mean_before", "std_before", "mean_after", "std_after")
        ]
        assert reported == pytest.approx(
            [split_pdf.id.mean(), split_pdf.id.std(), scaled.mean(), scaled.std()]
        )


def test_rerun_without_scaling_leaves_no_stale_scaler(spark, table, output):
    prepare(table, ["id"], output)
    assert (
        json.loads(
            Path(current_version_folder(spark, output), "scaler.json").read_text()
        )["feature_names"][1]
        == "a.b"
    )
    assert (
        prepare(
            table, ["id"], output, settings=PreparationSettings(scale_features=False)
        ).rows.count()
        == 20
    )
    assert not Path(current_version_folder(spark, output), "scaler.json").exists()


def test_runs_can_be_prepared_without_scaling(spark, table, output):
    settings = PreparationSettings(scale_features=False)
    [summary] = prepare_per_dataset(
        table.selectExpr("*", "1 AS day"), "day", ["id"], ["split"], output, settings
    ).collect()
    output_pdf = pd.read_parquet(f"{current_version_folder(spark, output)}/rows")
    assert (summary.n_train, summary.n_test) == (16, 4)
    assert list(np.concatenate(output_pdf.features)) == list(output_pdf.id)


def test_raises_on_missing_target_column_or_strict_mode_violation(table, output):
    with pytest.raises(ValueError, match="target column"):
        prepare(table.drop("target"), ["id"], output)
    with pytest.raises(ValueError, match="cannot all be split"):
        prepare(table, ["id"], output, settings=PreparationSettings(strict=True))
