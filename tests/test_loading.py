import numpy as np
import pandas as pd
import pytest

from tabprep.config import GeneratorSettings
from tabprep.plans import loading
from tabprep.queries.deliveries import generate_raw_dataset
from tabprep.sources import synthetic
from tabprep.sources.csv import read_csv, write_csv
from tabprep.sources.tables import FEATURES, read_table
from tabprep.sources.versions import current_version_folder, get_latest_version_number
from tests.support import as_table, assert_same_rows, generate_random_texts, load


def test_generated_rows_are_balanced_distinct_and_learnable(spark, tables):
    pdf = generate_raw_dataset(spark, tables).toPandas()
    features = pdf[FEATURES].to_numpy()
    assert sorted(pdf.row_no) == list(range(load(tables, "samples").num_rows))
    assert np.isfinite(features).all() and len(np.unique(features, axis=0)) == len(pdf)
    assert np.abs(np.bincount(pdf.target) - len(pdf) / 3).max() < 1
    assert np.linalg.matrix_rank(features) == 15
    centroids = pdf.groupby("target")[FEATURES].mean().to_numpy()
    assert (
        np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
        == pdf.target
    ).mean() > 0.6


def test_generated_rows_depend_only_on_seed(spark, monkeypatch):
    def generate_rows(seed):
        return synthetic.generate_classification_data(
            spark, GeneratorSettings(200, 7, 4, 1, 5, seed)
        ).collect()

    baseline = generate_rows(1)
    monkeypatch.setattr(synthetic, "_TASK_ROWS", 3)
    assert generate_rows(1) == baseline != generate_rows(2)
    assert np.linalg.matrix_rank(np.array(baseline)[:, 1:-1]) == 6


def test_saved_csv_has_no_duplicates_or_data_loss_after_rerun(spark, output):
    loading.generate(spark, output, GeneratorSettings(n_samples=50))
    df = loading.generate(spark, output, GeneratorSettings(n_samples=30)).drop("row_no")
    version_dir = current_version_folder(spark, output)
    assert sorted(read_csv(spark, f"{version_dir}/raw", df.schema).collect()) == sorted(
        df.collect()
    )
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/quality").collect(),
        [(target, 10, 0, 0) for target in range(3)],
    )


def test_arbitrary_labels_and_numbers_round_trip_through_csv(spark, output):
    labels = sorted(
        generate_random_texts(
            [*'"",\\\n\r\t #\0a\'\ufeff\u2028\x85🔧', "NA", "null"], 5
        )
        - {""}
    )
    numbers = (
        np.random.default_rng(0)
        .integers(2**63 - 2**52, size=len(labels))
        .view(float)
        .tolist()
    )
    rows = list(zip(range(len(labels)), numbers, labels))
    vectors = as_table(
        "labelled_vectors",
        [{"vector_id": i, "features": [x], "label": label} for i, x, label in rows],
    )
    assert set(
        map(
            tuple,
            loading.load_matrix(spark.createDataFrame(vectors), 1, output).collect(),
        )
    ) == set(rows)


def test_load_matrix_reports_quality_and_quarantines_malformed_vectors(
    spark, odd, output
):
    loading.load_matrix(read_table(spark, odd, "labelled_vectors"), 8, output)
    version_dir = current_version_folder(spark, output)
    quality = pd.read_parquet(f"{version_dir}/quality")
    assert len(pd.read_parquet(f"{version_dir}/set_aside")) == 4
    assert (quality.n_duplicates.sum(), quality.n_missing.sum()) == (1, 15)


@pytest.mark.parametrize(
    "write", [lambda df, path: None, lambda df, path: write_csv(df.limit(3), path)]
)
def test_raises_on_missing_or_incomplete_output(spark, output, monkeypatch, write):
    monkeypatch.setattr(loading, "write_csv", write)
    with pytest.raises(OSError):
        loading.generate(spark, output, GeneratorSettings(n_samples=9))
    assert get_latest_version_number(spark, output) == 0
