"""Test the preparation of files without a declared schema against a pandas reference implementation."""

import math

import numpy as np
import pandas as pd
import pytest

from tabprep.config import ModelSettings
from tabprep.functions.cells import MISSING_TOKENS
from tabprep.plans.training import fit
from tabprep.plans.undeclared import load_prepared_file, prepare_folder
from tabprep.queries.deliveries import prepare_undeclared_csv
from tabprep.queries.sql import reference_queries
from tabprep.sources.versions import current_version_folder
from tests.support import (
    assert_same_rows,
    assert_stratified,
    connect,
    deliver_file,
    load,
    filter_splittable_rows,
)


def get_preparable_files(folder):
    """Yield (file ID, (valid rows indexed by line number, whether the target is text)) per preparable file."""
    lines = (
        load(folder, "csv_lines")
        .to_pandas()
        .drop_duplicates()
        .dropna()
        .sort_values("line_no")
    )
    lines = dict(list(lines[lines.line.str.strip(" ") != ""].groupby("file_id")))
    for file_id, columns in (
        connect(folder)
        .sql(reference_queries()["csv_infer_types"])
        .df()
        .groupby("file_id")
    ):
        dtypes = dict(
            columns.sort_values("field_index")[["column_name", "dtype"]].to_numpy()
        )
        if (
            "target" not in dtypes
            or len(dtypes) < 2
            or "object" in {**dtypes, "target": ""}.values()
        ):
            continue
        header, *records = (line.split(",") for line in lines[file_id].line)
        df = pd.DataFrame(records, lines[file_id].line_no[1:]).reindex(
            columns=list(map(header.index, dtypes))
        )
        df = df.set_axis(list(dtypes), axis=1).mask(
            lambda frame: frame.isin(MISSING_TOKENS)
        )
        valid_df = filter_splittable_rows(
            df.astype(
                {name: float for name, dtype in dtypes.items() if dtype != "object"}
            ),
            "target",
        )
        if 0 < valid_df.target.nunique() <= math.ceil(len(valid_df) / 5):
            yield file_id, (valid_df, dtypes["target"] == "object")


def test_each_file_is_split_encoded_and_scaled_independently(spark, any_tables):
    prepared_df = prepare_undeclared_csv(spark, any_tables).toPandas()
    expected = dict(get_preparable_files(any_tables))
    assert set(prepared_df.file_id) == expected.keys()
    for file_id, actual_df in prepared_df.sort_values("line_no").groupby("file_id"):
        expected_df, has_text_target = expected[file_id]
        assert list(actual_df.line_no) == list(expected_df.index)
        assert list(actual_df.label) == (
            list(expected_df.target) if has_text_target else [None] * len(expected_df)
        )
        assert list(actual_df.target) == list(
            np.unique(expected_df.target, return_inverse=True)[1]
            if has_text_target
            else expected_df.target
        )
        assert_stratified(actual_df, "target")
        features = expected_df.drop(columns="target")
        train_features = features[actual_df.split.to_numpy() == "train"]
        scaled = (features - train_features.mean()) / train_features.std(ddof=0).mask(
            train_features.nunique() == 1, 1
        )
        assert {tuple(names) for names in actual_df.feature_names} == {
            tuple(features.columns)
        }
        np.testing.assert_allclose(
            np.stack(actual_df.features), scaled, rtol=1e-7, atol=1e-7
        )


def test_rejected_files_are_reported_and_prepared_file_is_trainable(
    spark, tmp_path, output
):
    data_lines = [f"{'large' if size > 9 else 'Small'},{size},7" for size in range(20)]
    file_contents = {
        "text": "\n".join(
            ["target,the size,stuck", *data_lines, "NA,1,7", "lonely,2,7"]
        ),
        "numbers": "x,target\n1,2\n,2.0\n3, 2e0",
        "no_target": "x\n1",
        "no_features": "target\n1\n1",
        "feature_not_numeric": "x,target\na,1\n2,1",
        "too_many_classes": "x,target\n1,1\n1,1\n2,2\n2,2",
        "no_class": "x,target\n1,1",
        "empty": "",
    }
    for name, text in file_contents.items():
        deliver_file(tmp_path / "in" / f"{name}.csv", text, minute=0)
    assert prepare_folder(spark, str(tmp_path / "in"), output).count() == 23

    folder = current_version_folder(spark, output)
    files = {
        row.file_path.split("/")[-1][:-4]: row
        for row in spark.read.parquet(f"{folder}/files").collect()
    }
    rejection_reasons = {name: row.refusal for name, row in files.items()}
    assert rejection_reasons == {
        **{name: name for name in file_contents},
        "text": None,
        "numbers": None,
    }
    text_file_id = files["text"].file_id
    label_maps = spark.read.parquet(f"{folder}/label_maps").collect()
    assert_same_rows(
        label_maps, [(text_file_id, "Small", 0), (text_file_id, "large", 1)]
    )
    assert sorted(pd.read_parquet(f"{folder}/set_aside").reason) == [
        "no_target",
        *["only_row_of_its_class"] * 2,
    ]

    model = fit(
        load_prepared_file(spark, output, text_file_id),
        ModelSettings(algorithm="logistic_regression"),
    ).model
    assert (model.labels, model.feature_names) == (
        ("Small", "large"),
        ("the size", "stuck"),
    )
    with pytest.raises(ValueError, match="refused"):
        load_prepared_file(spark, output, files["empty"].file_id)
