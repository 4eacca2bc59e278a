import json
from dataclasses import replace
from pathlib import Path

import pytest

from tabprep.config import ColumnRule, Config

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "config.yaml")


def test_example_config_matches_defaults():
    pytest.importorskip("yaml")
    config = Config.from_files(EXAMPLE_CONFIG_PATH)
    assert replace(config, rules=()) == Config()
    assert config.rules[-1] == ColumnRule("target", True, "int64", True, 0, 2)


def test_accepts_nested_and_flat_settings():
    flat = {
        "expected_columns": ["a"],
        "drift_threshold": 0.3,
        "min_samples": 5,
        "test_size": 0.5,
    }
    nested = {
        "schema": {"expected_columns": ["a"]},
        "validation": {
            "drift_threshold": 0.3,
            "numeric_constraints": {"min_samples": 5},
        },
        "preprocessing": {"test_size": 0.5},
        "test_size": 0.9,
    }
    assert Config.from_dict(flat) == Config.from_dict(nested) != Config()


def test_parses_features_target_and_spark_type_names():
    schema = {
        "feature_types": {"numeric_features": ["x"], "target_column": "y"},
        "expected_dtypes": {"x": "double"},
    }
    config = Config.from_dict({"schema": schema})
    assert (config.features, config.preparation.target_column) == (("x",), "y")
    assert config.rules == (ColumnRule("x", expected_dtype="float64"),)


def test_merges_multiple_config_files(tmp_path):
    documents = [
        {"quality_checks": [{"name": "range_check", "enabled": False}]},
        {"model": {"algorithm": "svm"}},
    ]
    for index, document in enumerate(documents):
        (tmp_path / f"{index}.json").write_text(json.dumps(document))
    config = Config.from_files(*map(str, tmp_path.iterdir()))
    assert (config.validation.range_check, config.model.algorithm) == (False, "svm")


@pytest.mark.parametrize(
    "document",
    [
        {"test_size": 1},
        {"n_features": 3},
        {"model": {"algorithm": "boosting"}},
        {"model": {"hyperparameters": {"svm": {"kernel": "poly"}}}},
        {"quality_checks": [{"name": "uniqueness_check"}]},
    ],
)
def test_rejects_invalid_settings(document):
    with pytest.raises(ValueError):
        Config.from_dict(document)
