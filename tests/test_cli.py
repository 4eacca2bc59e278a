import json

import pytest

from tabprep.cli import main
from tabprep.models.store import load_current_model
from tabprep.sources.versions import current_version_folder
from tests.support import read_json_lines


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each ``@name`` argument to ``tmp_path/name``."""

    def run_command(command, **config):
        (tmp_path / "config.json").write_text(json.dumps(config))
        return main(
            [
                *command.replace("@", f"{tmp_path}/").split(),
                "--config",
                str(tmp_path / "config.json"),
            ]
        )

    return run_command


def test_stage_commands_run_end_to_end(spark, run, tmp_path, odd):
    commands = [
        "generate @raw",
        "validate @raw @validated",
        "gate @validated",
        "ingest @raw @ingested",
        "prepare @ingested @prepared",
        "train @prepared @model",
        "evaluate @prepared @model @evaluation",
        f"serve {odd} @served --model @model",
        f"score {odd}/samples.parquet sample_id @model @scored",
    ]
    for command in commands:
        assert (
            run(
                command,
                n_samples=500,
                expected_columns=["target"],
                algorithm="logistic_regression",
            )
            == 0
        )
    [metrics] = read_json_lines(
        f"{current_version_folder(spark, f'{tmp_path}/evaluation')}/metrics"
    )
    assert metrics["n_scored"] == 100 and metrics["accuracy"] > 0.7


@pytest.mark.parametrize(
    "declared", [{"numeric_features": ["the size"], "target_type": "text"}, {}]
)
def test_retrain_label_encodes_text_target(spark, run, tmp_path, declared):
    lines = [f"{size},{'large' if size > 20 else 'small'}" for size in range(40)]
    (tmp_path / "data.csv").write_text("\n".join(["the size,kind", *lines, "3,NA"]))
    column_config = {"target_column": "kind", **declared}
    assert (
        run(
            "retrain @data.csv @chain",
            **column_config,
            algorithm="logistic_regression",
            retries=0,
        )
        == 0
    )
    assert load_current_model(
        spark, current_version_folder(spark, f"{tmp_path}/chain/model")
    ).labels == ("large", "small")


def test_exits_nonzero_on_failed_validation_gate_or_missing_input(run, tmp_path):
    (tmp_path / "data.csv").write_text("x\n1\n")
    assert run("validate @data.csv @validated", expected_columns=["y"]) == 0
    assert run("gate @validated") == 1
    assert run("retrain @absent @chain") == 1


def test_runs_queries_and_streams_by_name(spark, run, tmp_path, odd):
    assert run(f"query check_row_bounds {odd} --output @bounds") == 0
    assert (
        spark.read.parquet(current_version_folder(spark, f"{tmp_path}/bounds")).count()
        == 8
    )
    assert run(f"stream metrics {odd} @metrics") == 0
    with pytest.raises(SystemExit, match="is not one of"):
        run(f"query unknown {odd}")
