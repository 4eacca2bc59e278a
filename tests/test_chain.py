from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest

from tabprep.config import ColumnRule, Config, ModelSettings, RetrySettings
from tabprep.models.store import load_current_model
from tabprep.operators.gate import GateClosed
from tabprep.plans.chain import Chain
from tabprep.plans.schedule import run_schedule
from tabprep.sources.csv import read_delivered_files
from tabprep.sources.tables import read_files_and_lines, read_rules
from tabprep.sources.versions import current_version_folder, get_latest_version_number
from tests.support import add_deliveries, deliver_file, read_json_lines

STAGES = ("validation", "accepted", "prepared", "model", "evaluation", "served")


@pytest.fixture
def config(spark, odd):
    model_settings = ModelSettings(algorithm="logistic_regression")
    return Config(
        rules=read_rules(spark, odd),
        model=model_settings,
        retry=RetrySettings(retry_delay_s=0),
    )


def get_stage_versions(spark, output):
    return [get_latest_version_number(spark, f"{output}/{stage}") for stage in STAGES]


def test_failed_stage_is_retried_twice_and_resumed_on_restart(
    spark, odd, output, config
):
    failing_run = Chain(*read_files_and_lines(spark, odd), output, config)
    failing_run.train = Mock(side_effect=InterruptedError)
    with pytest.raises(InterruptedError):
        failing_run.run()
    assert (failing_run.train.call_count, get_stage_versions(spark, output)) == (
        3,
        [1, 1, 1, 0, 0, 0],
    )

    predictions = (
        Chain(*read_files_and_lines(spark, odd), output, config).run().toPandas()
    )
    assert get_stage_versions(spark, output) == [1, 1, 1, 1, 1, 1]
    assert len(predictions) and not predictions.duplicated(["file_id", "line_no"]).any()


def test_pipeline_stops_when_all_files_fail_validation(spark, odd, output, config):
    config = replace(config, rules=(ColumnRule("absent everywhere", expected=True),))
    with pytest.raises(GateClosed):
        Chain(*read_files_and_lines(spark, odd), output, config).run()
    assert get_stage_versions(spark, output) == [1, 0, 0, 0, 0, 0]


def make_labelled_csv(shift, n_rows=20):
    return "\n".join(
        [
            "x,target",
            *(f"{index + shift},{2 * index // n_rows}" for index in range(n_rows)),
        ]
    )


def test_stage_output_is_reused_only_when_inputs_and_config_are_unchanged(
    spark, tmp_path, output, config
):
    config = replace(config, rules=(ColumnRule("x", expected=True),))

    def run_pipeline(config):
        Chain(
            *read_delivered_files(spark, str(tmp_path / "in")),
            output,
            config,
            quoting=True,
        ).run()
        return get_stage_versions(spark, output)

    deliver_file(tmp_path / "in" / "data.csv", make_labelled_csv(0), minute=1)
    assert run_pipeline(config) == run_pipeline(config) == [1, 1, 1, 1, 1, 1]
    assert run_pipeline(
        replace(config, model=replace(config.model, name="renamed"))
    ) == [1, 1, 1, 2, 2, 2]

    deliver_file(tmp_path / "in" / "data.csv", make_labelled_csv(1000), minute=2)
    assert run_pipeline(config) == [2, 2, 2, 3, 3, 3]
    [report] = read_json_lines(
        f"{current_version_folder(spark, f'{output}/validation')}/reports"
    )
    assert report["drift_analysis"]["column_drifts"] == {
        "x": pytest.approx(1000 / 9.5),
        "target": 0,
    }

    deliver_file(tmp_path / "in" / "data.csv", "y,target\n1,1\n", minute=3)
    with pytest.raises(GateClosed):
        run_pipeline(config)
    assert (
        load_current_model(
            spark, current_version_folder(spark, f"{output}/served")
        ).scaler.mean[0]
        > 1000
    )


def test_schedule_tracks_drift_across_runs_retains_served_model_and_is_idempotent(
    spark, tmp_path, output, config
):
    config = replace(config, rules=(ColumnRule("x", expected=True),), features=("x",))
    january, february, april, may = (datetime(2025, month, 1) for month in (1, 2, 4, 5))

    def run_and_collect():
        return sorted(
            run_schedule(
                *read_files_and_lines(spark, str(tmp_path)), output, config
            ).collect()
        )

    one_class_csv = "x,target\n50,1\n50,1\n50,2"
    invalid_csv = "y\n1"
    add_deliveries(
        tmp_path,
        [
            (1, 7, january, make_labelled_csv(0)),
            (2, 7, february, one_class_csv),
            (3, 8, april, invalid_csv),
        ],
    )
    initial_runs = run_and_collect()
    assert [(*row[:4], row.served_period) for row in initial_runs] == [
        (january, 1, 0, 20, january),
        (february, 1, 1, 2, january),
        (april, 0, 0, 0, january),
    ]
    assert (
        initial_runs[0].accuracy >= 0.75
        and initial_runs[1].accuracy is initial_runs[2].accuracy is None
    )
    assert (run_and_collect(), get_stage_versions(spark, output)) == (
        initial_runs,
        [3, 2, 2, 1, 1, 1],
    )

    # A late-arriving file updates the run for its own period and becomes the drift baseline for the next run.
    add_deliveries(
        tmp_path, [(4, 7, april, "x\n9.5"), (5, 7, may, make_labelled_csv(0))]
    )
    updated_runs = run_and_collect()
    assert updated_runs[:2] == initial_runs[:2]
    assert [(*row[:4], row.served_period) for row in updated_runs[2:]] == [
        (april, 1, 1, 0, january),
        (may, 1, 0, 20, may),
    ]
