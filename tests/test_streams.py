"""Test that streaming jobs match their batch results across micro-batches, restarts, crashes and replays."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tabprep.config import Config, ForestSettings, ModelSettings
from tabprep.models.store import load_models, load_scalers
from tabprep.operators.lookup import Lookup
from tabprep.queries.streams import stream_retrain
from tabprep.sources.tables import DATA_COLUMNS, read_rules, read_table, stream_table
from tabprep.sources.versions import current_version_folder, get_latest_version_number
from tabprep.streaming import runner
from tabprep.streaming.retraining import Retrainer
from tabprep.streaming.serving import DriftAlerts, MinuteMetrics, RequestScorer
from tabprep.streaming.validation import (
    FileGate,
    RunningProfile,
    RunValidator,
    _build_pushdown_filter,
)
from tests.odd_tables import sample
from tests.support import (
    add_deliveries,
    add_parquet_file,
    as_table,
    assert_matches_sql,
    assert_stratified,
    read_json_lines,
    load,
)

# Query name -> (source table, job class, factory for the job's extra constructor arguments).
JOBS = {
    "stream_gate_files": (
        "csv_files",
        FileGate,
        lambda *args: [read_rules(*args), partial(read_table, *args, "csv_lines")],
    ),
    "stream_validate_runs": (
        "samples",
        RunValidator,
        lambda *args: [DATA_COLUMNS, read_rules(*args)],
    ),
    "stream_running_profile": ("samples", RunningProfile, lambda *args: [DATA_COLUMNS]),
    "stream_score_requests": (
        "score_requests",
        RequestScorer,
        lambda *args: [load_models(*args)],
    ),
    "stream_request_metrics": ("access_log", MinuteMetrics, lambda *args: []),
    "stream_drift_alerts": (
        "score_requests",
        DriftAlerts,
        lambda *args: [load_scalers(*args)],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, odd, tmp_path, output, monkeypatch, name
):
    table_name, job_class, get_job_args = JOBS[name]
    rows = load(odd, table_name)
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(rows.num_rows), 3
    )
    original_start = runner.start

    def append_and_run(row_indices):
        add_parquet_file(tmp_path, table_name, rows.take(row_indices))
        job = job_class(spark, output, *get_job_args(spark, odd))
        job.start(
            stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
        ).awaitTermination()
        return job

    def start_and_crash(stream, on_batch, *options):
        """Start a query that fails after writing a batch but before Spark commits it, forcing a replay."""

        def process_and_crash(batch, batch_id):
            on_batch(batch, batch_id)
            raise InterruptedError

        return original_start(stream, process_and_crash, *options)

    append_and_run(batch_indices[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(runner, "start", start_and_crash)
        append_and_run(batch_indices[1])
    assert_matches_sql(append_and_run(batch_indices[2]).read(), name, odd)


def test_pushdown_filter_for_late_file_skips_intermediate_files(
    spark, tmp_path, output
):
    for file_id in range(6):
        add_deliveries(tmp_path, [(file_id, 1, None, "target\n0\n1")])
    files, lines = (
        read_table(spark, str(tmp_path), name) for name in ("csv_files", "csv_lines")
    )
    filtered_lines = lines.where(
        _build_pushdown_filter(
            Lookup(files.where("file_id IN (0, 5)"), ["file_id"], n_files="count(1)")
        )
    )
    assert len(filtered_lines.collect()) == 6
    scan = filtered_lines._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 6


def test_served_forest_is_trained_on_latest_trainable_run(spark, tables):
    def is_trainable(run):
        class_sizes = run.target.value_counts()
        return 2 <= len(class_sizes) <= np.ceil(len(run) / 5) and class_sizes.min() > 1

    runs = (
        load(tables, "samples")
        .to_pandas()
        .dropna()
        .groupby("run_id")
        .filter(is_trainable)
    )
    predictions = stream_retrain(spark, tables).toPandas()
    assert sorted(predictions.sample_id) == sorted(
        runs[runs.run_id == runs.run_id.max()].sample_id
    )
    assert set(predictions.run_id) == {runs.run_id.max()}
    assert_stratified(predictions, "target")
    accuracy = (
        (predictions.target == predictions.prediction).groupby(predictions.split).mean()
    )
    assert accuracy["train"] > 0.85 and accuracy["test"] > 0.55


def test_late_rows_can_make_run_trainable_or_untrainable(spark, tmp_path, output):
    config = Config(
        model=ModelSettings(random_forest=ForestSettings(n_estimators=1, max_depth=2))
    )
    rng = random.Random(0)
    sample_ids = iter(range(1000))

    def append_and_retrain(run_id, targets, drop_columns=()):
        rows = [sample(next(sample_ids), run_id, target, rng) for target in targets]
        add_parquet_file(
            tmp_path, "samples", as_table("samples", rows).drop_columns(drop_columns)
        )
        job = Retrainer(spark, output, config)
        job.start(stream_table(spark, str(tmp_path), "samples")).awaitTermination()
        predictions = job.read().toPandas()
        return (
            get_latest_version_number(spark, job.served),
            set(predictions.run_id),
            len(predictions),
        )

    assert append_and_retrain(1, [0] * 5) == (0, set(), 0)
    assert append_and_retrain(1, [1] * 5) == (1, {1}, 10)
    assert append_and_retrain(2, [0, 1] * 6) == (2, {2}, 12)
    [report] = read_json_lines(
        f"{current_version_folder(spark, f'{output}/validation')}/reports"
    )
    evaluation_folder = current_version_folder(
        spark, f"{current_version_folder(spark, f'{output}/served')}/evaluation"
    )
    assert (report["run_id"], "drift_analysis" in report) == (2, True)
    assert [
        metrics["n_scored"]
        for metrics in read_json_lines(f"{evaluation_folder}/metrics")
    ] == [3]
    assert append_and_retrain(3, [None] * 3) == (2, {2}, 12)
    assert append_and_retrain(2, [4]) == (3, {1}, 10)
    with pytest.raises(StreamingQueryException, match="lacks the columns feature_3"):
        append_and_retrain(4, [0, 1] * 6, drop_columns=["feature_3"])
    assert get_latest_version_number(spark, f"{output}/served") == 3
