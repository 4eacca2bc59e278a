"""Test that task failures and retries do not affect results or observed row counts."""

import pytest
from pyspark import TaskContext

from tabprep.models.store import load_models
from tabprep.operators.deliveries import Deliveries
from tabprep.plans.ingestion import ingest
from tabprep.plans.preparation import prepare
from tabprep.plans.serving import serve
from tabprep.sources.storage import read_json
from tabprep.sources.tables import (
    FEATURES,
    read_files_and_lines,
    read_samples,
    read_table,
)
from tabprep.sources.versions import current_version_folder
from tests.support import assert_matches_sql, assert_same_rows


def inject_task_failure(df):
    """Make the first task attempt for partition 0 of each job fail after emitting all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_ingestion(spark, odd, output):
    files, lines = read_files_and_lines(spark, odd)
    assert_matches_sql(
        ingest(
            Deliveries.read(inject_task_failure(files), inject_task_failure(lines)),
            output,
        ).rows,
        "ingest_csv_files",
        odd,
    )


def test_preparation(spark, odd, output):
    samples = read_samples(spark, odd)
    baseline, retried = (
        prepare(df, ["sample_id"], output, FEATURES)
        for df in (samples, inject_task_failure(samples))
    )
    assert_same_rows(retried.rows.collect(), baseline.rows.collect())
    assert retried.summary["n_incomplete"] == baseline.summary["n_incomplete"] > 0
    assert retried.scaler.mean == pytest.approx(baseline.scaler.mean)


def test_serving(spark, odd, output):
    responses = serve(
        inject_task_failure(read_table(spark, odd, "score_requests")),
        load_models(spark, odd),
        output,
    )
    columns = ["request_id", "status", "prediction", "probability", "confidence"]
    assert_matches_sql(responses.select(columns), "serve_predictions", odd)
    assert (
        sum(
            read_json(
                spark, f"{current_version_folder(spark, output)}/counts.json"
            ).values()
        )
        == responses.count()
    )
