"""Helpers for writing small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import random
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.queries.sql import reference_queries
from tabprep.session import session_settings
from tabprep.sources.tables import SCHEMAS

settings = session_settings


def as_table(table_name, rows):
    """Convert row dictionaries to an Arrow table with the declared schema of ``table_name``."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def add_parquet_file(folder, table_name, table):
    """Append one Parquet part file to ``table_name``."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")


def deliver_file(path, text, minute):
    """Write a file and set its modification time to simulate arrival at the given minute."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (0, 1_700_000_000 + 60 * minute))


def add_deliveries(folder, deliveries):
    """Append (file_id, feed_id, arrived_at, text) records to the csv_files and csv_lines tables."""
    files = [
        {"file_id": file_id, "feed_id": feed_id, "arrived_at": ts, "file_path": ""}
        for file_id, feed_id, ts, _ in deliveries
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, _, _, text in deliveries
        for line_no, line in enumerate(text.splitlines())
    ]
    add_parquet_file(folder, "csv_files", as_table("csv_files", files))
    add_parquet_file(folder, "csv_lines", as_table("csv_lines", lines))


def load(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet")


def connect(folder):
    """Return a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Fields other than floats and lists must identify each row."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [repr(v) for v in row if not isinstance(v, (float, list))],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query_name, folder):
    """Assert that a DataFrame matches the result of the reference SQL for ``query_name``."""
    expected = connect(folder).sql(reference_queries()[query_name])
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


@contextmanager
def stage_totals(spark, *counters):
    """Yield a dictionary that is populated on exit with the given Spark metrics, summed over the block's stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    totals.update(
        {name: sum(getattr(stage, name)() for stage in stages) for name in counters}
    )


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    ]


def fail(*arguments, **options):
    """Raise InterruptedError to simulate a job being interrupted during the patched step."""
    raise InterruptedError


def filter_splittable_rows(pdf, target_col):
    """Return the rows of a pandas DataFrame whose target is non-null and occurs at least twice."""
    return pdf[pdf[target_col].notna() & pdf.duplicated(target_col, keep=False)]


def assert_stratified(pdf, target_col):
    """Assert that the test set is 20% of a pandas DataFrame, rounded up, and stratified to within one row per class."""
    is_test = pdf.split == "test"
    assert is_test.sum() == math.ceil(len(pdf) / 5) and set(pdf.split[~is_test]) == {
        "train"
    }
    by_class = is_test.groupby(pdf[target_col])
    assert (by_class.sum() - by_class.size() * is_test.mean()).abs().max() < 1


def generate_random_texts(fragments, max_fragments):
    """Generate up to 20,000 distinct strings, each joining at most ``max_fragments`` random fragments."""
    rng = random.Random(0)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(20_000)
    }
