import csv
import gzip
import random
import re

import pytest

from tabprep.config import InputSchema
from tabprep.functions import cells
from tabprep.limits import BROADCAST_BYTES, TASK_ROWS
from tabprep.operators.deliveries import Deliveries
from tabprep.plans.ingestion import ingest, ingest_folder, read_folder
from tabprep.plans.loading import load_matrix
from tabprep.sources.csv import read_delivered_files
from tabprep.sources.tables import read_files_and_lines
from tabprep.sources.versions import current_version_folder
from tests.support import (
    as_table,
    assert_matches_sql,
    assert_same_rows,
    generate_random_texts,
    settings,
    stage_totals,
)


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [
        "x,y",
        *(
            "" if index % 7 == 0 else f"{index},{'9' * (index % 90)}"
            for index in range(300)
        ),
    ]
    (tmp_path / "one feed").mkdir()
    (tmp_path / "one feed" / "windows.csv").write_bytes(
        ("﻿" + "\r\n".join(lines)).encode()
    )
    (tmp_path / "one feed" / "empty.csv").touch()
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    (tmp_path / "notes.txt").write_text("not a delivery")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        files_df, lines_df = read_delivered_files(spark, str(tmp_path))

    by_name = {row.file_path.rsplit("/")[-1]: row for row in files_df.collect()}
    assert by_name.keys() == {"windows.csv", "empty.csv", "packed.csv.gz"}
    assert (
        by_name["windows.csv"].feed_id
        == by_name["empty.csv"].feed_id
        != by_name["packed.csv.gz"].feed_id
    )
    file_ids = [by_name[name].file_id for name in ("windows.csv", "packed.csv.gz")]
    assert_same_rows(
        lines_df.collect(),
        [(file_id, *line) for file_id in file_ids for line in enumerate(lines, 1)],
    )


def test_preserves_quoted_newlines_across_input_splits(
    spark, tmp_path, output, either_plan
):
    labels = sorted(generate_random_texts([*'"",\\\n\n\r a🔧', "\r\n"], 6) - {""})[::20]
    vectors = [
        {"vector_id": key, "features": [0.5], "label": label}
        for key, label in enumerate(labels)
    ]
    load_matrix(
        spark.createDataFrame(as_table("labelled_vectors", vectors)),
        1,
        str(tmp_path / "saved"),
    )
    task_conf = {TASK_ROWS.setting: str(max(200, TASK_ROWS.of(spark.range(0))))}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "900", **task_conf}):
        df = read_folder(
            spark,
            current_version_folder(spark, str(tmp_path / "saved")),
            ["target", "vector_id"],
            output,
        )
    assert_same_rows(
        df.collect(), [(label, str(key)) for key, label in enumerate(labels)]
    )


def test_keeps_rows_with_unbalanced_quotes_and_reports_every_file(
    spark, tmp_path, output
):
    # Synthetic files with malformed or edge-case CSV content.
    contents = {
        "stray": 'a,b\n5",1\n6",2\n',
        "open": 'b,a\n3,"x\n4,y',
        "old": 'a\r"p\rq"\rNA\r',
        "bare": "a",
        "no": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    df = read_folder(spark, str(tmp_path / "in"), ["a", "b"], output)
    assert_same_rows(
        df.collect(),
        [
            ('5"', "1"),
            ('6"', "2"),
            ('"x', "3"),
            ("y", "4"),
            ("p\rq", None),
            (None, None),
        ],
    )
    files_df = spark.read.parquet(
        f"{current_version_folder(spark, output)}/files"
    ).select("status", "n_rows")
    assert_same_rows(
        files_df.collect(), [*[("readable", 2)] * 3, ("readable", 0), ("empty", 0)]
    )


@pytest.mark.parametrize("batch_lines", [1, 3])
def test_reassembles_multiline_records_across_arrow_batches(
    spark, tmp_path, batch_lines
):
    # Synthetic edge-case records. The last quoted field is unterminated.
    records = {1: "a,b", 2: '"\n\n\r\n\n\n\n\n",1', 10: '2,"x\n","\ry"', 13: '5",3'}
    records |= {14: '4,"open', 15: '""', 16: "", 17: "z"}
    for name in ("one", "two"):
        (tmp_path / f"{name}.csv").write_bytes("\n".join(records.values()).encode())
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    ):
        _, lines_df = read_delivered_files(spark, str(tmp_path))
    assert_same_rows(lines_df.drop("file_id").collect(), [*records.items()] * 2)


def test_does_not_shuffle_multiline_field_contents(spark, tmp_path, output):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    rng = random.Random(0)
    path = tmp_path / "texts.csv"
    rows = [
        (str(key), "".join(f"{rng.randbytes(100).hex()}\n" for _ in range(5)))
        for key in range(4_000)
    ]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("key", "text"), *rows])
    bytes_before = get_shuffle_write_bytes()
    with settings(
        spark,
        {
            BROADCAST_BYTES.setting: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            read_folder(spark, str(path), ["key", "text"], output).collect(), rows
        )
    assert get_shuffle_write_bytes() - bytes_before < path.stat().st_size / 10


def test_scans_long_multiline_fields_once(spark, tmp_path, output):
    rows = [(str(key), "\n".join(["line"] * 40)) for key in range(1_000)]
    path = tmp_path / "texts.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("key", "text"), *rows])
    with stage_totals(spark, "inputRecords") as metrics:
        assert_same_rows(
            read_folder(spark, str(path), ["key", "text"], output).collect(), rows
        )
    assert 40_000 < metrics["inputRecords"] < 50_000


@pytest.mark.parametrize("batch_lines", [7, 10_000])
def test_matches_sequential_parser_on_random_quoting(spark, tmp_path, batch_lines):
    def iter_records(lines):
        start = 0
        for end, line in enumerate(lines):
            if not re.match(
                cells._UNCLOSED_QUOTE.replace(r"\z", r"\Z"), '"' * (end > start) + line
            ):
                yield start + 1, "\n".join(lines[start : end + 1])
                start = end + 1
        yield from enumerate(lines[start:], start + 1)

    # Synthetic malformed files.
    rng = random.Random(0)
    line_pool = sorted(generate_random_texts('"",a', 4))
    files = [["a", *rng.choices(line_pool, k=150), "z"] for _ in range(12)]
    for index, lines in enumerate(files):
        (tmp_path / f"{index}.csv").write_text("\n".join(lines))
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400", **batch_conf}):
        _, lines = read_delivered_files(spark, str(tmp_path))
    assert_same_rows(
        lines.drop("file_id").collect(),
        [row for file_lines in files for row in iter_records(file_lines)],
    )


def test_file_report_counts_match_rows_read(spark, tmp_path, output):
    # Synthetic files with blank lines, empty and duplicate rows, and an extra field.
    contents = {
        "gaps": '\n \na,b\n\n1,"x\n\ny"\n1,"x\n\ny"\n,\n \n',
        "surplus": 'a\n"x\ny"\n"1",2\n',
        "blank": "\n\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    df = read_folder(spark, str(tmp_path / "in"), ["a", "b"], output)
    assert_same_rows(df.collect(), [*[("1", "x\n\ny")] * 2, (None, None)])
    files_df = spark.read.parquet(
        f"{current_version_folder(spark, output)}/files"
    ).select("status", "n_rows")
    assert_same_rows(
        files_df.collect(), [("readable", 3), ("malformed", 0), ("empty", 0)]
    )


def test_ingest_folder_resolves_columns_by_name_and_is_idempotent(spark, tmp_path):
    # The invalid rows are synthetic test data.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'y,note,"x"\n2.0,"a, b",1.5\n1,,NA\n1,,oops\n0.5,,1\n1,2,3,4\n'
    )
    (tmp_path / "in" / "b.csv").write_text("x\n7\n")
    for _ in range(2):
        df, quarantine_df = ingest_folder(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), InputSchema(("x",), "y")
        )
    assert_same_rows(df.drop("file_id").collect(), [(2, 1.5, 2), (3, None, 1)])
    assert_same_rows(
        quarantine_df.drop("file_id").collect(),
        [
            (2, "missing_column", "y", "7"),
            (4, "not_a_number", "x", "1,,oops"),
            (5, "bad_target", "y", "0.5,,1"),
            (6, "too_many_fields", None, "1,2,3,4"),
        ],
    )


def test_quarantines_rejected_rows(spark, odd, output):
    ingested = ingest(Deliveries.read(*read_files_and_lines(spark, odd)), output)
    assert_matches_sql(ingested.quarantine, "csv_quarantine", odd)


def test_raises_on_missing_input_path(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        ingest_folder(spark, str(tmp_path / "absent"), output)
