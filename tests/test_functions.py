"""Fuzz SQL parsing expressions against Python's parsers using thousands of synthetic and malformed inputs."""

import csv
import io
import json
import math
import random
import re
from datetime import datetime
from decimal import Decimal

from tabprep.functions import cells
from tabprep.functions.documents import is_json_object
from tabprep.functions.sql import double, text
from tabprep.functions.values import hour_start, minute_start
from tabprep.operators.requests import parse_requests
from tabprep.sources.tables import create_small_table
from tests.support import generate_random_texts, settings


def make_text_df(spark, texts):
    rows = [{"id": index, "text": value} for index, value in enumerate(texts)]
    return create_small_table(spark, rows, "id int, text string")


def evaluate(spark, texts, expression):
    return dict(make_text_df(spark, texts).selectExpr("text", expression).collect())


CELLS = generate_random_texts(
    [
        "0",
        "0",
        "1",
        "5",
        "18",
        ".",
        "e",
        "E",
        "-",
        "+",
        " ",
        "f",
        "/",
        "NA",
        "0" * 40,
        str(2**63),
    ],
    5,
)
CELLS |= {
    "1" + "0" * 45 + "e-45",
    "0." + "0" * 45 + "1e46",
    f"{2**63 - 1}.0",
    f"{2**53 + 1}.0",
    "0." + "9" * 30,
}


def number(cell):
    is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell)
    return float(cell) if is_decimal and math.isfinite(float(cell)) else math.nan


def test_parses_numbers(spark):
    parsed = evaluate(
        spark, CELLS, cells.parse_number_or_nan("text", cells.is_plain("text"))
    )
    expected = {
        cell: None if cell in cells.MISSING_TOKENS else number(cell) for cell in CELLS
    }
    assert [cell for cell in CELLS if repr(parsed[cell]) != repr(expected[cell])] == []


def test_parses_exact_integers(spark):
    def expected_integer(cell):
        if number(cell) == 0:
            return 0 if Decimal(re.split("[eE]", cell)[0]) == 0 else None
        return (
            int(Decimal(cell))
            if int(Decimal(cell)) == Decimal(cell) and -(2**63) <= Decimal(cell) < 2**63
            else None
        )

    numeric_cells = [cell for cell in CELLS if not math.isnan(number(cell))]
    parsed = evaluate(
        spark, numeric_cells, cells.parse_exact_integer("text", "double(text)")
    )
    assert [
        cell for cell in numeric_cells if parsed[cell] != expected_integer(cell)
    ] == []


def test_parses_quoted_csv_fields(spark):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue()

    rows = {
        to_csv_line(row): row
        for row in (raw.split("|") for raw in generate_random_texts('||,"" aé\\', 9))
    }
    assert evaluate(spark, rows, cells.fields("text", quoting=True)) == rows
    assert evaluate(spark, rows, cells.count_fields("text", quoting=True)) == {
        line: len(rows[line]) for line in rows
    }


def generate_malformed_bodies():
    rng = random.Random(0)
    body = '{"note": {"a": "]"}, "features": [1.5, "-2", 3e1]}'
    tokens = [
        *"{}[],:\"'\\ \n\t0.-+e",
        "",
        "",
        "NaN",
        "null",
        "true",
        "//",
        '"x": 1,',
        "[]",
        "{}",
        ", {}",
        "]}",
    ]
    spans = (
        (rng.randint(0, len(body)), rng.choice([0, 0, 1, 1, 2, 3, 99]))
        for _ in range(20_000)
    )
    return sorted(
        {
            body[:start] + rng.choice(tokens) + body[start + length :]
            for start, length in spans
        }
    )


def parse_strict_json_object(body):
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_is_json_object_matches_strict_parser(spark):
    results = evaluate(
        spark, generate_malformed_bodies(), is_json_object("text", allow_nan=False)
    )
    assert [
        body
        for body, is_valid in results.items()
        if is_valid != (parse_strict_json_object(body) is not None)
    ] == []


def test_is_json_object_resists_sentinel_injection_and_allows_only_nan_extension(spark):
    # Synthetic adversarial request bodies.
    expected = {
        '{"schema_valid":true},{"end of document":true}] junk': False,
        '{"a":1},{"end of document":"0"}]': False,
        '{"a": 1, "end of document": true}': True,
        '{"a": [NaN, "NaN"], "NaN":NaN}': True,
        **{
            f'{{"a": {token}}}': False
            for token in ("Infinity", "-Infinity", "+INF", "-NaN", "1NaN", '"\\NaN"')
        },
    }
    assert (
        evaluate(spark, list(expected), is_json_object("text", allow_nan=True))
        == expected
    )


def test_parses_request_bodies(spark):
    def expected_features(body):
        raw_features = (parse_strict_json_object(body) or {}).get("features")
        values = (
            [number(str(element)) for element in raw_features]
            if isinstance(raw_features, list)
            else [math.nan]
        )
        return None if any(map(math.isnan, values)) else values

    bodies = generate_malformed_bodies()
    columns = ["id AS request_id", "0 AS received_at", "1L AS model_id", "text AS body"]
    requests_df = make_text_df(spark, bodies).selectExpr(*columns)
    parsed = {
        bodies[row.request_id]: row for row in parse_requests(requests_df, {}).collect()
    }
    actual = {
        body: None if row.status == "bad_body" else row.features
        for body, row in parsed.items()
    }
    assert [body for body in bodies if actual[body] != expected_features(body)] == []


def test_sql_literals_round_trip(spark):
    texts = ["it's", "\\", "\\'", "${spark.app.name}", "a\nb", "%_", None]
    numbers = [0.1, -5e-324, 1.7e308, -math.inf]
    assert list(
        spark.range(1).selectExpr(*map(text, texts), *map(double, numbers)).first()
    ) == [*texts, *numbers]


def test_hour_and_minute_truncation_ignores_session_time_zone(spark):
    dst_gap_timestamp = "timestamp_ntz'2025-03-30 02:30:59.9'"
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        truncated_df = spark.range(1).selectExpr(
            hour_start(dst_gap_timestamp), minute_start(dst_gap_timestamp)
        )
        assert tuple(truncated_df.first()) == (
            datetime(2025, 3, 30, 2),
            datetime(2025, 3, 30, 2, 30),
        )
