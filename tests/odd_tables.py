"""Small versions of all input tables, made up to be as awkward as their declared schemas allow.

The corrupt CSV lines and JSON bodies below are invented for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa

from tabprep.sources.tables import DATA_COLUMNS, FEATURES
from tests.support import add_parquet_file, as_table

START = datetime(2025, 3, 30, 0, 30)

LABELS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "NA",
    "10",
    "2",
    'q"q',
    "c,d",
    "b\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "\r",
    "#",
    "🔧",
    "ｓ",
]
LABELS += ["é", "é", "n\0l", "'${x}'", "w" * 2000]


def at(minutes):
    return START + timedelta(minutes=minutes)


def sample(sample_id, run_id, target, generator, **changes):
    """A row whose features lie around a point that depends on the class."""
    values = {
        name: round(
            generator.gauss((index - 4) * 3 + (target or 0) * (index % 3 - 1) * 2, 1),
            index % 4,
        )
        for index, name in enumerate(FEATURES)
    }
    return {
        "sample_id": sample_id,
        "run_id": run_id,
        "loaded_at": at(0),
        **values,
        "target": target,
        **changes,
    }


def samples():
    generator, rows = random.Random(1), []

    def add(run_id, targets, **changes):
        for target in targets:
            rows.append(sample(len(rows) - 5, run_id, target, generator, **changes))

    add(-7, [0, 1] * 5, feature_2=None, feature_3=0.0)
    add(1, [0] * 50 + [1] * 30 + [2] * 10)
    add(2, [1])
    add(3, [None] * 4, feature_5=nan)
    add(5, [0, 0, 1, 1, 2, 2], feature_6=0.1, feature_7=-0.0)
    add(8, [0] * 20 + [1, 1, 7, -1, -1], feature_7=0.0)
    add(9, [None], **dict.fromkeys(FEATURES))
    add(2**62 + 1, [0, 5] * 5)
    rows[20].update(feature_0=nan, feature_1=1e6, feature_10=-1e6)
    rows[-1].update(feature_0=None)
    rows[21].update(feature_4=0.0)
    copies = [
        {**rows[20], "feature_0": None},
        {**rows[21], "feature_4": -0.0, "run_id": 8},
        *[rows[22]] * 25,
        {**rows[22], "run_id": 8},
        {**rows[23], "feature_19": rows[23]["feature_19"] + 1e-12},
    ]
    return rows + [
        {**row, "sample_id": 2**60 + index} for index, row in enumerate(copies)
    ]


def labelled_vectors():
    generator = random.Random(2)
    vectors = [
        (
            [generator.gauss(index * (-1) ** place, 0.1) for place in range(7)] + [0.1],
            label,
        )
        for index, label in enumerate(LABELS)
        for _ in range(2 + index % 3)
    ]
    full = [1e-300, -0.0, 1e15 / 3, 0.1 + 0.2, 5.0, 6.0, 7.0, 0.1]
    vectors += [
        (None, "a"),
        ([], "a"),
        (full[:7], "a"),
        ([*full, 9.0], "a"),
        (full, None),
        (full, "once"),
    ]
    vectors += [([None, nan, *full[2:]], "A"), ([None] * 8, None), vectors[0]]
    return [
        {"vector_id": index, "features": row[0], "label": row[1]}
        for index, row in enumerate(vectors)
    ]


def column_rules():
    special = {
        "feature_0": {"required": True, "min_value": -13.0, "max_value": 2.0},
        "feature_1": {"max_value": 1.5},
        "feature_2": {"required": True, "expected_dtype": None},
        "feature_10": {"min_value": 1.5, "required": True},
        "target": {
            "expected_dtype": "int64",
            "required": True,
            "min_value": 0.0,
            "max_value": 2.0,
        },
        "it's": {
            "expected": False,
            "expected_dtype": "object",
            "required": True,
            "max_value": 0.0,
        },
    }
    plain = {"expected": True, "expected_dtype": "float64", "required": False}
    return [
        {"column_name": name, **plain, **special.get(name, {})}
        for name in [*DATA_COLUMNS, "it's"]
    ]


HEADER = ",".join(DATA_COLUMNS)


def line(**cells):
    return ",".join({**dict.fromkeys(FEATURES, "1.5"), "target": "1", **cells}.values())


def deliveries():
    """Each file as (feed, minute of arrival, lines)."""
    numbers = ["+7.", "-.5", " 1.2E+02 ", "-0", "007", "1e-400"]
    junk = [
        "None",
        "1.5f",
        "0x1F",
        "Infinity",
        "1e999",
        " NA",
        "1_0",
        "\t1",
        "١",
        ".",
        "1e",
        " ",
        "1d",
        "+-1",
        "1 1",
    ]
    targets = [
        "2.0",
        "1e0",
        "2.5",
        "9223372036854775807",
        "9223372036854775808",
        "NA",
        " 2 ",
        "1.0000000000000001",
    ]
    return [
        (
            1,
            0,
            [
                HEADER,
                *(
                    line(feature_0=str(index / 8), feature_3="0", feature_4="-2")
                    for index in range(40)
                ),
            ],
        ),
        (
            1,
            0,
            [
                None,
                "",
                "  ",
                HEADER,
                "",
                line(feature_3="5", feature_4="-9"),
                "1.5,NA",
                ",",
            ],
        ),
        (1, 1, [HEADER, line(), line() + ",", line(feature_5="x") + ",1"]),
        (1, 2, []),
        (1, 3, [" ", None]),
        (1, 4, [",".join(reversed(DATA_COLUMNS)), ",".join(map(str, range(21)))]),
        (1, 5, [HEADER]),
        (1, 6, [HEADER, *(line(feature_1=text) for text in numbers)]),
        (
            2,
            0,
            [HEADER, *(line(feature_10=text, feature_2=text) for text in junk), HEADER],
        ),
        (2, 1, [HEADER, *(line(target=text) for text in targets)]),
        (
            2,
            2,
            [
                HEADER + ",feature_0,it's,,é",
                line() + ",junk,3,,x",
                line(feature_7="#N/A N/A"),
            ],
        ),
        (
            2,
            3,
            [
                HEADER.replace("feature_10", "Feature_10").replace(
                    "feature_2", "feature_2 "
                ),
                line(),
            ],
        ),
        (3, 9, [HEADER.replace(",", ";"), line().replace(",", ";")]),
        (
            3,
            9,
            [
                "a,b,c,d,e",
                "1,123456789012345678,1234567890123456789,,x",
                "+2, -3 ,4,nan,5",
            ],
        ),
        (4, 5, [",".join(f"c{index}" for index in range(len(junk))), ",".join(junk)]),
        (5, 0, ["", "a", "1,2"]),
        (7, 0, ["a,b,c,d,e,f,g", "1..2,-,1/2,1-,+.5,,1", "1,1,1,1,1,1," + "9" * 400]),
    ]


def csv_files():
    return [
        {
            "file_id": index,
            "feed_id": feed_id,
            "arrived_at": at(minute),
            "file_path": f"drop/{index}.csv",
        }
        for index, (feed_id, minute, _) in enumerate(deliveries())
    ]


def csv_lines():
    rows = [
        {"file_id": index, "line_no": number * 300 - 500, "line": text}
        for index, (_, _, lines) in enumerate(
            [*deliveries(), ("unlisted", 0, [HEADER, line()])]
        )
        for number, text in enumerate(lines)
    ]
    rows += rows[::3] + [rows[1]] * 30
    random.Random(3).shuffle(rows)
    return rows


def statistics(count, mean, std=1.0):
    return {
        "count": float(count),
        "mean": mean,
        "std": std,
        "min": mean - 1,
        "25%": 0.5,
        "50%": 1,
        "max": mean + 1,
    }


def saved_baselines():
    def document(**columns):
        counts = {"feature_0": 2, "only counted": 1}
        dtypes = {"feature_0": "float64", "a.b": "object"}
        body = {
            "n_rows": 12,
            "missing_values": counts,
            "data_types": dtypes,
            "numeric_stats": columns,
        }
        return json.dumps(body, indent=2)

    usual = document(
        feature_0=statistics(10, 2.0),
        feature_1=statistics(1, -2.0, nan),
        feature_2=statistics(3, 0.0),
        feature_3=statistics(0, nan, nan),
        feature_4={},
        feature_5=statistics(5, 1e9),
    )
    bodies = [
        (
            1,
            0,
            document(feature_0=statistics(4, 1.4), feature_5=statistics(7, 1e9 + 1)),
        ),
        (1, 0, usual),
        (1, 5, usual[:-3]),
        (2, 1, "{}"),
        (2, 3, usual),
        (3, 0, document(a=statistics(2, 1.5), d=statistics(2, 1.0))),
        (4, 9, '{"n_rows": 3}'),
        *(
            (6, minute, body)
            for minute, body in enumerate(
                [usual, None, "", "[]", usual + "}", f"[{usual}]", "null"]
            )
        ),
    ]
    return [
        {"baseline_id": index, "feed_id": feed_id, "saved_at": at(minute), "body": body}
        for index, (feed_id, minute, body) in enumerate(bodies)
    ]


def saved_results():
    def report(valid, score=0.2, **parts):
        drift = {"drift_detected": score > 0.1, "drift_score": score}
        return json.dumps(
            {
                "schema_valid": valid,
                "stats": {"x": nan},
                "drift_analysis": drift,
                **parts,
            }
        )

    passed = report(True, issues=['∅ "a"', "b"])
    failed = report(False, nan, issues=["absent"])
    feeds = [
        [passed, failed, None, failed, passed, failed, "", passed],
        [failed, passed, passed[:-1]],
        [passed, failed],
        [report("true")],
        [report(True, -0.5)],
        [report(True, issues="none")],
        ['{"Schema_Valid": true, "issues": []}'],
        [f"[{passed}]"],
        [passed + passed],
        ["{'schema_valid': true}"],
    ]
    listed = [
        (feed_id, place, body)
        for feed_id, bodies in enumerate(feeds)
        for place, body in enumerate(bodies)
    ]
    return [
        {
            "result_id": index,
            "feed_id": feed_id,
            "saved_at": at(place // 2),
            "body": body,
        }
        for index, (feed_id, place, body) in enumerate(listed)
    ]


def stored_models():
    generator = random.Random(4)

    def model(model_id, algorithm, names, classes, **parts):
        scaler = {
            "scaler_mean": [index - 1.0 for index in range(len(names))],
            "scaler_scale": [2.0] * len(names),
        }
        identity = {
            "model_id": model_id,
            "model_name": f"m{model_id}",
            "trained_at": at(min(model_id, 3)),
        }
        shape = {"algorithm": algorithm, "feature_names": names, "classes": classes}
        return {**identity, **shape, **scaler, "intercepts": [], "weights": [], **parts}

    def weights(n_classes, width):
        return [
            [generator.uniform(-1, 1) for _ in range(width)] for _ in range(n_classes)
        ]

    few = ["feature_10", "feature_1", "feature_4"]
    return [
        model(
            1,
            "logistic_regression",
            few,
            [0, 1, 5],
            intercepts=[0.1, -0.2, 0.1],
            weights=weights(3, 3),
        ),
        model(
            2,
            "logistic_regression",
            few[:2],
            [1, 2],
            intercepts=[0.0, 0.0],
            weights=weights(1, 2) * 2,
        ),
        model(
            3,
            "logistic_regression",
            FEATURES,
            list(range(7)),
            intercepts=[0.0] * 7,
            weights=weights(7, 20),
        ),
        model(4, "random_forest", ["feature_4", "feature_0", "feature_5"], [0, 2]),
    ]


def tree_nodes():
    nodes = [
        (0, 0, 0, 0.5, 7, 3, [0.5, 0.5]),
        (0, 7, -1, 0.0, -1, -1, [0.75, 0.25]),
        (0, 3, 1, -7.0, 1, 2, [0.5, 0.5]),
        (0, 1, -1, 0.0, -1, -1, [0.0, 1.0]),
        (0, 2, -1, 0.0, -1, -1, [1.0, 0.0]),
        (5, 0, -1, 0.0, -1, -1, [0.25, 0.75]),
    ]
    names = (
        "tree_no",
        "node_no",
        "feature_index",
        "threshold",
        "left_node",
        "right_node",
        "class_shares",
    )
    return [{"model_id": 4, **dict(zip(names, node))} for node in nodes]


def score_requests():
    lists = [
        "[0, 2, 3]",
        '["1.5", 2, "-3e0"]',
        "[1e200, -1e200, 0]",
        "[1, 2]",
        "[]",
        "null",
        "[1, null, 3]",
        "7",
    ]
    lists += [
        "[1, NaN, 3]",
        '[1, "NaN", 3]',
        '[1, "x", 3]',
        "[[1, 2, 3]]",
        "[1, true, 3]",
        "[1, 1e999, 3]",
    ]
    lists += [
        json.dumps(list(range(20))),
        json.dumps([1] * 3000),
        '"[1, 2, 3]"',
        '[1, "", 3]',
        "[1, 2, 3,]",
    ]
    bodies = [f'{{"features": {values}}}' for values in lists]
    good = bodies[0]
    bodies += [
        None,
        "",
        good[:-1],
        good + "x",
        good + good,
        f"[{good}]",
        "[1, 2, 3]",
        good.replace('"', "'"),
    ]
    bodies += [
        good.replace("f", "F"),
        '\n{ "trace": {"features": 1},\n"features" : [9, 8.5, 7] } ',
    ]
    asked = [(model_id, body) for model_id in (1, 2, 3, 4, 99, None) for body in bodies]
    rows = [
        {
            "request_id": index,
            "received_at": at(index % 29 * 5),
            "model_id": model_id,
            "body": body,
        }
        for index, (model_id, body) in enumerate(asked)
    ]
    return rows + rows[::4] + [rows[0]] * 30


def access_log():
    durations = [0.005, 0.0051, 0.1, 0.1, 10.0, 10.1, 99.0, -0.3, 0.0, None, nan]
    calls = [
        (name, "/predict", 200, duration)
        for name in ("a", "A", "")
        for duration in durations
    ]
    calls += [("a", "/predict", status, 0.2) for status in (500, 422, 404, None)]
    calls += [
        ("b", "/predict", 500, 0.2),
        ("c", "/Predict", 200, 0.2),
        ("c", "/predict/", 200, 0.2),
    ]
    names = ("instance_name", "endpoint", "status_code", "duration_s")
    rows = [
        {"call_id": i, "called_at": at(i * 7.5), **dict(zip(names, call))}
        for i, call in enumerate(calls)
    ]
    return rows + rows[::2]


def lineitem():
    numbers = [1.0, 1.0, nan, nan, None, 0.0, -0.0, inf, 2.0, 2.0]
    return pa.table(
        {
            "l_orderkey": [1, 1, 2, 2, 2, 3, 3, 4, 2**63 - 1, 2**63 - 1],
            "l_partkey": pa.array([None] * 10, pa.int64()),
            "l_linenumber": pa.array([None, None, *[1] * 8], pa.int32()),
            "l_quantity": numbers,
            "l_tax": [None] * 7 + [0.5, None, None],
            "l_returnflag": ["", "", None, None, None, " ", " ", "A", "a", "A"],
            "l_linestatus": ["O"] * 10,
            "l_shipdate": [at(0)] * 7 + [None] * 3,
        }
    )


def write_all_tables(folder):
    declared = (
        samples,
        labelled_vectors,
        column_rules,
        csv_files,
        csv_lines,
        saved_baselines,
        saved_results,
    )
    for make in (*declared, stored_models, tree_nodes, score_requests, access_log):
        # Two files make two tasks, whose partial results have to be merged.
        for half in (make()[::2], make()[1::2]):
            add_parquet_file(folder, make.__name__, as_table(make.__name__, half))
    add_parquet_file(folder, "lineitem", lineitem())
    vectors = [
        [0.1, nan],
        None,
        [],
        [inf, None, 3.0],
        [0.1, 2.0, None, None],
        *([index / 7] for index in range(30)),
    ]
    add_parquet_file(
        folder,
        "embeddings",
        pa.table({"embedding": pa.array(vectors, pa.list_(pa.float32()))}),
    )
    priorities = [*LABELS * 3, *["a"] * 200, None, None, "once"]
    add_parquet_file(
        folder,
        "orders",
        pa.table({"o_orderkey": range(len(priorities)), "o_orderpriority": priorities}),
    )
