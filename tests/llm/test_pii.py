"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pytest

from tabprep.llm.pii.boosting import BoostingSettings, fit_calibrated_trees
from tabprep.llm.pii.detector import Detector, detect_pii, fit_detector, redact
from tabprep.llm.pii.practice import generate_synthetic_texts
from tabprep.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import generate_random_texts, load


def plain_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    generator = TextGenerator()
    return documents(
        spark, [*EDGE_CASE_TEXTS, *(generator.text(100) for _ in range(30))]
    )


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_detector(generate_synthetic_texts(with_conflicting_columns(corpus)))


def test_rules_match_reference_regexes():
    fragments = [
        *"a@.- \n😀",
        "b.c",
        "+1",
        "(20)",
        "0.0",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
    ]
    texts = sorted(generate_random_texts(fragments, 12))
    expected = list(map(plain_spans, texts))
    assert [
        [span[:3] for span in spans] for spans in Detector({}).spans(texts)
    ] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize(
    "run", ["a", "7", "1.", "a@", "+1", "a=", "A", "a:", "x-", "(at)"]
)
def test_repetitive_input_is_scanned_in_linear_time(detector, run):
    start_time = time.process_time()
    detector.spans([f"@ {run * 100_000}é"])
    assert time.process_time() - start_time < 10


def test_personal_data_includes_reference_spans_and_secrets(spark, tables):
    texts = {
        row["doc_id"]: row["text"] for row in load(tables, "documents").to_pylist()
    }
    actual = personal_data(spark, tables).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_spans = [
            ":".join(map(str, span)) for span in plain_spans(texts[row.doc_id])
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert row.spans.startswith(",".join(expected_spans))
        assert ("secret" in row.spans) == bool(
            re.search(r"AKIA\w{16}|password=|token = ", texts[row.doc_id])
        )


def test_precision_and_recall_on_held_out_synthetic_texts(corpus, detector):
    holdout_df = generate_synthetic_texts(
        corpus, n_lines=1500, seed=7
    ).withColumnRenamed("spans", "truth")
    rows = detect_pii(holdout_df, detector).collect()

    def is_covered(span, others):
        return any(
            other.start <= span.start and span.end <= other.end for other in others
        )

    assert (
        np.mean([is_covered(span, row.spans) for row in rows for span in row.truth])
        > 0.95
    )
    assert (
        np.mean(
            [
                is_covered(span, row.truth)
                for row in rows
                for span in row.spans
                if span.probability
            ]
        )
        > 0.95
    )


def test_redact_uses_context_and_merges_overlapping_spans(spark, detector):
    digest = "3f9c1e77ab20d5c4e8b6017d92aa41c05be3f816"
    expected = {
        f'token = "{digest}" ends': 'token = "<SECRET>" ends',
        f"see commit {digest} for it": None,
        "phone: 5550123987 at noon": "phone: <CONTACT> at noon",
        "order 5550123987 at noon": None,
        "😀 write to ada.l@mail.example.org\nor bob [at] example [dot] org": "😀 write to <EMAIL>\nor <CONTACT>",
        "both +1 (202) 555-0143 4111111111111111 here": "both <CONTACT> <ACCOUNT> here",
        "at 10.0.0.1@host.example now": "at <EMAIL> now",
        "Licensed under Version 2.0 in 2019.": None,
    }
    rows = (
        redact(documents(spark, list(expected)), detector).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == [
        after or before for before, after in expected.items()
    ]


def test_redact_handles_edge_cases_and_preserves_columns(spark, detector):
    long_text = TextGenerator().text(300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        (50, f"{long_text} 192.0.2.1"),
        (None, "x@y.example"),
        (None, "x@y.example"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert detect_pii(docs_df, detector).filter("size(spans) > 0").count() == 3
    redacted_df = redact(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    actual = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert actual == ["<EMAIL>", "<EMAIL>", *EDGE_CASE_TEXTS, f"{long_text} <IP>"]


def test_empty_corpus_yields_rules_only_detector(spark):
    detector = fit_detector(generate_synthetic_texts(documents(spark, [])))
    assert (
        detector.trees == {} and redact(documents(spark, []), detector).collect() == []
    )


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 4))
    true_probs = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] > 0.3),
        np.where(features[:, 2] > 0.5, 0.99, 0.6),
        0.05,
    )
    labels = rng.random(len(features)) < true_probs
    settings = BoostingSettings(n_trees=20, precision=0.95)
    trees = fit_calibrated_trees(
        features[:9000], labels[:9000], np.arange(9000) % 3 == 0, settings
    )
    predicted_probs = trees.probabilities(features[9000:])
    assert np.abs(predicted_probs - true_probs[9000:]).mean() < 0.05
    assert (
        trees.threshold > 0.6
        and labels[9000:][predicted_probs >= trees.threshold].mean() > 0.92
    )
