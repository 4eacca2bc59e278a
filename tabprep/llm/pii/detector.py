"""Fit a PII detector and use it to detect and redact spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.arrays import as_strings, flatten_lists
from tabprep.llm.corpus import select_documents_with_id, apply_text_udf
from tabprep.llm.pii.boosting import (
    BoostedTrees,
    BoostingSettings,
    fit_calibrated_trees,
)
from tabprep.llm.pii.candidates import (
    MODEL_KINDS,
    features,
    iter_candidate_lines,
    find_candidates,
)
from tabprep.llm.pii.rules import RULE_KINDS, Span, find_rule_spans

KINDS = (*RULE_KINDS, *MODEL_KINDS)

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_EXAMPLES_SCHEMA = (
    "doc_id bigint, kind string, features array<double>, is_personal boolean"
)
_SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """PII detector with one model per kind that had training examples. With no models, only the rules apply."""

    trees: dict[str, BoostedTrees]

    def _accepted(
        self, candidates: Iterable[tuple[int, int, str, Span]]
    ) -> Iterator[tuple[int, Span]]:
        """Score ``(row, line offset, line, span)`` candidates and yield those that meet their kind's threshold."""
        for batch in batched(candidates, _SCORING_BATCH_SIZE):
            for kind, trees in self.trees.items():
                kind_candidates = [
                    candidate for candidate in batch if candidate[-1].kind == kind
                ]
                feature_matrix = np.array(
                    [features(line, span) for _, _, line, span in kind_candidates],
                    float,
                )
                for (row, offset, _, span), probability in zip(
                    kind_candidates,
                    (
                        trees.probabilities(feature_matrix).tolist()
                        if kind_candidates
                        else ()
                    ),
                ):
                    if probability >= trees.threshold:
                        yield row, Span(
                            kind, offset + span.start, offset + span.end, probability
                        )

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the PII spans in each text, sorted by kind and then position."""
        lines = [
            (row, offset, line)
            for row, text in enumerate(texts)
            for offset, line in iter_candidate_lines(text)
        ]
        rule_spans: list[list[Span]] = [[] for _ in texts]
        model_spans: list[list[Span]] = [[] for _ in texts]
        for row, offset, line in lines:
            rule_spans[row] += (
                Span(kind, offset + start, offset + end)
                for kind, start, end, _ in find_rule_spans(line)
            )
        for row, span in self._accepted(
            (row, offset, line, span)
            for row, offset, line in lines
            for span in find_candidates(line)
        ):
            model_spans[row].append(span)
        return list(map(_select_spans, map(len, texts), rule_spans, model_spans))


def _select_spans(n_chars: int, certain: list[Span], likely: list[Span]) -> list[Span]:
    """Keep all rule spans (``certain``), then add model spans (``likely``), longest first, unless fully covered."""
    covered, selected = bytearray(n_chars), []
    for span in [
        *certain,
        *sorted(
            likely, key=lambda span: (span.start - span.end, -span.probability, span)
        ),
    ]:
        if span.probability is None or covered.find(0, span.start, span.end) >= 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(
        selected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_examples(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = as_strings(batch["text"])
        for doc_id, text, spans in zip(
            batch["doc_id"].to_pylist(), texts, batch["spans"].to_pylist()
        ):
            annotated_spans = {
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            for offset, line in iter_candidate_lines(text):
                for span in find_candidates(line):
                    is_personal = (
                        span.kind,
                        offset + span.start,
                        offset + span.end,
                    ) in annotated_spans
                    feature_vector = list(map(float, features(line, span)))
                    yield {
                        "doc_id": doc_id,
                        "kind": span.kind,
                        "features": feature_vector,
                        "is_personal": is_personal,
                    }

    for batch in batches:
        yield from (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(iter_examples(batch), _SCORING_BATCH_SIZE)
        )


def fit_detector(
    annotated: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_examples: int = 50_000,
) -> Detector:
    """Fit a detector on a random sample of at most ``max_examples`` candidates from annotated texts.

    ``annotated`` has columns ``doc_id``, ``text`` and ``spans`` (kind, start, end), as produced by
    ``generate_synthetic_texts``. A candidate is labeled positive if it exactly matches an annotated span. A third of
    the documents are held out for calibration. A kind gets a model only if both splits contain positive examples.
    """
    examples = select_documents_with_id(annotated, "spans").mapInArrow(
        _extract_examples, _EXAMPLES_SCHEMA
    )
    sample = examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples)
    table = sample.withColumn(
        "held_out", F.expr("pmod(xxhash64(doc_id), 3) = 0")
    ).toArrow()
    trees = {}
    for kind in MODEL_KINDS:
        kind_examples = table.filter(pc.field("kind") == kind)
        labels, held_out = (
            kind_examples[name].to_numpy() for name in ("is_personal", "held_out")
        )
        if labels[held_out].any() and labels[~held_out].any():
            trees[kind] = fit_calibrated_trees(
                flatten_lists(kind_examples["features"])[0].reshape(
                    len(kind_examples), -1
                ),
                labels,
                held_out,
                settings,
            )
    return Detector(trees)


def detect_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column (kind, start, end, probability), sorted by kind and start.

    Rule spans (email, ip, card, phone) are always included and have a null probability. Model spans (contact,
    account, identity, device, secret) are added where they cover additional text. Null or empty text has no spans.
    No rows are shuffled or dropped.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
    spans = apply_text_udf(
        lambda texts: pa.array(detector.spans(as_strings(texts)), pa.list_(span_type)),
        _SPANS_TYPE,
    )
    return documents.withColumn("spans", spans)


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Nulls are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        strings = as_strings(texts)
        redacted = list(map(_redact_text, strings, detector.spans(strings)))
        return pa.array(redacted, pa.string(), mask=np.asarray(texts.is_null()))

    return documents.withColumn("text", apply_text_udf(redact_batch, "string"))
