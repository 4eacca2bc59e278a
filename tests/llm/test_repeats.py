import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabprep.llm.arrays import flatten_bytes
from tabprep.llm.phrases import PhraseParser
from tabprep.llm.queries import repeated_passages
from tabprep.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load


def reference_remove_repeats(pairs, length=50):
    """Yield (doc_id, n_bytes, removed spans, kept bytes) by indexing every substring of ``length`` bytes."""
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in pairs if doc_id is not None
    )
    first_doc_ids = {}
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_ids.setdefault(data[start : start + length], doc_id) < doc_id:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def assert_matches_brute_force(spark, pairs, length=50, **options):
    result = remove_repeats(
        with_conflicting_columns(documents(spark, pairs)), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]
    assert sorted(actual) == sorted(reference_remove_repeats(pairs, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00", max_size=90), min_size=1, max_size=4),
    st.sampled_from([8, 9, 21]),
)
def test_phrase_parser_suffix_order_matches_naive_sort(texts, depth):
    parser, (data, offsets) = PhraseParser(depth), flatten_bytes(pa.array(texts * 2))
    starts, text_indices = parser.triggers(data, offsets)
    n_lead = np.minimum(np.diff(starts, prepend=-1) - 1, starts - offsets[text_indices])
    n_after = np.minimum(
        offsets[text_indices + 1] - starts - parser.width, parser.reach
    )
    contexts = parser.contexts(np.pad(data, parser.reach), starts, n_lead, n_after)
    occurrence, lead, matches_previous = parser.suffix_order(contexts)
    prefixes = [
        data[start : start + depth].tobytes().decode()
        for start in starts[occurrence] - lead
    ]
    assert prefixes == sorted(
        text[pos : pos + depth]
        for text in texts * 2
        for pos in range(len(text) - depth + 1)
    )
    assert list(matches_previous) == [
        prefix == previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


def test_repeated_passages_query_matches_brute_force(spark, tables):
    pairs = zip(
        *load(tables, "documents").select(["doc_id", "text"]).to_pydict().values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_repeats(pairs)
    ]
    assert_same_rows(repeated_passages(spark, tables).collect(), expected)


def test_edge_cases_match_brute_force(spark):
    passage = TextGenerator().text(40).replace("é", "e")
    pairs = [
        (-5, passage),
        (1, f"<{passage[:49]}> one byte too short"),
        (2, passage[3:53]),
        (3, f"{passage[:50]}{passage[100:150]}|{passage[60:111]}"),
        (4, "z" * 30),
        (5, "z" * 30),
        (6, "z" * 60 + " repeated only within itself " + "z" * 60),
        (7, "é" * 40),
        (8, "è" + "é" * 25 + "è"),
        (9, "rows that share an id do not take from one another, however long"),
        (9, "rows that share an id do not take from one another, however long"),
        (None, passage),
        *((20 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    assert_matches_brute_force(spark, pairs)


@pytest.mark.parametrize(("length", "hot_count"), [(50, 1000), (50, 3), (13, 1)])
def test_removes_shared_passages_across_many_packs(spark, length, hot_count):
    text_gen = TextGenerator(n_words=50)
    rng = random.Random(length)
    sources = [text_gen.text(60), "ab" * 100, "\x00" * 150, text_gen.text(15)]

    def sample_fragment():
        source = rng.choice([*sources, text_gen.text(9)])
        return source[rng.randrange(len(source) // 2) :][: rng.randint(1, 130)]

    pairs = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 7))))
        for doc_id in rng.sample(range(999), 200)
    ]
    assert_matches_brute_force(
        spark, pairs, length, pack_bytes=3000, hot_count=hot_count
    )


@pytest.mark.parametrize("length", [50, 51])
def test_finds_minimum_length_repeat_at_any_trigger_offset(spark, length):
    source = TextGenerator().text(80).replace("é", "e")
    excerpts = [
        (1 + pos, f"<{pos:020}{source[pos : pos + length]}{pos:<20}>")
        for pos in range(0, 300, 7)
    ]
    assert_matches_brute_force(
        spark, [(0, source), *excerpts], length, pack_bytes=1000, hot_count=1000
    )


def test_very_long_texts(spark):
    text = TextGenerator().text(120_000)
    runs = [(3, "=" * 300_000 + "a"), (4, "=" * 200_000 + "b"), (0, "=" * 50)]
    assert_matches_brute_force(
        spark, [(1, text), (2, text[5:400_000] + "!" + text[400_000:]), *runs]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
