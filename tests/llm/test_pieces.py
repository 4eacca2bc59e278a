import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabprep.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tabprep.llm.queries import sampled_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import load


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


def all_segmentations(text, tokenizer):
    if not text:
        return [()]
    splits = (
        (tokenizer.piece_to_id(text[:n]), text[n:]) for n in range(1, len(text) + 1)
    )
    return [
        (piece_id, *rest)
        for piece_id, suffix in splits
        if piece_id
        for rest in all_segmentations(suffix, tokenizer)
    ]


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("unhappy", 0.2), ("a  héat", 0.1)]
)
def test_sampled_segmentations_follow_exact_distribution(model, library, text, alpha):
    paths = all_segmentations("▁" + text.replace(" ", "▁"), library)
    n_samples = 40_000
    weights = np.array(
        [
            math.exp(alpha * model.log_probabilities[0, list(path)].sum())
            for path in paths
        ]
    )
    counts = Counter(
        map(
            tuple,
            model.sample(
                pa.array([text] * n_samples), np.arange(n_samples), alpha
            ).to_pylist(),
        )
    )
    assert counts.keys() <= set(paths) and len(counts) > 5
    for path, expected in zip(paths, n_samples * weights / weights.sum()):
        assert abs(counts[path] - expected) < 5 * math.sqrt(expected) + 2


def test_large_alpha_selects_most_likely_segmentation(model, library):
    best_path = max(
        all_segmentations("▁unhappiest", library),
        key=lambda path: model.log_probabilities[0, list(path)].sum(),
    )
    assert model.sample(pa.array(["unhappiest"]), np.arange(1), 1000).to_pylist() == [
        list(best_path)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁ab\n"), max_size=5))
def test_sampling_is_lossless_and_independent_of_batching(model, library, texts):
    ids = model.sample(pa.array(texts, pa.string()), np.arange(len(texts)), 0.3)
    assert model.spell(ids).to_pylist() == [text.encode() for text in texts]
    for seed, (text, piece_ids) in enumerate(zip(texts, ids.to_pylist())):
        assert library.decode(piece_ids) == text
        assert model.sample(pa.array([text]), np.array([seed]), 0.3).to_pylist() == [
            piece_ids
        ]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, model):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, TextGenerator().text(400_000)),
        (60, "twice"),
        (60, "twice"),
        (None, "no key"),
    ]
    encoded_df = encode_pieces(with_conflicting_columns(documents(spark, texts)), model)
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), model
    ).collect()
    assert len(rows) == len(texts) and all(row["a.b"] == "theirs" for row in rows)
    assert all(row.lossless and row.text == (row.original or "") for row in rows)
    assert len({tuple(row.ids) for row in rows if row.doc_id == 60}) == 1


def test_sampling_depends_only_on_key_and_seed(spark, model):
    docs_df = documents(spark, [TextGenerator().text(100)] * 6)

    def sample_ids(df, seed):
        return [
            tuple(row.ids)
            for row in encode_pieces(df, model, seed=seed).orderBy("doc_id").collect()
        ]

    baseline = sample_ids(docs_df, 1)
    assert baseline == sample_ids(docs_df.repartition(1), 1)
    assert len({*baseline, *sample_ids(docs_df, 2)}) == 12


def test_handles_nulls_special_tokens_invalid_utf8_and_empty_input(spark, model):
    df = spark.createDataFrame(
        [(0, None), (1, [1, 264, None, 2]), (2, [3 + 0xE2])], "key int, ids array<int>"
    )
    assert [row.text for row in sorted(decode_pieces(df, model).collect())] == [
        "",
        "a",
        "�",
    ]
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_sentencepiece_decodes_sampled_pieces_to_original_text(spark, tables, library):
    texts = dict(
        zip(*load(tables, "documents").select(["doc_id", "text"]).to_pydict().values())
    )
    assert {
        row.doc_id: library.decode(row.ids)
        for row in sampled_pieces(spark, tables).collect()
    } == texts
