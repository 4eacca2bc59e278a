import re

import numpy as np
import pyarrow as pa
import pytest

from tabprep.llm import words
from tabprep.llm.arrays import slice_by_size
from tabprep.llm.corpus import sample_texts
from tabprep.llm.shards import Shards, records, unpack_blocks
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents


@pytest.mark.parametrize(
    ("punctuation", "pattern"), [(False, r"[^\W_]+"), (True, r"[^\W_]+|(?:[^\w\s]|_)+")]
)
def test_hashes_are_equal_iff_words_are_equal(monkeypatch, punctuation, pattern):
    monkeypatch.setattr(words, "_STEP_CHARS", 50)
    texts = [*EDGE_CASE_TEXTS, TextGenerator().text(500), "Same, same; SAME!! «same»"]
    hashes, offsets = words.hash_words(pa.array(texts), punctuation=punctuation)
    expected = [re.findall(pattern, (text or "").lower()) for text in texts]
    assert list(np.diff(offsets)) == list(map(len, expected))
    tokens = [token for doc_tokens in expected for token in doc_tokens]
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@pytest.mark.parametrize("n_records", [0, 5, 5000], ids=["none", "plain", "compressed"])
def test_records_are_routed_to_correct_shards_unchanged(n_records):
    dtype = np.dtype([("key", "i8"), ("small", "u1")])
    shards = Shards(7, 7)
    keys = np.arange(n_records) - 3
    blocks = shards.deal(records(dtype, key=keys, small=keys % 200), shards.of(keys))
    records_by_shard = {
        shard: unpack_blocks(blocks.slice(i, 1), dtype)
        for i, shard in enumerate(blocks["shard"].to_pylist())
    }
    assert all(
        (shards.of(shard_records["key"]) == shard).all()
        for shard, shard_records in records_by_shard.items()
    )
    assert sorted(unpack_blocks(blocks, dtype).tolist()) == [
        (key, key % 200) for key in keys
    ]


def test_doc_ids_round_trip_through_compressed_and_uncompressed_blocks():
    dtype = np.dtype([("key", "i8"), ("doc_id", "i8")])
    shards = Shards(3, 3)
    doc_ids = np.concatenate(
        [np.arange(3000) // 7, np.tile([2**63 - 1, -(2**63), 0, -1], 100)]
    )
    input_records = records(dtype, key=np.arange(len(doc_ids)), doc_id=doc_ids)
    block_tables = [
        shards.deal(batch, shards.of(batch["key"]))
        for batch in np.split(input_records, [2000, 2005])
    ]
    assert [blocks["compressed"][0].as_py() for blocks in block_tables] == [
        True,
        False,
        True,
    ]
    assert sorted(
        unpack_blocks(pa.concat_tables(block_tables), dtype).tolist()
    ) == list(enumerate(doc_ids))


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 0, 3, 9, 0, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [*((index, "x") for index in range(400)), *[(7, "again")] * 300]
    )
    first, second = (
        {row.doc_id for row in sample_texts(df, 20, 1).collect()}
        for df in (docs_df, docs_df.repartition(5))
    )
    assert first == second and len(first) == 20
