import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tabprep.llm import token_ids, token_store
from tabprep.llm.queries import stored_tokens
from tabprep.llm.token_ids import Encoder
from tabprep.llm.token_store import MAGIC, StoreSettings, TokenStore, write_token_store
from tabprep.sources.versions import current_version_folder
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def reference_token_stream(pairs, name=WORD_BPE):
    """Yield the expected (doc_id, start, ids) rows using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in pairs if doc_id is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


@pytest.fixture(scope="module")
def encoders():
    return Encoder(tokenizer_path(WORD_BPE), by_word=True), Encoder(
        tokenizer_path(WORD_BPE)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" \n\x1c\x85'sŚeΣ.1") | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    by_word, full_text = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert all(map(np.array_equal, by_word, full_text))


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 0)
    by_word, full_text = (
        encoder.encode(pa.array([TextGenerator(seed=5).text(900)]))
        for encoder in encoders
    )
    assert np.array_equal(by_word[0], full_text[0])


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_path(BYTE_BPE), by_word=True)


def test_stored_tokens_query_matches_reference_tokenizer(spark, tables):
    pairs = zip(
        *load(tables, "documents").select(["doc_id", "text"]).to_pydict().values()
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in reference_token_stream(pairs)
    ]
    assert_same_rows(stored_tokens(spark, tables).collect(), expected)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_rows_round_trip_across_many_shards(spark, tmp_path, name):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (-4, TextGenerator().text(60_000)),
        (40, "b"),
        (40, "a"),
        (40, "a"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(documents(spark, texts))
    encoder = Encoder(tokenizer_path(name), name == WORD_BPE)
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = write_token_store(
            df,
            str(tmp_path / "a 100% odd name"),
            encoder,
            StoreSettings(shard_bytes=60),
        )
    assert_same_rows(store.read().collect(), reference_token_stream(texts, name))
    assert store.index.select("shard").distinct().count() > 8


def test_shards_are_readable_with_plain_zstd_and_dictionary_improves_compression(
    spark, output
):
    text_gen = TextGenerator(n_words=300)
    texts = list(enumerate(text_gen.text(25) for _ in range(1500)))
    encoder = Encoder(tokenizer_path(WORD_BPE), by_word=True)
    store = write_token_store(
        documents(spark, texts),
        output,
        encoder,
        StoreSettings(dictionary_bytes=16 << 10),
    )
    folder = Path(current_version_folder(spark, output))
    expected = list(reference_token_stream(texts))
    entry = store.index.filter("doc_id = 777").first()
    dictionary = (folder / "dictionary").read_bytes()
    shard = (folder / "shards" / entry.shard).read_bytes()
    assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frame = shard[entry.offset : entry.offset + entry.n_bytes]
    assert (
        np.frombuffer(decompressor.decompress(frame), "<u2").tolist()
        == expected[777][2]
    )
    assert_same_rows(
        store.read(store.index.filter("doc_id = 777")).collect(), [expected[777]]
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for _, _, ids in expected
    )
    assert (
        store.manifest["n_bytes"] < 0.8 * size_without_dictionary
        and store.manifest["n_documents"] == 1500
    )

    # Deliberately corrupt the dictionary checksum in the shard header.
    (folder / "shards" / entry.shard).write_bytes(MAGIC + bytes(32) + shard[40:])
    with pytest.raises(PythonException, match="this store's dictionary"):
        TokenStore(spark, output).read().collect()


def test_store_ignores_shards_from_failed_task_attempts(spark, output, monkeypatch):
    original_write = token_store._ShardWriter.write

    def write_then_fail_first_attempt(self, batches):
        yield from original_write(self, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    monkeypatch.setattr(
        token_store._ShardWriter, "write", write_then_fail_first_attempt
    )
    texts = list(enumerate(EDGE_CASE_TEXTS))
    store = write_token_store(
        documents(spark, texts), output, Encoder(tokenizer_path(WORD_BPE))
    )
    assert_same_rows(store.read().collect(), reference_token_stream(texts))
    assert (
        len(list(Path(current_version_folder(spark, output), "shards").iterdir())) == 2
    )


def test_empty_input_writes_empty_store(spark, output):
    store = write_token_store(
        documents(spark, []), output, Encoder(tokenizer_path(WORD_BPE))
    )
    assert (store.read().collect(), store.manifest["n_tokens"]) == ([], 0)
