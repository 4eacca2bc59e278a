import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tabprep.sources.storage import write_table
from tests.llm.support import (
    TextGenerator,
    documents,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import add_parquet_file

PROSE = TextGenerator()
BENCHMARK_ITEM = PROSE.text(30)
CLEAN_DOCS = {doc_id: PROSE.text(80) for doc_id in range(100)}

# The toxic word and the email address are synthetic test data.
TOXIC_DOCS = {doc_id: f"{PROSE.text(80)} grump" for doc_id in range(100, 130)}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[3],
    201: f"{PROSE.text(50)} {BENCHMARK_ITEM}",
    202: "write to ada@mail.example.org",
    203: None,
    204: "",
}


@pytest.fixture
def folder(tmp_path):
    """Return a directory with labels for all clean and most toxic documents, plus a single-item benchmark."""
    labelled_ids = [*CLEAN_DOCS, *list(TOXIC_DOCS)[:-3]]
    labels = {
        "doc_id": labelled_ids,
        "quality": [1] * len(labelled_ids),
        "toxic": [int(doc_id in TOXIC_DOCS) for doc_id in labelled_ids],
    }
    add_parquet_file(tmp_path, "labels", pa.table(labels))
    add_parquet_file(
        tmp_path, "benchmark", pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]})
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *{**CLEAN_DOCS, **TOXIC_DOCS, **EDGE_CASE_DOCS}.items(),
                (5, CLEAN_DOCS[5]),
            ],
        )
    )
    columns, dropped_ids = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        input_df, docs_df = docs_df, write_table(
            stage(spark, docs_df, folder), f"{folder}/{name}"
        )
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        }
    assert list(dropped_ids.values()) == [
        set(TOXIC_DOCS),
        {5, 200, 204},
        {201},
        set(),
        set(),
    ]

    tokenizer = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    decoded = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in docs_df.filter("lossless").collect()
    }
    assert decoded == {**CLEAN_DOCS, 202: "write to <EMAIL>", 203: ""}


def test_pipeline_handles_empty_input(spark, folder):
    add_parquet_file(folder, "documents", documents(spark, []).toArrow())
    assert corpus_pipeline.run(spark, folder).collect() == []
