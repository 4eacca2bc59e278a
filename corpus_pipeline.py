"""Corpus pipeline: filter toxic, duplicate and contaminated documents, redact PII, and encode to token ids.

Each stage takes the Spark session, the previous stage's output, and the directory of the standard tables. All stages
but the last preserve the input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.decontamination import drop_contaminated
from tabprep.llm.pieces import encode_pieces
from tabprep.llm.pii.detector import fit_detector, redact
from tabprep.llm.pii.practice import generate_synthetic_texts
from tabprep.llm.queries import fit_default_chain, load_default_piece_model
from tabprep.llm.simhash import drop_near_duplicates
from tabprep.llm.toxicity import drop_toxic
from tabprep.sources.storage import scratch_folder, write_table
from tabprep.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain fitted on the labelled ones. Keep all if there are no labels."""
    return drop_toxic(docs, fit_default_chain(docs, sf_dir), rejected=["toxic"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact(docs, fit_detector(generate_synthetic_texts(docs))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as sampled piece ids and flag whether they decode losslessly. Null text yields no ids."""
    encoded_df = encode_pieces(docs, load_default_piece_model())
    return encoded_df.selectExpr(
        "doc_id", "lang", "source", "ids", "size(ids) AS n_pieces", "lossless"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
