"""Predefined jobs that run each operator with its production settings on a folder of the standard tables.

Tokenizer files are loaded from the folder set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabprep.functions.sql import alias_exprs
from tabprep.llm import bit_slices
from tabprep.llm.chat import render_per_participant
from tabprep.llm.corpus import only
from tabprep.llm.decontamination import find_contamination
from tabprep.llm.kneser_ney import train_language_model
from tabprep.llm.pieces import PieceModel, encode_pieces
from tabprep.llm.pii.detector import detect_pii, fit_detector
from tabprep.llm.pii.practice import generate_synthetic_texts
from tabprep.llm.pii.rules import RULE_KINDS
from tabprep.llm.quality import classify_quality
from tabprep.llm.repeats import remove_repeats
from tabprep.llm.simhash import near_duplicate_groups
from tabprep.llm.token_ids import Encoder
from tabprep.llm.token_store import write_token_store
from tabprep.llm.toxicity import ToxicityChain, fit_chain, score_toxicity
from tabprep.sources.storage import scratch_folder
from tabprep.sources.tables import read_table


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_default_piece_model() -> PieceModel:
    return PieceModel.load(_get_tokenizer_path("piece_bpe_32k.model"))


def fit_default_chain(documents: DataFrame, folder: str) -> ToxicityChain:
    """Fit a classifier chain on the two categories in ``labels``: spam (``quality = 0``), then toxic."""
    labels = read_table(documents.sparkSession, folder, "labels").selectExpr(
        "doc_id", "quality = 0 AS spam", "toxic"
    )
    return fit_chain(documents, labels, ["spam", "toxic"])


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score perplexity with a trigram model trained on high-quality documents and flag which to keep per language."""
    documents = read_table(spark, folder, "documents")
    trusted = only(documents, read_table(spark, folder, "labels").filter("quality = 1"))
    return classify_quality(documents, train_language_model(trusted))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most 4.
    """
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes to the original text."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents"), load_default_piece_model()
    )
    return encoded.selectExpr("doc_id", "ids", "size(ids) AS n_pieces", "lossless")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to a token store and read back each one's offset, token count and CRC-32 of its 32-bit ids."""
    encoder = Encoder(_get_tokenizer_path("word_bpe_49k.json"), by_word=True)
    store = write_token_store(
        read_table(spark, folder, "documents"), scratch_folder(spark, "tokens"), encoder
    )
    summary_columns = alias_exprs(n_tokens="length(ids) div 4", ids_crc32="crc32(ids)")
    return store.read(packed=True).select("doc_id", "start", *summary_columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is classified as toxic."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, fit_default_chain(documents, folder))
    return scored.selectExpr("doc_id", "p_spam", "p_toxic", "is_toxic AS toxic")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 50 bytes that appear in an earlier document.

    Return each document's removed byte and span counts and the SHA-256 of the remaining text.
    """
    summary_columns = alias_exprs(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=50).select(
        "doc_id", "n_bytes", *summary_columns
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum overlap with any item."""
    documents = read_table(spark, folder, "documents")
    matches = find_contamination(documents, read_table(spark, folder, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        *alias_exprs(
            item_ids="sort_array(collect_set(item_id))", overlap="max(overlap)"
        )
    )
    result_columns = alias_exprs(
        contaminated="overlap IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        overlap="coalesce(overlap, 0D)",
    )
    return (
        documents.select("doc_id")
        .join(matches_by_doc, "doc_id", "left")
        .select("doc_id", *result_columns)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and SHA-256 of each document's rule-based PII spans, plus all spans as ``kind:start:end``."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents = read_table(spark, folder, "documents")
    detections = detect_pii(
        documents.select("doc_id", "text"),
        fit_detector(generate_synthetic_texts(documents)),
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in RULE_KINDS
    }
    rule_spans_expr = format_spans_sql(
        "filter(spans, span -> span.probability IS NULL)"
    )
    return detections.select(
        "doc_id",
        *alias_exprs(
            **counts,
            base_sha256=f"sha2({rule_spans_expr}, 256)",
            spans=format_spans_sql("spans"),
        ),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 5 nearest neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return bit_slices.search(
        bit_slices.build_index(embeddings, scale=256),
        embeddings.filter("vec_id % 50 = 0"),
        k=5,
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_per_participant(read_table(spark, folder, "conversations"))
