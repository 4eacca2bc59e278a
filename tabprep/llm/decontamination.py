"""Find documents that contain a benchmark item, either verbatim or paraphrased.

Every document passage is compared with every benchmark passage by cosine similarity in a latent semantic space.
Candidates are then verified at word level using the longest common subsequence (LCS) with the item, which tolerates
insertions, deletions and substitutions. If that is inconclusive, the item's answer must also be present.
Verbatim excerpts are also looked up by n-gram hash, so they are found regardless of cosine similarity and overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs
from tabprep.llm.arrays import ranges, find_run_offsets, slice_by_text_bytes
from tabprep.llm.corpus import select_documents_with_id, count_text_bytes, exclude_ids
from tabprep.llm.latent import LatentSettings, LatentSpace, fit_latent_space
from tabprep.llm.words import hash_words
from tabprep.operators.lookup import checkpoint, union
from tabprep.session import broadcast_model

_MATCHES_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, overlap double, has_answer boolean"
)
_BATCH_BYTES = 1 << 19
_COSINES_PER_BATCH = 1 << 21
_NGRAM_HASH_BASE = 0x2545F4914F6CDD1D

# The best possible (overlap, has_answer) result; further checks cannot improve on it.
_VERBATIM_MATCH = (1.0, True)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    *Overlap* is the fraction of the item's words (or of ``checked_words`` consecutive words of a longer item) that
    appear in order in a document window twice that long. An overlap of at least ``sure_overlap`` is a match on its
    own. An overlap of at least ``least_overlap`` also requires the answer in the window or within ``answer_reach``
    words after it. An item without an answer is treated as a completion task whose answer is its last
    ``closing_words`` words. Fewer than ``min_words`` common words are insufficient for a match. The benchmark is
    broadcast in blocks of about ``block_bytes``, one per corpus scan.

    An *exact n-gram match* (``run_words`` consecutive words of an item, or all of a shorter one) counts at any overlap.
    """

    min_cosine: float = 0.3
    sure_overlap: float = 0.7
    least_overlap: float = 0.5
    min_words: int = 6
    checked_words: int = 64
    closing_words: int = 3
    answer_reach: int = 64
    block_bytes: int = 4 << 20
    run_words: int = 13


def compute_lcs_length(pattern: Sequence[int], words: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel method of Allison and Dix."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in words:
        if word in position_masks:
            matched = unmatched & position_masks[word]
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every n-gram of ``length`` words within each text."""
    keys = hashes.copy()
    for step in range(1, length):
        keys *= _NGRAM_HASH_BASE
        keys[:-step] += hashes[step:]
    ngram_starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    return ngram_starts, keys.take(ngram_starts)


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index from the hash of each n-gram of ``length`` words to the benchmark passages it starts in."""

    length: int
    keys: pd.Index
    sought: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        offsets: np.ndarray,
        passage_starts: np.ndarray,
        settings: MatchSettings,
    ) -> Iterator[_NgramIndex]:
        """Yield one index per n-gram length. ``passage_starts`` holds the word offset of each benchmark passage."""
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, settings.run_words) * (
            n_words >= settings.min_words
        )
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_starts, keys = _hash_ngrams(hashes, offsets, length)
            pairs = np.column_stack(
                [keys, np.searchsorted(passage_starts, ngram_starts, "right") - 1]
            )
            keys, item_passages = np.unique(
                pairs[np.repeat(lengths, n_words)[ngram_starts] == length], axis=0
            ).T
            bounds = find_run_offsets(keys)
            yield cls(length, pd.Index(keys[bounds[:-1]]), item_passages, bounds)

    def quoted_in(
        self, hashes: np.ndarray, offsets: np.ndarray, passage_starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (document passage, benchmark passage) pairs in which the same n-gram starts."""
        ngram_starts, keys = _hash_ngrams(hashes, offsets, self.length)
        key_indices = self.keys.get_indexer(keys)
        passages = (
            np.searchsorted(passage_starts, ngram_starts[key_indices >= 0], "right") - 1
        )
        key_indices = key_indices[key_indices >= 0]
        bounds = find_run_offsets(passages)
        for passage, ngrams in zip(
            passages[bounds[:-1]].tolist(), np.split(key_indices, bounds[1:-1])
        ):
            postings = ranges(
                self.offsets[ngrams], self.offsets[ngrams + 1] - self.offsets[ngrams]
            )
            yield from (
                (passage, item_passage)
                for item_passage in np.unique(self.sought[postings]).tolist()
            )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A benchmark block: each item's words and answer, and each passage's item index, offset and search vector."""

    item_ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    item: np.ndarray
    start: np.ndarray
    vectors: np.ndarray
    runs: list[_NgramIndex]
    settings: MatchSettings

    @classmethod
    def of(
        cls, rows: pa.Table, space: LatentSpace, settings: MatchSettings
    ) -> _BenchmarkBlock:
        (hashes, offsets), (answer_hashes, answer_offsets) = hash_words(
            rows["text"]
        ), hash_words(rows["answer"])
        words = np.split(hashes, offsets[1:-1])
        answers = [
            answer if len(answer) else item_words[-settings.closing_words :]
            for item_words, answer in zip(
                words, np.split(answer_hashes, answer_offsets[1:-1])
            )
        ]
        item_indices, starts, terms = space.settings.passages(hashes, offsets)
        is_eligible = np.diff(offsets)[item_indices] >= settings.min_words
        item_indices = item_indices[is_eligible]
        starts = starts[is_eligible]
        vectors = space.project(terms[is_eligible])
        # Normalize by each passage's latent self-similarity, so an exact copy scores 1 regardless of the rank.
        vectors /= np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-12)
        ngram_indexes = list(_NgramIndex.of(hashes, offsets, starts, settings))
        return cls(
            rows["item_id"].to_pylist(),
            words,
            answers,
            item_indices,
            starts - offsets[item_indices],
            vectors,
            ngram_indexes,
            settings,
        )

    def candidates(
        self, passage_vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document passage, benchmark passage, cosine) for each pair scoring at least ``min_cosine``."""
        batch_size = max(1, _COSINES_PER_BATCH // max(len(self.vectors), 1))
        for start in range(0, len(passage_vectors), batch_size):
            cosines = passage_vectors[start : start + batch_size] @ self.vectors.T
            hits = np.flatnonzero(cosines >= self.settings.min_cosine)
            passages, item_passages = np.unravel_index(hits, cosines.shape)
            yield from zip(
                (start + passages).tolist(),
                item_passages.tolist(),
                cosines.take(hits).tolist(),
            )

    def check(
        self,
        item_passage: int,
        doc_words: np.ndarray,
        position: int,
        passage_words: int,
        is_ngram_match: bool,
    ) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if the passage's item matches the document near ``position``, else None."""
        settings = self.settings
        item_words = self.words[self.item[item_passage]]
        centred_start = (
            self.start[item_passage] - (settings.checked_words - passage_words) // 2
        )
        pattern_start = max(
            0, min(centred_start, len(item_words) - settings.checked_words)
        )
        pattern = item_words[
            pattern_start : pattern_start + settings.checked_words
        ].tolist()
        span = 2 * len(pattern)
        min_common = max(settings.min_words, settings.least_overlap * len(pattern))
        context = doc_words[
            max(0, position - span) : position
            + passage_words
            + span
            + settings.answer_reach
        ].tolist()
        if not is_ngram_match and compute_lcs_length(pattern, context) < min_common:
            return None
        starts = range(0, len(context), max(1, len(pattern) // 4))
        n_common, start = max(
            (compute_lcs_length(pattern, context[start : start + span]), start)
            for start in starts
        )
        has_answer = _contains_phrase(
            context[start : start + span + settings.answer_reach],
            self.answers[self.item[item_passage]].tolist(),
        )
        overlap = n_common / len(pattern)
        is_fuzzy_match = n_common >= min_common and (
            has_answer or overlap >= settings.sure_overlap
        )
        return (overlap, has_answer) if is_ngram_match or is_fuzzy_match else None


def _find_matches(
    documents: DataFrame, space: LatentSpace, block: _BenchmarkBlock
) -> DataFrame:
    model_broadcast = broadcast_model(documents.sparkSession, (space, block))

    def match_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        space, block = model_broadcast.value
        hashes, offsets = hash_words(batch["text"])
        doc_indices, passage_starts, terms = space.settings.passages(hashes, offsets)
        doc_ids = batch["doc_id"].to_pylist()
        verbatim_pairs = set()
        vectors = space.project(terms)
        ngram_candidates = (
            (
                passage,
                item_passage,
                float(vectors[passage] @ block.vectors[item_passage]),
                True,
            )
            for ngram_index in block.runs
            for passage, item_passage in ngram_index.quoted_in(
                hashes, offsets, passage_starts
            )
        )
        cosine_candidates = (
            (*candidate, False) for candidate in block.candidates(vectors)
        )
        passage_words = space.settings.passage_words
        for passage, item_passage, cosine, is_ngram_match in chain(
            ngram_candidates, cosine_candidates
        ):
            doc_idx, item_idx = pair = doc_indices[passage], block.item[item_passage]
            words = hashes[offsets[doc_idx] : offsets[doc_idx + 1]]
            position = passage_starts[passage] - offsets[doc_idx]
            result = (
                _VERBATIM_MATCH
                if pair in verbatim_pairs
                else block.check(
                    item_passage, words, position, passage_words, is_ngram_match
                )
            )
            if result == _VERBATIM_MATCH:
                verbatim_pairs.add(pair)
            if result:
                yield doc_ids[doc_idx], block.item_ids[item_idx], cosine, *result

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {
            "doc_id": "int64",
            "item_id": "int64",
            "cosine": "double",
            "overlap": "double",
            "has_answer": "bool",
        }
        for batch in batches:
            for batch_slice in slice_by_text_bytes(batch["text"], _BATCH_BYTES):
                if matches := list(match_batch(batch[batch_slice])):
                    yield pa.record_batch(
                        list(map(list, zip(*matches))), schema=pa.schema(types)
                    )

    aggregations = alias_exprs(
        cosine="max(cosine)", overlap="max(overlap)", has_answer="max(has_answer)"
    )
    matches = checkpoint(
        documents.mapInArrow(match_partition, _MATCHES_SCHEMA)
        .groupBy("doc_id", "item_id")
        .agg(*aggregations)
    )
    model_broadcast.unpersist()
    return matches


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    latent: LatentSettings = LatentSettings(),
    answer: str | None = None,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``item_id``, ``cosine``, ``overlap`` and ``has_answer``.

    ``benchmark`` has ``item_id``, ``text`` and an optional answer column named by ``answer``. Case and punctuation are
    ignored. Items and documents that are null, empty or too short never match. Rows with the same id are treated as
    one document or item; documents with a null id are skipped. The texts are never shuffled.
    """
    documents = select_documents_with_id(documents)
    answer_col = (
        (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")
    )
    benchmark = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string"), answer_col
    )
    space = fit_latent_space(documents, benchmark, latent)
    n_blocks = max(1, math.ceil(count_text_bytes(benchmark) / settings.block_bytes))
    blocks = (
        benchmark.where(f"pmod(xxhash64(item_id), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )
    return union(
        _find_matches(
            documents,
            space,
            _BenchmarkBlock.of(block_df.distinct().toArrow(), space, settings),
        )
        for block_df in blocks
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, answer: str | None = None
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. Rows with a null id are kept."""
    return exclude_ids(
        documents,
        find_contamination(documents, benchmark, answer=answer)
        .select("doc_id")
        .distinct(),
    )
