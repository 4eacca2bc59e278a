"""Train an interpolated modified Kneser-Ney n-gram model, stored as a table that can be joined with documents.

Given an n-gram's ``discounted`` probability and the ``backoff`` weight of its context,

    p(word | context) = discounted + backoff * p(word | lower-order context).

This recursion telescopes in log space. Each stored n-gram gets one *weight*: the log ratio of its probability to the
backed-off estimate, plus the log of its own ``backoff`` as a context. The log-probability of a text is then a constant
per token plus the weights of its n-grams of all orders. N-grams missing from the table contribute nothing.

An n-gram is a row of ``order`` word ids in reverse order, zero-padded for lower orders. Its lookup key is a 64-bit
hash. The vocabulary is unbounded. The *head* (the most frequent words) is broadcast and uses frequency ranks as ids,
which keeps shuffles small. The *tail* (all other known words) is a lookup table and uses word hashes as ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import double, alias_exprs
from tabprep.llm.arrays import (
    flatten_lists,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    sum_by_row,
    find_run_offsets,
    slice_by_text_bytes,
)
from tabprep.llm.corpus import eager_shuffle_cleanup, materialize_table
from tabprep.llm.shards import BLOCK_SCHEMA, Shards, pack, records, unpack_blocks
from tabprep.llm.words import hash_words
from tabprep.operators.lookup import Lookup, union
from tabprep.sources.storage import working_folder

START, END, UNKNOWN = 1, 2, 3

# Weights are quantized to integer multiples of this unit so that sums do not depend on the order of addition.
WEIGHT_UNIT = 2.0**-24

COUNT_BATCH_BYTES = 4 << 20

_MAX_ORDER = 5
_KEY_FACTORS = mix64(np.arange(_MAX_ORDER)).view(np.int64) | 1

_COUNTS_SCHEMA = (
    "compressed boolean, records binary, counts_of_counts array<bigint>, total bigint"
)
_NGRAM_STATS_SCHEMA = "seen bigint, odds float, backoff float, context_seen bigint"
_BLOCK_RECORDS = 1 << 16

# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramSettings:
    """Training settings for the n-gram model.

    Words below ``min_count`` map to the unknown token. N-grams below it are pruned and their probability mass goes to
    the backoff. The unknown token covers all pruned words, plus ``unseen_words`` more absent from the training corpus.
    ``broadcast_words`` caps the size of the vocabulary head, and ``shard_ngrams`` sets how many n-grams a task holds
    in memory; neither affects the trained model.
    """

    order: int = 3
    min_count: int = 2
    broadcast_words: int = 1_000_000
    unseen_words: int = 100_000
    shard_ngrams: int = 1_000_000

    def __post_init__(self) -> None:
        if not 2 <= self.order <= _MAX_ORDER:
            raise ValueError(f"order must lie between 2 and {_MAX_ORDER}")

    @property
    def columns(self) -> list[str]:
        """Names of the columns that store an n-gram's word ids."""
        return [f"word_{lag}" for lag in range(self.order)]

    def schema(self, extra_fields: str) -> str:
        return ", ".join([*(f"{name} bigint" for name in self.columns), extra_fields])

    def layout(self, *extra_fields: str) -> np.dtype:
        """Return a structured dtype with an ``ngram`` field and the given integer fields."""
        return np.dtype(
            [("ngram", "i8", (self.order,)), *((name, "i8") for name in extra_fields)]
        )

    def to_columns(self, ngrams: np.ndarray) -> dict[str, np.ndarray]:
        return dict(zip(self.columns, np.ascontiguousarray(ngrams.T)))

    def from_columns(self, table: pa.Table) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in self.columns])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams to 64-bit keys. Zero padding has no effect, so hashing the leading columns gives suffix keys."""
    return ngrams @ _KEY_FACTORS[: ngrams.shape[1]]


def get_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the last ``order`` words of each n-gram, zero-padded."""
    return ngrams * (np.arange(ngrams.shape[1]) < order)


def sum_by_ngram(ngrams: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group by n-gram and return the distinct n-grams, followed by the sums of each integer column."""
    keys = hash_ngrams(ngrams)
    sort_idx = np.argsort(keys)
    offsets = find_run_offsets(keys[sort_idx])
    return ngrams[sort_idx[offsets[:-1]]], *(
        sum_by_row(column[sort_idx], offsets) for column in columns
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to ids.

    ``head`` is a broadcast index of word hashes, sorted by descending frequency. ``n_known`` includes the tail.
    """

    settings: NgramSettings
    head: Broadcast
    n_known: int
    n_left_out: int
    n_tokens: int

    def with_tail_words(self, texts: DataFrame, tail: Lookup | None) -> DataFrame:
        """Add a ``tail_words`` column with the hashes of the tail words found in each ``text``."""
        if tail is None:
            return texts.withColumn("tail_words", F.lit(None).cast("array<bigint>"))

        def find_non_head_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_text_bytes(batch["text"], COUNT_BATCH_BYTES)
            ):
                hashes, offsets = hash_words(
                    rows["text"], fold_case=False, punctuation=True
                )
                positions = np.flatnonzero(self.head.value.get_indexer(hashes) < 0)
                text_keys = rows["text_key"].take(
                    np.searchsorted(offsets, positions, "right") - 1
                )
                pairs = pa.table({"text_key": text_keys, "word": hashes[positions]})
                yield from pairs.group_by(
                    pairs.column_names, use_threads=False
                ).aggregate([]).to_batches()

        keyed_df = texts.withColumn("text_key", F.xxhash64("text"))
        with eager_shuffle_cleanup(texts.sparkSession), working_folder(
            texts.sparkSession, "words"
        ) as work_dir:
            candidates_df = materialize_table(
                keyed_df.mapInArrow(
                    find_non_head_words, "text_key bigint, word bigint"
                ),
                f"{work_dir}/asked",
            )
            matched_df = (
                tail.join(candidates_df, "left_semi")
                .groupBy("text_key")
                .agg(*alias_exprs(tail_words="collect_set(word)"))
            )
            words_by_text = Lookup(matched_df, ["text_key"])
        return words_by_text.join(keyed_df, "left").drop("text_key")

    def ngrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-grams and their per-text offsets.

        Each text yields one n-gram for the start context, one per word and one for the end token.
        ``batch`` must have ``text`` and ``tail_words`` columns.
        """
        order, (hashes, word_offsets) = self.settings.order, hash_words(
            batch["text"], fold_case=False, punctuation=True
        )
        word_ids = self.head.value.get_indexer(hashes) + UNKNOWN + 1
        n_words = np.diff(word_offsets)
        non_head_idx = np.flatnonzero(word_ids == UNKNOWN)
        tail_idx = non_head_idx[
            np.isin(hashes[non_head_idx], flatten_lists(batch["tail_words"])[0])
        ]
        word_ids[tail_idx] = hashes[tail_idx]
        padded_offsets = lengths_to_offsets(n_words + order + 1)
        ids = np.full(padded_offsets[-1], START)
        ids[ranges(padded_offsets[:-1] + order, n_words)] = word_ids
        ids[padded_offsets[1:] - 1] = END
        ngram_ends = ranges(padded_offsets[:-1] + order - 1, n_words + 2)
        return np.column_stack(
            [ids.take(ngram_ends - lag) for lag in range(order)]
        ), lengths_to_offsets(n_words + 2)


@dataclass(frozen=True)
class LanguageModel:
    """A trained Kneser-Ney model.

    ``weights`` has one row per stored n-gram, with its ``weight`` and occurrence count (``seen``). ``token_weight`` is
    the constant added for each predicted token. ``unknown_weight`` splits the unknown token's probability across all
    out-of-vocabulary words. ``tail`` is ``None`` if the whole vocabulary fits in the head.
    """

    vocabulary: Vocabulary
    tail: Lookup | None
    weights: DataFrame
    token_weight: float
    unknown_weight: float


def select_most_frequent(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``seen``.

    Ties that straddle the limit are all dropped, so no tie-breaker is needed.
    """
    cumulative_df = (
        df.groupBy("seen")
        .count()
        .selectExpr("seen", "sum(count) OVER (ORDER BY seen DESC) AS n_rows")
    )
    cutoff = cumulative_df.where(f"n_rows > {max_rows}").agg(F.max("seen")).first()[0]
    return df.where(f"seen > {cutoff or 0}")


def _build_vocabulary(
    texts: DataFrame, settings: NgramSettings
) -> tuple[Vocabulary, Lookup | None]:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], 2 * COUNT_BATCH_BYTES):
                hashes, _ = hash_words(
                    batch["text"][chunk], fold_case=False, punctuation=True
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["word", "seen"]
                )

    spark = texts.sparkSession
    counts_df = (
        texts.mapInArrow(count_words, "word bigint, seen bigint")
        .groupBy("word")
        .agg(*alias_exprs(seen="sum(seen)"))
    )
    with working_folder(spark, "words") as work_dir:
        counts_df = materialize_table(counts_df, f"{work_dir}/counts")
        is_known = f"seen >= {settings.min_count}"
        totals_df = counts_df.selectExpr(
            "count(1)", f"count_if({is_known})", "coalesce(sum(seen), 0)"
        )
        (n_distinct, n_known, n_tokens), known_df = totals_df.first(), counts_df.where(
            is_known
        )
        head = select_most_frequent(known_df, settings.broadcast_words).toArrow()
        head = head.sort_by([("seen", "descending"), ("word", "ascending")])
        tail_df = (
            known_df.where(f"seen < {head['seen'][-1].as_py()}")
            if len(head)
            else known_df
        )
        tail = Lookup(tail_df.select("word"), ["word"]) if len(head) < n_known else None
    head_bc = spark.sparkContext.broadcast(pd.Index(head["word"].to_numpy()))
    return Vocabulary(settings, head_bc, n_known, n_distinct - n_known, n_tokens), tail


def _estimate_discounts(counts_of_counts: Sequence[int | None]) -> tuple[float, ...]:
    """Estimate discounts from the number of n-grams with counts 1 to 4, following Chen and Goodman."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    estimates = tuple(
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramCounter:
    """Distributed n-gram counter, sharded by context. Each context has at most one entry per known word.

    Unigrams all share the empty context, so they are sharded by word instead.
    """

    vocabulary: Vocabulary
    shards: Shards

    @property
    def _layout(self) -> np.dtype:
        """Record dtype. Estimation uses ``count``: raw counts at the highest order, continuation counts below it."""
        return self.vocabulary.settings.layout("count", "seen")

    def _groups(self, ngrams: np.ndarray) -> np.ndarray:
        return np.where(ngrams[:, 1] == 0, ngrams[:, 0], hash_ngrams(ngrams[:, 1:]))

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for blocks in batches:
            for chunk in slice_by_text_bytes(blocks["records"], COUNT_BATCH_BYTES // 2):
                yield unpack_blocks(blocks[chunk], self._layout)

    def _summed(self, *fields: np.ndarray) -> np.ndarray:
        return records(
            self._layout, **dict(zip(self._layout.names, sum_by_ngram(*fields)))
        )

    def _send(
        self, ngrams: np.ndarray, occurrences: np.ndarray
    ) -> list[pa.RecordBatch]:
        entries = _sort_by_context(
            self._summed(ngrams, np.ones_like(occurrences), occurrences)
        )
        return self.shards.deal(
            entries, self.shards.of(self._groups(entries["ngram"]))
        ).to_batches()

    def in_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], COUNT_BATCH_BYTES):
                ngrams, offsets = self.vocabulary.ngrams(batch[chunk])
                ngrams = np.delete(ngrams, offsets[:-1], axis=0)
                yield from self._send(ngrams, np.ones(len(ngrams), int))

    def continuations(self, counts_df: DataFrame, order: int) -> DataFrame:
        """Derive continuation counts (distinct preceding words) for ``order`` from the counts of ``order + 1``."""

        def count_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in self._read(batches):
                yield from self._send(
                    get_suffixes(entries["ngram"], order), entries["seen"]
                )

        return counts_df.mapInArrow(count_suffixes, BLOCK_SCHEMA)

    def tally(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Incrementally aggregate one shard's counts and emit sorted blocks that never split a context."""
        entries = np.empty(0, self._layout)
        for new_entries in self._read(blocks):
            entries = np.concatenate([entries, new_entries])
            entries = self._summed(*(entries[name] for name in self._layout.names))
        entries = _sort_by_context(entries)
        group_offsets = find_run_offsets(self._groups(entries["ngram"]))
        for chunk in slice_by_size(np.diff(group_offsets), _BLOCK_RECORDS):
            block = entries[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            counts_of_counts = np.bincount(np.minimum(block["count"], 5), minlength=6)[
                1:
            ]
            block_stats = {
                "counts_of_counts": [counts_of_counts],
                "total": [block["count"].sum()],
            }
            yield pa.record_batch(pack(block, np.array([0, len(block)])) | block_stats)

    def shares(self, counts_df: DataFrame, order: int) -> DataFrame:
        """Prune and discount n-grams, returning their ``backoff`` and ``odds`` (discounted probability / backoff).

        ``context_seen`` is nonzero only on the first row of each context.
        """
        totals = counts_df.selectExpr(
            *(f"sum(counts_of_counts[{index}])" for index in range(5)), "sum(total)"
        ).first()
        *counts_of_counts, grand_total = (value or 0 for value in totals)
        discounts = np.array([0, *_estimate_discounts(counts_of_counts[:4])])
        settings = self.vocabulary.settings
        total_discount = discounts[[1, 2, 3, 3, 3]] @ counts_of_counts

        def apply_discounts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in self._read(batches):
                counts = entries["count"]
                offsets = find_run_offsets(self._groups(entries["ngram"]))
                keep_mask = (entries["seen"] >= settings.min_count) | (order == 1)
                removed_mass = np.where(
                    keep_mask, discounts[np.minimum(counts, 3)], counts
                )
                context_idx = (
                    np.searchsorted(offsets, np.flatnonzero(keep_mask), "right") - 1
                )
                backoff_mass = np.add.reduceat(removed_mass, offsets[:-1])[context_idx]
                is_first = np.diff(context_idx, prepend=-1) > 0
                context_totals = sum_by_row(counts, offsets)[context_idx]
                if order == 1:
                    # The empty context spans all shards, so use the global totals.
                    backoff_mass[:], context_totals[:] = total_discount, grand_total
                yield pa.record_batch(
                    {
                        **settings.to_columns(entries["ngram"][keep_mask]),
                        "seen": entries["seen"][keep_mask],
                        "odds": (
                            (counts - removed_mass)[keep_mask] / backoff_mass
                        ).astype(np.float32),
                        "backoff": (backoff_mass / context_totals).astype(np.float32),
                        "context_seen": sum_by_row(entries["seen"], offsets)[
                            context_idx
                        ]
                        * is_first,
                    }
                )

        return counts_df.mapInArrow(
            apply_discounts, settings.schema(_NGRAM_STATS_SCHEMA)
        )


def _sort_by_context(entries: np.ndarray) -> np.ndarray:
    """Sort records by word id from first word to last, which keeps contexts contiguous and compresses well."""
    # Downcast the ids because narrow integer types sort much faster.
    sort_keys = [
        ids.astype(np.min_scalar_type(ids.max(initial=0)))
        for ids in entries["ngram"].view(np.uint64).T
    ]
    return entries.take(np.lexsort(sort_keys))


def _compute_stats_by_order(
    texts: DataFrame, vocabulary: Vocabulary, output_dir: str
) -> dict[int, DataFrame]:
    """Compute n-gram statistics for each order, highest first.

    The unpruned counts of an order are deleted once those of the next lower order are materialized.
    """
    spark = texts.sparkSession
    settings = vocabulary.settings
    stats_by_order = {}
    counter = _NgramCounter(
        vocabulary, Shards.sized(spark, vocabulary.n_tokens, settings.shard_ngrams)
    )

    def aggregate_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return counter.tally(blocks)

    partial_counts_df = texts.mapInArrow(counter.in_texts, BLOCK_SCHEMA)
    with ExitStack() as previous_stack:
        for order in range(settings.order, 0, -1):
            with ExitStack() as current_stack:
                work_dir = current_stack.enter_context(working_folder(spark, "ngrams"))
                counts_df = materialize_table(
                    counter.shards.gather(partial_counts_df).applyInArrow(
                        aggregate_shard, _COUNTS_SCHEMA
                    ),
                    f"{work_dir}/tallies",
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            stats_by_order[order] = materialize_table(
                counter.shares(counts_df, order), f"{output_dir}/shares-{order}"
            )
            partial_counts_df = counter.continuations(counts_df, order - 1)
    return stats_by_order


def _interpolate_weight_terms(
    stats_by_order: dict[int, DataFrame], settings: NgramSettings, uniform_prob: float
) -> DataFrame:
    """Compute the probability and backoff terms of the weights, interpolating from the lowest order up.

    Relies on the suffix of every stored n-gram being stored too.
    """
    term_dfs = []
    current_df = stats_by_order[1].select(
        "*", *alias_exprs(shorter=double(uniform_prob))
    )
    word_cols = settings.columns
    context_exprs = dict(zip(word_cols, [*word_cols[1:], "0L"]))
    for order in range(1, settings.order + 1):
        term_dfs.append(
            current_df.selectExpr(*word_cols, "log1p(odds / shorter) AS weight", "seen")
        )
        if order < settings.order:
            higher_order_df = stats_by_order[order + 1]
            backoff_cols = alias_exprs(
                **context_exprs, weight="ln(backoff)", seen="context_seen"
            )
            term_dfs.append(
                higher_order_df.where("context_seen > 0").select(*backoff_cols)
            )
            suffixes_df = current_df.selectExpr(
                *word_cols[:order],
                "float(backoff * (double(odds) + shorter)) AS shorter",
            )
            current_df = higher_order_df.join(suffixes_df, word_cols[:order])
    return union(term_dfs).withColumn(
        "weight", F.expr(f"bigint(rint(weight / {double(WEIGHT_UNIT)}))")
    )


def train_language_model(
    train_df: DataFrame, settings: NgramSettings = NgramSettings()
) -> LanguageModel:
    """Train the model on ``train_df``, treating each ``text`` as one sequence of words and punctuation.

    Tokenization is case-sensitive. Texts are deduplicated, since duplicates would push all their n-grams over the
    cutoff and distort the discounts. If the input is empty, all words are unknown.
    """
    spark = train_df.sparkSession
    with eager_shuffle_cleanup(spark), working_folder(spark, "terms") as terms_dir:
        with working_folder(spark, "counts") as counts_dir:
            texts = materialize_table(
                train_df.select(F.col("text").cast("string")).distinct(),
                f"{counts_dir}/texts",
            )
            vocabulary, tail = _build_vocabulary(texts, settings)
            stats_by_order = _compute_stats_by_order(
                vocabulary.with_tail_words(texts, tail), vocabulary, counts_dir
            )
            # The model predicts the end and unknown tokens in addition to the known words.
            uniform_prob = 1 / (vocabulary.n_known + 2)
            backoff = stats_by_order[1].agg(F.max("backoff")).first()[0] or 1.0
            terms_df = materialize_table(
                _interpolate_weight_terms(stats_by_order, settings, uniform_prob),
                f"{terms_dir}/terms",
            )
        weights_df = materialize_table(
            terms_df.groupBy(*settings.columns).agg(
                *alias_exprs(weight="sum(weight)", seen="max(seen)")
            )
        )
    n_unknown = max(vocabulary.n_left_out + settings.unseen_words, 1)
    return LanguageModel(
        vocabulary,
        tail,
        weights_df,
        math.log(backoff * uniform_prob),
        -math.log(n_unknown),
    )
