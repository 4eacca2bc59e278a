"""Filter documents by perplexity under a language model trained on trusted text, with per-language thresholds.

Document n-grams are joined with the model shard by shard. N-grams that are *frequent* in either the model or the
documents would be hot keys in that join, so they are broadcast instead. Every other n-gram is sharded by its
shortest infrequent suffix. That suffix is rare on both sides and co-locates the n-gram with its lower-order
n-grams, so each token queries at most one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import double, alias_exprs
from tabprep.llm.arrays import (
    lengths_to_row_indices,
    sum_by_row,
    sum_by_key,
    slice_by_text_bytes,
)
from tabprep.llm.corpus import (
    select_documents_with_id,
    sample_texts,
    eager_shuffle_cleanup,
    materialize_table,
    count_text_bytes,
)
from tabprep.llm.kneser_ney import (
    COUNT_BATCH_BYTES,
    UNKNOWN,
    WEIGHT_UNIT,
    LanguageModel,
    Vocabulary,
    hash_ngrams,
    select_most_frequent,
    get_suffixes,
    sum_by_ngram,
)
from tabprep.llm.shards import BLOCK_SCHEMA, Shards, records, unpack_blocks
from tabprep.operators.lookup import Lookup, checkpoint, union

_PARTIAL_SUM_DTYPE = np.dtype([("doc_id", "i8"), ("weight", "i8"), ("n_tokens", "i8")])

# A document n-gram is frequent if it occurs at least _MIN_SAMPLE_COUNT times in _SAMPLE_DOCUMENTS sampled documents.
_SAMPLE_DOCUMENTS = 1_000
_MIN_SAMPLE_COUNT = 8

_BYTES_PER_TOKEN = 5
_WEIGHT_BATCHES = 50

# Histogram bins per unit of log-perplexity, used to compute thresholds.
_CELLS = 10_000


@dataclass(frozen=True)
class _Scorer:
    """Executor-side steps of the sharded join.

    ``frequent`` holds an index of n-gram keys and their weights, with a trailing weight of 0 for missing keys.
    """

    vocabulary: Vocabulary
    frequent: Broadcast
    token_weight: int
    unknown_weight: int
    shards: Shards

    def _route(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed weight of each n-gram's frequent suffixes, and its shard key.

        The shard key is the hash of the shortest infrequent suffix, or 0 if all suffixes are frequent.
        """
        settings, (index, weights) = self.vocabulary.settings, self.frequent.value
        (local_weights, shard_keys), pending = np.zeros(
            (2, len(ngrams)), np.int64
        ), np.arange(len(ngrams))
        for order in range(1, settings.order + 1):
            suffix_keys = hash_ngrams(ngrams[:, :order])[pending]
            positions = index.get_indexer(suffix_keys)
            local_weights[pending] += weights[positions]
            shard_keys[pending] = suffix_keys * (positions < 0)
            pending = pending[np.flatnonzero(positions >= 0)]
        return local_weights, shard_keys

    def send_weights(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        settings = self.vocabulary.settings
        for rows in map(pa.Table.from_batches, batched(batches, _WEIGHT_BATCHES)):
            ngrams = settings.from_columns(rows)
            _, shard_keys = self._route(ngrams)
            weight_records = records(
                settings.layout("weight"),
                ngram=ngrams,
                weight=rows["weight"].to_numpy(),
            )[shard_keys != 0]
            yield from self.shards.deal(
                weight_records, self.shards.of(shard_keys[shard_keys != 0])
            ).to_batches()

    def send_questions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of n-gram lookup requests and blocks of map-side partial sums per document."""
        layout = self.vocabulary.settings.layout("doc_id")
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_text_bytes(batch["text"], COUNT_BATCH_BYTES)
        ):
            doc_ids, (ngrams, offsets) = rows[
                "doc_id"
            ].to_numpy(), self.vocabulary.ngrams(rows)
            (local_weights, shard_keys), n_tokens = (
                self._route(ngrams),
                np.diff(offsets) - 1,
            )
            local_weights += (ngrams[:, 0] == UNKNOWN) * self.unknown_weight
            weights = sum_by_row(local_weights, offsets) + n_tokens * self.token_weight
            lookup_indices = np.flatnonzero(shard_keys)
            requests = records(
                layout,
                ngram=ngrams[lookup_indices],
                doc_id=doc_ids[
                    lengths_to_row_indices(np.diff(offsets))[lookup_indices]
                ],
            )
            sums = records(
                _PARTIAL_SUM_DTYPE, doc_id=doc_ids, weight=weights, n_tokens=n_tokens
            )
            for is_sum, payload, keys in (
                (False, requests, shard_keys[lookup_indices]),
                (True, sums, doc_ids),
            ):
                blocks = self.shards.deal(payload, self.shards.of(keys))
                yield from blocks.append_column(
                    "is_sum", pa.repeat(is_sum, len(blocks))
                ).to_batches()

    def answer(self, doc_blocks: pa.Table, model_blocks: pa.Table) -> pa.Table:
        settings = self.vocabulary.settings
        model = unpack_blocks(model_blocks, settings.layout("weight"))
        index = pd.Index(hash_ngrams(model["ngram"]))
        weights = np.append(model["weight"], 0)
        sums = [
            unpack_blocks(doc_blocks.filter(doc_blocks["is_sum"]), _PARTIAL_SUM_DTYPE)
        ]
        blocks = doc_blocks.filter(pc.invert(doc_blocks["is_sum"]))
        for chunk in slice_by_text_bytes(blocks["records"], COUNT_BATCH_BYTES // 8):
            requests = unpack_blocks(blocks[chunk], settings.layout("doc_id"))
            suffix_keys = (
                hash_ngrams(requests["ngram"][:, :order])
                for order in range(1, settings.order + 1)
            )
            doc_ids, weight = sum_by_key(
                requests["doc_id"],
                sum(weights[index.get_indexer(keys)] for keys in suffix_keys),
            )
            sums.append(records(_PARTIAL_SUM_DTYPE, doc_id=doc_ids, weight=weight))
        sums = np.concatenate(sums)
        return self.shards.deal(sums, self.shards.of(sums["doc_id"]))


def _select_frequent_ngrams(
    documents: DataFrame, model: LanguageModel, max_frequent: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the keys and weights of at most ``max_frequent`` n-grams from each side of the join.

    Every suffix of a selected n-gram is also selected.
    """
    vocabulary = model.vocabulary
    settings = model.vocabulary.settings
    word_columns = model.vocabulary.settings.columns

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_text_bytes(batch["text"], COUNT_BATCH_BYTES)
        ):
            ngrams, _ = vocabulary.ngrams(rows)
            for order in range(1, settings.order + 1):
                distinct, counts = sum_by_ngram(
                    get_suffixes(ngrams, order), np.ones(len(ngrams), int)
                )
                yield pa.record_batch({**settings.to_columns(distinct), "seen": counts})

    def collect_weights(df: DataFrame) -> pd.DataFrame:
        rows = df.select(*word_columns, "weight").toArrow()
        return pd.DataFrame(
            {
                "key": hash_ngrams(settings.from_columns(rows)),
                "weight": rows["weight"].to_numpy(),
            }
        )

    sample = vocabulary.with_tail_words(
        sample_texts(documents, _SAMPLE_DOCUMENTS, seed=0), model.tail
    )
    sample_counts = sample.mapInArrow(count_ngrams, settings.schema("seen bigint"))
    sample_counts = checkpoint(
        sample_counts.groupBy(*word_columns)
        .agg(*alias_exprs(seen="sum(seen)"))
        .where(f"seen >= {_MIN_SAMPLE_COUNT}")
    )
    hot_ngrams = select_most_frequent(sample_counts, max_frequent).selectExpr(
        *word_columns, "0L AS weight"
    )
    sources = (
        select_most_frequent(model.weights, max_frequent),
        model.weights.join(F.broadcast(hot_ngrams), word_columns, "left_semi"),
        hot_ngrams,
    )
    table = pd.concat(map(collect_weights, sources)).drop_duplicates("key")
    return pd.Index(table.key.to_numpy()), np.append(table.weight, 0)


def _sum_by_document(blocks: pa.Table) -> pa.Table:
    sums = unpack_blocks(blocks, _PARTIAL_SUM_DTYPE)
    return pa.table(
        list(sum_by_key(*(sums[name] for name in _PARTIAL_SUM_DTYPE.names))),
        list(_PARTIAL_SUM_DTYPE.names),
    )


def compute_perplexities(
    documents: DataFrame,
    model: LanguageModel,
    max_frequent: int = 1_000_000,
    n_waves: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (words, punctuation and the end token) and ``perplexity`` for each document.

    At most ``max_frequent`` n-grams from each side of the join are broadcast. All documents are scored in ``n_waves``
    sequential batches, each of which frees its shuffle files before the next starts. Neither setting affects results.

    Empty text is scored on the end token alone. Rows that share an id are scored as one document, and rows with a
    null id are dropped.
    """
    documents, spark = select_documents_with_id(documents), documents.sparkSession
    n_records = (
        count_text_bytes(documents) / _BYTES_PER_TOKEN / n_waves + model.weights.count()
    )
    shards = Shards.sized(spark, n_records, 2 * model.vocabulary.settings.shard_ngrams)
    with eager_shuffle_cleanup(spark):
        frequent = spark.sparkContext.broadcast(
            _select_frequent_ngrams(documents, model, max_frequent)
        )
    quantized_weights = (
        round(weight / WEIGHT_UNIT)
        for weight in (model.token_weight, model.unknown_weight)
    )
    scorer = _Scorer(model.vocabulary, frequent, *quantized_weights, shards)
    model_blocks = shards.gather(
        model.weights.drop("seen").mapInArrow(scorer.send_weights, BLOCK_SCHEMA)
    )

    def score_wave(wave: int) -> DataFrame:
        wave_documents = documents.where(f"pmod(xxhash64(doc_id), {n_waves}) = {wave}")
        wave_documents = model.vocabulary.with_tail_words(wave_documents, model.tail)
        doc_blocks = shards.gather(
            wave_documents.mapInArrow(
                scorer.send_questions, f"{BLOCK_SCHEMA}, is_sum boolean"
            )
        )
        partial_sums = doc_blocks.cogroup(model_blocks).applyInArrow(
            lambda left, right: scorer.answer(left, right), BLOCK_SCHEMA
        )
        return materialize_table(
            shards.gather(partial_sums).applyInArrow(
                _sum_by_document, "doc_id bigint, weight bigint, n_tokens bigint"
            )
        )

    perplexity = f"exp(-weight * {double(WEIGHT_UNIT)} / n_tokens)"
    return union(map(score_wave, range(n_waves))).select(
        "doc_id", "n_tokens", *alias_exprs(perplexity=perplexity)
    )


def classify_quality(
    documents: DataFrame, model: LanguageModel, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each document.

    The threshold is the given quantile of perplexity within the document's language, rounded up by at most 0.01% to
    a histogram bin edge. Documents at or below it are marked ``keep``. Documents with a null language form their
    own group. See ``compute_perplexities`` for other edge cases.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    languages = (
        select_documents_with_id(documents, "lang")
        .groupBy("doc_id")
        .agg(F.min("lang").alias("lang"))
    )
    scores = materialize_table(
        languages.join(compute_perplexities(documents, model), "doc_id")
    )
    scores = scores.withColumn("language", F.expr("coalesce(concat('=', lang), '')"))
    quantile_bin = f"percentile_disc({double(quantile)}) WITHIN GROUP (ORDER BY floor(ln(perplexity) * {_CELLS}))"
    thresholds = Lookup(
        scores.groupBy("language").agg(
            *alias_exprs(threshold=f"exp(({quantile_bin} + 1) / {_CELLS})")
        ),
        ["language"],
    )
    columns = [
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "perplexity <= threshold AS keep",
    ]
    return thresholds.join(scores).selectExpr(*columns)
