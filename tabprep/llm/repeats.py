"""Exact substring deduplication using a suffix array built by prefix-free parsing (see ``phrases``).

Suffixes that share a long prefix share their first trigger. The suffix array is therefore sharded by trigger, and
every run of equal prefixes falls entirely within one shard. The texts are shuffled once, into *packs* that co-locate
duplicates, and three stages then read those packs:

1. Count the triggers. A trigger that occurs once cannot be part of a duplicate, so its phrase needs no sorting.
2. Combine the dictionary and parse suffix arrays for the remaining phrases: locally if the pack contains all
   occurrences of their trigger, and otherwise in the trigger's shard.
3. Remove the duplicate spans.

Hashes are used only for partitioning and pruning; substrings are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabprep.functions.sql import alias_exprs
from tabprep.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_size,
    ranges,
    sum_by_row,
    find_run_offsets,
)
from tabprep.llm.corpus import select_documents_with_id
from tabprep.llm.phrases import (
    PhraseParser,
    hash_rows,
    rank_unique_rows,
    extract_byte_windows,
)
from tabprep.llm.shards import BLOCK_SCHEMA, Shards, records, unpack_blocks
from tabprep.operators.lookup import Lookup, checkpoint_and_measure

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

_TRIGGER_DTYPE = np.dtype(
    [("key", "u8"), ("count", "i8"), ("pack", "i4"), ("is_local", "?")]
)
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("start", "i8"),
        ("n_lead", "i8"),
        ("n_after", "i8"),
        ("doc_id", "i8"),
    ]
)

# A duplicate span within a pack. With a nonzero ``shift``, it counts only if another starts that many bytes earlier.
_SPAN_DTYPE = np.dtype(
    [("start", "i8"), ("length", "i2"), ("shift", "i8"), ("pack", "i4")]
)

_PARSE_BATCH_BYTES = 1 << 18
_CONTEXTS_PER_BATCH = 1 << 16
_PARTS_PER_SHARD = 8
_SUFFIX_BYTES = 32

# Per-document overhead added to the text size when sizing packs.
_ROW_BYTES = 32


@dataclass(frozen=True)
class _PackedTexts:
    """The concatenated texts of one pack, in an order that is deterministic across task retries."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table) -> _PackedTexts:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            documents["shard"][0].as_py(),
            documents["doc_id"].to_numpy(),
            *flatten_bytes(documents["text"]),
        )


@dataclass(frozen=True)
class _DedupTasks:
    """The executor-side deduplication stages.

    There are as many shards as packs. Each shard is sorted in parts, which are shuffled together to keep blocks large.
    """

    parser: PhraseParser
    packs: Shards
    hot_count: int

    @property
    def _phrase(self) -> np.dtype:
        context_field = ("context", "u1", self.parser.context_bytes)
        return np.dtype(
            [
                context_field,
                ("doc_id", "i8"),
                ("start", "i8"),
                ("pack", "i4"),
                ("part", "u1"),
            ]
        )

    def _parse(self, pack: _PackedTexts) -> np.ndarray:
        parser, occurrences = self.parser, []
        for doc_slice in slice_by_size(np.diff(pack.offsets), _PARSE_BATCH_BYTES):
            offsets = pack.offsets[doc_slice.start : doc_slice.stop + 1]
            starts, doc_idx = parser.triggers(
                pack.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            starts += offsets[0]
            hashes = hash_rows(extract_byte_windows(pack.data, starts, parser.width))
            # The shard id plus 32 hash bits distinguishes triggers well enough for pruning.
            key = self.packs.of(hashes) << 32 | hashes >> 32
            n_lead = np.minimum(
                np.diff(starts, prepend=-1) - 1, starts - offsets[doc_idx]
            )
            n_after = np.minimum(
                offsets[doc_idx + 1] - starts - parser.width, parser.reach
            )
            doc_id = pack.doc_ids[doc_slice][doc_idx]
            occurrences.append(
                records(
                    _OCCURRENCE_DTYPE,
                    key=key,
                    start=starts,
                    n_lead=n_lead,
                    n_after=n_after,
                    doc_id=doc_id,
                )
            )
        occurrences = np.concatenate(occurrences)
        return occurrences.compress(
            occurrences["n_lead"] + occurrences["n_after"] >= parser.reach
        )

    def count_triggers(self, documents: pa.Table) -> pa.Table:
        pack = _PackedTexts.of(documents)
        keys, counts = np.unique(self._parse(pack)["key"], return_counts=True)
        return self.packs.deal(
            records(_TRIGGER_DTYPE, key=keys, count=counts, pack=pack.number),
            keys >> 32,
        )

    def report_shared_triggers(self, blocks: pa.Table) -> pa.Table:
        triggers = unpack_blocks(blocks, _TRIGGER_DTYPE)
        group_ids, _ = pd.factorize(triggers["key"])
        totals = np.bincount(group_ids, triggers["count"])[group_ids]
        triggers["is_local"] = (totals == triggers["count"]) & (
            totals <= self.hot_count
        )
        triggers["count"] = totals
        shared_triggers = triggers[totals > 1]
        return self.packs.deal(shared_triggers, shared_triggers["pack"])

    def _phrases(
        self, pack: _PackedTexts, padded_data: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        contexts = self.parser.contexts(
            padded_data,
            occurrences["start"],
            occurrences["n_lead"],
            occurrences["n_after"],
        )
        return records(
            self._phrase,
            context=contexts,
            doc_id=occurrences["doc_id"],
            start=occurrences["start"],
            pack=pack.number,
        )

    def _repeats(self, phrases: np.ndarray) -> np.ndarray:
        """Scan the suffix array of ``phrases`` for duplicate spans.

        In each run of equal prefixes, all occurrences outside the document with the smallest id are duplicates.
        """
        phrase_idx, lead, continues_run = self.parser.suffix_order(phrases["context"])
        is_duplicate = _has_earlier_document(
            phrases["doc_id"][phrase_idx], np.cumsum(~continues_run) - 1
        )
        max_lead = np.full(len(phrases), -1)
        min_lead = np.full(len(phrases), self.parser.depth)
        np.maximum.at(max_lead, phrase_idx[is_duplicate], lead[is_duplicate])
        np.minimum.at(min_lead, phrase_idx[is_duplicate], lead[is_duplicate])
        # The duplicate prefixes of a phrase all contain its trigger, so they merge into one contiguous span.
        length = self.parser.depth + max_lead - min_lead
        return records(
            _SPAN_DTYPE,
            start=phrases["start"] - max_lead,
            length=length,
            pack=phrases["pack"],
        )[max_lead >= min_lead]

    def _whole_contexts(
        self, occurrences: np.ndarray, shift: np.ndarray | int = 0
    ) -> np.ndarray:
        length = occurrences["n_lead"] + self.parser.width + occurrences["n_after"]
        return records(
            _SPAN_DTYPE,
            start=occurrences["start"] - occurrences["n_lead"],
            length=length,
            shift=shift,
        )

    def _single_suffixes(self, occurrences: np.ndarray) -> np.ndarray:
        """Explode occurrences into one record per suffix, with the context trimmed to that suffix's prefix."""
        min_lead = self.parser.reach - occurrences["n_after"]
        counts = occurrences["n_lead"] + 1 - min_lead
        suffixes = occurrences.take(lengths_to_row_indices(counts))
        suffixes["n_lead"] = ranges(min_lead, counts)
        suffixes["n_after"] = self.parser.reach - suffixes["n_lead"]
        return suffixes

    def _thin_out(
        self,
        build_phrases: Callable[[np.ndarray], np.ndarray],
        occurrences: np.ndarray,
        hot_keys: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Deduplicate map-side, yielding locally resolved spans, phrases to shuffle and their shuffle keys.

        A context that also occurs in an earlier document of the pack is a duplicate in full. A hot trigger would skew
        its shard, so it is exploded into suffixes, and each distinct prefix is sent once, partitioned by its own hash.
        """
        phrases = build_phrases(occurrences)
        is_dup = _has_earlier_document(
            occurrences["doc_id"], rank_unique_rows(phrases["context"])[1]
        )
        is_hot = np.isin(occurrences["key"], hot_keys)
        yield self._whole_contexts(occurrences[is_dup]), phrases[
            ~is_dup & ~is_hot
        ], occurrences["key"][~is_dup & ~is_hot]
        for hot_batch in _chunks(
            occurrences[~is_dup & is_hot], _CONTEXTS_PER_BATCH // 4
        ):
            suffixes = self._single_suffixes(hot_batch)
            phrases = build_phrases(suffixes)
            _, first_idx, group_ids = np.unique(
                rank_unique_rows(phrases["context"])[1],
                return_index=True,
                return_inverse=True,
            )
            shift = np.where(
                _has_earlier_document(suffixes["doc_id"], group_ids),
                0,
                suffixes["start"] - suffixes["start"][first_idx[group_ids]],
            )
            local_spans = np.delete(self._whole_contexts(suffixes, shift), first_idx)
            yield local_spans, phrases[first_idx], hash_rows(
                phrases["context"][first_idx]
            )

    def send_phrases(self, documents: pa.Table, blocks: pa.Table) -> pa.Table:
        """Return phrase blocks for the shards, plus a block of locally resolved spans routed back by pack id."""
        pack = _PackedTexts.of(documents)
        triggers = unpack_blocks(blocks, _TRIGGER_DTYPE)
        build_phrases = partial(
            self._phrases, pack, np.pad(pack.data, self.parser.reach)
        )
        occurrences = self._parse(pack)

        def select_occurrences(trigger_mask: np.ndarray) -> np.ndarray:
            matches = occurrences.compress(
                pd.Index(occurrences["key"]).isin(triggers["key"][trigger_mask])
            )
            return matches.take(np.argsort(matches["key"], kind="stable"))

        non_local = select_occurrences(~triggers["is_local"])
        hot_keys = triggers["key"][triggers["count"] > self.hot_count]
        deduped = (
            self._thin_out(build_phrases, batch, hot_keys)
            for batch in _chunks(non_local, _CONTEXTS_PER_BATCH)
        )
        spans, phrases, keys = map(np.concatenate, zip(*chain.from_iterable(deduped)))
        phrases["part"] = keys % _PARTS_PER_SHARD

        local = select_occurrences(triggers["is_local"])
        offsets = find_run_offsets(local["key"])
        batches = (
            local[offsets[runs.start] : offsets[runs.stop]]
            for runs in slice_by_size(np.diff(offsets), _CONTEXTS_PER_BATCH)
        )
        spans = np.concatenate(
            [spans, *(self._repeats(build_phrases(batch)) for batch in batches)]
        )
        # Sort both phrases and spans so that similar records are adjacent, which improves compression.
        lead_order = np.lexsort(
            [phrases["start"], phrases["context"][:, self.parser.depth]]
        )
        outputs = {
            False: self.packs.deal(
                phrases.take(lead_order), self.packs.of(keys[lead_order])
            ),
            True: self.packs.deal(
                spans.take(np.argsort(spans["start"])), np.full(len(spans), pack.number)
            ),
        }
        return pa.concat_tables(
            table.append_column("is_span", pa.repeat(is_span, len(table)))
            for is_span, table in outputs.items()
        )

    def find_repeats(self, blocks: pa.Table) -> pa.Table:
        phrases = unpack_blocks(
            blocks.filter(pc.invert(blocks["is_span"])), self._phrase
        )
        spans = np.concatenate(
            [
                self._repeats(phrases[phrases["part"] == part])
                for part in range(_PARTS_PER_SHARD)
            ]
        )
        spans = spans.take(np.argsort(spans["start"]))
        span_blocks = blocks.filter(blocks["is_span"]).drop_columns("is_span")
        return pa.concat_tables(
            [self.packs.deal(spans, spans["pack"]), span_blocks],
            promote_options="permissive",
        )


def _chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(values, range(size, len(values), size))


def _has_earlier_document(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains a smaller document id. Group ids are zero-based."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[group_ids]


def _remove_spans(documents: pa.Table, blocks: pa.Table) -> pa.Table:
    pack = _PackedTexts.of(documents)
    spans = unpack_blocks(blocks, _SPAN_DTYPE)
    spans = spans.compress(
        pd.Index(spans["start"] - spans["shift"]).isin(
            spans["start"][spans["shift"] == 0]
        )
    )
    spans = spans.take(np.argsort(spans["start"]))
    starts = spans["start"]
    ends = np.maximum.accumulate(spans["start"] + spans["length"])
    doc_idx = np.searchsorted(pack.offsets, starts, "right") - 1
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_idx = doc_idx[is_boundary[:-1]]

    span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(pack.doc_ids)))
    removed = pa.StructArray.from_arrays(
        [starts - pack.offsets[doc_idx], ends - pack.offsets[doc_idx]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(pack.data)
    )
    kept_bytes = pack.data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    n_bytes = np.diff(pack.offsets)
    return pa.table(
        {
            "doc_id": pack.doc_ids,
            "n_bytes": n_bytes,
            "removed": list_array(removed, span_offsets),
            "kept": binary_array(
                kept_bytes,
                lengths_to_offsets(n_bytes - sum_by_row(ends - starts, span_offsets)),
            ),
        }
    )


def _assign_packs(
    documents: DataFrame, pack_bytes: int
) -> tuple[DataFrame, Shards, int]:
    """Return the documents with their pack id as ``shard``, the pack partitioning and the total size in bytes.

    Duplicates and near-duplicates usually share a suffix, so partitioning by suffix hash resolves most of their phrases
    locally. A skewed suffix with more than a quarter of a pack's text is salted across as many packs as needed.
    """
    documents = documents.select(
        "*", *alias_exprs(ending=f"xxhash64(substr(binary(text), -{_SUFFIX_BYTES}))")
    )
    sizes = alias_exprs(
        n_rows="count(1)",
        n_bytes=f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)",
    )
    sizes, totals = checkpoint_and_measure(
        documents.groupBy("ending").agg(*sizes), n_bytes="coalesce(sum(n_bytes), 0)"
    )
    packs = Shards.sized(documents.sparkSession, totals["n_bytes"], pack_bytes)
    n_parts_expr = f"ceil(4 * n_bytes / {totals['n_bytes'] // packs.count + 1})"
    skewed_keys = sizes.select("*", *alias_exprs(n_parts=n_parts_expr)).where(
        "n_parts > 1"
    )
    salted_key = alias_exprs(part="struct(ending, pmod(xxhash64(doc_id), n_parts))")
    salted = (
        Lookup(skewed_keys, ["ending"], size="n_rows")
        .join(documents, "left")
        .select("doc_id", "text", *salted_key)
    )
    return (
        salted.select(packs.of_column("part"), "doc_id", "text"),
        packs,
        totals["n_bytes"],
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    pack_bytes: int = 6 << 20,
    hot_count: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans (end exclusive) and the
    ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the original input, never
    cross document boundaries, and may overlap. Duplicates within one document, or among rows that share an id, are
    kept. Rows with a null id are excluded.

    ``pack_bytes`` is the amount of text that a task parses at once. A trigger with more than ``hot_count`` occurrences,
    by default a fifth of the phrases sorted at once, is spread across all shards. Neither setting changes the result.
    """
    packed_docs, packs, n_bytes = _assign_packs(
        select_documents_with_id(documents), pack_bytes
    )
    parser = PhraseParser(min_bytes)
    phrases_per_part = 2 * n_bytes // (parser.gap * packs.count * _PARTS_PER_SHARD)
    tasks = _DedupTasks(parser, packs, hot_count or phrases_per_part // 5)

    grouped_docs = packs.gather(packed_docs)
    counts = grouped_docs.applyInArrow(
        lambda docs: tasks.count_triggers(docs), BLOCK_SCHEMA
    )
    shared_triggers = packs.gather(counts).applyInArrow(
        lambda blocks: tasks.report_shared_triggers(blocks), BLOCK_SCHEMA
    )
    phrases = grouped_docs.cogroup(packs.gather(shared_triggers)).applyInArrow(
        lambda docs, triggers: tasks.send_phrases(docs, triggers),
        f"{BLOCK_SCHEMA}, is_span boolean",
    )
    spans = packs.gather(phrases).applyInArrow(
        lambda blocks: tasks.find_repeats(blocks), BLOCK_SCHEMA
    )
    return grouped_docs.cogroup(packs.gather(spans)).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
