"""Exact top-k search by inner product on a bit-sliced index (O'Neil and Quass; Rinfret, O'Neil and O'Neil).

The index stores each quantized dimension of a block of rows as a set of bitmaps, one per bit of its value. Dimensions
are summed with bitwise operations, 64 rows per machine word, so the resulting scores are also bitmaps. The top rows
are selected by scanning those bitmaps from the most significant bit down, without decoding per-row scores.

A bit-sliced number is an array with bits on the first axis (least significant first) and words on the last axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import double, alias_exprs
from tabprep.functions.values import is_finite
from tabprep.llm.arrays import flatten_lists, lengths_to_row_indices, ranges
from tabprep.llm.corpus import materialize_table

_BLOCK_SCHEMA = (
    "block int, vec_ids array<bigint>, floors array<bigint>, n_bits int, slices binary"
)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Queries are batched so that each bitmap operation covers about this many words.
_WORDS_PER_BATCH = 512


@dataclass(frozen=True)
class BitSlicedIndex:
    """``blocks`` has one row per block: sorted ``vec_ids`` and bit ``slices`` of the values minus their ``floors``."""

    blocks: DataFrame
    n_blocks: int
    scale: float


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    is_valid = f"vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND {is_finite('x')})"
    values = f"transform(embedding, x -> floor({double(scale)} * double(x)))"
    # Deduplicate map-side so that repeated rows cannot skew a single task.
    return (
        vectors.filter(is_valid)
        .select(*alias_exprs(vec_id="bigint(vec_id)", values=values))
        .distinct()
    )


def _to_vector_matrix(
    rows: pa.Table, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted ids and each id's lexicographically smallest vector, truncated or zero-padded to one width."""
    flat_values, offsets = flatten_lists(rows["values"])
    ids = rows["vec_id"].to_numpy()
    lengths = np.diff(offsets)
    values = np.zeros((len(rows), max(width or 1, lengths.max(initial=0))), np.int64)
    values[lengths_to_row_indices(lengths), ranges(0, lengths)] = flat_values
    order = (
        np.lexsort([*values.T[::-1], ids])
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, values[order[first_indices], :width]


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view(np.uint64)


def _build_index_block(rows: pa.Table) -> pa.Table:
    ids, values = _to_vector_matrix(rows)
    floors = values.min(axis=0)
    deltas = np.ascontiguousarray((values - floors).T).view(np.uint64)
    n_bits = max(1, int(deltas.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps((deltas >> bit & 1).astype(bool)) for bit in range(n_bits)]
    )
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": [ids],
            "floors": [floors],
            "n_bits": pa.array([n_bits], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def build_index(
    vectors: DataFrame, scale: float = 256, block_rows: int = 16_384
) -> BitSlicedIndex:
    """Index ``vec_id`` and ``embedding`` in blocks of about ``block_rows``, quantizing each x to floor(scale * x).

    Vectors that are null, have a null id, or contain a null or non-finite component are skipped. For duplicate ids,
    the lexicographically smallest vector is kept.
    """
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    rows = _quantize_vectors(vectors, scale).select(
        "*", *alias_exprs(block=f"int(pmod(xxhash64(vec_id), {n_blocks}))")
    )
    return BitSlicedIndex(
        materialize_table(
            rows.groupBy("block").applyInArrow(_build_index_block, _BLOCK_SCHEMA)
        ),
        n_blocks,
        scale,
    )


def _add_bit_sliced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with ripple carry. ``right`` must have at least as many bits as ``left``."""
    result = np.empty((len(right) + 1, *right.shape[1:]), np.uint64)
    carry = np.zeros(right.shape[1:], np.uint64)
    for bit, addend in enumerate(right):
        partial_sum = addend ^ left[bit] if bit < len(left) else addend
        np.bitwise_xor(partial_sum, carry, out=result[bit])
        carry &= partial_sum
        if bit < len(left):
            carry |= addend & left[bit]
    result[-1] = carry
    return result


def _compute_weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bit-sliced weighted sum of the operands for each row of non-negative ``weights``.

    Uses shift-and-add: for each weight bit, the operands whose weight has that bit set are summed by tree reduction.
    The last operand is zero and pads queries that select fewer operands than the others.
    """
    n_operands = weights.shape[1]
    low_bits = []
    carry = operands[:0]
    for bit in range(max(1, int(weights.max()).bit_length())):
        selected = np.sort(
            np.where(weights >> bit & 1, np.arange(n_operands), n_operands), axis=1
        ).T
        terms = operands.take(
            selected[: max(1, (selected < n_operands).any(axis=1).sum())], axis=1
        )
        while (n_terms := terms.shape[1]) > 1:
            half = n_terms // 2
            sums = _add_bit_sliced(terms[:, :half], terms[:, half : 2 * half])
            unpaired = np.concatenate(
                [terms[:, 2 * half :], np.zeros_like(terms[:1, 2 * half :])]
            )
            terms = np.concatenate([sums, unpaired], axis=1) if n_terms % 2 else sums
        running_sum = _add_bit_sliced(*sorted([carry, terms[:, 0]], key=len))
        low_bits.append(running_sum[:1])
        carry = running_sum[1:]
    return np.concatenate([*low_bits, carry])


def _select_top_k(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's k highest bit-sliced scores.

    Scans from the most significant bit down. Tied rows with the bit set are selected if they all fit within k;
    otherwise only they remain tied. Rows still tied at the end have equal scores and fill the remaining slots in order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in scores[::-1]:
        candidates = selected | (tied & bit_slice)
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bit_slice, bit_slice)
    flags = np.unpackbits(
        np.hstack([selected, tied]).view(np.uint8), axis=1, bitorder="little"
    ).view(bool)
    query_idx, positions = np.divmod(np.flatnonzero(flags), flags.shape[1])
    is_top_k = ranges(0, np.bincount(query_idx)) < k
    return query_idx[is_top_k], positions[is_top_k] % (64 * eligible.shape[1])


def _search_block(
    block: dict, queries: pa.Table, k: int, skip_own: bool
) -> list[pa.Table]:
    ids = np.array(block["vec_ids"])
    floors = np.array(block["floors"])
    n_bits = block["n_bits"]
    slices = np.frombuffer(block["slices"], np.uint64).reshape(n_bits, len(floors), -1)
    query_ids, weights = _to_vector_matrix(queries, len(floors))
    # Bit-sliced sums have arbitrary width. Fall back to Python integers if decoding could overflow int64.
    score_bounds = np.abs(weights.astype(float)) @ (
        np.abs(floors.astype(float)) + 2.0**n_bits
    )
    dtype = np.int64 if max(score_bounds.max(), 2.0**n_bits) < 2.0**62 else object

    # Apply a negative weight as a positive weight on the dimension's complement; this offsets all scores equally.
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    magnitudes = np.hstack([np.maximum(weights, 0), np.maximum(-weights, 0)])
    weights = weights.astype(dtype)
    score_offsets = weights @ floors.astype(dtype) + np.minimum(weights, 0).sum(
        axis=1
    ) * (2**n_bits - 1)

    hits = []
    batch_size = max(1, _WORDS_PER_BATCH // slices.shape[-1])
    for start in range(0, len(query_ids), batch_size):
        batch = slice(start, start + batch_size)
        score_slices = _compute_weighted_sums(operands, magnitudes[batch])
        query, row = _select_top_k(
            score_slices,
            _pack_bitmaps((ids != query_ids[batch, None]) | (not skip_own)),
            k,
        )
        bits = (
            score_slices[:, query, row // 64] >> (row % 64).astype(np.uint64) & 1
        ).astype(dtype)
        scores = (bits << np.arange(len(bits)).astype(dtype)[:, None]).sum(
            axis=0
        ) + score_offsets[batch][query]
        if np.abs(scores).max(initial=0) >= 2**63:
            raise OverflowError(
                "a score does not fit into 64 bits; choose a smaller scale"
            )
        hits.append(
            pa.table(
                {
                    "query_id": query_ids[batch][query],
                    "vec_id": ids[row],
                    "score": scores.astype(int),
                }
            )
        )
    return hits


def search(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return each query's top k integer inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding`` and is preprocessed like the indexed vectors. ``skip_own`` excludes
    the row with the query's own id. Ties are broken by smallest id; if there are fewer than k candidates, all are
    returned. Shorter vectors are zero-padded. Scores that overflow 64 bits raise an error.

    Each pair of a query block (about ``block_queries`` queries) and an index block is processed in a single task,
    which emits k rows per query. Neither side is broadcast.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_groups = max(
        math.ceil(queries.count() / block_queries),
        math.ceil(parallelism / index.n_blocks),
    )
    n_tiles = n_groups * index.n_blocks

    def search_tile(blocks: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not len(blocks) or not len(tile_queries):
            return pa.table(
                {name: np.empty(0, int) for name in ("query_id", "vec_id", "score")}
            )
        return pa.concat_tables(
            _search_block(blocks.to_pylist()[0], tile_queries, k, skip_own)
        ).combine_chunks()

    block_tiles = f"sequence(block * {n_groups}, (block + 1) * {n_groups} - 1)"
    query_tiles = f"sequence(int(pmod(xxhash64(vec_id, 1), {n_groups})), {n_tiles - 1}, {n_groups})"
    sides = (
        index.blocks.selectExpr("*", f"explode({block_tiles}) AS tile"),
        _quantize_vectors(queries, index.scale).selectExpr(
            "*", f"explode({query_tiles}) AS tile"
        ),
    )
    grouped_blocks, grouped_queries = (
        df.repartitionById(min(n_tiles, 64 * parallelism), F.col("tile")).groupBy(
            "tile"
        )
        for df in sides
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    hits = grouped_blocks.cogroup(grouped_queries).applyInArrow(
        search_tile, _HITS_SCHEMA
    )
    return hits.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {int(k)}"
    )
