"""Near-duplicate detection with SimHash, using anchor-point covering to find similar fingerprints.

The anchors are the codewords of the perfect Hamming code of length 31, whose covering radius is 1: every 31-bit word
has one *home* anchor within Hamming distance 1. A fingerprint probes the anchors within that radius plus the
threshold, so it finds every similar fingerprint at that fingerprint's home anchor.

A code over all 64 bits would need more than 100,000 probes per fingerprint. It is therefore applied to each half:
fingerprints within 4 bits differ by at most 2 in the lower half or by at most 1 in the upper. Since a pair matches
at both of its home anchors, only the larger one is probed. This leaves 87 probes on average with no loss of recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import array, bigints, alias_exprs, total
from tabprep.limits import TASK_ROWS
from tabprep.llm.arrays import as_bytes
from tabprep.llm.components import EDGE_SCHEMA, find_component_roots, contract_edges
from tabprep.llm.corpus import (
    select_documents_with_id,
    apply_text_udf,
    only,
    materialize_table,
    exclude_ids,
)
from tabprep.operators.lookup import checkpoint, checkpoint_and_measure, union

_CODE_LENGTH = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_SEED = 42

# Beyond this distance a fingerprint would probe thousands of anchors.
MAX_DISTANCE = 7


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and SimHash ``fingerprint``: the bits set in over half of a text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a single shingle; an
    empty or null text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in as_bytes(texts).to_pylist()
            ],
            pa.int64(),
        )

    return select_documents_with_id(documents).select(
        "doc_id", apply_text_udf(fingerprint_batch, "bigint").alias("fingerprint")
    )


def _build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks that give the anchors within ``radius``, starting with the home anchor."""
    masks: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_CODE_LENGTH), weight):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _explode_anchors(nodes: DataFrame, half: int, threshold: int) -> DataFrame:
    """Return one row per anchor probed by one half of a fingerprint. A threshold of 0 gives only the home anchor."""
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> i & 1)
        for i in range(_CHECK_BITS)
    ]
    syndrome_expr = total(
        f"shiftleft(bit_count(word & {mask}) & 1, {i})"
        for i, mask in enumerate(parity_masks)
    )
    anchor_masks = array(
        map(bigints, _build_anchor_masks(_COVERING_RADIUS + threshold))
    )
    word_expr = f"(shiftrightunsigned(fingerprint, {32 * half}) & {2**_CODE_LENGTH - 1}) | {half << 32}"
    return (
        nodes.select("*", *alias_exprs(word=word_expr))
        .select("*", *alias_exprs(syndrome=syndrome_expr))
        .selectExpr(
            "*",
            "word ^ shiftright(shiftleft(1L, syndrome), 1) AS home",
            f"explode({anchor_masks}[syndrome]) AS step",
        )
        .filter("word ^ step >= home")
        .selectExpr(
            "word ^ step AS anchor",
            "word ^ step = home AS at_home",
            "node",
            "fingerprint",
        )
    )


def _build_tiles(probes: DataFrame, tile_size: int) -> DataFrame:
    """Group fingerprints by anchor, splitting each skewed anchor into a grid of tiles with one row per tile.

    ``residents`` holds the fingerprints with that home anchor, and ``visitors`` holds all fingerprints that probe it.
    """
    grids = probes.groupBy("anchor").agg(
        *alias_exprs(n_visitors="count(1)", n_residents="count_if(at_home)")
    )
    grids = grids.filter("n_visitors > 1").select(
        "anchor",
        *alias_exprs(
            height=f"ceil(n_residents / {tile_size})",
            width=f"ceil(n_visitors / {tile_size})",
        ),
    )
    probe_tiles = "transform(sequence(0, height - 1), y -> struct(y, pmod(xxhash64(node), width) AS x, false AS lives))"
    home_tiles = "transform(sequence(0, width - 1), x -> struct(pmod(xxhash64(node), height) AS y, x, true AS lives))"
    tiles_expr = (
        f"inline(if(at_home, concat({probe_tiles}, {home_tiles}), {probe_tiles}))"
    )
    tiled = probes.join(checkpoint(grids), "anchor").selectExpr(
        "anchor", "struct(node, fingerprint) AS who", tiles_expr
    )
    agg_exprs = alias_exprs(
        residents="collect_list(if(lives, who, NULL))",
        visitors="collect_list(if(lives, NULL, who))",
    )
    return (
        tiled.groupBy("anchor", "y", "x")
        .agg(*agg_exprs)
        .select("residents", "visitors")
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def split_by_tile(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes, fingerprints = (field.to_numpy() for field in column.flatten().flatten())
        split_indices = np.cumsum(column.value_lengths().to_numpy())[:-1]
        return zip(
            np.split(nodes, split_indices),
            np.split(fingerprints.view(np.uint64), split_indices),
        )

    for tiles in batches:
        for (home_ids, home_bits), (probe_ids, probe_bits) in zip(
            split_by_tile(tiles["residents"]), split_by_tile(tiles["visitors"])
        ):
            home_idx, probe_idx = np.nonzero(
                np.bitwise_count(home_bits[:, None] ^ probe_bits) <= max_distance
            )
            yield home_ids[home_idx], probe_ids[probe_idx]


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id connected through similar fingerprints.

    Fingerprints are deduplicated before the search, so a group of exact duplicates costs as much as one document.
    A task compares about ``tile_size`` by ``tile_size`` fingerprints at once and emits a spanning forest of the
    edges it finds rather than every pair.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    fingerprints, task_rows = checkpoint(
        fingerprints.select("doc_id", "fingerprint")
    ), TASK_ROWS.of(fingerprints)
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    thresholds = {
        half: (max_distance - half) // 2 for half in (0, 1) if half <= max_distance
    }
    probes = union(
        _explode_anchors(nodes, half, threshold)
        for half, threshold in thresholds.items()
    )
    home_anchors = union(
        _explode_anchors(nodes, half, 0) for half in thresholds
    ).select("anchor")
    tiles = _build_tiles(
        materialize_table(probes.join(home_anchors, "anchor", "left_semi")), tile_size
    )
    edges = tiles.mapInArrow(
        lambda batches: contract_edges(
            _find_close_pairs(batches, max_distance), task_rows
        ),
        EDGE_SCHEMA,
    )

    components = nodes.join(find_component_roots(edges), "node", "left")
    components = components.selectExpr(
        "fingerprint", "coalesce(parent, node) AS component_id"
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    Empty and null texts form one group. Rows with a null id are excluded; duplicate rows are preserved in the result.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that share an id are all kept if that id is the
    smallest in any of their groups. Rows with a null id are kept. The texts are shuffled only if the set of dropped ids
    is too large to broadcast.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        *alias_exprs(n_rows="count(1)", leads="any(doc_id = component_id)")
    )
    duplicate_ids, metrics = checkpoint_and_measure(
        id_stats.filter("NOT leads OR n_rows > 1"), n_repeated="count_if(leads)"
    )
    unique_docs = exclude_ids(documents, duplicate_ids)
    if not metrics["n_repeated"]:
        return unique_docs
    return unique_docs.union(
        only(documents, duplicate_ids.filter("leads")).dropDuplicates(
            ["doc_id", "text"]
        )
    )
