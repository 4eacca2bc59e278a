"""Reproducible sampling of SentencePiece segmentations, with lossless decoding.

Each segmentation of a text is a path through its lattice. Forward filtering sums the weights of all paths into each
byte boundary. Backward sampling then starts at the end and samples each piece in proportion to the weight of the
paths that end with it. The probability of a segmentation is thus proportional to the product of its pieces'
probabilities, each raised to ``alpha``.

A lattice splits into independent *segments* wherever a pair of adjacent bytes occurs in no piece, such as at word
boundaries. Forward filtering therefore runs once per distinct segment in a batch, vectorized across segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabprep.functions.sql import quoted
from tabprep.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from tabprep.llm.corpus import with_struct_fields
from tabprep.session import broadcast_model

_BATCH_BYTES = 2 << 20
_LAYER_NODES = 1 << 13
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as arrays for lattice construction.

    ``trie`` indexes edges by ``256 * node + byte``. Edge i leads to node i + 1, whose piece id is ``piece_at[i]``
    (-1 if none). ``suffixes[k, id]`` is the k-th piece that is a suffix of piece ``id``, including itself; ``steps``
    and ``log_probabilities`` hold their byte lengths and scores. ``joins`` flags byte pairs that occur within a piece.
    """

    spellings: pa.Array
    trie: pd.Index
    piece_at: np.ndarray
    byte_pieces: np.ndarray
    joins: np.ndarray
    suffixes: np.ndarray
    steps: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model file. Byte fallback is required for lossless encoding.

        Unigram model scores are already log-probabilities. BPE model scores are merge ranks, which are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in normal_ids
        }

        pieces = [b""] * len(ids)
        suffix_lists = [[piece_id] for piece_id in ids]
        edges = {}
        edge_to_piece = {}
        byte_pair_mask = np.zeros((256, 256), bool)
        for byte, piece_id in enumerate(byte_pieces):
            pieces[piece_id] = bytes([byte])
        for piece, piece_id in vocab.items():
            pieces[piece_id], node = piece, 0
            suffix_lists[piece_id] = [
                vocab[piece[pos:]] for pos in range(len(piece)) if piece[pos:] in vocab
            ]
            byte_pair_mask[list(piece[:-1]), list(piece[1:])] = True
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges)) + 1
            edge_to_piece[node - 1] = piece_id

        suffixes = np.full((max(map(len, suffix_lists)), len(ids)), -1, np.int32)
        for piece_id, suffix_ids in enumerate(suffix_lists):
            suffixes[: len(suffix_ids), piece_id] = suffix_ids
        scores = np.zeros(len(ids))
        scores[normal_ids] = _to_log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in normal_ids])
        )
        scores[byte_pieces] = scores.min()
        return cls(
            spellings=pa.array(pieces, pa.binary()),
            trie=pd.Index(list(edges)),
            piece_at=np.array(
                [edge_to_piece.get(edge, -1) for edge in range(len(edges))]
            ),
            byte_pieces=np.array(byte_pieces),
            joins=byte_pair_mask.ravel(),
            suffixes=suffixes,
            steps=np.array([*map(len, pieces), 0])[suffixes],
            log_probabilities=np.append(scores, -np.inf)[suffixes],
        )

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte. This defines the lattice, as other matches are its suffixes."""
        longest_ids = self.byte_pieces[data]
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        pos, node = np.arange(len(data)), 0
        while len(pos):
            edge = self.trie.get_indexer(256 * node + data[pos].astype(np.int64))
            active = np.flatnonzero(edge >= 0)
            pos, edge = pos[active], edge[active]
            piece_ids = self.piece_at[edge]
            longest_ids[pos] = np.where(piece_ids >= 0, piece_ids, longest_ids[pos])
            active = np.flatnonzero(has_next[pos])
            pos, node = pos[active] + 1, edge[active] + 1
        return longest_ids

    def _filter_forward(
        self, longest_ids: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Run the forward pass and return the cumulative probabilities of the pieces ending at each byte."""
        n_choices = int((self.suffixes >= 0).sum(axis=0)[longest_ids].max())
        lengths = self.steps[:n_choices]
        log_probs = np.nan_to_num(self.log_probabilities[:n_choices], neginf=0)
        weights = np.where(lengths > 0, alpha * log_probs, -np.inf)
        forward = np.zeros(len(longest_ids) + 1)
        cdf = np.empty((n_choices, len(longest_ids)), np.float32)
        for start in range(0, len(offsets) - 1, _LAYER_NODES):
            bounds = offsets[start : start + _LAYER_NODES + 1]
            pos, ends = bounds[:-1], bounds[1:]
            while len(pos):
                piece_ids = longest_ids[pos]
                path_scores = forward[
                    pos + 1 - lengths.take(piece_ids, axis=1)
                ] + weights.take(piece_ids, axis=1)
                max_scores = path_scores.max(axis=0)
                sums = np.cumsum(np.exp(path_scores - max_scores), axis=0)
                cdf[:, pos] = sums / sums[-1]
                # The end of a segment is the start of the next, whose forward weight must stay at log(1) = 0.
                has_next = pos + 1 < ends
                pos, ends = pos[has_next] + 1, ends[has_next]
                forward[pos] = (max_scores + np.log(sums[-1]))[has_next]
        return cdf

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a segmentation of each text. Random draws depend only on the text's seed and the position in it."""
        data, offsets = flatten_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        if not len(data):
            return list_array(np.empty(0, np.int32), offsets)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(data, boundaries).dictionary_encode()
        distinct_data, distinct_offsets = flatten_bytes(segments.dictionary)
        longest_ids = self._longest_pieces(distinct_data, distinct_offsets)
        cdf = self._filter_forward(longest_ids, distinct_offsets, alpha)

        sampled_ids = np.full(len(data), -1, np.int32)
        rng_base = np.repeat(
            mix64(seeds).view(np.int64) - offsets[:-1],
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        shift = distinct_offsets[segments.indices.to_numpy()] - boundaries[:-1]
        for start in range(0, len(segments), 4 * _LAYER_NODES):
            segment_idx = np.arange(start, min(start + 4 * _LAYER_NODES, len(segments)))
            pos = boundaries[segment_idx + 1] - 1
            while len(pos):
                node = pos + shift[segment_idx]
                draw = (mix64(pos + rng_base[segment_idx]) >> 40).astype(
                    np.float32
                ) * 2.0**-24
                choice = (cdf[:-1].take(node, axis=1) <= draw).sum(
                    axis=0, dtype=np.uint8
                )
                flat_idx = (
                    choice.astype(np.int64) * len(self.spellings) + longest_ids[node]
                )
                sampled_ids[pos] = self.suffixes.take(flat_idx)
                pos -= self.steps.take(flat_idx)
                active = np.flatnonzero(pos >= boundaries[segment_idx])
                pos = pos[active]
                segment_idx = segment_idx[active]
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return list_array(sampled_ids[piece_ends], np.searchsorted(piece_ends, offsets))

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids to bytes, stripping the leading space added during encoding."""
        flat_ids, offsets = flatten_lists(ids)
        data, piece_offsets = flatten_bytes(self.spellings.take(flat_ids))
        decoded = binary_array(data, piece_offsets[offsets])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if np.any(scores != np.round(scores)):
        return scores
    zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf_weights / zipf_weights.sum())


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 42,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``ids``, a sampled segmentation of ``text``, and ``lossless``, whether the ids decode to the original text.

    Sampling depends on ``seed`` and the row's ``key_col`` and text, not on partitioning, row order or task retries.
    Use a different seed for each epoch. ``alpha=0`` samples segmentations uniformly, and large values approach the
    most likely one. Texts are not normalized, and out-of-vocabulary characters fall back to byte pieces. Null or empty
    texts produce no ids. Rows with equal or null keys share a random stream, so duplicate rows get identical ids.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be finite and not negative")
    model_bc = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
    def sample_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, seeds in batches:
            for chunk in slice_by_text_bytes(texts, _BATCH_BYTES):
                ids = model_bc.value.sample(
                    texts[chunk], seeds[chunk].to_numpy(), alpha
                )
                lossless = pc.equal(
                    model_bc.value.spell(ids), texts[chunk].fill_null(b"")
                )
                yield pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

    text = F.col("text").cast("string").cast("binary")
    seeds = F.xxhash64(F.lit(seed), quoted(key_col))
    return with_struct_fields(
        documents, sample_pieces.asNondeterministic()(text, seeds)
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into the ``text`` column. Control ids are skipped, and null or empty ids give an empty string.

    Byte pieces that form invalid UTF-8, which can happen in model output, decode to U+FFFD. Out-of-vocabulary ids
    raise an error.
    """
    model_bc = broadcast_model(encoded_df.sparkSession, model)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in slice_by_size(
                np.asarray(ids.value_lengths().fill_null(0)), _BATCH_BYTES
            ):
                yield model_bc.value.spell(ids[chunk])

    decoded = decode_ids(F.array_compact("ids"))
    return encoded_df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))
