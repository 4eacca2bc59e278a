"""Suffix sorting of byte strings using prefix-free parsing.

A *trigger* is a window of ``width`` bytes whose minimum rolling hash is at its first or last position. This depends
only on the window's content, so identical texts have identical triggers, and one occurs at least every ``gap``
positions. A *phrase* runs from just after the start of one trigger to the end of the next. Phrase suffixes that
contain the whole trigger are prefix-free, so corpus suffixes can be ordered by their phrase suffixes, with ties
broken by the parse suffixes that follow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabprep.llm.arrays import mix64, lengths_to_offsets, lengths_to_row_indices, ranges

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def rank_unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix in lexicographic order, and the dense rank of each input row."""
    width = matrix.shape[1]
    unique_rows, ranks = np.unique(
        np.ascontiguousarray(matrix).view(f"S{width}").ravel(), return_inverse=True
    )
    return unique_rows.view(np.uint8).reshape(-1, width), ranks


def extract_byte_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one row of ``width`` bytes per start offset."""
    return (
        sliding_window_view(data, width)[starts]
        if len(starts)
        else np.empty((0, width), np.uint8)
    )


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    lanes = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view(np.uint64)
    hashes = np.zeros(len(matrix), np.uint64)
    for lane in lanes.T:
        hashes = mix64(hashes ^ lane)
    return hashes


@dataclass(frozen=True)
class PhraseParser:
    """Prefix-free parser for sorting suffixes by their first ``depth`` bytes, which always contain a whole trigger.

    Each phrase occurrence is encoded as a *context*, a row of bytes with four fields: the right-aligned phrase, the
    number of phrase bytes before the trigger, up to ``reach`` bytes after the trigger, and the number of those bytes.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 8 <= self.depth <= 500:
            raise ValueError(
                "repeats must have a minimum length between 8 and 500 bytes"
            )

    @property
    def gap(self) -> int:
        return (self.depth - 3) // 2

    @property
    def width(self) -> int:
        return self.gap + 4

    @property
    def reach(self) -> int:
        """Maximum number of bytes that a prefix can extend on either side of its trigger."""
        return self.depth - self.width

    @property
    def context_bytes(self) -> int:
        return self.depth + self.reach + 2

    def triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger."""
        if len(data) < self.width:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        hashes = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) * _HASH_MULTIPLIER
        window_min, window_size = hashes, 1
        while window_size <= self.gap:
            step = min(window_size, self.gap + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        starts = np.flatnonzero(
            (window_min == hashes[: -self.gap]) | (window_min == hashes[self.gap :])
        )
        text_idx = lengths_to_row_indices(np.diff(np.searchsorted(starts, offsets)))
        in_bounds = starts + self.width <= offsets[text_idx + 1]
        return starts[in_bounds], text_idx[in_bounds]

    def contexts(
        self,
        padded: np.ndarray,
        starts: np.ndarray,
        n_before: np.ndarray,
        n_after: np.ndarray,
    ) -> np.ndarray:
        """Build the context row for each trigger. ``padded`` is the data with ``reach`` extra bytes on each side."""
        windows = extract_byte_windows(padded, starts, self.depth + self.reach)
        relative_pos = np.arange(-self.reach, self.depth)
        windows *= (relative_pos >= -n_before[:, None]) & (
            relative_pos < self.width + n_after[:, None]
        )
        lengths = [n_before.astype(np.uint8), n_after.astype(np.uint8)]
        return np.column_stack(
            [windows[:, : self.depth], lengths[0], windows[:, self.depth :], lengths[1]]
        )

    def suffix_order(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the suffixes of at least ``depth`` bytes that start in the given phrase occurrences.

        Returns, in sorted order, each suffix's occurrence index, how many bytes before the trigger it starts, and
        whether its first ``depth`` bytes match the previous suffix. Bytes are sorted only once per distinct phrase.
        """
        dictionary, phrase_ids = rank_unique_rows(contexts[:, : self.depth + 1])
        n_suffixes = dictionary[:, -1].astype(np.int64) + 1
        windows = sliding_window_view(
            np.pad(dictionary[:, :-1], ((0, 0), (0, self.reach))), self.depth, axis=1
        )
        _, dictionary_rank = rank_unique_rows(
            windows[
                lengths_to_row_indices(n_suffixes), self.reach - ranges(0, n_suffixes)
            ]
        )

        # Prefix-free phrases sort in the same order as their raw bytes, so the parse needs no global phrase ids.
        parse_suffixes, parse_rank = rank_unique_rows(contexts[:, self.depth + 1 :])

        min_before = self.reach - contexts[:, -1].astype(np.int64)
        n_eligible = np.maximum(n_suffixes[phrase_ids] - min_before, 0)
        occurrence_idx = lengths_to_row_indices(n_eligible)
        n_before = ranges(min_before, n_eligible)
        head_rank = dictionary_rank[
            lengths_to_offsets(n_suffixes)[phrase_ids][occurrence_idx] + n_before
        ]
        sort_idx = np.argsort(
            head_rank * len(parse_suffixes) + parse_rank[occurrence_idx]
        )
        occurrence_idx = occurrence_idx[sort_idx]
        n_before = n_before[sort_idx]
        head_rank = head_rank[sort_idx]

        tail_rank = parse_rank[occurrence_idx]
        matches_previous = np.zeros(len(sort_idx), bool)
        matches_previous[1:] = head_rank[1:] == head_rank[:-1]
        candidates = (
            np.flatnonzero(matches_previous[1:] & (tail_rank[1:] != tail_rank[:-1])) + 1
        )
        n_common = np.argmax(
            parse_suffixes[tail_rank[candidates]]
            != parse_suffixes[tail_rank[candidates - 1]],
            axis=1,
        )
        matches_previous[candidates] = n_before[candidates] + n_common >= self.reach
        return occurrence_idx, n_before, matches_previous
