"""Vectorized tokenization of Arrow batches into 64-bit word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabprep.llm.arrays import as_strings, mix64, lengths_to_offsets

_HASH_BASE = 0x9FB21C651E98DF25
_STEP_CHARS = 1 << 16
_GAP, _LETTER, _PUNCTUATION = 0, 1, 2


def _hash_text_words(text: str, punctuation: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and polynomial hash of each word in ``text``."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    non_alnum_classes = np.where(
        np.strings.isspace(alphabet), _GAP, _PUNCTUATION if punctuation else _GAP
    )
    char_classes = (
        np.where(np.strings.isalnum(alphabet), _LETTER, non_alnum_classes)
        .astype(np.uint8)
        .take(code_points)
    )

    bounds = np.concatenate(
        [
            [0],
            np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1,
            [len(code_points)],
        ]
    )
    word_runs = np.flatnonzero(char_classes.take(bounds[:-1]) != _GAP)
    starts = bounds.take(word_runs)
    ends = bounds.take(word_runs + 1) - 1

    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    terms = powers * code_points
    prefix_sums = np.cumsum(terms)
    # Cancel the power contributed by each word's offset so that its hash is position-independent.
    inverse_powers = powers.take(len(code_points) - 1 - starts) * np.uint64(
        pow(_HASH_BASE, -len(code_points), 2**64)
    )
    return starts, mix64(
        (prefix_sums.take(ends) - prefix_sums.take(starts) + terms.take(starts))
        * inverse_powers
    )


def hash_words(
    texts: pa.Array, fold_case: bool = True, punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and each text's offsets into it.

    A word is a run of letters and digits of any script. With ``punctuation`` a run of other visible characters is
    a word too.
    """
    strings = (
        [text.lower() for text in as_strings(texts)] if fold_case else as_strings(texts)
    )
    joined = " ".join([*strings, ""])
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    offset = 0
    while offset < len(joined):
        stop = joined.find(" ", offset + _STEP_CHARS) + 1 or len(joined)
        word_starts, word_hashes = _hash_text_words(joined[offset:stop], punctuation)
        starts.append(word_starts + offset)
        hashes.append(word_hashes)
        offset = stop
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in strings], np.int64)
    )
    return np.concatenate(hashes).view(np.int64), np.searchsorted(
        np.concatenate(starts), text_starts
    )
