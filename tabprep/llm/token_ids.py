"""Encode Arrow batches of text as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tabprep.llm.arrays import as_strings, flatten_lists, list_array, lengths_to_offsets

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 200
_SEPARATOR = "\n"

# Synthetic text for detecting whether a tokenizer is sensitive to whitespace.
_PROBE_TEXT = " It's  two\twords,\r\n\x0b\x0c 12 more (or less) .\n"


class Encoder:
    """Encodes whole texts without truncation, padding or added special tokens.

    Many tokenizers drop whitespace and encode each word independently. With ``by_word``, such a tokenizer encodes each
    distinct word once, and each worker caches up to 32 MB of results. This gives the same ids several times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.by_word = by_word
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        tokenizer = self._load()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        text_encoding, *word_encodings = tokenizer.encode_batch_fast(
            [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
        )
        if by_word and text_encoding.ids != [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]:
            raise ValueError(
                f"{path} does not encode words independently of the white space between them"
            )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ask(self, text: str) -> list[int]:
        if self._tokenizer is None:
            self._tokenizer = self._load()
            if self.by_word:
                self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Encode a batch of words per tokenizer call, splitting the output on the separator token."""
        id_batches = (
            self._ask(_SEPARATOR.join([*batch, ""]))
            for batch in batched(as_strings(words), _WORDS_PER_CALL)
        )
        flat_ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        word_ends = np.flatnonzero(flat_ids == self._ask(_SEPARATOR)[0])
        return list_array(
            np.delete(flat_ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, using the cache where possible."""
        matches = np.asarray(pc.index_in(self._words, value_set=words).fill_null(-1))
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_new_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. A null text produces no tokens."""
        if not self.by_word:
            return flatten_lists(
                pa.array(map(self._ask, as_strings(texts)), pa.list_(pa.uint32()))
            )
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_string()).fill_null("")
        )
        words = word_lists.flatten().dictionary_encode()
        flat_ids, word_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            flat_ids,
            word_offsets[lengths_to_offsets(np.asarray(word_lists.value_lengths()))],
        )
