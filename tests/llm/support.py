"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from itertools import accumulate

from tabprep.sources.tables import create_small_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic edge cases: null, whitespace, control characters, Unicode, special tokens and long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two  Words ",
    "NUL\x00inside and\x1fa separator\x85and no break",
    "ÄÖÜ ß İstanbul ΟΔΟΣ é ́ ﬁ １",
    "漢字とかなの間に空白はない😀🧪",
    "▁a literal ▁ space mark▁",
    "<s> </s> <unk> <0x41> <|endoftext|> it's",
    "a" * 300,
    "ab" * 200,
]

# Column names that can collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "fingerprint",
    "shard",
    "spans",
    "ids",
    "weight",
    "segment",
    "fold",
    "labels",
    "values",
    "a.b",
    "_______",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextGenerator:
    """Generate synthetic words with a Zipfian frequency distribution."""

    def __init__(self, seed=0, n_words=3000):
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
        ]
        candidates = (
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(2 * n_words)
        )
        self.vocabulary = list(dict.fromkeys(candidates))[:n_words]
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, n):
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=n)

    def text(self, n):
        return " ".join(self.words(n))


def documents(spark, texts, lang="en"):
    """Create a three-partition documents DataFrame from texts (IDs start at 0) or (id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": None,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in pairs
    ]
    return create_small_table(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
