"""Generate training data for an unannotated corpus by inserting synthetic PII and non-PII values among its words."""

from __future__ import annotations

import math
import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabprep.llm.arrays import as_strings
from tabprep.llm.corpus import sample_texts
from tabprep.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    KEY_PREFIXES,
    compute_iban_remainder,
)
from tabprep.llm.pii.rules import extract_digits, passes_luhn
from tabprep.operators.lookup import checkpoint

_ANNOTATED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: bigint, end: bigint>>"

# Format placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_PII_FORMATS = {
    "contact": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ### #######",
        "0# ## ## ## ##",
        "0### #######",
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~(at)~~~~~.~~",
        "~~~~## @ ~~~~~.~~~",
        "~~ü~~@~~~~.~~",
    ],
    "account": [
        "4###############",
        "4### #### #### ####",
        "5###############",
        "5###-####-####-####",
        "37## ###### #####",
        "DE00 #### #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "GB00^^^^##############",
    ],
    "identity": ["###-##-####"],
    "device": [
        "%%:%%:%%:%%:%%:%%",
        "%%-%%-%%-%%-%%-%%",
        "2%%%:%%%:%%%%:%:%%%%:%%%:%%%%:%%%%",
        "2%%%:%%%%:%%::%%%",
    ],
    "secret": [
        *(prefix + "^^^#^^^^^^#^^^^^" for prefix in KEY_PREFIXES if prefix.isupper()),
        *(
            prefix + "^" * 16 if prefix.isupper() else prefix + "*" * 32
            for prefix in KEY_PREFIXES
        ),
    ],
}

# Formats that are PII only when preceded by a context keyword of the same kind.
_AMBIGUOUS_FORMATS = {
    "contact": ["##########", "###-####", "### ### ###"],
    "account": [],
    "identity": [
        "#########",
        "^########",
        "########^",
        "19##-0#-1#",
        "1#.0#.19##",
        "0#/2#/19##",
    ],
    "device": [],
    "secret": ["%" * 12, "%" * 18, "%" * 32, "%" * 40, "*" * 10, "*" * 24, "^~~~~~##!"],
}

# Hard negatives: formats that resemble PII but are not.
_NON_PII_FORMATS = [
    "978-#-##-######-#",
    "1############",
    "9###############",
    "# ### ###",
    "##.###.###",
    "####.#####",
    "## ## ### #",
    "#### #### ####",
    "19##-20##",
    "##:##:##",
    "20##-0#-1# ##:##:##",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~~~://~~~~~.~~~/~~~~~~/~~~#",
    "~~~~~_~~~~~~_~~~~~#",
    "~~~~^~~~~~^~~~~~^~~~",
    "~~~~~~~~-~~~~~~~~~",
    "~~~~~~~~",
    "^~~~~~~",
    *("^" * length for length in (16, 20, 23)),
]

_MENTION_TEMPLATES = [
    "{} {}",
    "{}: {}",
    "{}={}",
    '{} = "{}"',
    '"{}": "{}"',
    "{} is {}",
    "{} no. {}",
]


def _with_check_digits(account: str) -> str:
    if account[0].isalpha():
        return f"{account[:2]}{98 - compute_iban_remainder(account):02d}{account[4:]}"
    return next(
        number
        for check_digit in string.digits
        if passes_luhn(extract_digits(number := account[:-1] + check_digit))
    )


def _generate_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random phrase, the value it contains and the value's kind (``None`` for non-PII)."""
    kind = rng.choice(list(CONTEXT_KEYWORDS))
    roll = rng.random()
    pii_keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
    non_pii_keyword = rng.choice([None, rng.choice(NON_PII_KEYWORDS.split())])
    if roll < 0.25:
        value_format, keyword, kind = (
            rng.choice(_NON_PII_FORMATS),
            non_pii_keyword,
            None,
        )
    elif roll < 0.6 or not _AMBIGUOUS_FORMATS[kind]:
        value_format, keyword = rng.choice(_PII_FORMATS[kind]), rng.choice(
            [pii_keyword, None]
        )
    elif roll < 0.8:
        value_format, keyword = rng.choice(_AMBIGUOUS_FORMATS[kind]), pii_keyword
    else:
        value_format, keyword, kind = (
            rng.choice(_AMBIGUOUS_FORMATS[kind]),
            non_pii_keyword,
            None,
        )
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in value_format)
    value = _with_check_digits(value) if kind == "account" else value
    return (
        rng.choice(_MENTION_TEMPLATES).format(keyword, value) if keyword else value,
        value,
        kind,
    )


def _generate_synthetic_line(words: list[str], rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        word_offset = rng.randrange(len(words) + 1)
        phrase, value, kind = _generate_mention(rng)
        text += "".join(
            f"{word} "
            for word in words[word_offset : word_offset + rng.choice([0, 3, 5, 8])]
        )
        if kind:
            start = len(text) + phrase.rindex(value)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        text += phrase + rng.choice([" ", " ", ", "])
    return {
        "doc_id": rng.getrandbits(63),
        "text": text + " ".join(words[: rng.randint(0, 2)]),
        "spans": spans,
    }


def generate_synthetic_texts(
    documents: DataFrame, n_lines: int = 6_000, max_documents: int = 300, seed: int = 42
) -> DataFrame:
    """Generate about ``n_lines`` annotated lines using words from at most ``max_documents`` documents.

    Only alphabetic words are copied, to avoid introducing unannotated PII. Empty input produces no lines.
    """
    sample = checkpoint(sample_texts(documents, max_documents, seed).coalesce(4))
    lines_per_doc = math.ceil(n_lines / max(sample.count(), 1))
    schema = to_arrow_schema(StructType.fromDDL(_ANNOTATED_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), as_strings(batch["text"])
            ):
                words = [
                    word for word in text.split() if word.rstrip(".,:!?").isalpha()
                ]
                rng = random.Random(f"{seed} {doc_id}")
                yield pa.RecordBatch.from_pylist(
                    [
                        _generate_synthetic_line(words, rng)
                        for _ in range(lines_per_doc)
                    ],
                    schema,
                )

    return checkpoint(sample.mapInArrow(generate_batches, _ANNOTATED_SCHEMA))
