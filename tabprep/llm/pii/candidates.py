"""Candidate generation and feature extraction for PII spans. Candidate generation favors recall over precision."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

from tabprep.llm.pii.rules import Span, extract_digits, passes_luhn

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "contact": "phone tel telephone call mobile cell fax whatsapp email mail contact telefon handy téléphone portable"
    " teléfono móvil correo courriel",
    "account": "card visa mastercard amex iban account bank payment karte konto carte compte tarjeta cuenta",
    "identity": "ssn passport licence birth born dob taxpayer ausweis geboren passeport naissance dni pasaporte nacido",
    "device": "ip ipv6 mac host client router device gerät appareil dispositivo",
    "secret": "password passwd pwd secret token key apikey bearer credential passwort kennwort passe clave contraseña",
}
MODEL_KINDS = tuple(CONTEXT_KEYWORDS)

# Keywords that typically precede a non-PII value.
NON_PII_KEYWORDS = (
    "order invoice isbn version build commit sha md5 checksum sku part page total price timestamp released published"
    " ticket doi bestellung rechnung commande facture pedido factura"
)

# API key and token prefixes used by common services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "eyJ",
)

_KEYWORD_SETS = [
    frozenset(words.split()) for words in (*CONTEXT_KEYWORDS.values(), NON_PII_KEYWORDS)
]

# Lines that do not match this pattern cannot contain a span of any kind.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:\[(_]|[A-Z]{16}")

_NUMBER_RUN = re.compile(r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9])++")
_MAX_NUMBER_GROUPS = 6

# Allowed digit counts for numeric candidates of each kind.
_DIGIT_COUNTS_BY_KIND = {
    "contact": range(7, 16),
    "account": range(13, 20),
    "identity": range(8, 10),
}

# (kind, pattern) pairs. Capture group 1 is the candidate.
_PATTERNS = [
    (
        "contact",
        r"(?<![\w.%+-])([\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++)",
    ),
    ("account", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("identity", r"\b([A-Z]{1,2}[0-9]{6,8}|[0-9]{8}[A-Z])\b"),
    (
        "device",
        r"(?<![\w:-])([0-9A-Fa-f]{1,4}(?:(?:::?|-)[0-9A-Fa-f]{1,4}){2,7})(?![\w:-])",
    ),
    (
        "secret",
        r"(?<![\w+/-])(?![A-Z]?[a-z]++(?![A-Z0-9_+/-]))([A-Za-z0-9_+/-]{16,}+)(?!\w)",
    ),
    ("secret", r"""[=:] ?["']?([^\s"',;]{6,}+)"""),
]

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that may contain a span. Spans never cross line boundaries."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, text[start:end]


def _find_number_candidates(line: str) -> Iterator[Span]:
    """Yield candidates from each contiguous range of space-separated digit groups, as two numbers may be adjacent."""
    for run in _NUMBER_RUN.finditer(line):
        groups = [
            (*group.span(), len(extract_digits(group[0])))
            for group in re.finditer(r"[^ ]*[0-9]", run[0])
        ]
        for first, (start, _, _) in enumerate(groups):
            n_digits = 0
            for _, end, n_group_digits in groups[first : first + _MAX_NUMBER_GROUPS]:
                n_digits += n_group_digits
                kinds = (
                    kind
                    for kind, lengths in _DIGIT_COUNTS_BY_KIND.items()
                    if n_digits in lengths
                )
                yield from (
                    Span(kind, run.start() + start, run.start() + end) for kind in kinds
                )


def find_candidates(line: str) -> list[Span]:
    """Return the candidate spans in a line. Spans may overlap, and the same range may appear under several kinds."""
    pattern_spans = (
        Span(kind, *match.span(1))
        for kind, pattern in _PATTERNS
        for match in re.finditer(pattern, line)
    )
    return sorted({*_find_number_candidates(line), *pattern_spans})


def compute_iban_remainder(value: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN. Malformed input returns 0."""
    compact = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[A-Z0-9]{10,32}", compact):
        return 0
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv6(value: str) -> bool:
    try:
        return ":" in value and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _classify_char(char: str) -> int:
    return (
        0
        if not char.strip()
        else 1 if char.isalpha() else 2 if char.isdigit() else 3 if char in "\"'" else 4
    )


def _extract_format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    return [
        len(value),
        len(digits),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(set(value)) / len(value),
        *map(value.count, " -./:@_"),
        value.count("(") + 2 * value.count(")"),
        value[0] == "+",
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        max(group_lengths),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        compute_iban_remainder(value) == 1,
        _is_ipv6(value),
        not value.strip("0123456789abcdef"),
        value.startswith(KEY_PREFIXES),
    ]


def _extract_context_features(before: str, after: str) -> list[float]:
    nearest_words = re.findall(r"[^\W_]+", before.lower())[: -_CONTEXT_WORDS - 1 : -1]
    return [
        *(
            next(
                (
                    distance
                    for distance, word in enumerate(nearest_words)
                    if word in keywords
                ),
                _CONTEXT_WORDS,
            )
            for keywords in _KEYWORD_SETS
        ),
        *map(
            _classify_char,
            (before[-1:], before.rstrip()[-1:], after[:1], after.lstrip()[:1]),
        ),
        before.rstrip("\"' ").endswith(("=", ":")),
    ]


def features(line: str, span: Span) -> list[float]:
    """Build a span's feature vector: format, checksums and distance in words to the preceding keyword of each kind."""
    before = line[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = line[span.end : span.end + 2]
    return [
        *_extract_format_features(line[span.start : span.end]),
        *_extract_context_features(before, after),
    ]
