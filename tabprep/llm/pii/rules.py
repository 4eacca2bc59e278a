"""Rule-based PII detection by format alone: email addresses, IP addresses, card and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive ``end``. ``probability`` is ``None`` for rule spans."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 13 <= len(extract_digits(value)) <= 19 and passes_luhn(extract_digits(value))


# Maps each kind to (required character, pattern, validator). The first two patterns consume or skip runs that cannot
# form a valid match, because retrying a long run from every character would take quadratic time.
_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?",
        lambda value: "@" in value,
    ),
    "ip": (".", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def find_rule_spans(line: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Rejected matches are not rescanned."""
    for kind, (required_char, pattern, is_valid) in _RULES.items():
        if required_char in line:
            yield from (
                Span(kind, *match.span())
                for match in re.finditer(pattern, line)
                if is_valid(match[0])
            )
