"""Helpers for building SQL strings with safely escaped identifiers and literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = "double('nan')"


def quoted(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build an escaped string literal."""
    if value is None:
        return "string(NULL)"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double(value: float | None) -> str:
    """Build a full-precision double literal; an unsuffixed SQL number would be parsed as a decimal."""
    if value is None:
        return "double(NULL)"
    return (
        f"({float(value)!r}D)"
        if math.isfinite(float(value))
        else f"double('{float(value)}')"
    )


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def texts(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as ``array<string>`` even when empty."""
    return f"CAST({array(map(text, values))} AS array<string>)"


def bigints(values: Iterable[int]) -> str:
    return array(f"{int(value)}L" for value in values)


def index_of(array_expr: str, value: str) -> str:
    """Return the zero-based index of a value's first occurrence in an array, or -1 if not found."""
    return f"(int(array_position({array_expr}, {value})) - 1)"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def struct_from_columns(columns: Iterable[str]) -> str:
    """Build a struct of columns, which compares and sorts field by field."""
    return f"struct({', '.join(map(quoted, columns))})"


def create_map(entries: Mapping[str, str]) -> str:
    return "map(" + ", ".join(f"{key}, {value}" for key, value in entries.items()) + ")"


def _join_balanced(operator: str, terms: Sequence[str], identity: str) -> str:
    """Join terms into a balanced expression tree; chaining a thousand would overflow the analyzer's stack."""
    if len(terms) < 2:
        return f"({terms[0]})" if terms else identity
    mid = len(terms) // 2
    return f"({_join_balanced(operator, terms[:mid], identity)} {operator} {_join_balanced(operator, terms[mid:], identity)})"


def total(terms: Iterable[str]) -> str:
    return _join_balanced("+", list(terms), "0")


def any_of(predicates: Iterable[str]) -> str:
    return _join_balanced("OR", list(predicates), "false")


def all_of(predicates: Iterable[str]) -> str:
    return _join_balanced("AND", list(predicates), "true")


def once(**fields: str) -> str:
    """Evaluate expensive columns once, in a separate plan node.

    Spark inlines the expressions of a plain projection into every downstream filter and aggregate that uses them. It
    also fuses projections into one generated method, which the JVM will not JIT-compile if it grows too large.
    """
    return f"inline(array({struct(**fields)}))"


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
