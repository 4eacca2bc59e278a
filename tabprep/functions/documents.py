"""SQL expressions for parsing and validating JSON strings."""

from __future__ import annotations

from tabprep.functions.sql import text

_END_SENTINEL = "end of document"


def parse_json(body: str, schema: str, allow_nan: bool) -> str:
    """Parse JSON using ``schema``; missing or mistyped fields become null. Guard with ``is_json_object``."""
    options = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', '{str(allow_nan).lower()}')"
    return f"from_json({body}, {text(schema)}, {options})"


def is_json_object(body: str, allow_nan: bool) -> str:
    """Check whether the input is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an array whose
    second and last element must parse as a sentinel. The sentinel is the input's own SHA-256 hash, which the input
    cannot contain. Spark cannot allow NaN without also allowing infinities, so NaN is masked instead.
    """
    strict_json = f"replace({body}, 'NaN', ' 0 ')" if allow_nan else body
    sentinel = f"sha2({body}, 256)"
    wrapped_json = (
        f"""concat('[', {strict_json}, ',{{"{_END_SENTINEL}": "', {sentinel}, '"}}]')"""
    )
    elements = parse_json(
        wrapped_json, f"array<struct<`{_END_SENTINEL}`: string>>", allow_nan=False
    )
    is_sentinel = f"nvl2(element, element.`{_END_SENTINEL}` IS NOT NULL AND element.`{_END_SENTINEL}` = {sentinel}, NULL)"
    return f"(transform({elements}, element -> {is_sentinel}) <=> array(false, true))"


def parse_json_object(body: str, schema: str, allow_nan: bool) -> str:
    """Parse JSON using ``schema``, returning null unless the input is exactly one complete JSON object."""
    return f"if({is_json_object(body, allow_nan)}, {parse_json(body, schema, allow_nan)}, NULL)"
