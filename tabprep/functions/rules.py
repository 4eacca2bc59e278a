"""Helpers for embedding column rules as literals in a query plan."""

from __future__ import annotations

from collections.abc import Sequence

from tabprep.config import ColumnRule
from tabprep.functions.sql import double, struct, text, texts

_RULE_MAP_TYPE = (
    "map<string, struct<expected: boolean, expected_dtype: string, required: boolean,"
    " min_value: double, max_value: double>>"
)


def get_column_rules(
    rules: Sequence[ColumnRule], columns: Sequence[str]
) -> list[ColumnRule]:
    """Return the rule for each column, in order, defaulting to a rule with no constraints."""
    rules_by_name = {rule.column_name: rule for rule in rules}
    return [rules_by_name.get(name, ColumnRule(name)) for name in columns]


def expected_columns(rules: Sequence[ColumnRule]) -> list[str]:
    return [rule.column_name for rule in rules if rule.expected]


def find_missing_columns(column_names: str, rules: Sequence[ColumnRule]) -> str:
    """Return the expected columns missing from the ``column_names`` array, sorted."""
    return f"sort_array(array_except({texts(expected_columns(rules))}, {column_names}))"


def find_unexpected_columns(column_names: str, rules: Sequence[ColumnRule]) -> str:
    """Return the unexpected columns in the ``column_names`` array, sorted and deduplicated."""
    return f"sort_array(array_except({column_names}, {texts(expected_columns(rules))}))"


def build_rule_map(rules: Sequence[ColumnRule]) -> str:
    """Build a map literal from column name to rule."""
    entries = []
    for rule in rules:
        rule_struct = struct(
            expected=str(rule.expected),
            expected_dtype=text(rule.expected_dtype),
            required=str(rule.required),
            min_value=double(rule.min_value),
            max_value=double(rule.max_value),
        )
        entries += [text(rule.column_name), rule_struct]
    return f"CAST(map({', '.join(entries)}) AS {_RULE_MAP_TYPE})"
