"""Detect duplicate rows and IDs. Counts are partially aggregated before each shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from tabprep.functions.sql import alias_exprs, quoted, total
from tabprep.operators.lookup import Lookup


def _normalize_values(
    rows: DataFrame, columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Select the columns, normalizing NaN to null and -0.0 to 0.0 so that equal values share one representation."""
    float_columns = {
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }

    def normalize_column(name: str) -> str:
        return (
            f"nanvl({quoted(name)}, NULL) + 0D AS {quoted(name)}"
            if name in float_columns
            else quoted(name)
        )

    return rows.selectExpr(
        *map(normalize_column, dict.fromkeys([*key_columns, *columns]))
    )


def deduplicate_by_id(rows: DataFrame, row_id: str) -> DataFrame:
    """Deduplicate a table or stream by ID. Streaming state is unbounded, as duplicates may arrive arbitrarily late."""
    return rows.dropDuplicates([row_id])


def compute_quality_counts(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Count, per key, all rows, rows that duplicate an earlier row's ``columns``, and null or NaN cells.

    Only a hash of each row is shuffled. Any rows with a duplicate hash are read again and compared in full.
    """
    normalized = _normalize_values(rows, columns, [key])
    compare_columns = list(map(quoted, normalized.columns))
    null_count = total(f"int({quoted(name)} IS NULL)" for name in columns)
    hashed = normalized.selectExpr(
        "*", f"xxhash64({', '.join(compare_columns)}) AS _hash"
    )
    per_hash = hashed.groupBy(key, "_hash").agg(
        *alias_exprs(n_rows="count(1)", n_missing=f"sum({null_count})")
    )
    # Collapse rows with a unique hash into one total per key, stored under a null hash.
    collapsed = per_hash.groupBy(key, *alias_exprs(_hash="if(n_rows > 1, _hash, NULL)"))
    collapsed = collapsed.agg(
        *alias_exprs(n_rows="sum(n_rows)", n_missing="sum(n_missing)")
    )
    duplicate_hashes = Lookup(
        collapsed, ["_hash"], size="nvl2(_hash, n_rows, 0)", n_hashes="count(_hash)"
    )
    counts = duplicate_hashes.table.selectExpr("*", "0L AS n_duplicates")
    if duplicate_hashes.measures["n_hashes"]:
        candidate_groups = duplicate_hashes.join(hashed, "left_semi").groupBy(
            *compare_columns
        )
        duplicate_counts = candidate_groups.agg(
            *alias_exprs(_surplus="count(1) - 1")
        ).selectExpr(quoted(key), "_surplus AS n_duplicates")
        counts = counts.unionByName(duplicate_counts, allowMissingColumns=True)
    return counts.groupBy(key).agg(
        *alias_exprs(
            **{name: f"sum({name})" for name in ("n_rows", "n_duplicates", "n_missing")}
        )
    )


def find_duplicate_groups(
    rows: DataFrame, columns: Sequence[str], row_id: str, key: str
) -> DataFrame:
    """Return one row per group of duplicates, with its first row ID, row count, and the count and range of its keys.

    Only rows with a duplicate hash are candidates. These are then compared in full, so the result is exact.
    """
    compare_columns = list(map(quoted, columns))
    hashed = _normalize_values(rows, columns, [row_id, key]).selectExpr(
        "*", f"xxhash64({', '.join(compare_columns)}) AS _hash"
    )
    duplicate_hashes = Lookup(
        hashed.groupBy("_hash").count().filter("count > 1"), ["_hash"], size="count"
    )
    per_key = (
        duplicate_hashes.join(hashed, "left_semi")
        .groupBy(key, *compare_columns)
        .agg(*alias_exprs(_first=f"min({quoted(row_id)})", _copies="count(1)"))
    )
    group_aggs = {
        f"first_{row_id}": "min(_first)",
        "n_copies": "sum(_copies)",
        "n_keys": "count(1)",
        f"first_{key}": f"min({quoted(key)})",
        f"last_{key}": f"max({quoted(key)})",
    }
    return (
        per_key.groupBy(*compare_columns)
        .agg(*alias_exprs(**group_aggs))
        .filter("n_copies > 1")
        .select(*group_aggs)
    )


def find_duplicate_ids(rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the IDs that have multiple rows, and whether those rows conflict or are exact duplicates."""
    versions = rows.groupBy(*map(quoted, rows.columns)).agg(
        *alias_exprs(_copies="count(1)")
    )
    count_aggs = alias_exprs(
        n_rows="sum(_copies)", n_versions="count(1)", conflicting="count(1) > 1"
    )
    return (
        versions.groupBy(*map(quoted, id_columns)).agg(*count_aggs).filter("n_rows > 1")
    )
