"""Deterministic stratified train/test split with exact per-class quotas, without sorting or shuffling the input rows.

Each row's sort key is a seeded hash of its id, and the rows with the lowest keys in a class form its test set. Hashes
are uniform, so the cutoff key falls in a narrow band that is known in advance. Only that band is sorted, about
10 * sqrt(class size) keys; the rows on either side are only counted (Meng, "Scalable Simple Random Sampling and
Stratified Sampling", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tabprep.functions.sql import (
    double,
    alias_exprs,
    quoted,
    struct_from_columns,
    struct,
)
from tabprep.operators.classes import class_counts
from tabprep.operators.lookup import Lookup, checkpoint_and_measure
from tabprep.operators.ordered import with_running_sums

# Half-width of the band, in units of 1 / sqrt(rows). By the Dvoretzky-Kiefer-Wolfowitz inequality, the cutoff falls
# outside the band with probability below 2 exp(-50); that case is detected and raises an error.
_CUTOFF_MARGIN = 5.0

# Maximum number of class codes materialized in a single array.
_MAX_LISTED_CODES = 100_000


def is_splittable(target: str) -> str:
    """Return a SQL predicate on class counts that matches non-null classes with at least two rows."""
    return f"({quoted(target)} IS NOT NULL AND n_rows >= 2)"


def n_test_rows_expr(n_rows: str, test_size: float) -> str:
    """Return SQL for the test set size, rounded up. Decimals avoid float errors such as 3.0000000000000004 for 3."""
    return f"bigint(ceil({n_rows} * {Decimal(str(test_size)):f}BD))"


def compute_class_quotas(
    counts: DataFrame,
    target: str,
    test_size: float,
    group_keys: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add ``n_train``, ``n_test`` and ``class_index`` (the position in sorted order) to the class counts.

    Each group's train rows are allocated by the largest remainder method, with ties going to the first class.
    ``at_most`` is an optional upper bound on the number of rows in ``counts``.
    """
    if at_most is None:
        counts, metrics = checkpoint_and_measure(counts, n_classes="count(1)")
        at_most = metrics["n_classes"]
    numerator = "CAST(n_rows AS decimal(19, 0)) * places"
    shares = (
        with_running_sums(
            counts, group_keys, [target], at_most=at_most, classes="1", rows="n_rows"
        )
        .selectExpr(
            "*", f"rows_total - {n_test_rows_expr('rows_total', test_size)} AS places"
        )
        .selectExpr(
            "*",
            f"({numerator}) div rows_total AS whole",
            f"-bigint(({numerator}) % rows_total) AS claim",
        )
    )
    ranked = with_running_sums(
        shares,
        group_keys,
        ["claim", target],
        at_most=at_most,
        claims="1",
        given="whole",
    )
    n_train = "whole + int(claims_before < places - given_total)"
    quota_exprs = alias_exprs(
        n_train=n_train,
        n_test=f"n_rows - ({n_train})",
        class_index="int(classes_before)",
    )
    return ranked.select(*group_keys, quoted(target), "n_rows", *quota_exprs)


def apply_quotas(
    rows: DataFrame, id_columns: Sequence[str], quotas: Lookup, seed: int
) -> DataFrame:
    """Add ``split`` and ``class_index`` to the rows of the classes in ``quotas``. ``ids`` must identify a row."""
    row_hash = f"xxhash64({int(seed)}L, {', '.join(map(quoted, id_columns))})"
    sort_key = struct(hash=row_hash, id=struct_from_columns(id_columns))
    cutoffs = _find_test_cutoffs(
        rows.selectExpr(*map(quoted, quotas.keys), f"{sort_key} AS draw"), quotas
    )
    if cutoffs.measures["n_missed"]:
        raise ValueError(
            f"the quotas cannot be met: {', '.join(id_columns)} must identify a row"
        )
    split_expr = f"if({row_hash} < _last.hash OR ({row_hash} = _last.hash AND {sort_key} <= _last), 'test', 'train')"
    return (
        cutoffs.join(rows)
        .selectExpr("*", f"{split_expr} AS split")
        .drop("_last", "_is_missed")
    )


def _find_test_cutoffs(sort_keys: DataFrame, quotas: Lookup) -> Lookup:
    """Find each class's cutoff, which is the sort key at rank ``n_test``."""
    strata = list(map(quoted, quotas.keys))
    class_columns = [*strata, "class_index", "n_test"]
    offset = f"(draw.hash / {double(2.0**64)} + 0.5D - n_test / n_rows) * sqrt(n_rows)"
    ranked = (
        quotas.join(sort_keys)
        .selectExpr(
            "*",
            f"if(abs({offset}) <= {double(_CUTOFF_MARGIN)}, 0, int(sign({offset}))) AS side",
        )
        .groupBy(
            *class_columns, "side", *alias_exprs(in_band="if(side = 0, draw, NULL)")
        )
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {', '.join(strata)} ORDER BY side, in_band) AS rank",
        )
    )
    cutoffs = ranked.groupBy(*class_columns).agg(
        *alias_exprs(
            _last="max(in_band) FILTER (WHERE rank = n_test)", _size="sum(count)"
        )
    )
    # A class with no test rows needs no cutoff, so a null is not an error there.
    cutoffs = cutoffs.selectExpr(
        "*", "n_test > 0 AND _last IS NULL AS _is_missed"
    ).drop("n_test")
    return Lookup(cutoffs, quotas.keys, size="_size", n_missed="count_if(_is_missed)")


def stratified_split(
    rows: DataFrame,
    id_columns: Sequence[str],
    target: str,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split``, keeping only the rows whose target is not null and occurs at least twice."""
    quotas = compute_class_quotas(
        class_counts(rows, target).filter(is_splittable(target)), target, test_size
    )
    return apply_quotas(
        rows, id_columns, Lookup(quotas, [target], size="n_rows"), seed
    ).drop("class_index")


def dense_split_counts(
    rows: DataFrame, target: str, test_size: float = 0.2
) -> DataFrame:
    """Return row counts per split for every class code from 0 to the split's maximum, using only the quotas."""
    class_code = quoted(target)
    quotas = compute_class_quotas(
        class_counts(rows.filter(f"{class_code} >= 0"), target).filter("n_rows >= 2"),
        target,
        test_size,
    )
    split_counts = quotas.selectExpr(
        class_code, "stack(2, 'train', n_train, 'test', n_test) AS (split, n_rows)"
    ).filter("n_rows > 0")
    max_codes = split_counts.groupBy("split").agg(
        *alias_exprs(largest=f"max({class_code})")
    )
    chunk_starts = max_codes.selectExpr(
        "*", f"explode(sequence(0L, largest, {_MAX_LISTED_CODES}L)) AS first"
    )
    chunk_expr = f"sequence(first, least(first + {_MAX_LISTED_CODES - 1}, largest))"
    all_codes = chunk_starts.repartition("first").selectExpr(
        "split", f"explode({chunk_expr}) AS {class_code}"
    )
    return all_codes.join(split_counts, ["split", target], "left").fillna(0, ["n_rows"])
