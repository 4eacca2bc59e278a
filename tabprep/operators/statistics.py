"""Column statistics for whole tables and for groups of rows.

Rows are unpivoted into *cells* (``field_index``, ``value``) and partially aggregated in the scan stage, so the plan
stays the same size for any number of columns and only one partial result per group and column is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabprep.functions.sql import (
    array,
    double,
    alias_exprs,
    once,
    quoted,
    struct,
    text,
    texts,
)
from tabprep.functions.values import spark_type_to_dtype, is_finite, is_numeric, present
from tabprep.limits import GROUP_ROWS, group_rows
from tabprep.operators.lookup import (
    Lookup,
    checkpoint,
    checkpoint_and_measure,
    spread,
    union,
)
from tabprep.operators.quantiles import (
    QUARTILES,
    compute_by_histogram_refinement,
    compute_by_sorting,
    sorted_quantile_exprs,
)
from tabprep.sources.tables import create_small_table

# Detect constant columns by min and max, since rounding errors would give them a tiny nonzero standard deviation.
IS_CONSTANT = "min(value) = max(value)"

MOMENTS = {
    "n_missing": "count(1) - count(value)",
    "n": "count(value)",
    "mean": f"if({IS_CONSTANT}, min(value), avg(value))",
    "std": f"if({IS_CONSTANT} AND count(value) > 1, 0D, stddev_samp(value))",
    "min_value": "min(value)",
    "max_value": "max(value)",
}

# Summary statistics for a numeric column, in report order.
SUMMARY_STATISTICS = ("mean", "std", "min_value", "p25", "p50", "p75", "max_value")


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell with the keys, the column's index in ``columns`` and the value (null if missing)."""
    return explode_array_cells(
        rows, array(f"double({quoted(name)})" for name in columns), keys
    )


def explode_array_cells(
    rows: DataFrame, values: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode the array expression ``values`` into one cell per element."""
    keys = list(map(quoted, keys))
    cells = rows.selectExpr(*keys, f"posexplode({values}) AS (field_index, value)")
    return cells.selectExpr(*keys, "field_index", f"{present('value')} AS value")


def summarize(
    cells: DataFrame, keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and ``extra_aggs`` per key and ``field_index``."""
    return cells.groupBy(*keys, "field_index").agg(
        *alias_exprs(**MOMENTS, **extra_aggs)
    )


def describe_small_groups(
    cells: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    **extra_aggs: str,
) -> DataFrame:
    """Run ``summarize`` and add exact quantiles, for groups known to fit in a single task."""
    group_keys = [*keys, "field_index"]
    return summarize(cells, keys, **extra_aggs).join(
        compute_by_sorting(cells, group_keys, quantiles), group_keys
    )


def describe_large_groups(
    cells: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    **extra_aggs: str,
) -> DataFrame:
    """Run ``summarize`` and add exact quantiles, for groups of any size.

    ``rows`` must hold the same data as ``cells``, in an array column named ``values``.
    """
    summary = checkpoint(summarize(cells, keys, **extra_aggs))
    return summary.join(
        compute_by_histogram_refinement(summary, rows, keys, quantiles),
        [*keys, "field_index"],
        "left",
    )


def _describe_arrays(
    rows: DataFrame,
    values: str,
    keys: Sequence[str],
    has_large_groups: bool,
    quantiles: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    cells = explode_array_cells(rows, values, keys)
    if has_large_groups:
        return describe_large_groups(
            cells,
            rows.select(*keys, *alias_exprs(values=values)),
            keys,
            quantiles,
            **extra_aggs,
        )
    return describe_small_groups(cells, keys, quantiles, **extra_aggs)


def describe_columns(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    **extra_aggs: str,
) -> DataFrame:
    """Summarize columns with exact quantiles, choosing the algorithm for each group based on its size.

    Non-null values in non-numeric columns are replaced with 0 so that they can be counted.
    """
    numeric_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    }
    value_exprs = {
        f"_value_{index}": (
            f"double({quoted(name)})"
            if name in numeric_columns
            else f"nvl2({quoted(name)}, 0D, NULL)"
        )
        for index, name in enumerate(columns)
    }
    small_groups, large_groups = _split_by_size(
        rows.select(*keys, *alias_exprs(**value_exprs)),
        keys,
        group_rows(rows, len(columns)),
    )
    summaries = []
    if small_groups is not None and keys:
        summaries.append(
            _describe_in_memory(
                small_groups, list(value_exprs), keys, quantiles, **extra_aggs
            )
        )
    elif small_groups is not None:
        summaries.append(
            _describe_arrays(
                small_groups, array(value_exprs), keys, False, quantiles, **extra_aggs
            )
        )
    if large_groups is not None:
        summaries.append(
            _describe_arrays(
                large_groups, array(value_exprs), keys, True, quantiles, **extra_aggs
            )
        )
    return with_column_names(union(summaries), columns, keys)


def _split_by_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split the rows into small groups (at most ``max_rows`` rows) and large groups. An empty side may be ``None``.

    A task may hold all its small groups in memory at once, so they are repartitioned to about ``max_rows`` per task.
    """
    if not keys:
        n_rows = rows.count()
        return (rows, None) if n_rows <= max_rows else (None, spread(rows, n_rows))
    group_sizes, totals = checkpoint_and_measure(
        rows.groupBy(*keys).count(),
        n_rows="sum(count)",
        n_large=f"sum(if(count > {max_rows}, count, 0))",
    )
    n_partitions = math.ceil(
        ((totals["n_rows"] or 0) - (totals["n_large"] or 0)) / max_rows
    )
    repartition_args = (
        [n_partitions, *keys]
        if n_partitions
        > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else keys
    )
    if not totals["n_large"]:
        return rows.repartition(*repartition_args), None
    if totals["n_large"] == totals["n_rows"]:
        return None, spread(rows, totals["n_large"])
    large_keys = Lookup(group_sizes.filter(f"count > {max_rows}"), keys, size="count")
    return large_keys.join(rows, "left_anti").repartition(*repartition_args), spread(
        large_keys.join(rows, "left_semi"), totals["n_large"]
    )


def _describe_in_memory(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    """Summarize each group by sorting its columns in one task. Shuffles whole rows, which is far cheaper than cells."""
    values = rows.select(
        *keys, *alias_exprs(**{name: present(name) for name in columns})
    )
    agg_exprs = alias_exprs(
        n_rows="count(1)",
        lists=array(f"sort_array(collect_list({name}))" for name in columns),
    )
    cells = (
        values.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr("*", "posexplode_outer(lists) AS (field_index, sorted)")
        .selectExpr("*", "size(sorted) AS n")
        .select("*", *alias_exprs(**sorted_quantile_exprs("sorted", quantiles)))
        .selectExpr(
            "*",
            "explode(concat(sorted, array_repeat(double(NULL), int(n_rows - n)))) AS value",
        )
    )
    return summarize(
        cells, keys, **extra_aggs, **{name: f"max({name})" for name in quantiles}
    )


def with_column_names(
    summary: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``column_name`` to a summary. An ungrouped summary lists every column, even if the table is empty."""
    if not keys:
        positions = [{"field_index": index} for index in range(len(columns))]
        count_columns = [name for name in ("n", "n_missing") if name in summary.columns]
        all_columns = create_small_table(
            summary.sparkSession, positions, "field_index int"
        )
        summary = all_columns.join(F.broadcast(summary), "field_index", "left").fillna(
            0, count_columns
        )
    return summary.selectExpr("*", f"{texts(columns)}[field_index] AS column_name")


def describe(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact statistics for numeric columns, with one row per key and column."""
    return describe_columns(rows, columns, keys, quantiles).select(
        *keys,
        "column_name",
        "n_missing",
        "n",
        "mean",
        "std",
        "min_value",
        *quantiles,
        "max_value",
    )


def with_dtypes(
    summary: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each summarized column's ``dtype``, taken from the schema of ``rows``."""
    dtypes = texts(spark_type_to_dtype(rows.schema[name].dataType) for name in columns)
    return summary.selectExpr("*", f"{dtypes}[field_index] AS dtype")


def numeric_only_exprs(stat_names: Sequence[str]) -> list[str]:
    """Return expressions that select the given statistics, or null where ``dtype`` is not numeric."""
    return [f"if({is_numeric('dtype')}, {name}, NULL) AS {name}" for name in stat_names]


def describe_table(rows: DataFrame) -> DataFrame:
    """Return the dtype and missing count of every column, plus summary statistics for numeric columns."""
    summary = with_dtypes(describe_columns(rows, rows.columns), rows, rows.columns)
    return summary.selectExpr(
        "column_name",
        "dtype",
        "n_missing",
        "n",
        *numeric_only_exprs(SUMMARY_STATISTICS),
    )


def describe_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    """Compute statistics per index of an array column. Elements absent from null or short arrays count as missing."""
    n_rows = rows.count()
    return _describe_arrays(
        rows, quoted(vector_column), (), n_rows > GROUP_ROWS.of(rows), QUARTILES
    ).selectExpr(
        "concat('feature_', field_index) AS column_name",
        f"{n_rows}L - n AS n_missing",
        "n",
        *SUMMARY_STATISTICS,
    )


def approx_quantile_exprs(
    value_expr: str, quantiles: Mapping[str, float], rank_error: float
) -> dict[str, str]:
    """Return approximate quantile aggregates that share one mergeable sketch.

    The sketch is sized for half of ``rank_error`` because merging increases the error.
    """
    sketch = f"percentile_approx({value_expr}, {array(map(double, quantiles.values()))}, {math.ceil(2 / rank_error)})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def describe_approximately(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact moments and approximate quartiles in a single pass."""
    summary = summarize(
        unpivot_columns(rows, columns),
        **approx_quantile_exprs("value", QUARTILES, rank_error),
    )
    return with_column_names(summary, columns).select(
        "column_name", "n", *SUMMARY_STATISTICS
    )


def estimate_distinct_counts(
    rows: DataFrame, columns: Sequence[str], key: str, precision: int = 12
) -> DataFrame:
    """Estimate each column's distinct count, per key and overall, in a single scan.

    The overall estimate comes from the union of the per-key HyperLogLog sketches of ``2 ** precision`` registers.
    """
    hash_exprs, sketch_structs = {}, []
    for index, name in enumerate(columns):
        hash_exprs[f"_hash_{index}"] = (
            f"if({is_finite(quoted(name))}, xxhash64({quoted(name)} + 0), NULL)"
        )
        sketch = f"hll_sketch_agg(_hash_{index}, {precision})"
        sketch_structs.append(
            struct(column_name=text(name), n=f"count(_hash_{index})", sketch=sketch)
        )

    per_key = (
        rows.selectExpr(quoted(key), once(**hash_exprs))
        .groupBy(key)
        .agg(*alias_exprs(columns=array(sketch_structs)))
    )
    sketches = checkpoint(per_key.selectExpr(quoted(key), "inline_outer(columns)"))
    overall = sketches.groupBy("column_name").agg(
        *alias_exprs(
            n_distinct_overall="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n))"
        )
    )
    return sketches.join(F.broadcast(overall), "column_name").selectExpr(
        quoted(key),
        "column_name",
        "n",
        "least(hll_sketch_estimate(sketch), n) AS n_distinct",
        "n_distinct_overall",
    )
