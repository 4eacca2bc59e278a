"""Running sums and lagged values over series of any length.

A window function processes a whole series in one task. To avoid that, a table too large for one task is first
range-partitioned into evenly sized slices. Windows are evaluated per slice, and a series that spans slices is
corrected using one summary row per slice. At most two series per slice can span a boundary, which bounds the
broadcast size.

``order_cols`` sort ascending and uniquely identify a row within its series; ``series_cols`` are never null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs, quoted, struct_from_columns
from tabprep.limits import TASK_ROWS
from tabprep.operators.lookup import checkpoint, checkpoint_and_measure

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: str
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
        if partition_cols
        else ""
    )
    return f"OVER ({partition_clause} ORDER BY {', '.join(map(quoted, order_cols))} {frame})"


def _slice(
    rows: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    at_most: int | None = None,
) -> tuple[DataFrame, int]:
    """Return the rows with their slice ID in ``_slice``, along with the number of slices."""
    max_task_rows = TASK_ROWS.of(rows)
    if at_most is None or at_most > max_task_rows:
        rows, metrics = checkpoint_and_measure(rows, n_rows="count(1)")
        at_most = metrics["n_rows"]
    if at_most <= max_task_rows:
        # A single series that fits in one task can be coalesced to avoid a shuffle.
        slice_df, slice_id = (
            (rows, F.lit(0))
            if series_cols
            else (rows.coalesce(1), F.spark_partition_id())
        )
        return slice_df.withColumn("_slice", slice_id), 1
    n_slices = max(
        math.ceil(at_most / max_task_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = rows.repartitionByRange(n_slices, *series_cols, *order_cols)
    # Range bounds are sampled, so checkpoint to ensure both downstream plans see the same slices.
    return (
        checkpoint(partitioned_df.withColumn("_slice", F.spark_partition_id())),
        n_slices,
    )


def _repartition_by_slice(rows: DataFrame, n_slices: int) -> DataFrame:
    """Put each slice in its own partition. Hash partitioning would give some tasks several slices and others none."""
    return rows.repartitionById(n_slices, F.col("_slice")) if n_slices > 1 else rows


def with_previous(
    rows: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null value of ``expr`` among the preceding rows of the series.

    This is a lag if the value is never null, and an as-of join if the rows are the union of two tables.
    """
    rows, n_slices = _slice(rows, series_cols, order_cols)
    partition_cols = ["_slice", *series_cols]
    previous_expr = f"last({expr}, true) {_over_clause(partition_cols, order_cols, _PRECEDING_FRAME)}"
    result_df = _repartition_by_slice(rows, n_slices).selectExpr(
        "*", f"{previous_expr} AS {output_col}"
    )
    if n_slices > 1:
        last_value = f"max_by({expr}, {struct_from_columns(order_cols)}) FILTER (WHERE {expr} IS NOT NULL)"
        carryover_df = (
            rows.groupBy(*partition_cols)
            .agg(*alias_exprs(_last=last_value))
            .select(
                *partition_cols,
                *alias_exprs(
                    _carried=f"last(_last, true) {_over_clause(series_cols, ['_slice'], _PRECEDING_FRAME)}"
                ),
            )
            .filter("_carried IS NOT NULL")
        )
        result_df = result_df.join(
            F.broadcast(carryover_df), partition_cols, "left"
        ).withColumn(output_col, F.coalesce(output_col, "_carried"))
    return result_df.drop("_slice", "_carried")


def with_running_sums(
    rows: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    /,
    *,
    at_most: int | None = None,
    **exprs: str,
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the preceding rows of the series) and ``<name>_total`` per expression.

    If the row count is already known, pass it as ``at_most`` to skip the counting pass when it fits in one task.
    """
    rows, n_slices = _slice(rows, series_cols, order_cols, at_most)
    partition_cols = ["_slice", *series_cols]

    def build_sum_exprs(
        values: dict[str, str], partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, str]:
        frames = {"before": _PRECEDING_FRAME, "total": _UNBOUNDED_FRAME}
        return {
            f"{name}_{suffix}": f"coalesce(sum({value}) {_over_clause(partition_by, order_by, frame)}, 0)"
            for name, value in values.items()
            for suffix, frame in frames.items()
        }

    result_df = _repartition_by_slice(rows, n_slices).select(
        "*", *alias_exprs(**build_sum_exprs(exprs, partition_cols, order_cols))
    )
    if n_slices == 1:
        return result_df.drop("_slice")

    cross_slice_exprs = build_sum_exprs(
        {f"_{name}": f"_{name}" for name in exprs}, series_cols, ["_slice"]
    )
    cross_slice_df = (
        rows.groupBy(*partition_cols)
        .agg(
            *alias_exprs(**{f"_{name}": f"sum({expr})" for name, expr in exprs.items()})
        )
        .select(
            *partition_cols,
            *alias_exprs(
                **cross_slice_exprs,
                _n_slices=f"count(1) {_over_clause(series_cols, ['_slice'], _UNBOUNDED_FRAME)}",
            ),
        )
        .filter("_n_slices > 1")
    )
    adjusted_cols = {}
    for name in exprs:
        adjusted_cols[f"{name}_before"] = F.expr(
            f"{name}_before + coalesce(_{name}_before, 0)"
        )
        adjusted_cols[f"{name}_total"] = F.expr(
            f"coalesce(_{name}_total, {name}_total)"
        )
    return (
        result_df.join(F.broadcast(cross_slice_df), partition_cols, "left")
        .withColumns(adjusted_cols)
        .drop("_slice", "_n_slices", *cross_slice_exprs)
    )
