"""Fit one logistic regression per group, for all groups in parallel.

A group that fits in a single task is solved in memory. Larger groups are split into blocks and trained together, one
Spark pass per Newton iteration, with their solver states stored in a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tabprep.config import LogisticSettings
from tabprep.functions.sql import index_of, alias_exprs, quoted
from tabprep.limits import group_rows
from tabprep.models.estimators import to_matrix
from tabprep.models.examples import sum_blocks
from tabprep.models.logistic import (
    SolverState,
    advance_solver,
    loss_and_derivatives,
    minimize,
)
from tabprep.operators.classes import class_counts
from tabprep.operators.lookup import Lookup, checkpoint_and_measure, spread
from tabprep.operators.scaler import apply_scalers, fit_scalers
from tabprep.operators.vectors import tree_sum

# Approximate rows per block of a large group. Coefficients are joined once per block rather than per row.
_PACKED_ROWS = 32_768

_BLOCK_SUMS_SCHEMA = "group bigint, part bigint, total array<double>"

_SOLVER_STATE_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "n_rows": pa.int64(),
        "point": pa.list_(pa.list_(pa.float64())),
        "step": pa.list_(pa.list_(pa.float64())),
        "objective": pa.float64(),
        "iterations": pa.int32(),
        "converged": pa.bool_(),
    }
)


def fit_each_group(
    df: DataFrame,
    key: str,
    row_id: str,
    features: Sequence[str],
    target: str,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit a model and scaler for each integer key with two or more classes. ``df`` must have no missing values."""
    agg_exprs = alias_exprs(
        n_rows="sum(n_rows)", classes=f"sort_array(collect_list({quoted(target)}))"
    )
    is_large = f"n_rows > {group_rows(df, len(features))}"
    trainable = (
        class_counts(df, target, [key])
        .groupBy(key)
        .agg(*agg_exprs)
        .where("size(classes) > 1")
    )
    groups = Lookup(
        trainable,
        [key],
        size="n_rows",
        n_large=f"count_if({is_large})",
        n_rows="sum(n_rows)",
    )
    df = spread(groups.join(df, "left_semi"), groups.measures["n_rows"] or 0, [row_id])
    scalers = fit_scalers(df, features, key)

    group_expr = f"bigint({quoted(key)}) AS group"
    examples = groups.join(apply_scalers(df, features, scalers)).selectExpr(
        group_expr,
        "n_rows",
        "features",
        f"{index_of('classes', quoted(target))} AS class_index",
        f"pmod(xxhash64({quoted(row_id)}), n_rows div {_PACKED_ROWS} + 1) AS block",
    )
    states = _solve_in_memory(examples.where(f"NOT {is_large}"), settings)
    if groups.measures["n_large"]:
        zeros = f"array_repeat(array_repeat(0D, {len(features) + 1}), size(classes))"
        init_exprs = alias_exprs(
            point=zeros,
            step=zeros,
            objective="double('inf')",
            iterations="0",
            converged="false",
        )
        initial_states = (
            groups.table.where(is_large)
            .selectExpr(group_expr, "n_rows", "classes")
            .select("group", "n_rows", *init_exprs)
        )
        states = states.unionByName(
            _solve_by_blocks(examples.where(is_large), initial_states, settings)
        )

    models = states.selectExpr(
        f"group AS {quoted(key)}",
        "transform(point, row -> element_at(row, -1)) AS intercepts",
        f"transform(point, row -> slice(row, 1, {len(features)})) AS weights",
        "objective",
        "iterations",
        "converged",
    )
    return scalers.join_evenly(groups.join_evenly(models))


def _solver_state_to_row(group: int, n_rows: int, state: SolverState) -> dict[str, Any]:
    matrices = {"point": state.point.tolist(), "step": state.step.tolist()}
    return {"group": group, "n_rows": n_rows, **state._asdict(), **matrices}


def _solve_in_memory(examples: DataFrame, settings: LogisticSettings) -> DataFrame:
    def solve_group(table: pa.Table) -> pa.Table:
        features = to_matrix(table["features"])
        classes = table["class_index"].to_numpy()
        aggregate = partial(sum_blocks, features=features, classes=classes)
        state = minimize(aggregate, features.shape[1], classes.max() + 1, settings)
        return pa.Table.from_pylist(
            [_solver_state_to_row(table["group"][0].as_py(), len(table), state)],
            _SOLVER_STATE_SCHEMA,
        )

    groups = examples.select("group", "features", "class_index").groupBy("group")
    return groups.applyInArrow(solve_group, from_arrow_schema(_SOLVER_STATE_SCHEMA))


def _solve_by_blocks(
    examples: DataFrame, initial_states: DataFrame, settings: LogisticSettings
) -> DataFrame:
    def update_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            updated_rows = []
            for row, sums in zip(
                batch.select(_SOLVER_STATE_SCHEMA.names).to_pylist(), batch["total"]
            ):
                state = SolverState(
                    np.array(row["point"]),
                    np.array(row["step"]),
                    row["objective"],
                    row["iterations"],
                )
                state = advance_solver(state, sums.values.to_numpy(), settings)
                updated_rows.append(
                    _solver_state_to_row(row["group"], row["n_rows"], state)
                )
            yield pa.RecordBatch.from_pylist(updated_rows, _SOLVER_STATE_SCHEMA)

    packed = examples.groupBy("group", "block").agg(
        *alias_exprs(rows="collect_list(struct(features, class_index))")
    )
    blocks, block_stats = checkpoint_and_measure(
        packed.selectExpr(
            "group",
            "block",
            "flatten(rows.features) AS features",
            "rows.class_index AS classes",
        ),
        most_blocks="max(block) + 1",
    )
    is_active = f"NOT converged AND iterations < {int(settings.max_iter)}"
    states = Lookup(
        initial_states, ["group"], size="n_rows", n_open=f"count_if({is_active})"
    )
    while states.measures["n_open"]:
        block_sums = (
            states.join(blocks)
            .where(is_active)
            .mapInArrow(_measure_blocks, _BLOCK_SUMS_SCHEMA)
        )
        group_sums = tree_sum(block_sums, ["group"], block_stats["most_blocks"])
        updated = states.table.join(group_sums, "group").mapInArrow(
            update_states, from_arrow_schema(_SOLVER_STATE_SCHEMA)
        )
        finished = states.table.where(f"NOT ({is_active})")
        states = Lookup(
            updated.unionByName(finished),
            ["group"],
            size="n_rows",
            n_open=f"count_if({is_active})",
        )
    return states.table


def _measure_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            trial_point = to_matrix(batch["point"][index].values) + to_matrix(
                batch["step"][index].values
            )
            classes = batch["classes"][index].values.to_numpy()
            features = (
                batch["features"][index].values.to_numpy().reshape(len(classes), -1)
            )
            sums = sum_blocks(
                partial(loss_and_derivatives, trial_point), features, classes
            )
            block = batch.slice(index, 1)
            yield pa.record_batch(
                {"group": block["group"], "part": block["block"], "total": [sums]}
            )
