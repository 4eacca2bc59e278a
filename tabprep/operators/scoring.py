"""Batch and streaming inference with loaded models. All models share a single scan, with no shuffle.

Linear models are inlined as column expressions. Forests and kernel machines are too large for code generation and
are evaluated on Arrow batches. Either way, a model yields an array of *scores*, one per class: probabilities, or
margins for a support vector classifier.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.sql import (
    NAN,
    array,
    bigints,
    double,
    index_of,
    alias_exprs,
    once,
    quoted,
    struct,
    texts,
    total,
)
from tabprep.functions.values import present
from tabprep.models.estimators import (
    Estimator,
    KernelMachine,
    LinearClassifier,
    log_softmax,
    matrix_to_list_array,
)
from tabprep.models.store import Model
from tabprep.session import broadcast_model

# Available prediction fields with their SQL types, and the fields returned by default.
FIELD_TYPES = {
    "prediction": "bigint",
    "predicted_label": "string",
    "probability": "array<double>",
    "confidence": "double",
    "margins": "array<double>",
}
DEFAULT_PREDICTION_FIELDS = ("prediction", "probability", "confidence")

# Above this many weights, a linear model's generated method is too large for the JVM to compile.
MAX_INLINE_WEIGHTS = 120

# Each inlined model deepens the query plan, so models beyond this limit fall back to an Arrow UDF.
MAX_INLINE_MODELS = 8

# A very large value could overflow a row's weighted sum. All of that row's terms are downscaled by the same power
# of two, which is exact, and rescaled only after the maximum margin has been subtracted.
_OVERFLOW_THRESHOLD = 2.0**500
_DOWNSCALE_FACTOR = 2.0**-600
_MAX_MAGNITUDE = 1e308


def with_predictions(
    rows: DataFrame,
    inputs: Mapping[Model, Sequence[str]],
    fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Add an ``answers`` array with one struct per model, containing its ID and the requested ``fields``.

    ``inputs`` maps each model to its unscaled feature expressions, in input order. If any value is missing, that
    model's fields are null.
    """
    passthrough_cols = list(map(quoted, rows.columns))
    aliases = {
        expr: f"_value_{index}"
        for index, expr in enumerate(dict.fromkeys(chain(*inputs.values())))
    }
    # Encode missing values as NaN, which propagates through sums without a null check on every term.
    rows = rows.selectExpr(
        "*",
        *(
            f"coalesce({present(expr)}, {NAN}) AS {name}"
            for expr, name in aliases.items()
        ),
    )

    udf_cols, prediction_structs = {}, []
    for index, (model, feature_exprs) in enumerate(inputs.items()):
        scores_col = f"_scores_{index}"
        columns = [aliases[expr] for expr in feature_exprs]
        can_inline = (
            isinstance(model.estimator, LinearClassifier)
            and model.estimator.weights.size <= MAX_INLINE_WEIGHTS
        )
        if can_inline and index - len(udf_cols) < MAX_INLINE_MODELS:
            rows = _with_linear_scores(rows, model, columns, scores_col)
        else:
            udf_cols[scores_col] = _batch_scores(rows.sparkSession, model, columns)
        field_exprs = _prediction_exprs(model, scores_col)
        prediction_structs.append(
            struct(
                model_id=f"{model.model_id}L",
                **{field: field_exprs[field] for field in fields},
            )
        )

    prediction_schema = ", ".join(
        ["model_id: bigint", *(f"{field}: {FIELD_TYPES[field]}" for field in fields)]
    )
    predictions_expr = (
        f"CAST({array(prediction_structs)} AS array<struct<{prediction_schema}>>)"
    )
    return rows.withColumns(udf_cols).selectExpr(
        *passthrough_cols, once(answers=predictions_expr)
    )


def _with_linear_scores(
    rows: DataFrame, model: Model, columns: Sequence[str], name: str
) -> DataFrame:
    def build_max_abs_expr(values: Iterable[str]) -> str:
        return f"greatest({', '.join(f'abs({value})' for value in values)}, 1D)"

    margins = {}
    factor = f"{name}_factor"
    max_margin = f"{name}_top"
    for index, (intercept, weights) in enumerate(zip(*model.estimator)):
        terms = zip(columns, model.scaler.mean, weights / model.scaler.scale)
        products = (
            f"({column} - {double(mean)}) * {factor} * {double(weight)}"
            for column, mean, weight in terms
        )
        margins[f"{name}_margin_{index}"] = total(
            [f"{double(intercept)} * {factor}", *products]
        )
    rows = rows.selectExpr(
        "*",
        f"if({build_max_abs_expr(columns)} > {double(_OVERFLOW_THRESHOLD)}, {double(_DOWNSCALE_FACTOR)}, 1D) AS {factor}",
    )
    # Spark orders NaN above all other doubles, so a missing input makes the maximum margin NaN.
    rows = rows.selectExpr("*", once(**margins)).selectExpr(
        "*", f"greatest({', '.join(margins)}, NULL) AS {max_margin}"
    )
    if model.algorithm == "logistic_regression":
        odds = {
            f"{margin}_odds": f"exp(({margin} - {max_margin}) / {factor})"
            for margin in margins
        }
        rows = rows.select("*", *alias_exprs(**odds)).selectExpr(
            "*", f"{total(odds)} AS {name}_sum"
        )
        scores = array(f"{odds_col} / {name}_sum" for odds_col in odds)
    else:
        divisor = f"greatest({factor}, {build_max_abs_expr(margins)} / {double(_MAX_MAGNITUDE)})"
        scores = array(f"{margin} / {divisor}" for margin in margins)
    return rows.selectExpr("*", f"if(isnan({max_margin}), NULL, {scores}) AS {name}")


def _compute_scores(
    estimator: Estimator, centred: np.ndarray, scale: np.ndarray, is_logistic: bool
) -> np.ndarray:
    """Compute per-class scores from mean-centred features, guarding against overflow.

    Margins that would overflow a double are scaled down proportionally. Kernel inputs can be clipped because all
    extreme values are effectively equally far from every landmark.
    """
    if isinstance(estimator, KernelMachine):
        return estimator.decide(
            np.clip(centred / scale, -_OVERFLOW_THRESHOLD, _OVERFLOW_THRESHOLD)
        )
    if not isinstance(estimator, LinearClassifier):
        return estimator.decide(centred / scale)
    factor = np.where(
        np.abs(centred).max(axis=1, keepdims=True) > _OVERFLOW_THRESHOLD,
        _DOWNSCALE_FACTOR,
        1,
    )
    margins = (
        centred * factor / scale @ estimator.weights.T + estimator.intercepts * factor
    )
    if is_logistic:
        return np.exp(
            log_softmax((margins - margins.max(axis=1, keepdims=True)) / factor)
        )
    return margins / np.maximum(
        factor, np.abs(margins).max(axis=1, keepdims=True) / _MAX_MAGNITUDE
    )


def _batch_scores(spark: SparkSession, model: Model, columns: Sequence[str]) -> Column:
    estimator = broadcast_model(spark, model.estimator)
    is_logistic = model.algorithm == "logistic_regression"
    mean = np.array(model.scaler.mean)
    scale = np.array(model.scaler.scale)

    @F.arrow_udf("array<double>")
    def score(*values: pa.Array) -> pa.Array:
        matrix = np.column_stack([column.to_numpy() for column in values])
        is_complete = ~np.isnan(matrix).any(axis=1)
        if not is_complete.any():
            return pa.nulls(len(matrix), pa.list_(pa.float64()))
        with np.errstate(over="ignore"):
            scores = matrix_to_list_array(
                _compute_scores(
                    estimator.value, matrix[is_complete] - mean, scale, is_logistic
                )
            )
        return scores.take(pa.array(np.cumsum(is_complete) - 1, mask=~is_complete))

    return score(*columns)


def _prediction_exprs(model: Model, scores_col: str) -> dict[str, str]:
    """Build an expression per prediction field. The highest-scoring class is predicted; ties go to the first."""
    argmax = index_of(scores_col, f"array_max({scores_col})")
    has_margins = model.algorithm == "svm"
    return {
        "prediction": f"get({bigints(model.classes)}, {argmax})",
        "predicted_label": f"get({texts(model.labels or map(str, model.classes))}, {argmax})",
        "probability": "NULL" if has_margins else scores_col,
        "confidence": "NULL" if has_margins else f"array_max({scores_col})",
        "margins": scores_col if has_margins else "NULL",
    }


def get_model_input_columns(models: Sequence[Model]) -> dict[Model, list[str]]:
    """Map each model to its quoted feature column names."""
    return {model: list(map(quoted, model.feature_names)) for model in models}


def score_rows(
    rows: DataFrame,
    models: Sequence[Model],
    keep: Sequence[str],
    fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Return one row per model and input row, with the ``keep`` columns. Unscorable rows get a null prediction."""
    scored_df = with_predictions(
        rows, get_model_input_columns(models), fields
    ).selectExpr(*map(quoted, keep), "inline(answers)")
    return scored_df.select("model_id", *map(quoted, keep), *fields)
