"""Batch and streaming operators for scoring requests (``request_id``, ``received_at``, ``model_id``, JSON ``body``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.config import ValidationSettings
from tabprep.functions.cells import parse_decimal
from tabprep.functions.documents import is_json_object, parse_json
from tabprep.functions.sql import bigints, create_map, alias_exprs, once
from tabprep.functions.values import hour_start, is_finite
from tabprep.models.store import Model
from tabprep.operators.drift import with_drift_score
from tabprep.operators.duplicates import deduplicate_by_id
from tabprep.operators.scaler import Scaler, build_scaler_table
from tabprep.operators.scoring import DEFAULT_PREDICTION_FIELDS, with_predictions


def _parse_feature_values(body: str) -> str:
    """Parse the body's ``features`` array, reparsing it as strings only if it is not all JSON numbers."""
    as_doubles = parse_json(body, "features array<double>", allow_nan=False)
    as_strings = parse_json(body, "features array<string>", allow_nan=False)
    values = f"coalesce({as_doubles}.features, transform({as_strings}.features, element -> {parse_decimal('element')}))"
    return f"if({is_json_object(body, allow_nan=False)}, {values}, NULL)"


def _model_lookup_expr(values: Mapping[int, str], value_type: str) -> str:
    """Build an expression that looks up a value by ``model_id``, yielding null for a null or unknown ID."""
    map_expr = create_map({f"{model_id}L": value for model_id, value in values.items()})
    return f"try_element_at(CAST({map_expr} AS map<bigint, {value_type}>), model_id)"


def parse_requests(requests_df: DataFrame, scalers: Mapping[int, Scaler]) -> DataFrame:
    """Deduplicate requests, parse their ``features`` and set ``status`` to 'ok' or the rejection reason."""
    feature_counts = {
        model_id: str(len(scaler.feature_names)) for model_id, scaler in scalers.items()
    }
    status = f"""CASE
        WHEN forall(features, value -> {is_finite("value")}) IS NOT TRUE THEN 'bad_body'
        WHEN expected_length IS NULL THEN 'no_model'
        WHEN received_length != expected_length THEN 'wrong_length'
        ELSE 'ok'
    END"""
    return (
        deduplicate_by_id(requests_df, "request_id")
        .selectExpr(
            "request_id",
            "received_at",
            "model_id",
            once(features=_parse_feature_values("body")),
        )
        .select(
            "*",
            *alias_exprs(
                expected_length=_model_lookup_expr(feature_counts, "int"),
                received_length="array_size(features)",
            ),
        )
        .select("*", *alias_exprs(status=status))
    )


def score_requests(
    requests_df: DataFrame,
    models: Sequence[Model],
    fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Return deduplicated requests with their ``status`` and, if it is 'ok', the requested model's prediction."""
    parsed_df = parse_requests(
        requests_df, {model.model_id: model.scaler for model in models}
    )
    inputs = {}
    for model in models:
        first, *rest = (
            f"get(features, {index})" for index in range(len(model.feature_names))
        )
        # Nulling one feature is enough to make a model skip rejected requests and requests for other models.
        inputs[model] = [
            f"if(status = 'ok' AND model_id = {model.model_id}L, {first}, NULL)",
            *rest,
        ]
    model_index = _model_lookup_expr(
        {model.model_id: str(index) for index, model in enumerate(models)}, "int"
    )
    scored_df = with_predictions(parsed_df, inputs, fields).selectExpr(
        "*", f"get(answers, {model_index}) AS answer"
    )
    return scored_df.select(
        *parsed_df.columns, *(f"answer.{field}" for field in fields)
    ).drop("features")


def summarize_hourly_requests(
    requests_df: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Aggregate request, rejection and predicted class counts and mean confidence per known model and hour."""
    classes = _model_lookup_expr(
        {model.model_id: bigints(model.classes) for model in models}, "array<bigint>"
    )
    scored_df = score_requests(
        requests_df.filter(f"{classes} IS NOT NULL"),
        models,
        ["prediction", "confidence"],
    )
    per_class_df = scored_df.groupBy(
        "model_id", *alias_exprs(hour_start=hour_start("received_at")), "prediction"
    ).agg(*alias_exprs(n="count(1)", confidence="sum(confidence)"))
    hourly_df = per_class_df.groupBy("model_id", "hour_start").agg(
        *alias_exprs(
            n_requests="sum(n)",
            n_refused="sum(nvl2(prediction, 0, n))",
            class_counts="map_from_entries(collect_list(struct(prediction, n)) FILTER (WHERE prediction IS NOT NULL))",
            mean_confidence="sum(confidence) / sum(nvl2(confidence, n, NULL))",
        )
    )
    return hourly_df.withColumn(
        "class_counts",
        F.expr(f"transform({classes}, c -> coalesce(class_counts[c], 0))"),
    )


def compute_request_drift(
    requests_df: DataFrame,
    scalers: Mapping[int, Scaler],
    settings: ValidationSettings = ValidationSettings(),
    **period_exprs: str,
) -> DataFrame:
    """Compute drift between each feature's mean in a model's accepted requests and its scaler's training mean.

    ``period_exprs`` are additional grouping expressions, such as the hour.
    """
    accepted_df = (
        parse_requests(requests_df, scalers)
        .filter("status = 'ok'")
        .select("*", *alias_exprs(**period_exprs))
    )
    means_df = (
        accepted_df.selectExpr(
            "model_id", *period_exprs, "posexplode(features) AS (feature_index, value)"
        )
        .groupBy("model_id", *period_exprs, "feature_index")
        .agg(*alias_exprs(n="count(1)", mean="avg(value)"))
    )
    baseline_df = build_scaler_table(
        requests_df.sparkSession, scalers
    ).withColumnRenamed("scaler_mean", "baseline_mean")
    drift_df = with_drift_score(
        means_df.join(F.broadcast(baseline_df), ["model_id", "feature_index"]), settings
    )
    scaled_mean = "(mean - baseline_mean) / scaler_scale AS scaled_mean"
    metric_cols = ["n", "mean", "baseline_mean", "score", "drifted", scaled_mean]
    return drift_df.selectExpr("model_id", *period_exprs, "feature_name", *metric_cols)
