"""Batch inference jobs: score pending prediction requests or an entire table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.sql import array, alias_exprs, quoted, text
from tabprep.functions.values import has_no_missing_values, present
from tabprep.models.store import Model, load_current_model
from tabprep.operators.requests import score_requests
from tabprep.operators.scoring import DEFAULT_PREDICTION_FIELDS, score_rows
from tabprep.sources import storage
from tabprep.sources.versions import current_version_folder, new_version

logger = logging.getLogger(__name__)


def serve(
    requests_df: DataFrame, models: Sequence[Model], output_path: str
) -> DataFrame:
    """Score each request with the requested model and return the saved responses.

    Responses are written to ``responses/outcome=answered`` and ``responses/outcome=refused``, counts to ``counts.json``.
    """
    spark = requests_df.sparkSession
    outcome_expr = "if(status = 'ok', 'answered', 'refused') AS outcome"
    responses_df = score_requests(
        requests_df, models, [*DEFAULT_PREDICTION_FIELDS, "predicted_label"]
    ).selectExpr("*", outcome_expr)
    with new_version(spark, output_path) as folder:
        saved_df, counts = storage.write_and_measure(
            responses_df,
            f"{folder}/responses",
            "outcome",
            n_answered="count_if(outcome = 'answered')",
            n_refused="count_if(outcome = 'refused')",
        )
        storage.write_json(spark, f"{folder}/counts.json", counts)
    logger.info("served requests: %s", counts)
    return saved_df


def serve_published(
    requests_df: DataFrame, model_path: str, output_path: str
) -> DataFrame:
    """Score all requests with the latest published model, ignoring the requested ``model_id``."""
    spark = requests_df.sparkSession
    model = load_current_model(spark, current_version_folder(spark, model_path))
    return serve(
        requests_df.withColumn("model_id", F.lit(model.model_id).cast("bigint")),
        [model],
        output_path,
    )


def score_table(
    df: DataFrame, id_column: str, models: Sequence[Model], unscored_path: str
) -> DataFrame:
    """Return each model's predictions for the rows it can score.

    Rows that at least one model cannot score are published with their ``missing_features`` and affected ``model_ids``.
    """
    features = list(
        dict.fromkeys(name for model in models for name in model.feature_names)
    )
    missing_features_expr = array(
        f"nvl2({present(quoted(name))}, NULL, {text(name)})" for name in features
    )
    affected_models_expr = array(
        f"if({has_no_missing_values(model.feature_names)}, NULL, {model.model_id}L)"
        for model in models
    )
    reason_exprs = alias_exprs(
        missing_features=f"array_compact(CAST({missing_features_expr} AS array<string>))",
        model_ids=f"array_compact(CAST({affected_models_expr} AS array<bigint>))",
    )
    with new_version(df.sparkSession, unscored_path) as folder:
        unscored_df = df.filter(
            f"{has_no_missing_values(features)} IS NOT TRUE"
        ).select(id_column, *reason_exprs)
        _, counts = storage.write_and_measure(
            unscored_df, folder, n_unscored="count(1)"
        )
    logger.info("rows that not every model can score: %s", counts["n_unscored"])
    return score_rows(df, models, [id_column]).filter("prediction IS NOT NULL")
