"""The training stage: fit the configured algorithm and publish the model together with its scaler.

Each output version is a model store (see ``tabprep.models.store``) plus a ``training.json`` report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tabprep.config import ALGORITHMS, Config, LogisticSettings, ModelSettings
from tabprep.functions.sql import bigints, index_of, alias_exprs, quoted, texts
from tabprep.functions.values import has_no_missing_values
from tabprep.limits import MAX_CLASSES
from tabprep.models.examples import Examples
from tabprep.models.forest import fit_forest
from tabprep.models.grouped import fit_each_group
from tabprep.models.logistic import fit_logistic
from tabprep.models.store import Model, save_model
from tabprep.models.svm import fit_svm
from tabprep.operators.classes import class_counts
from tabprep.operators.evaluation import confusion_counts
from tabprep.operators.lookup import spread
from tabprep.operators.scaler import Scaler
from tabprep.operators.scoring import DEFAULT_PREDICTION_FIELDS
from tabprep.plans.evaluation import evaluate_prepared, predict, write_reports
from tabprep.plans.preparation import PreparedDataset, prepare
from tabprep.sources import storage
from tabprep.sources.tables import collect_at_most, create_small_table
from tabprep.sources.versions import new_version, publish_table

logger = logging.getLogger(__name__)

FITTERS = {
    "logistic_regression": fit_logistic,
    "random_forest": fit_forest,
    "svm": fit_svm,
}


class NoTrainingRowsError(ValueError):
    """Raised when there are no usable training rows."""


class TrainingResult(NamedTuple):
    """A fitted model and its training report."""

    model: Model
    report: dict[str, Any]

    def save(self, spark: SparkSession, folder: str) -> None:
        save_model(spark, self.model, folder)
        storage.write_json(spark, f"{folder}/training.json", self.report)


def filter_trainable_rows(
    df: DataFrame, features: Sequence[str], target_column: str = "target"
) -> DataFrame:
    """Return the rows with a non-null target and no missing features."""
    return df.filter(
        f"{quoted(target_column)} IS NOT NULL AND {has_no_missing_values(features)}"
    )


def fit(
    prepared: PreparedDataset, settings: ModelSettings = ModelSettings()
) -> TrainingResult:
    """Fit a model on the prepared training set."""
    if prepared.summary["n_incomplete"]:
        raise ValueError(
            f"{prepared.summary['n_incomplete']} rows lack a feature; prepare only the usable rows"
        )
    classes = collect_at_most(prepared.label_map, MAX_CLASSES, "classes")
    train_df = prepared.rows.filter("split = 'train'")
    return _fit(
        train_df,
        prepared.ids,
        prepared.summary["n_train"],
        classes,
        prepared.scaler,
        settings,
    )


def _fit(
    train_df: DataFrame,
    id_columns: Sequence[str],
    n_rows: int,
    classes: list[Row],
    scaler: Scaler,
    settings: ModelSettings,
) -> TrainingResult:
    if not n_rows:
        raise NoTrainingRowsError("no row has a target and every feature")
    classes = sorted(classes, key=lambda row: row.target)
    class_codes = tuple(row.target for row in classes)
    examples_df = train_df.selectExpr(
        "features",
        f"{index_of(bigints(class_codes), 'target')} AS class_index",
        f"xxhash64({', '.join(map(quoted, id_columns))}) AS draw",
    )
    hyperparameters = getattr(settings, settings.algorithm)
    estimator, diagnostics = FITTERS[settings.algorithm](
        Examples(examples_df, n_rows, len(scaler.feature_names), len(class_codes)),
        hyperparameters,
    )
    report = {
        "algorithm": settings.algorithm,
        "n_rows": n_rows,
        "hyperparameters": asdict(hyperparameters),
        "not_honoured": [
            name
            for name in settings.unsupported
            if name.startswith(f"{settings.algorithm}.")
        ],
        **diagnostics,
    }
    has_no_warnings = not report["not_honoured"] and report.get("converged", True)
    logger.log(
        logging.INFO if has_no_warnings else logging.WARNING,
        "trained %s: %s",
        settings.name,
        report,
    )
    model = Model(
        model_id=1,
        name=settings.name,
        algorithm=settings.algorithm,
        trained_at=datetime.now(UTC).replace(tzinfo=None),
        classes=class_codes,
        scaler=scaler,
        estimator=estimator,
        labels=(
            tuple(str(row.label) for row in classes) if "label" in classes[0] else None
        ),
    )
    return TrainingResult(model, report)


def train(
    prepared: PreparedDataset,
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> TrainingResult:
    """Fit a model on the prepared training set and publish it."""
    return _publish(prepared.rows.sparkSession, fit(prepared, settings), output_path)


def _publish(
    spark: SparkSession, result: TrainingResult, output_path: str
) -> TrainingResult:
    with new_version(spark, output_path) as folder:
        result.save(spark, folder)
    return result


def train_on_all(
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> TrainingResult:
    """Fit a scaler and a model on every usable row of a table with an integer ``target``, and publish them."""
    train_df = filter_trainable_rows(df, features)
    classes = collect_at_most(class_counts(train_df, "target"), MAX_CLASSES, "classes")
    n_rows = sum(row.n_rows for row in classes)
    train_df = spread(
        train_df.select(*map(quoted, [*id_columns, "target", *features])),
        n_rows,
        id_columns,
    )
    scaler = Scaler.fit(train_df, features)
    scaled_df = train_df.selectExpr(
        *map(quoted, id_columns), "target", f"{scaler.features()} AS features"
    )
    return _publish(
        df.sparkSession,
        _fit(scaled_df, id_columns, n_rows, classes, scaler, settings),
        output_path,
    )


def train_and_evaluate(
    df: DataFrame,
    id_columns: Sequence[str],
    features: Sequence[str],
    output_path: str,
    config: Config = Config(),
    prediction_fields: Sequence[str] = DEFAULT_PREDICTION_FIELDS,
) -> DataFrame:
    """Publish ``prepared``, ``model`` and ``evaluation`` under ``output_path``; return predictions for both splits.

    If there are no usable rows, no model is published and the result is empty.
    """
    trainable_df = filter_trainable_rows(df, features, config.preparation.target_column)
    prepared = prepare(
        trainable_df,
        id_columns,
        f"{output_path}/prepared",
        features,
        config.preparation,
    )
    if not prepared.summary["n_train"]:
        logger.warning("there are no rows to train on")
        return predict(prepared.rows, [], prediction_fields)
    model = train(prepared, f"{output_path}/model", config.model).model
    return evaluate_prepared(
        prepared, model, f"{output_path}/evaluation", prediction_fields
    )


def train_and_select_best(
    prepared: PreparedDataset,
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train every algorithm on the same rows and publish the most accurate model, breaking ties by algorithm name.

    Test ``predictions`` and reports are saved for all candidates; ``model_id`` is the index into ``ALGORITHMS``.
    """
    spark, candidates = prepared.rows.sparkSession, []
    for index, algorithm in enumerate(ALGORITHMS):
        model, report = fit(prepared, replace(settings, algorithm=algorithm))
        candidates.append(TrainingResult(replace(model, model_id=index), report))

    with new_version(spark, output_path) as folder:
        scored_df = predict(
            prepared.rows.filter("split = 'test'"),
            [model for model, _ in candidates],
            ["prediction"],
        )
        predictions_df = storage.write_table(scored_df, f"{folder}/predictions")
        write_reports(confusion_counts(predictions_df, "target"), folder)
        n_correct = dict(
            predictions_df.groupBy("model_id")
            .agg(*alias_exprs(n="count_if(prediction = target)"))
            .collect()
        )
        best_index = max(sorted(n_correct), key=n_correct.get)
        candidates[best_index].save(spark, folder)

    split_counts = {name: prepared.summary[name] for name in ("n_train", "n_test")}
    model_metrics = [
        dict(
            split_counts,
            algorithm=ALGORITHMS[index],
            n_correct=n,
            accuracy=n / split_counts["n_test"],
            is_best=index == best_index,
        )
        for index, n in sorted(n_correct.items())
    ]
    schema = "algorithm string, n_train bigint, n_test bigint, n_correct bigint, accuracy double, is_best boolean"
    return create_small_table(spark, model_metrics, schema)


def train_per_dataset(
    df: DataFrame,
    dataset_key: str,
    id_column: str,
    features: Sequence[str],
    output_path: str,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit one logistic regression per dataset, and publish them as a table with their scalers and feature names."""
    models_df = fit_each_group(
        filter_trainable_rows(df, features),
        dataset_key,
        id_column,
        features,
        "target",
        settings,
    )
    return publish_table(
        models_df.selectExpr("*", f"{texts(features)} AS feature_names"), output_path
    )
