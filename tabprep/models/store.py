"""Load and save models, with their scalers and feature names, in the stored_models and tree_nodes tables.

Models trained by this package use the same two tables, so all models share one loader and one scorer. Everything
loaded is sent to every executor; settings in ``tabprep.limits`` cap its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.sql import alias_exprs
from tabprep.limits import MAX_MODELS, MAX_NODE_VALUES
from tabprep.models.estimators import Estimator, Forest, KernelMachine, LinearClassifier
from tabprep.operators.scaler import Scaler
from tabprep.sources import storage
from tabprep.sources.tables import (
    SCHEMAS,
    collect_at_most,
    read_table,
    create_small_table,
    table_path,
)

# Artifacts of a saved model; tree_nodes is written only for forests.
MODEL_FILES = ("stored_models.parquet", "tree_nodes.parquet", "model_info.json")

# Number of values stored per tree node, excluding class probabilities.
_NODE_FIELDS = 4


@dataclass(frozen=True, eq=False)
class Model:
    """A classifier with its scaler and metadata. ``labels`` holds the class names of a string target."""

    model_id: int
    name: str
    algorithm: str
    trained_at: datetime
    classes: tuple[int, ...]
    scaler: Scaler
    estimator: Estimator
    labels: tuple[str, ...] | None = None

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.scaler.feature_names


def _read_catalog(
    spark: SparkSession, folder: str, named_in: DataFrame | None = None
) -> DataFrame:
    storage.require(spark, table_path(folder, "stored_models"))
    catalog_df = read_table(spark, folder, "stored_models")
    if named_in is None:
        return catalog_df
    return catalog_df.join(
        named_in.select("model_id").distinct(), "model_id", "left_semi"
    )


def _build_scaler(entry: Row) -> Scaler:
    return Scaler(
        tuple(entry.feature_names), tuple(entry.scaler_mean), tuple(entry.scaler_scale)
    )


def load_scalers(
    spark: SparkSession, folder: str, named_in: DataFrame | None = None
) -> dict[int, Scaler]:
    """Load only the scalers, keyed by ``model_id`` and optionally filtered to the model IDs in ``named_in``."""
    scalers_df = _read_catalog(spark, folder, named_in).select(
        "model_id", "feature_names", "scaler_mean", "scaler_scale"
    )
    return {
        entry.model_id: _build_scaler(entry)
        for entry in collect_at_most(scalers_df, MAX_MODELS, "models")
    }


def load_models(
    spark: SparkSession,
    folder: str,
    algorithm: str | None = None,
    named_in: DataFrame | None = None,
) -> list[Model]:
    """Load stored models sorted by ID, optionally filtered by ``algorithm`` and by the model IDs in ``named_in``.

    Raises an error if any part of a model is missing.
    """
    catalog_df = _read_catalog(spark, folder, named_in)
    return _load(
        catalog_df.filter(F.col("algorithm") == algorithm) if algorithm else catalog_df,
        folder,
    )


def load_current_model(spark: SparkSession, folder: str) -> Model:
    """Load the most recently trained model, breaking ties by highest ID."""
    models = _load(
        _read_catalog(spark, folder)
        .orderBy(F.desc("trained_at"), F.desc("model_id"))
        .limit(1),
        folder,
    )
    if not models:
        raise FileNotFoundError(f"no model is stored in {folder}")
    return models[0]


def _load(catalog_df: DataFrame, folder: str) -> list[Model]:
    entries = sorted(
        collect_at_most(catalog_df, MAX_MODELS, "models"),
        key=lambda entry: entry.model_id,
    )
    forests = [entry for entry in entries if entry.algorithm == "random_forest"]
    nodes = _load_nodes(catalog_df.sparkSession, folder, forests) if forests else None

    def build_estimator(entry: Row) -> Estimator:
        if entry.algorithm == "random_forest":
            return Forest.from_nodes(
                nodes.filter(pc.equal(nodes["model_id"], entry.model_id))
            )
        linear = LinearClassifier(np.array(entry.intercepts), np.array(entry.weights))
        return (
            KernelMachine(*linear, np.array(entry.landmarks), entry.gamma)
            if entry.landmarks
            else linear
        )

    return [
        Model(
            model_id=entry.model_id,
            name=entry.model_name,
            algorithm=entry.algorithm,
            trained_at=entry.trained_at,
            classes=tuple(entry.classes),
            scaler=_build_scaler(entry),
            estimator=build_estimator(entry),
            labels=tuple(entry.labels) if entry.labels else None,
        )
        for entry in entries
    ]


def _load_nodes(spark: SparkSession, folder: str, forests: list[Row]) -> pa.Table:
    storage.require(spark, table_path(folder, "tree_nodes"))
    nodes_df = read_table(spark, folder, "tree_nodes").filter(
        F.col("model_id").isin([f.model_id for f in forests])
    )
    check_node_limit(
        nodes_df, nodes_df.count(), max(len(forest.classes) for forest in forests)
    )
    return nodes_df.toArrow()


def check_node_limit(df: DataFrame, n_nodes: int, n_classes: int) -> None:
    """Raise an error if the tree nodes exceed the size limit for sending them to every executor."""
    MAX_NODE_VALUES.require(
        df, n_nodes * (_NODE_FIELDS + n_classes), f"numbers in {n_nodes} tree nodes"
    )


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model into a new folder, with the ``model_info.json`` that callers need to build a request."""
    entry = {
        "model_id": model.model_id,
        "model_name": model.name,
        "algorithm": model.algorithm,
        "trained_at": model.trained_at,
        "classes": model.classes,
        "labels": model.labels,
        "feature_names": model.feature_names,
        "scaler_mean": model.scaler.mean,
        "scaler_scale": model.scaler.scale,
        "intercepts": [],
        "weights": [],
    }
    if isinstance(model.estimator, Forest):
        nodes = model.estimator.to_nodes()
        nodes = nodes.add_column(0, "model_id", pa.repeat(model.model_id, len(nodes)))
        spark.createDataFrame(nodes).write.parquet(table_path(folder, "tree_nodes"))
    else:
        entry.update(
            {
                name: np.asarray(value).tolist()
                for name, value in model.estimator._asdict().items()
            }
        )
    create_small_table(spark, [entry], SCHEMAS["stored_models"]).write.parquet(
        table_path(folder, "stored_models")
    )
    info = {
        "model_type": model.algorithm,
        "feature_count": len(model.feature_names),
        "feature_names": model.feature_names,
    }
    storage.write_json(spark, f"{folder}/model_info.json", info)


def describe_models(catalog_df: DataFrame) -> DataFrame:
    """Return each stored model's type, feature count and feature names, and flag the current model."""
    latest_id = catalog_df.agg(
        *alias_exprs(model_id="max_by(model_id, struct(trained_at, model_id))")
    ).scalar()
    metadata_cols = alias_exprs(
        model_type="algorithm", feature_count="size(feature_names)"
    )
    return catalog_df.select(
        "model_id",
        *metadata_cols,
        "feature_names",
        (F.col("model_id") == latest_id).alias("is_current"),
    )
