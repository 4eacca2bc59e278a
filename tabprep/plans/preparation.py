"""The preparation stage: label encoding, stratified train/test split, and scaling with training set statistics.

Each output version contains ``rows`` (partitioned into ``split=train`` and ``split=test``), ``label_map`` (each class
with its code and row counts), ``summary.json`` and, if scaling is enabled, ``scaler.json``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import IntegralType, StructType

from tabprep.config import PreparationSettings, feature_names
from tabprep.functions.sql import NAN, alias_exprs, quoted
from tabprep.operators.classes import BALANCED, class_balance_exprs, class_counts
from tabprep.operators.lookup import Lookup, checkpoint_and_measure, spread
from tabprep.operators.scaler import (
    Scaler,
    apply_scalers,
    feature_statistics,
    fit_scalers,
)
from tabprep.operators.split import (
    apply_quotas,
    compute_class_quotas,
    is_splittable,
    n_test_rows_expr,
)
from tabprep.sources import storage
from tabprep.sources.versions import current_version_folder, new_version

logger = logging.getLogger(__name__)

# Features are never NaN, so array_contains returns null if and only if the array contains a null.
_HAS_MISSING_FEATURE = f"array_contains(features, {NAN}) IS NULL"


@dataclass(frozen=True)
class PreparedDataset:
    """A saved train/test split.

    ``rows`` contains the ``ids``, ``split``, ``features``, ``target`` and ``class_index``, the target's position among
    the classes. If the target was encoded, ``rows`` and ``label_map`` also contain the original ``label``.
    """

    ids: tuple[str, ...]
    rows: DataFrame
    label_map: DataFrame
    scaler: Scaler
    summary: dict[str, Any]


def prepare(
    df: DataFrame,
    id_columns: Sequence[str],
    output_path: str,
    features: Sequence[str] | None = None,
    settings: PreparationSettings = PreparationSettings(),
) -> PreparedDataset:
    """Encode, split and scale a table keyed by ``id_columns``. Features default to all non-ID, non-target columns.

    A non-integer target is label-encoded in sorted order. Rows with a null target and single-row classes
    cannot be split and are excluded.
    """
    if settings.target_column not in df.columns:
        raise ValueError(
            f"the target column {settings.target_column!r} is not among {df.columns}"
        )
    features = features or [
        name for name in df.columns if name not in (*id_columns, settings.target_column)
    ]
    needs_encoding = not isinstance(
        df.schema[settings.target_column].dataType, IntegralType
    )
    stratify_column, target_exprs = (
        ("label", ["label", "class_index AS target"])
        if needs_encoding
        else ("target", ["target"])
    )

    rows_df, feature_aliases = _alias_features_by_position(
        df, id_columns, features, **{stratify_column: quoted(settings.target_column)}
    )
    quotas, summary = _plan_split(rows_df, stratify_column, settings)
    rows_df = apply_quotas(
        spread(rows_df, summary["n_rows"], id_columns),
        id_columns,
        quotas,
        settings.random_state,
    )

    spark = df.sparkSession
    with new_version(spark, output_path) as folder:
        scaler = Scaler.identity(feature_aliases)
        if settings.scale_features:
            statistics = feature_statistics(
                rows_df, feature_aliases, ["split"]
            ).collect()
            scaler = Scaler.from_statistics(
                feature_aliases, [row for row in statistics if row.split == "train"]
            )
            storage.write_json(
                spark,
                f"{folder}/scaler.json",
                asdict(replace(scaler, feature_names=features)),
            )
            summary["feature_statistics"] = [
                _summarize_scaling(row, scaler, features) for row in statistics
            ]

        prepared_df = rows_df.selectExpr(
            *map(quoted, id_columns),
            *target_exprs,
            "class_index",
            f"{scaler.features()} AS features",
            "split",
        )
        _, write_metrics = storage.write_and_measure(
            prepared_df,
            f"{folder}/rows",
            "split",
            n_incomplete=f"count_if({_HAS_MISSING_FEATURE})",
        )
        label_map_df = quotas.table.selectExpr(
            *target_exprs, "class_index", "n_rows", "n_train", "n_test"
        )
        label_map_df.write.parquet(f"{folder}/label_map")
        summary.update(
            write_metrics,
            ids=list(id_columns),
            feature_names=list(features),
            is_scaled=settings.scale_features,
            schemas={
                "rows": prepared_df.schema.jsonValue(),
                "label_map": label_map_df.schema.jsonValue(),
            },
        )
        storage.write_json(spark, f"{folder}/summary.json", summary)
    return load_prepared(spark, output_path)


def load_prepared(spark: SparkSession, output_path: str) -> PreparedDataset:
    """Load the current version of the dataset written by ``prepare``."""
    folder = current_version_folder(spark, output_path)
    summary = storage.read_json(spark, f"{folder}/summary.json")
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{folder}/{name}")
        for name, schema in summary.pop("schemas").items()
    }
    scaler = Scaler.identity(summary["feature_names"])
    if summary["is_scaled"]:
        scaler_params = storage.read_json(spark, f"{folder}/scaler.json")
        scaler = Scaler(
            **{name: tuple(values) for name, values in scaler_params.items()}
        )
    return PreparedDataset(
        ids=tuple(summary["ids"]), scaler=scaler, summary=summary, **tables
    )


def _alias_features_by_position(
    df: DataFrame, kept: Sequence[str], features: Sequence[str], **extra_exprs: str
) -> tuple[DataFrame, list[str]]:
    """Alias features by position to avoid name collisions with columns added later."""
    feature_aliases = feature_names(len(features))
    return (
        df.select(
            *map(quoted, kept),
            *alias_exprs(
                **extra_exprs, **dict(zip(feature_aliases, map(quoted, features)))
            ),
        ),
        feature_aliases,
    )


def _plan_split(
    df: DataFrame, stratify_column: str, settings: PreparationSettings
) -> tuple[Lookup, dict[str, Any]]:
    """Return the per-class split quotas and a summary of class sizes and balance."""
    splittable_expr = is_splittable(stratify_column)
    counts_df, summary = checkpoint_and_measure(
        class_counts(df, stratify_column),
        n_rows="coalesce(sum(n_rows), 0)",
        n_set_aside=f"coalesce(sum(if({splittable_expr}, 0, n_rows)), 0)",
        **class_balance_exprs(splittable_expr),
    )
    quotas = Lookup(
        compute_class_quotas(
            counts_df.filter(splittable_expr),
            stratify_column,
            settings.test_size,
            at_most=summary["n_classes"],
        ),
        [stratify_column],
        size="n_rows",
        n_train="coalesce(sum(n_train), 0)",
        n_test="coalesce(sum(n_test), 0)",
    )
    summary.update(n_train=quotas.measures["n_train"], n_test=quotas.measures["n_test"])
    is_valid_split = not summary["n_set_aside"] and 0 < summary["n_classes"] <= min(
        summary["n_train"], summary["n_test"]
    )
    if settings.strict and not is_valid_split:
        raise ValueError(f"the rows cannot all be split by class: {summary}")
    logger.log(
        logging.INFO if summary["verdict"] == BALANCED else logging.WARNING,
        "classes: %s",
        summary,
    )
    return quotas, summary


def _summarize_scaling(
    statistics: Row, scaler: Scaler, features: Sequence[str]
) -> dict[str, Any]:
    """Return a feature's statistics before and after scaling. Scaling is linear, so no second pass is needed."""
    index = statistics.feature_index
    mean = scaler.mean[index]
    scale = scaler.scale[index]
    has_values = statistics.n > 0 and mean is not None
    return {
        "split": statistics.split,
        "feature_name": features[index],
        "n": statistics.n,
        "mean_before": statistics.mean,
        "std_before": statistics.sample_std,
        "mean_after": (statistics.mean - mean) / scale if has_values else None,
        "std_after": statistics.population_std / scale if has_values else None,
    }


def prepare_per_dataset(
    df: DataFrame,
    dataset_key: str,
    id_columns: Sequence[str],
    features: Sequence[str],
    output_path: str,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Prepare each dataset independently, in shared passes over the data, and return one summary row per dataset.

    The output contains ``rows``, ``scalers`` and ``summary``. A dataset that cannot be stratified is rejected, with
    the reason in ``status``.
    """
    rows_df, feature_aliases = _alias_features_by_position(
        df, [*id_columns, dataset_key], features, target=quoted(settings.target_column)
    )
    counts_df, totals = checkpoint_and_measure(
        class_counts(rows_df, "target", [dataset_key]),
        n="count(1)",
        n_rows="sum(n_rows)",
    )
    status_df = _check_splittability(counts_df, dataset_key, settings.test_size)
    accepted_df = counts_df.filter("target IS NOT NULL").join(
        status_df.filter("status = 'prepared'"), dataset_key, "left_semi"
    )
    quotas = Lookup(
        compute_class_quotas(
            accepted_df, "target", settings.test_size, [dataset_key], totals["n"]
        ),
        [dataset_key, "target"],
        "n_rows",
    )
    rows_df = apply_quotas(
        spread(rows_df, totals["n_rows"] or 0, id_columns),
        id_columns,
        quotas,
        settings.random_state,
    )

    with new_version(df.sparkSession, output_path) as folder:
        if settings.scale_features:
            scalers = fit_scalers(
                rows_df.filter("split = 'train'"), feature_aliases, dataset_key
            )
            scalers.table.write.parquet(f"{folder}/scalers")
            rows_df = apply_scalers(rows_df, feature_aliases, scalers)
        else:
            rows_df = rows_df.select(
                "*", *alias_exprs(features=Scaler.identity(feature_aliases).features())
            ).drop(*feature_aliases)
        storage.write_json(
            df.sparkSession, f"{folder}/feature_names.json", list(features)
        )
        grouped_rows = storage.write_table(rows_df, f"{folder}/rows", "split").groupBy(
            dataset_key
        )
        split_counts_df = grouped_rows.agg(
            *alias_exprs(
                n_train="count_if(split = 'train')", n_test="count_if(split = 'test')"
            )
        )
        return storage.write_table(
            status_df.join(split_counts_df, dataset_key, "left"), f"{folder}/summary"
        )


def _check_splittability(
    counts_df: DataFrame, dataset_key: str, test_size: float
) -> DataFrame:
    """Return each dataset's row and class counts, and a status indicating whether both splits can hold every class."""
    count_exprs = alias_exprs(
        n_rows="sum(n_rows)",
        n_labelled="sum(nvl2(target, n_rows, 0))",
        n_classes="int(count(target))",
        smallest="min(nvl2(target, n_rows, NULL))",
    )
    n_test_expr = n_test_rows_expr("n_labelled", test_size)
    status_expr = f"""CASE
        WHEN n_labelled = 0 THEN 'no_labels'
        WHEN smallest = 1 THEN 'rare_class'
        WHEN least({n_test_expr}, n_labelled - {n_test_expr}) < n_classes THEN 'too_small'
        ELSE 'prepared'
    END"""
    return (
        counts_df.groupBy(dataset_key)
        .agg(*count_exprs)
        .select("*", *alias_exprs(status=status_expr))
        .drop("smallest")
    )
