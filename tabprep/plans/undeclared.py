"""Prepare input files that have no declared schema. Files are processed independently, in shared passes over the data.

All non-target columns are features, and only string targets are encoded. Each output version contains
``files`` (each file's feature names or rejection reason), ``rows`` (the train and test sets),
``set_aside`` (excluded rows), ``scalers`` and, for encoded targets, ``label_maps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.config import PreparationSettings
from tabprep.functions.sql import alias_exprs, text
from tabprep.operators.classes import class_counts
from tabprep.operators.deliveries import Deliveries
from tabprep.operators.lookup import Lookup, checkpoint, checkpoint_and_measure
from tabprep.operators.scaler import SCALE_AGGREGATES, Scaler
from tabprep.operators.split import (
    apply_quotas,
    compute_class_quotas,
    is_splittable,
    n_test_rows_expr,
)
from tabprep.operators.statistics import explode_array_cells, summarize
from tabprep.plans.preparation import PreparedDataset
from tabprep.sources import storage
from tabprep.sources.versions import current_version_folder, new_version

_ID_COLUMNS = ("file_id", "line_no")
_STRATUM_KEYS = ["file_id", "stratum"]


def _inspect_file_schemas(
    deliveries: Deliveries, target_literal: str, features: str
) -> DataFrame:
    """Return each file's ``feature_names``, string target flag (``is_text``) and any rejection reason (``refusal``)."""
    type_flag_exprs = alias_exprs(
        is_text=f"any(column_name = {target_literal} AND dtype = 'object')",
        has_text=f"any(column_name != {target_literal} AND dtype = 'object')",
    )
    rejection_expr = f"""CASE
        WHEN status != 'readable' THEN status
        WHEN NOT array_contains(names, {target_literal}) THEN 'no_target'
        WHEN size({features}) = 0 THEN 'no_features'
        WHEN has_text THEN 'feature_not_numeric'
    END"""
    files_df = deliveries.headers.join(
        deliveries.column_profile().groupBy("file_id").agg(*type_flag_exprs),
        "file_id",
        "left",
    )
    return files_df.select(
        "file_id",
        "file_path",
        "n_lines",
        "is_text",
        *alias_exprs(feature_names=features, refusal=rejection_expr),
    )


def _fit_scalers(train_df: DataFrame, scale_features: bool) -> Lookup:
    param_fields = "mean, scale" if scale_features else "0D AS mean, 1D AS scale"
    sorted_params_expr = (
        f"sort_array(collect_list(struct(field_index, {param_fields})))"
    )
    scaler_exprs = alias_exprs(
        scaler_mean=f"{sorted_params_expr}.mean",
        scaler_scale=f"{sorted_params_expr}.scale",
        _size="max(n + n_missing)",
    )
    stats_df = summarize(
        explode_array_cells(train_df, "values", ["file_id"]),
        ["file_id"],
        scale=SCALE_AGGREGATES["scale"],
    )
    return Lookup(
        stats_df.groupBy("file_id").agg(*scaler_exprs), ["file_id"], size="_size"
    )


def prepare_files(
    deliveries: Deliveries,
    output_path: str,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Split and scale every eligible file, and return the saved rows.

    Rows with a null target and single-row classes are excluded. A file is rejected if it is unreadable, lacks the
    target or features, has a non-numeric feature, or is left with no classes or more classes than test rows. A numeric
    target keeps its values and has no ``label``; a string target is encoded per file by its sorted remaining labels.
    """
    target_literal = text(settings.target_column)
    feature_names_expr = f"array_remove(array_distinct(names), {target_literal})"
    files_df = checkpoint(
        _inspect_file_schemas(deliveries, target_literal, feature_names_expr)
    )
    valid_files = Lookup(
        files_df.filter("refusal IS NULL").drop("file_path", "refusal"),
        ["file_id"],
        size="n_lines",
    )
    # Adding zero normalizes -0.0 and 0 to the same class, as the cast does for 2.0 and 2.
    value_exprs = alias_exprs(
        stratum="if(is_text, cells[0], string(double(cells[0]) + 0D))",
        values="CAST(slice(cells, 2, size(cells)) AS array<double>)",
    )
    cells_df = deliveries.only(valid_files.table).cell_rows(
        f"concat(array({target_literal}), {feature_names_expr})"
    )
    rows_df = checkpoint(valid_files.join(cells_df).select(*_ID_COLUMNS, *value_exprs))

    counts_df, totals = checkpoint_and_measure(
        class_counts(rows_df, "stratum", ["file_id"]), n="count(1)"
    )
    splittable_classes_df = counts_df.filter(is_splittable("stratum"))
    file_totals_df = splittable_classes_df.groupBy("file_id").agg(
        *alias_exprs(n_kept="sum(n_rows)", n_classes="count(1)")
    )
    too_many_classes_expr = (
        f"n_classes > {n_test_rows_expr('n_kept', settings.test_size)}"
    )
    rejection_expr = f"coalesce(refusal, CASE WHEN n_kept IS NULL THEN 'no_class' WHEN {too_many_classes_expr} THEN 'too_many_classes' END)"

    with new_version(rows_df.sparkSession, output_path) as folder:
        files_df = (
            files_df.join(file_totals_df, "file_id", "left")
            .withColumn("refusal", F.expr(rejection_expr))
            .drop("n_lines")
        )
        accepted_df = storage.write_table(files_df, f"{folder}/files").filter(
            "refusal IS NULL"
        )
        splittable_classes_df = splittable_classes_df.join(
            accepted_df, "file_id", "left_semi"
        )
        quotas = Lookup(
            compute_class_quotas(
                splittable_classes_df,
                "stratum",
                settings.test_size,
                ["file_id"],
                totals["n"],
            ),
            _STRATUM_KEYS,
            "n_rows",
        )
        labels_df = quotas.table.join(
            accepted_df.filter("is_text"), "file_id", "left_semi"
        )
        labels_df.selectExpr(
            "file_id", "stratum AS label", "class_index AS target"
        ).write.parquet(f"{folder}/label_maps")

        singleton_rows_df = Lookup(
            counts_df.filter("stratum IS NOT NULL AND n_rows = 1"), _STRATUM_KEYS
        ).join(rows_df, "left_semi")
        reason_expr = "nvl2(stratum, 'only_row_of_its_class', 'no_target') AS reason"
        excluded_df = (
            rows_df.filter("stratum IS NULL")
            .unionByName(singleton_rows_df)
            .selectExpr(*_ID_COLUMNS, reason_expr)
        )
        excluded_df.write.parquet(f"{folder}/set_aside")

        split_df = apply_quotas(rows_df, _ID_COLUMNS, quotas, settings.random_state)
        scalers = _fit_scalers(
            split_df.filter("split = 'train'"), settings.scale_features
        )
        scalers.table.write.parquet(f"{folder}/scalers")
        output_exprs = alias_exprs(
            label="if(is_text, stratum, NULL)",
            target="if(is_text, class_index, double(stratum))",
            feature_names="feature_names",
            features="transform(values, (value, i) -> (value - scaler_mean[i]) / scaler_scale[i])",
        )
        return storage.write_table(
            valid_files.join(scalers.join(split_df)).select(
                *_ID_COLUMNS, "split", *output_exprs
            ),
            f"{folder}/rows",
        )


def prepare_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: PreparationSettings = PreparationSettings(),
) -> DataFrame:
    """Prepare the CSV files under ``input_path``, which must exist."""
    with Deliveries.in_folder(spark, input_path) as deliveries:
        return prepare_files(deliveries, output_path, settings)


def load_prepared_file(
    spark: SparkSession, output_path: str, file_id: int
) -> PreparedDataset:
    """Load one prepared file for training, dropping rows with missing features. Target values must be integers."""
    folder = current_version_folder(spark, output_path)
    tables = (
        spark.read.parquet(f"{folder}/{name}") for name in ("files", "scalers", "rows")
    )
    files_df, scalers_df, rows_df = (
        df.filter(F.col("file_id") == file_id) for df in tables
    )
    file_metadata = files_df.join(scalers_df, "file_id").first()
    if (
        file_metadata is None
        or not rows_df.filter("target != try_cast(target AS bigint)").isEmpty()
    ):
        raise ValueError(f"file {file_id} was refused, or its target is not a class")
    rows_df = rows_df.filter("forall(features, value -> value IS NOT NULL)").withColumn(
        "target", F.col("target").cast("long")
    )
    target_columns = ["label", "target"] if file_metadata.is_text else ["target"]
    split_counts = rows_df.agg(
        *alias_exprs(
            n_train="count_if(split = 'train')", n_test="count_if(split = 'test')"
        )
    ).first()
    return PreparedDataset(
        ids=_ID_COLUMNS,
        rows=rows_df.select(*_ID_COLUMNS, *target_columns, "features", "split"),
        label_map=rows_df.select(*target_columns).distinct(),
        scaler=Scaler(
            tuple(file_metadata.feature_names),
            tuple(file_metadata.scaler_mean),
            tuple(file_metadata.scaler_scale),
        ),
        summary={**split_counts.asDict(), "n_incomplete": 0},
    )
