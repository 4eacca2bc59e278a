"""Standard scaling: (value - mean) / scale, where scale is the population standard deviation (1 if constant).

MLlib's scaler is unsuitable because it divides by the sample standard deviation and cannot skip missing values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.sql import array, double, alias_exprs, once, quoted
from tabprep.functions.values import present
from tabprep.operators.lookup import Lookup
from tabprep.operators.statistics import (
    IS_CONSTANT,
    unpivot_columns,
    summarize,
    with_column_names,
)
from tabprep.sources.tables import create_small_table

# Aggregates over the unpivoted ``value`` column.
SCALE_AGGREGATES = {
    "population_std": f"if({IS_CONSTANT}, 0D, stddev_pop(value))",
    "scale": f"if({IS_CONSTANT} OR stddev_pop(value) = 0, 1D, stddev_pop(value))",
}

_PARAMETERS_SCHEMA = "model_id bigint, feature_index int, feature_name string, scaler_mean double, scaler_scale double"


@dataclass(frozen=True)
class Scaler:
    """One mean and scale per feature, in input order. Both are ``None`` for a feature fitted without values."""

    feature_names: tuple[str, ...]
    mean: tuple[float | None, ...]
    scale: tuple[float | None, ...]

    @classmethod
    def identity(cls, feature_names: Sequence[str]) -> Scaler:
        return cls(
            tuple(feature_names),
            (0.0,) * len(feature_names),
            (1.0,) * len(feature_names),
        )

    @classmethod
    def from_statistics(
        cls, feature_names: Sequence[str], statistics: Sequence[Row]
    ) -> Scaler:
        """Build a scaler from collected ``feature_statistics`` rows."""
        means = {row.feature_name: row.mean for row in statistics}
        scales = {row.feature_name: row.scale for row in statistics}
        return cls(
            tuple(feature_names),
            tuple(map(means.get, feature_names)),
            tuple(map(scales.get, feature_names)),
        )

    @classmethod
    def fit(cls, rows: DataFrame, feature_names: Sequence[str]) -> Scaler:
        return cls.from_statistics(
            feature_names, feature_statistics(rows, feature_names).collect()
        )

    def features(self) -> str:
        """Build an array expression of the scaled features, with null for missing values."""
        values = (present(quoted(name)) for name in self.feature_names)
        return _standardize_expr(
            values, map(double, self.mean), map(double, self.scale)
        )


def _standardize_expr(
    values: Iterable[str], means: Iterable[str], scales: Iterable[str]
) -> str:
    return array(
        f"({value} - {mean}) / {scale}"
        for value, mean, scale in zip(values, means, scales)
    )


def feature_statistics(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mean``, ``scale``, counts, and sample and population standard deviations per key and feature."""
    summary_df = with_column_names(
        summarize(unpivot_columns(rows, features, keys), keys, **SCALE_AGGREGATES),
        features,
        keys,
    )
    renamed_cols = alias_exprs(
        feature_name="column_name", feature_index="field_index", sample_std="std"
    )
    return summary_df.select(
        *keys, *renamed_cols, "n", "n_missing", "mean", *SCALE_AGGREGATES
    )


def fit_scalers(rows: DataFrame, features: Sequence[str], key: str) -> Lookup:
    """Fit one scaler per key and return a lookup of ``scaler_mean`` and ``scaler_scale`` arrays."""
    sorted_stats = "sort_array(collect_list(struct(feature_index, mean, scale)))"
    aggregates = alias_exprs(
        scaler_mean=f"{sorted_stats}.mean",
        scaler_scale=f"{sorted_stats}.scale",
        _size="max(n + n_missing)",
    )
    return Lookup(
        feature_statistics(rows, features, [key]).groupBy(key).agg(*aggregates),
        [key],
        size="_size",
    )


def apply_scalers(
    rows: DataFrame, features: Sequence[str], scalers: Lookup
) -> DataFrame:
    """Replace the feature columns with a ``features`` array, standardized using the scaler for each row's key."""
    means, scales = (
        [f"{name}[{i}]" for i in range(len(features))]
        for name in ("scaler_mean", "scaler_scale")
    )
    passthrough_cols = [quoted(name) for name in rows.columns if name not in features]
    unscaled_df = rows.select(
        *passthrough_cols,
        *alias_exprs(**{name: present(quoted(name)) for name in features}),
    )
    return scalers.join(unscaled_df).selectExpr(
        *passthrough_cols,
        once(features=_standardize_expr(map(quoted, features), means, scales)),
    )


def build_scaler_table(spark: SparkSession, scalers: Mapping[int, Scaler]) -> DataFrame:
    """Build a broadcastable table of scaler parameters with one row per model and feature."""
    rows = [
        dict(
            model_id=model_id,
            feature_index=index,
            feature_name=name,
            scaler_mean=mean,
            scaler_scale=scale,
        )
        for model_id, scaler in scalers.items()
        for index, (name, mean, scale) in enumerate(
            zip(scaler.feature_names, scaler.mean, scaler.scale)
        )
    ]
    return create_small_table(spark, rows, _PARAMETERS_SCHEMA)


def evaluate_scalers(
    rows: DataFrame, scalers: Mapping[int, Scaler], features: Sequence[str]
) -> DataFrame:
    """Compute feature statistics before and after applying each model's scaler.

    Scaling is linear, so one pass over the raw values is enough for any number of scalers.
    """
    stats_df = feature_statistics(rows, features).drop("feature_index")
    joined_df = build_scaler_table(rows.sparkSession, scalers).join(
        F.broadcast(stats_df), "feature_name"
    )
    comparison_cols = alias_exprs(
        mean_before="mean",
        std_before="sample_std",
        mean_after="(mean - scaler_mean) / scaler_scale",
        std_after="population_std / scaler_scale",
    )
    return joined_df.select(
        "model_id", "feature_name", "feature_index", "n", *comparison_cols
    )
