"""Parse, pool and compare against saved statistics documents without needing the source rows they summarize.

Each document has a ``baseline_id``, ``feed_id``, ``saved_at`` and JSON ``body``. A body is *readable* if it is a
single, complete JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabprep.config import ValidationSettings
from tabprep.functions.documents import is_json_object, parse_json_object
from tabprep.functions.sql import alias_exprs, once, quoted, struct
from tabprep.functions.values import is_numeric, present
from tabprep.operators.drift import MEANS_BY_NAME, with_drift_score
from tabprep.operators.lookup import Lookup, checkpoint
from tabprep.operators.ordered import with_previous

# Maps each statistic to its key in a document's numeric_stats.
DOCUMENT_STATISTIC_KEYS = {
    "n": "count",
    "mean": "mean",
    "std": "std",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
}

_NUMERIC_STATS_FIELDS = ", ".join(
    f"{quoted(key)}: double" for key in DOCUMENT_STATISTIC_KEYS.values()
)
DOCUMENT_SCHEMA = (
    "n_rows double, missing_values map<string, double>, data_types map<string, string>,"
    f" numeric_stats map<string, struct<{_NUMERIC_STATS_FIELDS}>>"
)


def parse_documents(raw_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` struct column, which is null if the body is unreadable."""
    return raw_df.selectExpr(
        "*", once(document=parse_json_object("body", DOCUMENT_SCHEMA, allow_nan=True))
    )


def filter_unreadable_documents(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(f"NOT {is_json_object('body', allow_nan=True)}")


def _extract_statistics(entry: str) -> dict[str, str]:
    """Return SQL expressions for the statistics in a numeric_stats entry. Missing and NaN values become null."""
    stat_exprs = {
        name: present(f"{entry}.{quoted(key)}")
        for name, key in DOCUMENT_STATISTIC_KEYS.items()
    }
    return {**stat_exprs, "n": f"try_cast({stat_exprs['n']} AS bigint)"}


def explode_document_columns(documents_df: DataFrame) -> DataFrame:
    """Explode each parsed document into one row per column listed in any of its sections."""
    sections = ("missing_values", "data_types", "numeric_stats")
    key_arrays = ", ".join(
        f"coalesce(map_keys(document.{section}), array())" for section in sections
    )
    exploded_df = documents_df.selectExpr(
        "*", f"explode(array_distinct(concat({key_arrays}))) AS column_name"
    )
    profile_cols = alias_exprs(
        n_rows="try_cast(document.n_rows AS bigint)",
        n_missing="try_cast(document.missing_values[column_name] AS bigint)",
        dtype="document.data_types[column_name]",
        **_extract_statistics("entry"),
    )
    entries_df = exploded_df.selectExpr(
        "*", "document.numeric_stats[column_name] AS entry"
    )
    return entries_df.select("baseline_id", "column_name", "feed_id", *profile_cols)


def compute_pooled_statistics(documents_df: DataFrame) -> DataFrame:
    """Compute pooled statistics per feed and column across all parsed documents.

    Deviations from the pooled mean are computed in a second pass, because raw sums of squares would suffer
    catastrophic cancellation.
    """
    keys = ["feed_id", "column_name"]
    exploded_df = documents_df.selectExpr(
        "feed_id", "explode(document.numeric_stats) AS (column_name, entry)"
    )
    valid_df = exploded_df.select(
        *keys, *alias_exprs(**_extract_statistics("entry"))
    ).filter("n >= 1 AND mean IS NOT NULL")
    entries_df = checkpoint(valid_df.drop("p25", "p50", "p75"))
    pooled_mean = "if(min(mean) = max(mean), min(mean), sum(n * mean) / sum(n))"
    mean_lookup = Lookup(
        entries_df.groupBy(*keys).agg(
            *alias_exprs(centre=pooled_mean, _size="count(1)")
        ),
        keys,
        size="_size",
    )
    sum_squared_deviations = (
        "sum((n - 1) * pow(coalesce(std, 0D), 2) + n * pow(mean - centre, 2))"
    )
    agg_exprs = alias_exprs(
        n_documents="count(1)",
        n="sum(n)",
        mean="min(centre)",
        std=f"sqrt(try_divide({sum_squared_deviations}, sum(n) - 1))",
        min_value="min(min_value)",
        max_value="max(max_value)",
    )
    return mean_lookup.join(entries_df).groupBy(*keys).agg(*agg_exprs)


def get_latest_document_baselines(documents_df: DataFrame) -> DataFrame:
    """Return each feed's latest readable document as one baseline row, with its numeric statistics in ``columns``."""
    stat_exprs = _extract_statistics("entry.value")
    column_struct = struct(
        column_name="entry.key",
        n=stat_exprs["n"],
        mean=stat_exprs["mean"],
        std=stat_exprs["std"],
    )
    latest_df = (
        documents_df.filter("document IS NOT NULL")
        .groupBy("feed_id")
        .agg(
            *alias_exprs(
                doc="max_by(struct(saved_at, baseline_id, document.numeric_stats), struct(saved_at, baseline_id))"
            )
        )
    )
    return latest_df.selectExpr(
        "feed_id",
        "'saved' AS origin",
        "doc.saved_at AS as_of",
        "doc.baseline_id AS source_id",
        f"transform(map_entries(doc.numeric_stats), entry -> {column_struct}) AS columns",
    )


def build_file_baselines(profile_df: DataFrame) -> DataFrame:
    """Build one baseline row per profiled file, with the same schema as ``get_latest_document_baselines``."""
    columns_expr = f"collect_list(struct(column_name, n, mean, std)) FILTER (WHERE {is_numeric('dtype')})"
    files_df = profile_df.groupBy("feed_id", "arrived_at", "file_id").agg(
        *alias_exprs(columns=columns_expr)
    )
    return files_df.selectExpr(
        "feed_id",
        "'file' AS origin",
        "arrived_at AS as_of",
        "file_id AS source_id",
        "columns",
    )


def compute_drift_from_documents(
    profile_df: DataFrame,
    documents_df: DataFrame,
    settings: ValidationSettings = ValidationSettings(),
) -> DataFrame:
    """Score drift in each file's numeric columns against the latest parsed document as of the file's arrival.

    The as-of join unions files and documents into one timeline per feed, which avoids a pairwise join.
    """
    means_expr = f"transform_values(document.numeric_stats, (name, entry) -> {present('entry.mean')})"
    baseline_struct = struct(
        baseline_id="baseline_id", is_readable="document IS NOT NULL", means=means_expr
    )
    baselines_df = documents_df.select(
        "feed_id",
        *alias_exprs(
            at="saved_at", is_file="false", id="baseline_id", saved=baseline_struct
        ),
    )
    arrivals_df = (
        profile_df.filter(is_numeric("dtype"))
        .groupBy("feed_id", "arrived_at", "file_id")
        .agg(*alias_exprs(means=MEANS_BY_NAME))
        .select(
            "feed_id",
            "means",
            *alias_exprs(at="arrived_at", is_file="true", id="file_id"),
        )
    )
    timeline_df = baselines_df.unionByName(arrivals_df, allowMissingColumns=True)
    comparison_df = (
        with_previous(
            timeline_df, ["feed_id"], ["at", "is_file", "id"], "saved", "baseline"
        )
        .selectExpr(
            "id AS file_id", "baseline", "explode(means) AS (column_name, mean)"
        )
        .selectExpr(
            "*", "baseline.baseline_id", "baseline.means[column_name] AS baseline_mean"
        )
    )
    status_expr = """CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN NOT baseline.is_readable THEN 'unreadable_baseline'
        WHEN baseline_mean IS NULL THEN 'no_reference'
        WHEN mean IS NULL THEN 'no_values'
        WHEN drifted THEN 'drifted'
        ELSE 'stable'
    END"""
    return with_drift_score(comparison_df, settings).select(
        "file_id",
        "column_name",
        "baseline_id",
        "mean",
        "baseline_mean",
        "score",
        *alias_exprs(status=status_expr),
    )
