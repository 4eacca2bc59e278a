"""Load stage: generate or load a labelled feature matrix, compute data quality metrics and save it as raw CSV.

Each output version contains ``raw`` (CSV) and ``quality`` (row, duplicate and missing value counts per class).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tabprep.config import GeneratorSettings, feature_names
from tabprep.functions.sql import alias_exprs
from tabprep.operators.duplicates import compute_quality_counts
from tabprep.sources.csv import read_csv, write_csv
from tabprep.sources.storage import write_and_measure
from tabprep.sources.synthetic import generate_classification_data
from tabprep.sources.tables import expand_feature_array
from tabprep.sources.versions import new_version

logger = logging.getLogger(__name__)


def generate(
    spark: SparkSession, output: str, settings: GeneratorSettings = GeneratorSettings()
) -> DataFrame:
    """Generate a synthetic dataset, save its features and target, and return the rows with their ``row_no``."""
    rows = generate_classification_data(spark, settings)
    with new_version(spark, output) as folder:
        _save_raw(rows.drop("row_no"), feature_names(settings.n_features), folder)
    return rows


def load_matrix(
    vectors: DataFrame, width: int, output: str, id_column: str = "vector_id"
) -> DataFrame:
    """Save the ``features`` array and ``label`` as named CSV columns, and return the rows read back from the CSV.

    Rows whose array does not have ``width`` elements are quarantined in ``set_aside``.
    """
    features = feature_names(width)
    target_expr = "if(string(label) = '', NULL, label)"
    expanded_rows = expand_feature_array(vectors, width).select(
        id_column, *features, *alias_exprs(target=target_expr)
    )
    with new_version(vectors.sparkSession, output) as folder:
        vectors.filter(
            f"array_size(features) IS DISTINCT FROM {int(width)}"
        ).write.parquet(f"{folder}/set_aside")
        return _save_raw(expanded_rows, features, folder)


def _save_raw(rows: DataFrame, features: list[str], folder: str) -> DataFrame:
    quality_counts = compute_quality_counts(rows, [*features, "target"], "target")
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("n_rows", "n_duplicates", "n_missing")
    }
    _, totals = write_and_measure(
        quality_counts, f"{folder}/quality", n_classes="count(target)", **sum_exprs
    )
    write_csv(rows, f"{folder}/raw")
    saved_rows = read_csv(rows.sparkSession, f"{folder}/raw", rows.schema)
    if (n_saved := saved_rows.count()) != totals["n_rows"]:
        raise OSError(f"{folder}/raw holds {n_saved} of {totals['n_rows']} rows")
    logger.info("saved %s/raw: %s", folder, totals)
    return saved_rows
