"""Class counts, class balance and label encoding for a target column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabprep.functions.sql import double, alias_exprs, quoted
from tabprep.operators.ordered import with_running_sums

# Status reported when the ratio of the smallest to the largest class is below each threshold.
IMBALANCE_THRESHOLDS = {0.1: "highly imbalanced", 0.5: "moderately imbalanced"}
BALANCED = "reasonably balanced"


def class_counts(
    df: DataFrame, target: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` per group and target value. Unlabelled rows are counted under a null target."""
    return df.groupBy(*group_cols, quoted(target)).agg(*alias_exprs(n_rows="count(1)"))


def class_balance_exprs(class_filter: str) -> dict[str, str]:
    """Return aggregates for the number of classes, balance ratio and status over counts matching ``class_filter``."""
    class_size = f"if({class_filter}, n_rows, NULL)"
    ratio = f"min({class_size}) / max({class_size})"
    cases = " ".join(
        f"WHEN {ratio} < {double(threshold)} THEN '{status}'"
        for threshold, status in IMBALANCE_THRESHOLDS.items()
    )
    status_expr = f"CASE {cases} WHEN count({class_size}) > 0 THEN '{BALANCED}' END"
    return {
        "n_classes": f"int(count({class_size}))",
        "ratio": ratio,
        "verdict": status_expr,
    }


def class_balance(df: DataFrame, target: str, key: str) -> DataFrame:
    """Return the class distribution and balance status of each dataset."""
    is_labelled = f"{quoted(target)} IS NOT NULL"
    agg_exprs = alias_exprs(
        n_unlabelled=f"sum(if({is_labelled}, 0, n_rows))",
        sizes=f"sort_array(collect_list(struct({quoted(target)} AS class, n_rows)) FILTER (WHERE {is_labelled}))",
        **class_balance_exprs(is_labelled),
    )
    summary_df = class_counts(df, target, [key]).groupBy(key).agg(*agg_exprs)
    distribution_cols = alias_exprs(classes="sizes.class", class_counts="sizes.n_rows")
    return summary_df.select(
        key, "n_unlabelled", "n_classes", *distribution_cols, "ratio", "verdict"
    )


def build_label_index(df: DataFrame, label_col: str) -> DataFrame:
    """Assign zero-based codes to the distinct labels in sorted order, with no limit on cardinality.

    The result also includes each label's row count and relative frequency.
    """
    counts_df = class_counts(df.filter(f"{quoted(label_col)} IS NOT NULL"), label_col)
    indexed_df = with_running_sums(
        counts_df, (), [label_col], labels="1", rows="n_rows"
    )
    return indexed_df.selectExpr(
        quoted(label_col),
        "int(labels_before) AS code",
        "n_rows",
        "n_rows / rows_total AS share",
    )
