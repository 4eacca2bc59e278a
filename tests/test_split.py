import math
from collections import Counter
from fractions import Fraction

import pytest

from tabprep.operators.split import compute_class_quotas, stratified_split
from tabprep.queries import preparation
from tests.support import load


def reference_train_quotas(class_sizes, test_size=Fraction(1, 5)):
    """Compute per-class training quotas with the largest remainder method, using exact arithmetic."""
    n_rows = sum(class_sizes.values())
    n_train = n_rows - math.ceil(n_rows * test_size)
    quotas = {target: size * n_train // n_rows for target, size in class_sizes.items()}
    targets_by_remainder = sorted(
        class_sizes,
        key=lambda target: (-(class_sizes[target] * n_train % n_rows), target),
    )
    for target in targets_by_remainder[: n_train - sum(quotas.values())]:
        quotas[target] += 1
    return quotas


def test_train_counts_match_class_quotas(spark, any_tables, either_plan):
    targets = {
        row["o_orderkey"]: row["o_orderpriority"]
        for row in load(any_tables, "orders").to_pylist()
    }
    class_sizes = {
        target: n
        for target, n in Counter(targets.values()).items()
        if target is not None and n > 1
    }
    rows = preparation.stratified_split(spark, any_tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        item for item in targets.items() if item[1] in class_sizes
    )
    assert Counter(
        row.target for row in rows if row.split == "train"
    ) == reference_train_quotas(class_sizes)


@pytest.mark.parametrize(
    ("sizes", "test_size"),
    [
        ([5, 5, 5], "0.2"),
        ([2] * 7, "0.9"),
        ([10, 20], "0.1"),
        ([4 * 10**12 + 1, 3 * 10**12 + 2, 7], "0.2"),
    ],
)
def test_quotas_handle_ties_rounding_and_large_counts(spark, sizes, test_size):
    counts = spark.createDataFrame(
        list(enumerate(sizes)), "target bigint, n_rows bigint"
    )
    quotas = {
        row.target: row.n_train
        for row in compute_class_quotas(counts, "target", float(test_size)).collect()
    }
    assert quotas == reference_train_quotas(dict(enumerate(sizes)), Fraction(test_size))


def test_hash_band_selection_matches_full_sort(spark):
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 1000 = 0, 2, int(id % 3 = 0)) AS target"
    )
    split_df = stratified_split(df, ["id"], "target").selectExpr(
        "split = 'test' AS is_test",
        "row_number() OVER (PARTITION BY target ORDER BY xxhash64(42L, id)) AS rank",
        "count_if(split = 'test') OVER (PARTITION BY target) AS n_test",
    )
    assert split_df.filter("is_test").count() == 6000
    assert split_df.filter("is_test != (rank <= n_test)").count() == 0


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(300).selectExpr(
        "id div 7 AS `a b`", "string(id % 7) AS c", "id % 2 AS target"
    )

    def collect_test_set(df, seed):
        return set(
            stratified_split(df, ["a b", "c"], "target", seed=seed)
            .filter("split = 'test'")
            .collect()
        )

    assert (
        collect_test_set(df.orderBy("c").repartition(5), 42)
        == collect_test_set(df, 42)
        != collect_test_set(df, 43)
    )


def test_rejects_non_unique_ids(spark):
    with pytest.raises(ValueError, match="must identify a row"):
        stratified_split(
            spark.range(50).selectExpr("1 AS key", "0 AS target"), ["key"], "target"
        )
