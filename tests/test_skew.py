"""Test that skew-aware operators for hot keys and long series match plain joins, windows and sorts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.limits import GROUP_ROWS, TASK_ROWS
from tabprep.operators import quantiles
from tabprep.operators.lookup import Lookup, spread
from tabprep.operators.ordered import with_previous, with_running_sums
from tabprep.operators.statistics import describe
from tests.support import assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its rows on key 0 and long runs of null values."""
    return spark.range(120).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key", "if(id % 40 < 7, id, NULL) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_plan, how):
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS fact")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(skewed, how).collect(),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_stays_distributed_when_lookup_cannot_be_broadcast(
    spark, skewed, split_up
):
    lookup = Lookup(spark.range(50).selectExpr("id AS key", "-id AS fact"), ["key"])
    assert not lookup.is_small
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = (
            lookup.join(skewed.repartition(4, "id").checkpoint())
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert len({partition_id for key, partition_id in joined if key == 0}) == 4


def test_spread_repartitions_only_medium_sized_tables(spark):
    df = spark.range(50_000, numPartitions=1)
    repartitioned_df = spread(df, 50_000, ["id"])
    assert repartitioned_df.rdd.getNumPartitions() == min(
        5, spark.sparkContext.defaultParallelism
    )
    assert repartitioned_df.distinct().count() == 50_000
    assert spread(df, 100) is df and spread(df, 10**12) is df


@pytest.mark.parametrize("series", [[], ["key"]])
def test_previous_values_and_running_sums_match_window_functions(
    skewed, either_plan, series
):
    partition_clause = "PARTITION BY key" if series else ""
    preceding_window = f"OVER ({partition_clause} ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_same_rows(
        with_previous(skewed, series, ["id"], "value", "previous")
        .select("id", "previous")
        .collect(),
        skewed.selectExpr("id", f"last(value, true) {preceding_window}").collect(),
    )
    assert_same_rows(
        with_running_sums(skewed, series, ["id"], v="value")
        .select("id", "v_before", "v_total")
        .collect(),
        skewed.selectExpr(
            "id",
            f"nvl(sum(value) {preceding_window}, 0)",
            f"nvl(sum(value) OVER ({partition_clause}), 0)",
        ).collect(),
    )


def test_range_narrowing_finds_exact_quartiles_with_outliers_and_ties(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spiky": np.append(rng.normal(size=2000), [1e150, -1e100]),
        "tied": rng.choice([-0.0, 0.0, 1.0], 2002),
        "adjacent": 1 + rng.integers(3, size=2002) * np.finfo(float).eps,
        "lopsided": np.exp(rng.normal(size=2002) * 10),
    }
    df = spark.createDataFrame(
        np.column_stack(list(columns.values())).tolist(), list(columns)
    )
    with settings(spark, {GROUP_ROWS.setting: "100", TASK_ROWS.setting: "100"}):
        column_stats = describe(df, list(columns)).collect()
    assert len(column_stats) == len(columns)
    for row in column_stats:
        expected = np.quantile(columns[row.column_name], [0.25, 0.5, 0.75])
        assert [row.p25, row.p50, row.p75] == pytest.approx(expected, rel=1e-15, abs=0)


def test_range_filter_matches_values_without_exploding_per_range(spark):
    bounds = [
        "10D * id AS low",
        "10D * id + 4 AS high",
        "0D AS bins_from",
        "1D AS bins_to",
    ]
    ranges = spark.range(62).selectExpr(
        "id AS range_id", "0 AS field_index", "700L AS n", "5L AS n_inside", *bounds
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        in_range_df = quantiles._filter_to_ranges(
            ranges,
            spark.range(-9, 691).selectExpr("array(double(id)) AS values"),
            [],
            62,
        )
        actual = sorted((row.value, row.range_id) for row in in_range_df.collect())
    assert actual == [(value, value // 10) for value in range(620) if value % 10 < 5]
    plan_node = in_range_df._jdf.queryExecution().executedPlan()
    generated_row_counts = []
    while plan_node.children().nonEmpty():
        if plan_node.nodeName() == "Generate":
            generated_row_counts.append(
                plan_node.metrics().apply("numOutputRows").value()
            )
        plan_node = plan_node.children().head()
    assert max(generated_row_counts) == 700
