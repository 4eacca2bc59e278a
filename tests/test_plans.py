"""Test physical plan properties that affect performance on large inputs."""

import re

import pytest

from tabprep.operators.deliveries import Deliveries
from tabprep.queries import all_queries
from tabprep.sources.tables import read_files_and_lines
from tests.support import settings


@pytest.fixture
def plan(spark, tables, capsys):
    """Provide a function that returns the untruncated physical plan of a DataFrame or named query."""

    def explain_query(query):
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 9999,
            },
        ):
            (
                all_queries()[query](spark, tables) if isinstance(query, str) else query
            ).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<run_id:bigint,target:bigint>" in plan("class_balance")
    assert re.search(
        r"PushedFilters: .*EqualTo\(endpoint,/predict\)", plan("service_metrics")
    )
    assert re.search(r"PushedFilters: .*LessThan\(feature_0,", plan("check_ranges"))


def test_stratified_split_does_not_sort_or_shuffle(plan):
    assert not {"Exchange", "Sort", "Window"} & set(
        extract_operators(plan("stratified_split"))
    )


def test_linear_models_are_scored_without_python_udfs(plan):
    assert "Python" not in plan("batch_score_linear")


def test_all_models_share_one_scan_and_one_arrow_transfer(plan):
    operators = extract_operators(plan("model_agreement"))
    assert (operators.count("Scan"), operators.count("ArrowEvalPython")) == (1, 1)
    assert not [
        operator
        for operator in operators
        if "Join" in operator or "Cartesian" in operator
    ]


def test_downstream_filters_do_not_duplicate_parsing(spark, tables, plan):
    assert plan("serving_drift").count("ArrayType(DoubleType") == 1
    invalid_df = (
        Deliveries.read(*read_files_and_lines(spark, tables))
        .typed_rows()
        .filter("reason IS NOT NULL")
    )
    assert plan(invalid_df).count("split(line") == 1
