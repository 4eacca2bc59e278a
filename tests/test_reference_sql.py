"""Test that every query with an exact result matches its reference SQL."""

import pytest

from tabprep.queries import all_queries
from tabprep.queries.sql import reference_queries
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize("name", reference_queries())


def test_matches_reference_sql_on_standard_tables(spark, tables, name):
    assert_matches_sql(all_queries()[name](spark, tables), name, tables)


def test_matches_reference_sql_on_edge_case_tables(spark, odd, either_plan, name):
    assert_matches_sql(all_queries()[name](spark, odd), name, odd)
