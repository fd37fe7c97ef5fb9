"""Test the catalog queries against their reference SQL."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from waybill.plans.catalog import QUERIES, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_rows(
    skewed_spark, awkward_dir, side_by_side, name
):
    def check(name):
        expected = run_sql(get_reference_sql(name), awkward_dir)
        assert expected.num_rows
        assert_same_rows(QUERIES[name](skewed_spark, awkward_dir), expected)

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_empty_result_for_empty_tables(
    spark, empty_dir, side_by_side, name
):
    def check(name):
        assert QUERIES[name](spark, empty_dir).collect() == []

    side_by_side(check)
