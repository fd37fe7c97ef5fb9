"""Check physical plans for the properties that keep queries fast on large tables."""

import re

import pytest

from tests.comparing import get_physical_plan
from waybill.plans.catalog import QUERIES, get_query_options

# Queries that write no tables, so a single physical plan covers all of their work.
REPORT_QUERIES = [
    name
    for name in QUERIES
    if not get_query_options(name) or "warehouse" in get_query_options(name)
]


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cartesian_joins_and_python_udfs(
    skewed_spark, awkward_dir, side_by_side, name
):
    def check(name):
        plan = get_physical_plan(QUERIES[name](skewed_spark, awkward_dir))
        assert not re.findall("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)

    side_by_side(check)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enrichment_tier_passthrough", 0),
        ("attach_facility", 0),
        ("transition_audit", 0),
        ("facility_metrics", 1),
        ("derive_previous_state", 1),
        ("order_outcomes", 1),
        ("stall_episodes", 1),
        ("watermark_sizing", 1),
    ],
)
def test_number_of_shuffles(spark, small_dir, name, shuffles):
    assert (
        get_physical_plan(QUERIES[name](spark, small_dir)).count(" Exchange ")
        == shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scan = get_physical_plan(QUERIES["facility_metrics"](session, small_dir)).partition(
        "PushedFilters"
    )[2]
    assert all(
        f"IsNotNull({name})" in scan
        for name in ("order_id", "facility_id", "order_state")
    )
    assert "customer_id" not in scan


def test_lookup_table_above_threshold_is_not_broadcast(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" in get_physical_plan(
        QUERIES["attach_facility"](spark, small_dir)
    )
    assert "Broadcast" not in get_physical_plan(
        QUERIES["attach_facility"](session, small_dir)
    )
