"""Tests that incremental streams interrupted before a commit resume without loss or duplicates."""

from itertools import pairwise

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    make_edge_case_tables,
    delete_last_commits,
    append_to_tables,
    read_table_rows,
)
from waybill.plans.catalog import QUERIES, get_reference_sql
from waybill.plans.ingest import topic_message_ingest

# The cutoffs fall inside busy windows, so open orders and stalls span batch boundaries.
CUTOFF_TIMES = [
    timestamp_at(-DAYS),
    timestamp_at(12 * HOURS + 1_020),
    timestamp_at(24 * HOURS + 720),
    timestamp_at(100 * DAYS),
]

RESUMABLE_QUERIES = [
    "dead_letter_depth",
    "event_dedup_stream",
    "fulfillment_end_to_end",
    "high_value_routing",
    "latest_features_upsert",
    "live_dashboard_job",
    "ml_features_job",
    "order_completion_stream",
    "order_status_upsert",
    "previous_state_stream",
    "schema_upgrade_job",
    "silent_order_alerts",
    "stuck_order_alerts",
    "warehouse_sink_job",
]


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_resumed_stream_matches_reference_sql(spark, tmp_path, side_by_side, name):
    tables = make_edge_case_tables()

    def check(name):
        output = str(tmp_path / name / "output")
        for start, end in pairwise(CUTOFF_TIMES):
            new_rows_by_table = {
                table: [row for row in tables[table] if start <= row["rowtime"] < end]
                for table in ("order_events", "order_events_v1")
            }
            data_dir = append_to_tables(tmp_path / name / "data", **new_rows_by_table)
            delete_last_commits(output)
            result = QUERIES[name](spark, data_dir, output)
        assert_same_rows(result, run_sql(get_reference_sql(name), data_dir))

    side_by_side(check)


def test_resumed_message_ingest_matches_single_run(spark, small_dir, tmp_path, output):
    messages = read_table_rows(small_dir, "order_messages")
    for batch in (messages[:100], messages[100:]):
        delete_last_commits(output)
        result = topic_message_ingest(
            spark, append_to_tables(tmp_path / "data", order_messages=batch), output
        )
    assert_same_rows(result, topic_message_ingest(spark, small_dir))
