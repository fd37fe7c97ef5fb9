"""Tests for micro-batch scan counts and edge-case handling in the per-record streams."""

import pytest

from tests.comparing import assert_same_rows, run_sql, values
from tests.samples import HOURS, timestamp_at, event, create_df, append_to_tables, stall
from waybill.operators.resends import compute_arrival_digests, build_arrival_timeline
from waybill.operators.timeline import Census, Timeline
from waybill.plans.catalog import QUERIES, get_reference_sql
from waybill.sinks.hourly_log import MAX_EPOCH_HOUR, HourlyLog
from waybill.sinks.reports import read_batch_reports
from waybill.sources.tables import stream_events
from waybill.streaming import orders
from waybill.streaming.runtime import finish


@pytest.mark.parametrize("kind", [orders.EventDeduplicator, orders.Completions])
def test_backlog_is_scanned_three_times(spark, tmp_path, output, kind):
    rows = [event(0), stall(10), event(2 * HOURS, "DELIVERED")]
    events = stream_events(
        spark, append_to_tables(tmp_path / "data", order_events=rows)
    )
    query = kind(spark, output).start(events)
    finish(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [
        3 * len(rows)
    ]


@pytest.mark.parametrize("name", ["event_dedup_stream", "order_completion_stream"])
def test_handles_nulls_duplicates_and_batches_without_valid_rows(
    spark, tmp_path, output, name
):
    sparse = event(
        0, order_id="", customer_id=None, order_value=None, event_timestamp=None
    )
    resent = event(
        20, order_id="", customer_id=None, order_value=None, event_timestamp=None
    )
    invalid_rows = [event(5, order_id=None), event(6, facility_id=None), event(7, None)]
    terminal_event = event(30, "CANCELLED", order_id="")
    for rows in (
        invalid_rows,
        [sparse, sparse, *invalid_rows],
        [],
        [sparse, resent, terminal_event],
    ):
        data_dir = append_to_tables(tmp_path / "data", order_events=rows)
        result = QUERIES[name](spark, data_dir, output)
    assert_same_rows(result, run_sql(get_reference_sql(name), data_dir))
    reports = read_batch_reports(spark, output)
    assert [(report["rows"], report["records_landed_again"]) for report in reports] == [
        (2, 0),
        (3, 1),
    ]


def test_state_is_written_after_output_populates_shared_cache(
    spark, output, monkeypatch
):
    job = orders.Completions(spark, output)
    original_append = HourlyLog.append
    output_counts_at_append = {}

    def append_spy(log, *args):
        output_counts_at_append[log.folder.path] = job.read().count()
        original_append(log, *args)

    monkeypatch.setattr(HourlyLog, "append", append_spy)
    job.process(job.narrow(create_df(spark, [event(0), event(10, "DELIVERED")])), 0)
    assert output_counts_at_append[f"{output}/memory"] == 1


def test_skewed_order_is_aggregated_in_chunks(skewed_spark, output, monkeypatch):
    chunked_flags = []
    original_distinct = Timeline.distinct
    monkeypatch.setattr(
        Timeline,
        "distinct",
        lambda self: chunked_flags.append(self.is_cut) or original_distinct(self),
    )
    job = orders.Completions(skewed_spark, output)
    rows = [*map(stall, range(200)), event(200, "DELIVERED")]
    job.process(job.narrow(create_df(skewed_spark, rows)), 0)
    assert chunked_flags == [True]
    assert values(job.read(), "event_count", "stall_events") == [(201, 200)]


def test_frequently_resent_event_is_split_into_chunks(skewed_spark, output):
    df = create_df(
        skewed_spark, [event(seconds, event_timestamp=0) for seconds in range(200)]
    )
    key = orders.EventDeduplicator(skewed_spark, output).followed_key()
    assert build_arrival_timeline(df, Census.of(df, key, df.source_partition)).is_cut


def test_state_without_record_ids_still_drops_duplicates_and_resends(spark, output):
    original = event(0)
    schema = "digest_high bigint, digest_low bigint, arrived_at timestamp"
    state_log = HourlyLog(spark, f"{output}/memory", schema, "arrived_at")
    state_log.append(
        compute_arrival_digests(create_df(spark, [original])), 0, MAX_EPOCH_HOUR
    )
    resent = event(60, event_timestamp=original["event_timestamp"])
    job = orders.EventDeduplicator(spark, output)
    job.process(job.narrow(create_df(spark, [original, resent, stall(90)])), 1)
    assert values(job.read(), "rowtime") == [timestamp_at(90)]
