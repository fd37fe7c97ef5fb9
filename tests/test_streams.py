"""Tests for watermarks, late data, state and long-running jobs, using predefined micro-batches."""

import time
from datetime import timedelta
from fractions import Fraction
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, values
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    epoch_ms,
    event,
    create_df,
    append_to_tables,
    stall,
    read_table_rows,
)
from waybill.operators.enrich import enrich, drop_incomplete_events
from waybill.operators.features import compute_rolling_features
from waybill.operators.lateness import compute_tail_latency
from waybill.operators.messages import decode_messages
from waybill.operators.metrics import facility_metrics
from waybill.operators.resends import compute_arrival_digests, deduplicate_events
from waybill.plans import lateness
from waybill.plans.catalog import QUERIES, get_reference_sql
from waybill.plans.flows import broker_topic_job
from waybill.schema import EVENT_SCHEMA, RECORD_ID
from waybill.sinks.reports import read_reports
from waybill.sources.tables import (
    read_table,
    stream_event_versions,
    stream_events,
    stream_files,
    get_table_path,
)
from waybill.sources.topics import (
    BrokerTopic,
    FolderTopic,
    from_broker_records,
    to_broker_records,
)
from waybill.streaming import broker, core, orders
from waybill.streaming.flow import FulfillmentFlow, reconcile
from waybill.streaming.late_events import ArrivalOrderMetrics
from waybill.streaming.runtime import append_stream, finish
from waybill.streaming.serving import LatestFeatures

TRIGGER_INTERVAL = timedelta(milliseconds=200)


def process_batches(job, spark, *batches: list[dict]) -> None:
    for batch_id, rows in enumerate(batches):
        job.process(job.narrow(create_df(spark, rows)), batch_id)


def test_window_is_emitted_at_watermark_and_never_updated(spark, tmp_path, output):
    steps = [
        ([10, 329.999], []),
        ([290, 330], [(timestamp_at(0), 2)]),
        ([20, 630], [(timestamp_at(0), 2), (timestamp_at(300), 2)]),
    ]
    for times, expected in steps:
        events = stream_events(
            spark, append_to_tables(tmp_path / "data", order_events=map(event, times))
        )
        finish(core.start_metrics(enrich(events), output))
        assert (
            values(core.read_metrics(spark, output), "window_start", "total_orders")
            == expected
        )


def test_reads_backlog_one_file_per_batch_from_path_with_special_characters(
    spark, tmp_path, output
):
    for seconds in (1, 2):
        data_dir = append_to_tables(
            tmp_path / "east, west", order_events=[event(seconds)]
        )
    path = get_table_path(data_dir, "order_events")
    query = append_stream(
        stream_files(spark, path, EVENT_SCHEMA, files_per_batch=1), output
    )
    finish(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]


def test_running_jobs_accept_new_schema_version_without_restart(
    spark, tmp_path, output
):
    data_dir = append_to_tables(
        tmp_path / "data", order_events_v1=[event(10)], order_events=[]
    )
    flow = FulfillmentFlow(
        spark, output, every=TRIGGER_INTERVAL, passthrough=("priority_tier",)
    )
    queries = [
        flow.start_enrichment(stream_event_versions(spark, data_dir)),
        flow.start_metrics(),
    ]
    try:
        queries[0].processAllAvailable()
        append_to_tables(
            data_dir, order_events=[event(20, priority_tier="EXPRESS"), event(400)]
        )
        deadline = time.monotonic() + 120
        while flow.metrics().isEmpty() and time.monotonic() < deadline:
            assert not any(query.awaitTermination(0.2) for query in queries)
    finally:
        for query in queries:
            query.stop()
    tiers = values(flow.enriched(), "priority_tier", by="rowtime")
    assert tiers == ["STANDARD", "EXPRESS", "STANDARD"]
    assert values(flow.metrics(), "window_start", "total_orders") == [
        (timestamp_at(0), 2)
    ]


def test_failing_query_stops_concurrent_queries(spark, tmp_path):
    events = stream_events(
        spark, append_to_tables(tmp_path / "data", order_events=[event()])
    )
    healthy_query = append_stream(
        events, str(tmp_path / "sound"), every=TRIGGER_INTERVAL
    )
    failing_df = events.withColumn("order_id", F.raise_error("order_id").cast("string"))
    with pytest.raises(StreamingQueryException):
        finish(
            healthy_query,
            append_stream(failing_df, str(tmp_path / "broken"), every=TRIGGER_INTERVAL),
        )
    assert not healthy_query.isActive


def test_arrival_order_metrics_are_independent_of_batch_boundaries(
    spark, awkward_dir, output
):
    rows = read_table_rows(awkward_dir)
    for batch_id, offsets in enumerate(
        [range(150), range(150, 500), range(500, 10**6)]
    ):
        batch = create_df(
            spark, [row for row in rows if row["source_offset"] in offsets]
        )
        for _ in range(2 if batch_id == 1 else 1):
            job = ArrivalOrderMetrics(spark, output, partitions=3)
            job.process(job.narrow(batch), batch_id)
        assert not job.read().isEmpty()
    job.close_out()
    expected = run_sql(lateness.FACILITY_METRICS_DROP_LATE_SQL, awkward_dir)
    assert_same_rows(job.read().drop("key"), expected)
    late_ids = (
        run_sql(lateness.LATE_EVENT_AUDIT_SQL, awkward_dir)
        .select(RECORD_ID)
        .to_pylist()
    )
    late_count = sum(
        {name: row[name] for name in RECORD_ID} in late_ids for row in rows
    )
    assert job.progress().rows["late_rows"] == late_count
    assert sum(job.progress().rows.values()) == len(rows)


def test_business_time_metrics_retain_watermark_delay_and_report_late_rows(
    spark, tmp_path, output
):
    def make_event(event_time: float, arrival_time: float) -> dict:
        return event(arrival_time, event_timestamp=epoch_ms(timestamp_at(event_time)))

    for rows in (
        [make_event(10, 69.5)],
        [make_event(20, 359.999), make_event(30, 360), make_event(360, 361)],
    ):
        data_dir = append_to_tables(tmp_path / "data", order_events=rows)
        result = lateness.business_time_metrics_stream(spark, data_dir, output)
    assert values(result, "window_start", "total_orders", "delay_seconds") == [
        (timestamp_at(0), 2, 60)
    ]
    assert [report["late_rows"] for report in read_reports(spark, output)] == [0, 1]


@pytest.mark.parametrize(
    ("coverage", "seconds"),
    [(Fraction(1, 4), 0), (Fraction(1, 2), 3), (Fraction(3, 4), 70_000)],
)
def test_tail_latency_is_exact_for_short_and_long_tails(spark, coverage, seconds):
    latencies = (-50, 2.001, 70_000, 70_001)
    rows = [
        event(event_timestamp=epoch_ms(timestamp_at(-latency))) for latency in latencies
    ]
    assert compute_tail_latency(create_df(spark, rows), coverage) == timedelta(
        seconds=seconds
    )


@pytest.mark.parametrize("name", ["live_dashboard_job", "order_status_upsert"])
def test_upserted_tables_are_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, output, name
):
    rows = sorted(read_table_rows(awkward_dir), key=lambda row: row["rowtime"])
    for batch in (rows[800:], rows[:800:2], rows[1:800:2]):
        table = QUERIES[name](
            spark, append_to_tables(tmp_path / "data", order_events=batch), output
        )
    assert_same_rows(table, run_sql(get_reference_sql(name), awkward_dir))


def test_older_window_does_not_overwrite_latest_features(spark, output):
    table = LatestFeatures(spark, output)
    for batch_id, seconds in enumerate([3_000, 0]):
        table.upsert(
            compute_rolling_features(create_df(spark, [event(seconds)])), batch_id
        )
    assert values(table.read(), "window_start") == [timestamp_at(3_000)]


def test_order_state_is_evicted_on_terminal_event_or_after_one_idle_day(spark, output):
    job = orders.PreviousStates(spark, output)
    first_batch = [
        event(0, order_id="silent"),
        event(HOURS, order_id="ends"),
        event(HOURS),
    ]
    process_batches(
        job, spark, first_batch, [event(DAYS + HOURS, "CANCELLED", order_id="ends")]
    )
    assert values(job.remembered(), "order_id") == ["O1"]
    cancelled_df = job.read().filter("order_state = 'CANCELLED'")
    assert values(cancelled_df, "derived_previous_state") == ["ORDER_CREATED"]


def test_duplicate_in_later_batch_is_counted_once(spark, output):
    job = orders.Completions(spark, output)
    duplicate = stall(60)
    process_batches(
        job, spark, [event(0), duplicate], [duplicate, event(90, "DELIVERED")]
    )
    assert values(job.read(), "duration_ms", "event_count", "stall_events") == [
        (90_000, 3, 1)
    ]
    assert job.remembered().isEmpty()


def test_stall_alerts_once_as_soon_as_overdue(spark, output):
    job = orders.StuckOrderAlerts(spark, output)
    resolving_event = event(510, "IN_TRANSIT")
    process_batches(
        job,
        spark,
        [stall(0), stall(479.999)],
        [stall(480)],
        [stall(500), resolving_event],
    )
    assert values(job.read(), "stalled_since", "alert_at", "stall_events") == [
        (timestamp_at(0), timestamp_at(480), 3)
    ]
    assert job.remembered().isEmpty()


def test_resends_are_deduplicated_across_batches_until_gap_exceeds_one_hour(
    spark, output
):
    def make_event(arrival_time: float) -> dict:
        return event(arrival_time, event_timestamp=0)

    job = orders.EventDeduplicator(spark, output)
    second_batch = [
        make_event(HOURS),
        make_event(2 * HOURS),
        make_event(3 * HOURS + 0.001),
    ]
    process_batches(
        job, spark, [make_event(0), stall(1)], second_batch, [make_event(4 * HOURS)]
    )
    assert values(job.read(), "rowtime") == [
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(3 * HOURS + 0.001),
    ]


def test_late_original_is_dropped_only_within_dedup_window_of_emitted_event(spark):
    emitted_digests = compute_arrival_digests(
        create_df(spark, [event(3 * HOURS, event_timestamp=0)])
    )
    late_df = create_df(
        spark, [event(hours * HOURS, event_timestamp=0) for hours in (0, 2)]
    )
    assert values(deduplicate_events(late_df, emitted_digests), "rowtime") == [
        timestamp_at(0)
    ]


def test_output_topics_match_batch_operator_results(spark, small_dir, output):
    reconciled = broker_topic_job(spark, small_dir, output)
    decoded = decode_messages(read_table(spark, small_dir, "order_messages"))
    enriched = enrich(
        spark.createDataFrame(drop_incomplete_events(decoded).toArrow())
    ).drop("processing_time")
    is_closed = F.col("window_end") <= max(values(enriched, "rowtime")) - timedelta(
        seconds=30
    )
    topics = [
        ("enriched-events", broker.ENRICHED_FORMAT, enriched),
        (
            "facility-metrics",
            broker.METRIC_FORMAT,
            facility_metrics(enriched).filter(is_closed),
        ),
        (
            "ml-features",
            broker.FEATURE_FORMAT,
            compute_rolling_features(enriched).filter(is_closed),
        ),
    ]
    for name, message_format, expected in topics:
        messages = FolderTopic(f"{output}/{name}", partitions=6).read(spark)
        assert_same_rows(
            broker.decode_messages_strict(messages, message_format).select(
                expected.columns
            ),
            expected,
        )
    assert_same_rows(reconciled, reconcile(*(expected for _, _, expected in topics)))


def test_broker_records_preserve_key_value_partition_and_offset(spark):
    record = {
        "key": b"F1",
        "value": b"\x00",
        "timestamp": timestamp_at(5),
        "partition": 2,
        "offset": 7,
    }
    messages = from_broker_records(
        spark.createDataFrame(pa.Table.from_pylist([record]))
    )
    assert values(messages, "rowtime", "source_partition", "source_offset") == [
        (timestamp_at(5), 2, 7)
    ]
    assert values(to_broker_records(messages), "key", "value") == [(b"F1", b"\x00")]


def test_broker_topic_passes_name_and_options_to_kafka_connector():
    topic = BrokerTopic("broker:9092", "orders", {"minPartitions": "64"})
    mock = MagicMock()
    kafka_options = {"kafka.bootstrap.servers": "broker:9092", "minPartitions": "64"}
    topic.follow(mock)
    mock.readStream.format("kafka").options.assert_called_once_with(
        subscribe="orders", startingOffsets="earliest", **kafka_options
    )
    topic.writer(mock)
    mock.select().writeStream.format("kafka").options.assert_called_once_with(
        topic="orders", **kafka_options
    )


def test_topic_repr_omits_options():
    # Dummy password used only in this test.
    topic = BrokerTopic(
        "broker:9092", "orders", {"kafka.ssl.key.password": "not-a-secret"}
    )
    assert "not-a-secret" not in repr(topic)
