"""Test jobs on topic-style input: in offset order, with partition lag and late duplicates."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, values
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    event,
    delete_last_commits,
    create_df,
    append_to_tables,
    stall,
    read_table_rows,
)
from waybill.operators.enrich import drop_incomplete_events
from waybill.plans import flows, lateness
from waybill.plans.catalog import QUERIES, get_reference_sql
from waybill.sinks.reports import read_batch_reports
from waybill.sources.tables import read_events
from waybill.streaming import orders
from waybill.streaming.late_events import ArrivalOrderMetrics
from waybill.streaming.scheduled import ScheduledRuns, with_arrival_day
from waybill.streaming.scoring import DeliveryTimeScorer
from waybill.streaming.serving import OrderStatus

PER_RECORD_QUERIES = [
    "previous_state_stream",
    "order_completion_stream",
    "stuck_order_alerts",
    "event_dedup_stream",
]


class VolumeEchoModel:
    """Stub model that returns the rolling order volume feature as its prediction."""

    def predict(self, df):
        return df.withColumn(
            "predicted_minutes", F.col("rolling_order_volume").cast("double")
        )


def scorer(spark, path: str) -> DeliveryTimeScorer:
    return DeliveryTimeScorer(spark, path, VolumeEchoModel())


def count_parquet_rows(path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("part-*.parquet")
    )


@pytest.mark.parametrize("name", PER_RECORD_QUERIES)
def test_late_duplicates_and_partition_lag_do_not_change_results(
    spark, tmp_path, side_by_side, name
):
    completed_order = [event(0), stall(10), stall(500), event(600, "DELIVERED")]
    lagging = {"order_id": "slow", "source_partition": 1}
    created = event(0, **lagging)
    future_event = event(5 * DAYS, order_id="ahead")
    resent = event(700, event_timestamp=created["event_timestamp"], **lagging)
    batches = [
        [*completed_order, created, stall(20, **lagging), future_event],
        [
            *completed_order[1:],
            stall(600, **lagging),
            resent,
            event(800, "CANCELLED", **lagging),
        ],
    ]

    def check(name):
        for rows in batches:
            data_dir = append_to_tables(tmp_path / name / "data", order_events=rows)
            delete_last_commits(tmp_path / name)
            result_df = QUERIES[name](spark, data_dir, str(tmp_path / name / "output"))
        assert_same_rows(result_df, run_sql(get_reference_sql(name), data_dir))
        reports = read_batch_reports(spark, str(tmp_path / name / "output"))
        assert [report["records_landed_again"] for report in reports] == [0, 3]

    side_by_side(check)


def test_out_of_order_record_is_reported_and_does_not_affect_later_records(
    spark, output
):
    job = orders.PreviousStates(spark, output)
    batches = [event(20, "IN_TRANSIT"), event(10, "PROCESSING"), event(30, "DELIVERED")]
    for batch_id, row in enumerate(batches):
        job.process(job.narrow(create_df(spark, [row])), batch_id)
    assert [
        report["out_of_order_rows"] for report in read_batch_reports(spark, output)
    ] == [0, 1, 0]
    assert (
        values(job.read(), "derived_previous_state", by="rowtime")[-1] == "IN_TRANSIT"
    )


@pytest.mark.parametrize(
    "kind",
    [
        orders.PreviousStates,
        orders.Completions,
        orders.StuckOrderAlerts,
        orders.EventDeduplicator,
        scorer,
        OrderStatus,
        ArrivalOrderMetrics,
    ],
)
def test_rows_written_scale_with_batch_size_not_state_size(
    spark, tmp_path, side_by_side, kind
):
    large_batch = [
        stall(60, order_id=f"O{n}", facility_id=f"F{n}") for n in range(3_000)
    ]
    small_batch = [stall(90, order_id=f"O{n}", facility_id=f"F{n}") for n in range(10)]

    def check(kind):
        path, row_counts = tmp_path / kind.__name__, []
        job = kind(spark, str(path))
        for batch_id, batch_df in enumerate(
            [create_df(spark, large_batch), create_df(spark, small_batch)]
        ):
            if kind is OrderStatus:
                job.upsert(batch_df, batch_id)
            else:
                job.process(job.narrow(batch_df), batch_id)
            row_counts.append(count_parquet_rows(path))
        assert row_counts[0] >= len(large_batch) and len(small_batch) <= row_counts[
            1
        ] - row_counts[0] <= 3 * len(small_batch)

    side_by_side(check)


@pytest.mark.parametrize("cuts", [[7], [2, 7], [2, 3, 5, 6, 7]])
def test_scores_are_independent_of_batch_boundaries(
    spark, tmp_path, side_by_side, cuts
):
    duplicate = stall(20)
    future_event = event(9 * DAYS, facility_id="F2", source_partition=1)
    rows = [
        event(10),
        duplicate,
        duplicate,
        future_event,
        event(400),
        event(410),
        event(4 * DAYS),
    ]

    def check(cuts):
        job = scorer(spark, str(tmp_path / str(len(cuts))))
        for batch_id, (start, end) in enumerate(zip([0, *cuts], cuts)):
            for _ in range(2 if batch_id == 1 else 1):
                job.process(job.narrow(create_df(spark, rows[start:end])), batch_id)
        assert values(job.read(), "predicted_minutes", by="rowtime") == [
            None,
            3,
            3,
            2,
            None,
        ]

    side_by_side(check)


def test_compaction_preserves_order_statuses(spark, awkward_dir, output):
    rows = read_table_rows(awkward_dir)
    table = OrderStatus(spark, output, compact_every=2)
    for batch_id in range(3):
        table.upsert(
            drop_incomplete_events(create_df(spark, rows[batch_id::3])), batch_id
        )
    assert_same_rows(
        table.read(), run_sql(get_reference_sql("order_status_upsert"), awkward_dir)
    )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=1",
        "load=2",
    }


@pytest.mark.parametrize("partitions", [3, 8])
@pytest.mark.parametrize(
    "name", ["facility_metrics_drop_late", "business_time_metrics_stream"]
)
def test_windows_wait_for_the_slowest_partition(
    spark, tmp_path, side_by_side, name, partitions
):
    def check(name, partitions):
        base_dir = tmp_path / f"{name}-{partitions}"
        future_events = [
            event(1_000, source_partition=partition)
            for partition in range(1, partitions)
        ]
        steps = [
            ([event(10), *future_events], False, []),
            ([event(20), event(340)], False, [(timestamp_at(0), 2)]),
            ([event(350)], True, [(timestamp_at(0), 2), (timestamp_at(300), 2)]),
        ]
        for rows, finished, expected in steps:
            data_dir = append_to_tables(base_dir / "data", order_events=rows)
            delete_last_commits(base_dir)
            result_df = QUERIES[name](
                spark, data_dir, str(base_dir / "output"), finished=finished
            )
            assert values(result_df, "window_start", "total_orders") == expected
        assert_same_rows(result_df, run_sql(get_reference_sql(name), data_dir))

    side_by_side(check)


@pytest.mark.parametrize(("partitions", "counted", "missed"), [(2, 2, 0), (None, 1, 1)])
def test_late_starting_partition_is_awaited_if_declared_otherwise_reported(
    spark, tmp_path, side_by_side, partitions, counted, missed
):
    batches = [
        [event(10), event(400)],
        [event(t, source_partition=1) for t in (20, 400)],
    ]

    def check(partitions, counted, missed):
        job = ArrivalOrderMetrics(spark, str(tmp_path / str(partitions)), partitions)
        for batch_id, rows in enumerate(batches):
            job.process(job.narrow(create_df(spark, rows)), batch_id)
        assert values(job.read(), "total_orders") == [counted]
        reports = read_batch_reports(spark, str(tmp_path / str(partitions)))
        assert [report["missed_rows"] for report in reports] == [0, missed]

    side_by_side(check)


def test_rows_dropped_by_global_watermark_are_reported(spark, tmp_path, output):
    for rows in ([event(10), event(2_000)], [event(20, source_partition=1)]):
        flows.fulfillment_end_to_end(
            spark, append_to_tables(tmp_path / "data", order_events=rows), output
        )
    for table, windows_per_event in (("metrics", 1), ("features", 3)):
        reports = read_batch_reports(spark, f"{output}/{table}")
        assert sum(report["rows"] for report in reports) == 3
        assert (
            sum(report["dropped_by_watermark"] for report in reports)
            == windows_per_event
        )


def test_latency_metrics_cover_all_runs(spark, tmp_path, output):
    for seconds in (0, DAYS):
        data_dir = append_to_tables(tmp_path / "data", order_events=[event(seconds)])
        metrics_df = lateness.processing_latency_monitor(spark, data_dir, output)
    (metrics,) = metrics_df.collect()
    assert metrics.event_count == 2 and metrics.latest_ms == metrics.min_ms
    assert metrics.max_ms - metrics.min_ms > 23 * HOURS * 1000


@pytest.mark.parametrize("second", ["both", "late"])
def test_upsert_merges_partial_day_loads_idempotently(
    spark, awkward_dir, tmp_path, side_by_side, second
):
    rows = [
        row
        for row in read_table_rows(awkward_dir)
        if row["rowtime"] < timestamp_at(2 * DAYS)
    ]
    sources = {
        "early": [row for row in rows if row["source_offset"] < 150],
        "late": [row for row in rows if row["source_offset"] >= 150],
        "both": rows,
    }

    def check(second):
        output = tmp_path / second / "output"
        data_dirs = {
            source: append_to_tables(
                tmp_path / second / source, order_events=sources[source]
            )
            for source in sources
        }
        for name in ("early", second):
            result_df = lateness.late_correction_upsert(
                spark, data_dirs[name], str(output)
            )
        assert_same_rows(
            result_df, run_sql(lateness.LATE_CORRECTION_UPSERT_SQL, data_dirs["both"])
        )
        files_before = set(output.rglob("*"))
        lateness.late_correction_upsert(spark, data_dirs[second], str(output))
        assert set(output.rglob("*")) == files_before

    side_by_side(check)


def test_ledger_accounts_for_every_row_across_restarts(
    spark, tmp_path, output, monkeypatch
):
    other_partition = {"source_partition": 1}
    rows = [
        event(10),
        event(400),
        event(20),
        event(30, order_id=None, **other_partition),
    ]
    rows += [event(DAYS), event(DAYS - 1), event(DAYS + 10, **other_partition)]
    data_dir = append_to_tables(tmp_path / "data", order_events=rows)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ScheduledRuns, "_entry", lambda *_: 1 / 0)
        lateness.scheduled_run_ledger(spark, data_dir, output)
    for _ in range(2):
        ledger_df = lateness.scheduled_run_ledger(spark, data_dir, output)
        assert values(ledger_df, *ledger_df.columns) == [
            (date(2025, 3, 6), 4, 1, 1, 0, 2, None),
            (date(2025, 3, 7), 3, 0, 0, 2, 3, timestamp_at(DAYS - 30)),
        ]
    assert count_parquet_rows(f"{output}/enriched") == 6


def test_arrival_day_is_computed_in_parallel_within_a_source_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for times in ([10, DAYS], [20, 2 * DAYS]):
        data_dir = append_to_tables(tmp_path, order_events=map(event, times))
    events_df = read_events(session, data_dir)
    result_df = with_arrival_day(events_df, events_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows = sorted(result_df.collect(), key=lambda row: row.source_offset)
    assert [row.run_day for row in rows] == [date(2025, 3, day) for day in (6, 7, 7, 8)]
    assert len({row.task for row in rows}) == 2
