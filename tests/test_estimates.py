"""Test queries that have no SQL equivalent against exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest

from tests.comparing import records, values
from tests.samples import (
    epoch_ms,
    event,
    create_df,
    kept,
    append_to_tables,
    read_table_rows,
)
from waybill.operators.delivery_chances import compute_delivery_probabilities
from waybill.plans.dashboard import distinct_reach_rollup
from waybill.plans.features import active_orders_stream
from waybill.plans.flows import keyed_bucket_layout
from waybill.plans.fulfillment import delivery_time_percentiles
from waybill.plans.lateness import latency_percentiles, processing_latency_monitor
from waybill.plans.orders import delivery_chance_by_state
from waybill.schema import FACILITY, OPEN_STATES, ORDER_STATES, POSITION
from waybill.streaming.core import read_enriched

SLIDE_MS = 300_000


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def window_starts_ms(row: dict, overlap: int) -> list[int]:
    """Return the start times (epoch ms) of the ``overlap`` sliding windows containing the row."""
    return [
        (epoch_ms(row["rowtime"]) // SLIDE_MS - offset) * SLIDE_MS
        for offset in range(overlap)
    ]


def assert_percentiles(
    row: dict, samples: list[int], percentiles: tuple[int, ...]
) -> None:
    samples = sorted(samples)
    for percentile in percentiles:
        min_rank = max(math.floor((percentile / 100 - 0.002) * len(samples)), 1)
        max_rank = min(
            math.ceil((percentile / 100 + 0.002) * len(samples)) + 1, len(samples)
        )
        assert (
            samples[min_rank - 1] <= row[f"p{percentile}_ms"] <= samples[max_rank - 1]
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    expected = defaultdict(list)
    for row in kept(read_table_rows(data_dir)):
        if row["event_timestamp"] is not None and row["event_timestamp"] >= 0:
            latency = epoch_ms(row["rowtime"]) - row["event_timestamp"]
            expected[row["rowtime"].date(), row["order_state"]].append(latency)
    for row in records(latency_percentiles(spark, data_dir)):
        latencies = expected.pop((row["event_day"], row["order_state"]))
        assert row["event_count"] == len(latencies)
        assert_percentiles(row, latencies, (50, 95, 99))
    assert not expected


def test_delivery_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    first_events, expected = {}, defaultdict(list)
    for row in sorted(kept(read_table_rows(data_dir)), key=itemgetter(*POSITION)):
        first_events.setdefault((row["order_id"], row["order_state"]), row)
    for (order_id, state), creation in first_events.items():
        delivery = first_events.get((order_id, "DELIVERED"), creation)
        duration = epoch_ms(delivery["rowtime"]) - epoch_ms(creation["rowtime"])
        if state == "ORDER_CREATED" and duration > 0:
            tier = (
                "STANDARD"
                if creation["priority_tier"] is None
                else creation["priority_tier"]
            )
            expected[creation["facility_type"], tier].append(duration)
    for row in records(delivery_time_percentiles(spark, data_dir)):
        durations = expected.pop((row["facility_type"], row["priority_tier"]))
        assert row["order_count"] == len(durations)
        assert_percentiles(row, durations, (50, 90, 99))
    assert not expected


def test_latency_monitor_stats_match_enriched_table(spark, data_dir, output):
    latency_stats = records(processing_latency_monitor(spark, data_dir, output))
    expected = defaultdict(list)
    for row in records(
        read_enriched(spark, f"{output}/enriched").filter("event_timestamp >= 0")
    ):
        expected[row["facility_id"]].append(
            epoch_ms(row["processing_time"]) - row["event_timestamp"]
        )
    for row in latency_stats:
        latencies = expected.pop(row["facility_id"])
        assert row["event_count"] == len(latencies)
        assert (row["min_ms"], row["max_ms"]) == (min(latencies), max(latencies))
        assert row["avg_ms"] == pytest.approx(sum(latencies) / len(latencies))
        assert_percentiles(row, latencies, (50, 95, 99))
    assert not expected


def test_reach_approximates_distinct_counts_at_every_rollup_level(spark, data_dir):
    groups = defaultdict(list)
    for row in kept(read_table_rows(data_dir)):
        facility = row["facility_id"]
        day = row["rowtime"].date()
        groups["facility_day", facility, day].append(row)
        groups["facility", facility, None].append(row)
        groups["day", None, day].append(row)
        groups["all", None, None].append(row)
    for actual in records(distinct_reach_rollup(spark, data_dir)):
        rows = groups.pop(
            (actual["rollup_level"], actual["facility_id"], actual["event_day"])
        )
        assert actual["event_count"] == len(rows)
        for entity in ("order", "customer"):
            distinct_count = len({row[f"{entity}_id"] for row in rows} - {None})
            assert actual[f"approx_{entity}s"] == pytest.approx(
                distinct_count, rel=0.05, abs=2
            )
    assert not groups


def assert_active_orders_within_tolerance(spark, data_dir: str) -> None:
    rows = kept(read_table_rows(data_dir))
    windows = defaultdict(list)
    watermark_ms = epoch_ms(max(row["rowtime"] for row in rows)) - 30_000
    for row in rows:
        for start in window_starts_ms(row, overlap=3):
            if start + 3 * SLIDE_MS <= watermark_ms:
                windows[row["facility_id"], start].append(row["order_id"])
    for actual in records(active_orders_stream(spark, data_dir)):
        order_ids = windows.pop(
            (actual["facility_id"], epoch_ms(actual["window_start"]))
        )
        assert actual["window_end"] - actual["window_start"] == timedelta(minutes=15)
        assert actual["rolling_order_volume"] == len(order_ids)
        assert actual["approx_orders"] == pytest.approx(len(set(order_ids)), rel=0.1)
    assert not windows


def test_active_orders_approximate_distinct_counts(spark, data_dir):
    assert_active_orders_within_tolerance(spark, data_dir)


def test_active_orders_are_within_tolerance_in_high_cardinality_window(spark, tmp_path):
    rows = [event(index % 600, order_id=f"O{index // 2}") for index in range(30_000)]
    assert_active_orders_within_tolerance(
        spark, append_to_tables(tmp_path, order_events=[*rows, event(9_000)])
    )


def test_delivery_probabilities_match_markov_chain_limit(spark, data_dir):
    num_states = len(ORDER_STATES)
    transition_counts = defaultdict(lambda: np.zeros((num_states, num_states)))
    for row in kept(read_table_rows(data_dir)):
        if row["previous_state"] in OPEN_STATES and row["order_state"] in ORDER_STATES:
            transition = ORDER_STATES.index(row["previous_state"]), ORDER_STATES.index(
                row["order_state"]
            )
            transition_counts[row["facility_id"]][transition] += 1
    expected_by_key = {}
    for facility, counts in transition_counts.items():
        outgoing_counts = counts.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            outgoing_counts > 0,
            counts / np.maximum(outgoing_counts, 1),
            np.eye(num_states),
        )
        limiting_matrix = np.linalg.matrix_power(transition_matrix, 2**16)
        for state in np.flatnonzero(outgoing_counts):
            expected_by_key[facility, ORDER_STATES[state]] = [
                outgoing_counts[state, 0],
                *limiting_matrix[state, -2:],
            ]
    for row in records(delivery_chance_by_state(spark, data_dir)):
        expected = expected_by_key.pop((row["facility_id"], row["from_state"]))
        actual = [row["move_count"], row["p_delivered"], row["p_cancelled"]]
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)
    assert not expected_by_key


def test_closed_cycle_never_reaches_a_terminal_state(spark):
    rows = [
        event(0, "PROCESSING", "ORDER_CREATED"),
        event(0, "CANCELLED", "ORDER_CREATED"),
        event(0, "IN_TRANSIT", "PROCESSING"),
        event(0, "PROCESSING", "IN_TRANSIT"),
    ]
    probabilities_df = compute_delivery_probabilities(create_df(spark, rows))
    assert values(probabilities_df, "from_state", "p_delivered", "p_cancelled") == [
        ("IN_TRANSIT", 0.0, 0.0),
        ("ORDER_CREATED", 0.0, 0.5),
        ("PROCESSING", 0.0, 0.0),
    ]


def test_keyed_tables_contain_all_rows_with_one_bucket_per_key(spark, data_dir):
    rows = kept(read_table_rows(data_dir))
    expected_counts = Counter(("enriched_events", row["facility_id"]) for row in rows)
    for table, overlap in (("facility_metrics", 1), ("ml_features", 3)):
        windows = {
            (*(row[name] for name in FACILITY), start)
            for row in rows
            for start in window_starts_ms(row, overlap)
        }
        expected_counts.update((table, facility) for facility, *_ in windows)
    layout_rows = records(keyed_bucket_layout(spark, data_dir))
    assert {
        (row["table_name"], row["key"]): row["row_count"] for row in layout_rows
    } == expected_counts
    assert {row["buckets_used"] for row in layout_rows} == {1}
    buckets = defaultdict(dict)
    for row in layout_rows:
        buckets[row["table_name"]][row["key"]] = row["bucket"]
    assert buckets["facility_metrics"] == buckets["ml_features"]
    assert set(buckets["ml_features"].values()) == {0, 1, 2}
    assert set(buckets["enriched_events"].values()) <= set(range(6))
