"""Tests for order and facility reports, using datasets small enough to verify by hand."""

import math
from datetime import date

import pytest

from tests.comparing import values
from tests.samples import DAYS, HOURS, MINUTES, timestamp_at, event, create_df, stall
from waybill.functions.events import classify_transition
from waybill.operators import facilities, fulfillment, lifecycle
from waybill.operators.breaches import find_breach_incidents
from waybill.operators.drift import compute_population_stability_index
from waybill.operators.features import compute_rolling_features
from waybill.operators.feed_health import compute_daily_quality
from waybill.operators.lateness import find_late_records
from waybill.operators.validation import compute_dead_letter_queue_depth


def test_transitions_follow_the_state_machine(spark):
    cases = [
        (None, "ORDER_CREATED", "start"),
        ("", "ORDER_CREATED", "invalid"),
        (None, "PROCESSING", "invalid"),
        ("IN_TRANSIT", "DELIVERED", "advance"),
        ("ORDER_CREATED", "PROCESSING", "invalid"),
        ("PROCESSING", "PROCESSING", "stall"),
        ("FACILITY_ASSIGNED", "CANCELLED", "cancel"),
        ("PROCESSING", "CANCELLED", "invalid"),
    ]
    events = create_df(
        spark, [event(0, state, previous_state) for previous_state, state, _ in cases]
    )
    kinds = values(
        events.withColumn("kind", classify_transition()), "kind", by="source_offset"
    )
    assert kinds == [kind for _, _, kind in cases]


def test_outcome_precedence_is_stall_then_cancellation_then_delivery(spark):
    rows = [
        *(event(9, "DELIVERED", order_id=order_id) for order_id in "abc"),
        *(event(5, "CANCELLED", order_id=order_id) for order_id in "ab"),
        stall(1, order_id="a"),
        event(0, order_id="d"),
    ]
    outcomes = values(
        lifecycle.order_outcomes(create_df(spark, rows)), "outcome", by="order_id"
    )
    assert outcomes == ["sla_breach", "cancel", "complete", "open"]


def test_non_stall_event_ends_stall_episode_and_sets_resolution(spark):
    events = create_df(
        spark, [stall(0.9), stall(480.1), event(500.9, "IN_TRANSIT"), stall(600)]
    )
    episodes = lifecycle.stall_episodes(events)
    assert values(
        episodes, "episode_number", "stall_events", "duration_seconds", "overdue"
    ) == [
        (1, 2, 480, True),
        (2, 1, 0, False),
    ]
    resolutions = lifecycle.summarize_stall_resolutions(events)
    assert values(resolutions, "next_state", "episode_count", "max_stuck_ms") == [
        (None, 1, None),
        ("IN_TRANSIT", 1, 500_000),
    ]


def test_funnel_breaks_ties_by_step_order_and_stops_at_missing_step(spark):
    rows = [
        event(0, "IN_TRANSIT"),
        event(1, "PROCESSING"),
        event(1, "FACILITY_ASSIGNED"),
        event(1, "ORDER_CREATED"),
        event(2, "DELIVERED"),
    ]
    step_counts = values(
        fulfillment.compute_funnel(create_df(spark, rows)), *fulfillment.FUNNEL_STEPS
    )
    assert step_counts == [(1, 1, 1, 0, 0)]


def test_daily_quality_counts_duplicates_and_resends_separately(spark):
    original = event(0, event_timestamp=0)
    rows = [
        original,
        original,
        original,
        event(5, event_timestamp=0),
        event(DAYS, event_timestamp=0),
    ]
    quality = compute_daily_quality(create_df(spark, rows))
    counts = values(
        quality, "landed_rows", "repeated_rows", "resent_records", by="event_day"
    )
    assert counts == [(4, 2, 1), (1, 0, 0)]


def test_record_is_late_once_its_partition_watermark_closes_the_window(spark):
    rows = [
        event(329.999),
        event(1),
        event(330),
        event(2),
        event(3, source_partition=1),
    ]
    assert values(
        find_late_records(create_df(spark, rows)), "rowtime", "late_by_ms"
    ) == [(timestamp_at(2), 0)]


def test_incident_spans_midnight_but_ends_at_window_without_breaches(spark):
    rows = [
        stall(DAYS - 1),
        stall(DAYS),
        stall(DAYS, order_id="O2"),
        stall(DAYS + 10 * MINUTES),
    ]
    incidents = find_breach_incidents(create_df(spark, rows))
    assert values(
        incidents, "incident_start", "window_count", "peak_breaches", "stuck_orders"
    ) == [
        (timestamp_at(DAYS - 5 * MINUTES), 2, 2, 2),
        (timestamp_at(DAYS + 10 * MINUTES), 1, 1, 1),
    ]


def test_activity_gap_spans_full_range_for_known_facility_without_events(spark):
    rows = [event(0), event(30 * MINUTES - 0.001), event(HOURS, facility_id="unlisted")]
    facilities_df = create_df(
        spark, [{"facility_id": "F1"}, {"facility_id": "idle"}], "facilities"
    )
    gaps = facilities.find_activity_gaps(create_df(spark, rows), facilities_df)
    assert values(gaps, "facility_id", "silence_ms") == [
        ("F1", 1_800_001),
        ("idle", 3_600_000),
    ]


def test_reverting_to_previous_region_creates_new_version(spark):
    regions_by_day = {
        0: ["north"],
        1: ["north", "north", "typo"],
        3: ["south"],
        4: ["north"],
    }
    rows = [
        event(day * DAYS, region=region)
        for day, regions in regions_by_day.items()
        for region in regions
    ]
    history = facilities.build_attribute_history(create_df(spark, rows))
    assert values(history, "region", "valid_to", by="valid_from") == [
        ("north", date(2025, 3, 9)),
        ("south", date(2025, 3, 10)),
        ("north", None),
    ]


def test_queue_depth_accumulates_across_days(spark):
    dead_letters = create_df(spark, [event(0), event(1), event(2 * DAYS)])
    assert values(
        compute_dead_letter_queue_depth(dead_letters, alert_above=2), "depth", "alert"
    ) == [(2, False), (3, True)]


def test_only_shifted_feature_shows_drift(spark):
    order_values = [10.0, 10.0, 10.0, 90.0, 10.0, 90.0, 90.0, 90.0]
    rows = [
        event(hour * HOURS, order_value=value)
        for hour, value in enumerate(order_values)
    ]
    drift = compute_population_stability_index(
        compute_rolling_features(create_df(spark, rows)), cut=timestamp_at(3.5 * HOURS)
    )
    assert dict(values(drift, "feature", "stability_index")) == {
        "rolling_avg_value": pytest.approx(math.log(3)),
        "rolling_cancel_rate": 0,
        "rolling_order_volume": 0,
        "sla_breach_flag": 0,
    }
