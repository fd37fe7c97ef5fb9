"""Tests for event filtering, derived fields, metrics and features on small handwritten inputs."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, records, values
from tests.samples import timestamp_at, event, create_df, append_to_tables, stall
from waybill.operators.enrich import enrich, fill_defaults
from waybill.operators.features import get_latest_features, compute_rolling_features
from waybill.operators.metrics import facility_metrics
from waybill.operators.validation import validate_events
from waybill.plans.dashboard import avg_order_value
from waybill.plans.features import order_feature_lookup
from waybill.schema import ENRICHED_FIELDS, ORDER_STATES, names


def test_enrich_drops_only_events_with_null_order_facility_or_state(spark):
    rows = [
        event(0, order_id=None),
        event(1, facility_id=None),
        event(2, state=None),
        event(3, order_id="", facility_id="", state=""),
        event(4, customer_id=None, region=None, order_value=None),
    ]
    assert values(enrich(create_df(spark, rows)), "rowtime") == [
        timestamp_at(3),
        timestamp_at(4),
    ]


def test_high_value_starts_strictly_above_200(spark):
    rows = [
        event(second, order_value=value)
        for second, value in enumerate([200.0, 200.01, None])
    ]
    assert values(enrich(create_df(spark, rows)), "is_high_value", by="rowtime") == [
        False,
        True,
        None,
    ]


def test_only_delivered_and_cancelled_are_terminal(spark):
    rows = [event(state=state) for state in (*ORDER_STATES, "delivered", "CANCELLED ")]
    terminal_df = enrich(create_df(spark, rows)).filter("is_terminal")
    assert values(terminal_df, "order_state") == ["CANCELLED", "DELIVERED"]


def test_enriched_columns_are_fixed_unless_a_field_is_passed_through(spark):
    events_df = create_df(spark, [event(priority_tier=None)])
    assert tuple(enrich(events_df).columns) == names(ENRICHED_FIELDS)
    enriched_df = enrich(events_df, ["priority_tier"], clock=F.lit(timestamp_at(9)))
    assert values(enriched_df, "key", "priority_tier") == [("F1", "STANDARD")]
    assert values(enriched_df, "processing_time") == [timestamp_at(9)]


def test_missing_optional_fields_use_defaults(spark):
    old_schema_df = create_df(spark, [event()]).drop("priority_tier", "previous_state")
    assert values(fill_defaults(old_schema_df), "priority_tier", "previous_state") == [
        ("STANDARD", None)
    ]


def test_violations_are_listed_in_column_order_and_rejected_rows_are_unchanged(spark):
    rows = [
        event(0, region="", priority_tier=None, after="anything"),
        event(1, priority_tier="express", state="LOST", customer_id=None),
        event(2, facility_type=None, priority_tier=None),
    ]
    validated_df = validate_events(create_df(spark, rows))
    assert values(
        validated_df, "route", "violations", "priority_tier", by="rowtime"
    ) == [
        ("valid", "", "STANDARD"),
        ("rejected", "order_state,customer_id,priority_tier", "express"),
        ("rejected", "facility_type", None),
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    metrics_df = facility_metrics(
        enrich(create_df(spark, [event(0), event(299.999), event(300)]))
    )
    assert values(metrics_df, "window_start", "window_end", "total_orders") == [
        (timestamp_at(0), timestamp_at(300), 2),
        (timestamp_at(300), timestamp_at(600), 1),
    ]


def test_metrics_count_events_including_duplicates(spark):
    cancelled = event(1, "CANCELLED", "ORDER_CREATED", order_value=300.0)
    rows = [
        cancelled,
        cancelled,
        stall(2, order_value=None),
        event(3, order_value=30.0),
    ]
    (window,) = records(facility_metrics(enrich(create_df(spark, rows))))
    assert window["total_orders"] == 4
    assert window["avg_order_value"] == 210.0
    assert (window["cancellation_count"], window["high_value_count"]) == (2, 2)
    assert window["sla_breach_count"] == 1


def test_facility_that_changes_region_has_one_row_per_region(spark):
    rows = [event(0), event(1, region="south"), event(2, region=None)]
    metrics_df = facility_metrics(enrich(create_df(spark, rows)))
    assert values(metrics_df, "region") == [None, "north", "south"]


@pytest.mark.parametrize(
    ("after", "breaches", "flag", "stall_flag"),
    [
        ("FACILITY_ASSIGNED", 0, True, False),
        ("PROCESSING", 1, False, True),
        (None, 0, False, False),
    ],
)
def test_metrics_and_features_define_sla_breaches_differently(
    spark, after, breaches, flag, stall_flag
):
    enriched_df = enrich(create_df(spark, [event(0, "PROCESSING", after)]))
    stall_features_df = compute_rolling_features(enriched_df, breach_from="PROCESSING")
    assert values(facility_metrics(enriched_df), "sla_breach_count") == [breaches]
    assert (
        values(compute_rolling_features(enriched_df), "sla_breach_flag") == [flag] * 3
    )
    assert values(stall_features_df, "sla_breach_flag") == [stall_flag] * 3


def test_each_event_falls_in_three_feature_windows(spark):
    rows = [event(10), event(20), event(30), event(430, "CANCELLED")]
    features_df = compute_rolling_features(create_df(spark, rows))
    assert values(
        features_df, "window_start", "rolling_order_volume", "rolling_cancel_rate"
    ) == [
        (timestamp_at(-600), 3, 0.0),
        (timestamp_at(-300), 4, 0.25),
        (timestamp_at(0), 4, 0.25),
        (timestamp_at(300), 1, 1.0),
    ]


def test_feature_window_size_need_not_be_a_multiple_of_slide(spark):
    features_df = compute_rolling_features(
        create_df(spark, [event(310), event(430)]), size=timedelta(minutes=7)
    )
    assert values(features_df, "window_start", "rolling_order_volume") == [
        (timestamp_at(0), 1),
        (timestamp_at(300), 2),
    ]


def test_average_order_value_weights_windows_by_event_count(spark, tmp_path):
    rows = [
        *(event(0, order_value=10.0) for _ in range(3)),
        event(300, order_value=50.0),
    ]
    result_df = avg_order_value(spark, append_to_tables(tmp_path, order_events=rows))
    assert values(result_df, "total_orders", "avg_order_value") == [(4, 20.0)]


def test_latest_features_break_ties_by_volume_then_region_nulls_last(spark):
    rows = [
        *(event(0, facility_id="tied", region=region) for region in (None, "b", "a")),
        *(
            event(0, facility_id="fuller", region=region)
            for region in ("a", None, None)
        ),
    ]
    latest_df = get_latest_features(compute_rolling_features(create_df(spark, rows)))
    assert values(latest_df, "facility_id", "region", "window_end") == [
        ("fuller", None, timestamp_at(900)),
        ("tied", "a", timestamp_at(900)),
    ]


def test_feature_lookup_uses_latest_window_closed_before_order_regardless_of_age(
    spark, tmp_path
):
    creation_seconds = {
        "first": 0,
        "too early": 329.999,
        "in time": 330,
        "next week": 604_800,
    }
    rows = [
        event(seconds, order_id=order_id)
        for order_id, seconds in creation_seconds.items()
    ]
    order_features_df = order_feature_lookup(
        spark, append_to_tables(tmp_path, order_events=rows)
    )
    assert values(
        order_features_df, "window_end", "rolling_order_volume", by="created_at"
    ) == [
        (None, None),
        (None, None),
        (timestamp_at(300), 1),
        (timestamp_at(1_200), 2),
    ]


def test_pane_based_features_match_direct_window_aggregation(spark, awkward_dir):
    events_df = enrich(spark.read.parquet(f"{awkward_dir}/order_events.parquet"))
    expected_df = events_df.groupBy(
        "facility_id", F.window("rowtime", "15 minutes", "5 minutes")
    ).agg(
        F.count("*").alias("rolling_order_volume"),
        F.avg("order_value").alias("rolling_avg_value"),
    )
    expected_df = expected_df.withColumn("window_start", F.col("window.start")).drop(
        "window"
    )
    assert_same_rows(
        compute_rolling_features(events_df, ["facility_id"]).select(
            expected_df.columns
        ),
        expected_df,
    )
