"""End-to-end query tests on small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from tests.comparing import values
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    epoch_ms,
    event,
    append_to_tables,
    stall,
)
from waybill.plans.catalog import QUERIES

DAY = date(2025, 3, 6)
FACILITY_ROWS = [
    {"facility_id": name, "facility_type": "WAREHOUSE", "region": "east"}
    for name in "ABCD"
]


def make_timed_event(event_seconds: float, arrival_seconds: float) -> dict:
    return event(arrival_seconds, event_timestamp=epoch_ms(timestamp_at(event_seconds)))


# Maps each query name to its input events and sorted expected rows.
EXAMPLES = {
    "interval_comparison": (
        [event(0), stall(299), stall(300), event(900), event(DAYS)],
        [
            ("F1", timestamp_at(0), 2, 1, 2, 1, 2, 1),
            ("F1", timestamp_at(300), 1, 1, -1, 0, 1, 1),
            ("F1", timestamp_at(900), 1, 0, 1, 0, 1, 0),
            ("F1", timestamp_at(DAYS), 1, 0, 1, 0, -1, -1),
        ],
    ),
    "network_rollup": (
        [event(0, "CANCELLED", order_value=250.0), stall(1, region=None)],
        [
            (DAY, "all", None, None, 2, 150, 1, 1, 1),
            (DAY, "region", None, None, 1, 50, 0, 0, 1),
            (DAY, "region", "north", None, 1, 250, 1, 1, 0),
            (DAY, "region_type", None, "WAREHOUSE", 1, 50, 0, 0, 1),
            (DAY, "region_type", "north", "WAREHOUSE", 1, 250, 1, 1, 0),
            (DAY, "type", None, "WAREHOUSE", 2, 150, 1, 1, 1),
        ],
    ),
    "worst_facilities_daily": (
        [stall(0, facility_id=name) for name in "ABCCCDX"]
        + [stall(0, facility_id="D", order_id="2")],
        [
            (DAY, None, 1, "X", 1, 1),
            (DAY, "east", 1, "D", 2, 2),
            (DAY, "east", 2, "C", 1, 3),
            (DAY, "east", 3, "A", 1, 1),
        ],
    ),
    "partition_balance": (
        [
            *[event(facility_id="B")] * 2,
            event(facility_id="A"),
            event(facility_id="B", source_partition=1),
            event(facility_id=None, source_partition=2),
        ],
        [
            (0, 2, 0.5, 0, 2, 1, "A", 1),
            (1, 1, 0.25, 0, 1, 1, "B", 1),
            (2, 1, 0.25, 1, 0, 0, None, 0),
        ],
    ),
    "watermark_sizing": (
        [
            make_timed_event(10, 299.999),
            make_timed_event(10, 330),
            make_timed_event(10, 1_200),
            make_timed_event(9_000, 10),
        ],
        [
            ("WAREHOUSE", delay, 4, late_count, late_count / 4)
            for delay, late_count in {
                0: 2,
                5: 2,
                30: 2,
                60: 1,
                300: 1,
                900: 1,
                3_600: 0,
            }.items()
        ],
    ),
    "order_consistency_audit": (
        [
            event(0, order_id="sound"),
            event(0, "PROCESSING", order_id="headless"),
            event(0),
            event(1, "DELIVERED", customer_id="C2"),
            *[event(2, "CANCELLED", order_value=None)] * 2,
        ],
        [("O1", 2, 1, 1, False, True, 1), ("headless", 1, 1, 1, True, False, 0)],
    ),
    "order_path_variants": (
        [
            *(event(0), stall(1), stall(2)),
            *(event(0, order_id="2"), stall(6, order_id="2")),
            *(stall(0, order_id="3"), event(1, order_id="3"), stall(2, order_id="3")),
            event(0, "", order_id="4"),
        ],
        [
            ("", 1, 0.25, 0),
            ("ORDER_CREATED>PROCESSING", 2, 0.5, 4_000),
            ("PROCESSING>ORDER_CREATED>PROCESSING", 1, 0.25, 2_000),
        ],
    ),
    "order_stage_durations": (
        [
            *(
                event(0),
                event(2, "FACILITY_ASSIGNED", facility_id="F2"),
                stall(7),
                stall(9),
            ),
            *(event(5, "IN_TRANSIT"), event(0, order_id="2")),
            event(4, "FACILITY_ASSIGNED", order_id="2"),
        ],
        [
            ("F1", "ORDER_CREATED", 2, 2_000, 3_000, 4_000),
            ("F2", "FACILITY_ASSIGNED", 1, 5_000, 5_000, 5_000),
        ],
    ),
    "open_order_backlog": (
        [
            *(event(0), event(900, "DELIVERED", facility_id="F2"), event(1_500)),
            stall(10, order_id="2"),
            event(300, "CANCELLED", order_id="3"),
        ],
        [
            ("F1", timestamp_at(0), 2, 0, 2),
            ("F1", timestamp_at(300), 1, 1, 2),
            ("F1", timestamp_at(900), 0, 1, 1),
        ],
    ),
    "silent_order_alerts": (
        [
            *(event(0), stall(6 * HOURS), event(20 * HOURS, "DELIVERED")),
            event(0, "CANCELLED", order_id="ended"),
            event(14 * HOURS - 29, order_id="not yet due"),
        ],
        [
            (
                "O1",
                timestamp_at(0),
                timestamp_at(6 * HOURS),
                timestamp_at(12 * HOURS),
                "F1",
                "PROCESSING",
            )
        ],
    ),
    # Each hour's events fall into three sliding windows. The first twelve have 1, 1, 3 and 3 events
    # (mean 2, variance 12 / 11) and the last three have 6. All other features are constant.
    "facility_anomaly_scores": (
        [
            event(hour * HOURS)
            for hour, count in enumerate([1, 1, 3, 3, 6])
            for _ in range(count)
        ],
        [
            (
                "F1",
                timestamp_at(4 * HOURS - offset),
                12,
                pytest.approx(4 / (12 / 11) ** 0.5),
            )
            for offset in (600, 300, 0)
        ],
    ),
    # The keys and headers are synthetic, and the last message is intentionally malformed.
    "schema_adoption_daily": (
        [
            *(
                event(message_key=b"F1", message_value=b"\0\0\0\x10" + suffix)
                for suffix in [b"\5"] * 3
            ),
            event(message_key=b"F1", message_value=b"\0\0\0\x10\6"),
            event(message_key=b"\xff", message_value=b"text"),
        ],
        [(DAY, None, None, 1, 1), (DAY, "F1", 1, 3, 0.75), (DAY, "F1", 2, 1, 0.25)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, side_by_side, name):
    def check(name):
        rows, expected = EXAMPLES[name]
        data_dir = append_to_tables(
            tmp_path / name,
            order_events=rows,
            order_messages=rows,
            facilities=FACILITY_ROWS,
        )
        result_df = QUERIES[name](spark, data_dir)
        assert values(result_df, *result_df.columns) == expected

    side_by_side(check)
