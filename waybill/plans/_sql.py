"""SQL fragments shared by the reference queries."""

REQUIRED_FIELDS_PREDICATE = (
    "order_id IS NOT NULL AND facility_id IS NOT NULL AND order_state IS NOT NULL"
)
STALL_PREDICATE = (
    "coalesce(order_state = 'PROCESSING' AND previous_state = 'PROCESSING', false)"
)
TERMINAL_PREDICATE = "order_state IN ('DELIVERED', 'CANCELLED')"
EVENT_SORT_KEY = "rowtime, source_partition, source_offset"
EVENT_FIELDS_V1 = """
    order_id, facility_id, facility_type, region, order_state, customer_id, item_count,
    order_value, event_timestamp, previous_state"""
EVENT_FIELDS = f"{EVENT_FIELDS_V1}, priority_tier"
MEASURES = f"""
    count(*) AS total_orders,
    avg(order_value) AS avg_order_value,
    count(*) FILTER (order_state = 'CANCELLED') AS cancellation_count,
    count(*) FILTER (order_value > 200) AS high_value_count,
    count(*) FILTER ({STALL_PREDICATE}) AS sla_breach_count"""
WINDOW_CLOSED_PREDICATE = (
    "window_end <= (SELECT max(rowtime) FROM kept) - INTERVAL 30 SECOND"
)


def build_events_cte(source: str = "order_events") -> str:
    """Build the CTEs ``events`` (in UTC), ``kept`` (required fields set) and ``records`` (distinct)."""
    return f"""
WITH events AS (SELECT * REPLACE (make_timestamp(epoch_us(rowtime)) AS rowtime) FROM {source}),
kept AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, rowtime) AS slot FROM events WHERE {REQUIRED_FIELDS_PREDICATE}),
records AS (SELECT DISTINCT * FROM kept)"""


def features(
    group_columns: str = "facility_id, facility_type, region",
    breach_from: str = "FACILITY_ASSIGNED",
) -> str:
    """Build SQL that computes rolling features over ``kept``, grouped by ``group_columns``."""
    return f"""
SELECT facility_id AS key, {group_columns}, window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS rolling_order_volume,
       avg((order_state = 'CANCELLED')::INT) AS rolling_cancel_rate,
       avg(order_value) AS rolling_avg_value,
       count(*) FILTER (order_state = 'PROCESSING' AND previous_state = '{breach_from}') > 0
           AS sla_breach_flag
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE, slot - INTERVAL 10 MINUTE]) AS window_start
      FROM kept)
GROUP BY {group_columns}, window_start"""


def build_first_records_sql(state: str) -> str:
    """Build SQL that selects each order's first row in ``state`` from ``kept``."""
    return f"""
SELECT * FROM kept WHERE order_state = '{state}'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {EVENT_SORT_KEY}) = 1"""


EVENTS_CTE = build_events_cte()
METRICS = f"""
SELECT facility_id AS key, facility_id, facility_type, region, slot AS window_start,
       slot + INTERVAL 5 MINUTE AS window_end, {MEASURES}
FROM kept GROUP BY facility_id, facility_type, region, slot"""
