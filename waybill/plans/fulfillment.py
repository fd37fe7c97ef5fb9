"""Fulfillment performance queries, counting each order once."""

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import fulfillment
from waybill.operators.enrich import fill_defaults, drop_incomplete_events
from waybill.plans._sql import (
    EVENT_SORT_KEY,
    TERMINAL_PREDICATE,
    EVENTS_CTE,
    build_first_records_sql,
)
from waybill.sources.tables import read_events


def order_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order counts and revenue per facility and day."""
    return fulfillment.compute_daily_revenue(
        drop_incomplete_events(read_events(spark, data_dir))
    )


ORDER_REVENUE_DAILY_SQL = f"""{EVENTS_CTE}
SELECT facility_id, rowtime::DATE AS event_day, count(*) AS delivered_orders,
       sum(order_value) AS revenue, avg(order_value) AS avg_order_value,
       sum(item_count)::BIGINT AS item_total, count(DISTINCT customer_id) AS customer_count
FROM ({build_first_records_sql("DELIVERED")}) GROUP BY ALL"""


def cancellation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancelled orders and lost value by facility and cancellation stage."""
    return fulfillment.compute_cancellation_losses(
        drop_incomplete_events(read_events(spark, data_dir))
    )


CANCELLATION_LOSSES_SQL = f"""{EVENTS_CTE}
SELECT facility_id,
       CASE WHEN previous_state IN ('ORDER_CREATED', 'FACILITY_ASSIGNED') THEN previous_state
            WHEN previous_state IN ('PROCESSING', 'IN_TRANSIT', 'DELIVERED') THEN 'too_late'
            ELSE 'unknown' END AS stage,
       count(*) AS cancelled_orders, count(*) FILTER (order_value > 200) AS high_value_orders,
       sum(order_value) AS lost_value
FROM ({build_first_records_sql("CANCELLED")}) GROUP BY ALL"""


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery time percentiles by facility type and priority tier to compare tiers."""
    return fulfillment.compute_delivery_time_percentiles(
        fill_defaults(drop_incomplete_events(read_events(spark, data_dir)))
    )


def order_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order stage durations per facility to identify bottlenecks."""
    return fulfillment.compute_stage_durations(
        drop_incomplete_events(read_events(spark, data_dir))
    )


ORDER_STAGE_DURATIONS_SQL = f"""{EVENTS_CTE},
entries AS (
    SELECT *, list_position(
        ['ORDER_CREATED', 'FACILITY_ASSIGNED', 'PROCESSING', 'IN_TRANSIT', 'DELIVERED'], order_state
    ) AS step
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY order_id, order_state ORDER BY {EVENT_SORT_KEY}) = 1),
stays AS (
    SELECT a.facility_id, a.order_state AS stage, epoch_ms(b.rowtime) - epoch_ms(a.rowtime) AS ms
    FROM entries a JOIN entries b ON a.order_id = b.order_id AND b.step = a.step + 1)
SELECT facility_id, stage, count(*) AS order_count, min(ms) AS min_ms, avg(ms) AS avg_ms,
       max(ms) AS max_ms
FROM stays WHERE ms >= 0 GROUP BY ALL"""


def fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the assignment, processing, transit and delivery funnel for daily order cohorts."""
    return fulfillment.compute_funnel(
        drop_incomplete_events(read_events(spark, data_dir))
    )


def _reached(state: str, after: str) -> str:
    return f"""
    SELECT order_id, min(e.rowtime) AS rowtime FROM kept e JOIN {after} a USING (order_id)
    WHERE e.order_state = '{state}' AND e.rowtime >= a.rowtime GROUP BY order_id"""


FULFILLMENT_FUNNEL_SQL = f"""{EVENTS_CTE},
step1 AS ({build_first_records_sql("ORDER_CREATED")}),
step2 AS ({_reached("FACILITY_ASSIGNED", "step1")}),
step3 AS ({_reached("PROCESSING", "step2")}),
step4 AS ({_reached("IN_TRANSIT", "step3")}),
step5 AS ({_reached("DELIVERED", "step4")})
SELECT step1.rowtime::DATE AS created_day, facility_type, count(*) AS created,
       count(step2.rowtime) AS assigned, count(step3.rowtime) AS processing,
       count(step4.rowtime) AS in_transit, count(step5.rowtime) AS delivered,
       delivered / created AS delivery_rate
FROM step1 LEFT JOIN step2 USING (order_id) LEFT JOIN step3 USING (order_id)
LEFT JOIN step4 USING (order_id) LEFT JOIN step5 USING (order_id)
GROUP BY created_day, facility_type"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders per facility and five-minute window."""
    return fulfillment.compute_open_backlog(
        drop_incomplete_events(read_events(spark, data_dir))
    )


OPEN_ORDER_BACKLOG_SQL = f"""{EVENTS_CTE},
spans AS (
    SELECT first(facility_id ORDER BY {EVENT_SORT_KEY}) AS facility_id, min(slot) AS opens,
           min(slot) FILTER ({TERMINAL_PREDICATE}) AS closes
    FROM kept GROUP BY order_id),
changes AS (
    SELECT facility_id, opens AS window_start, 1 AS change FROM spans
    UNION ALL SELECT facility_id, closes, -1 FROM spans WHERE closes IS NOT NULL)
SELECT facility_id, window_start, count(*) FILTER (change = 1) AS opened,
       count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (PARTITION BY facility_id ORDER BY window_start))::BIGINT
           AS open_orders
FROM changes GROUP BY facility_id, window_start"""
