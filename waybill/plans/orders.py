"""Audits and summaries of stored order histories."""

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.events import classify_transition
from waybill.operators import lifecycle
from waybill.operators.delivery_chances import compute_delivery_probabilities
from waybill.operators.enrich import drop_incomplete_events
from waybill.plans._sql import (
    EVENT_SORT_KEY,
    STALL_PREDICATE,
    TERMINAL_PREDICATE,
    EVENTS_CTE,
)
from waybill.schema import RECORD_ID
from waybill.sources.tables import read_events

_HISTORY = f"history AS (PARTITION BY order_id ORDER BY {EVENT_SORT_KEY})"
_ISLANDS = f"""
islands AS (
    SELECT *, count(*) FILTER (NOT {STALL_PREDICATE}) OVER history AS island FROM records WINDOW {_HISTORY})
"""


def derive_previous_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's previous state from order history and compare it to the reported one."""
    return lifecycle.derive_previous_state(read_events(spark, data_dir))


DERIVE_PREVIOUS_STATE_SQL = f"""{EVENTS_CTE}
SELECT source_partition, source_offset, order_id, rowtime, order_state, previous_state,
       lag(order_state) OVER history AS derived_previous_state,
       derived_previous_state IS NOT DISTINCT FROM previous_state AS agrees
FROM (SELECT DISTINCT * FROM events WHERE order_id IS NOT NULL AND order_state IS NOT NULL)
WINDOW {_HISTORY}"""


def transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event's reported state transition against the order state machine."""
    return drop_incomplete_events(read_events(spark, data_dir)).select(
        *RECORD_ID,
        "order_id",
        "facility_id",
        "previous_state",
        "order_state",
        classify_transition().alias("transition"),
    )


TRANSITION_AUDIT_SQL = f"""{EVENTS_CTE},
lawful (source, target, kind) AS (VALUES
    (NULL, 'ORDER_CREATED', 'start'),
    ('ORDER_CREATED', 'FACILITY_ASSIGNED', 'advance'),
    ('FACILITY_ASSIGNED', 'PROCESSING', 'advance'),
    ('PROCESSING', 'IN_TRANSIT', 'advance'),
    ('IN_TRANSIT', 'DELIVERED', 'advance'),
    ('PROCESSING', 'PROCESSING', 'stall'),
    ('ORDER_CREATED', 'CANCELLED', 'cancel'),
    ('FACILITY_ASSIGNED', 'CANCELLED', 'cancel'))
SELECT source_partition, source_offset, order_id, facility_id, previous_state, order_state,
       coalesce(kind, 'invalid') AS transition
FROM kept LEFT JOIN lawful ON previous_state IS NOT DISTINCT FROM source AND order_state = target"""


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order's outcome as SLA breach, cancelled, complete or open."""
    return lifecycle.order_outcomes(
        drop_incomplete_events(read_events(spark, data_dir))
    )


ORDER_OUTCOMES_SQL = f"""{EVENTS_CTE}
SELECT order_id,
       CASE WHEN bool_or({STALL_PREDICATE}) THEN 'sla_breach'
            WHEN bool_or(order_state = 'CANCELLED') THEN 'cancel'
            WHEN bool_or(order_state = 'DELIVERED') THEN 'complete' ELSE 'open' END AS outcome,
       count(*) AS event_count, count(*) FILTER ({STALL_PREDICATE}) AS stall_events,
       min(rowtime) AS first_rowtime, max(rowtime) AS last_rowtime
FROM records GROUP BY order_id"""


def stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each order's runs of consecutive stall events and flag those reaching eight minutes."""
    return lifecycle.stall_episodes(
        drop_incomplete_events(read_events(spark, data_dir))
    )


STALL_EPISODES_SQL = f"""{EVENTS_CTE}, {_ISLANDS}
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY island))::INT AS episode_number,
       first(facility_id ORDER BY {EVENT_SORT_KEY}) AS facility_id, count(*) AS stall_events,
       min(rowtime) AS started_at, max(rowtime) AS ended_at,
       date_diff('second', min(rowtime), max(rowtime)) AS duration_seconds,
       duration_seconds >= 480 AS overdue
FROM islands WHERE {STALL_PREDICATE} GROUP BY order_id, island"""


def stall_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stall episode counts and time to resolution by facility and next state."""
    return lifecycle.summarize_stall_resolutions(
        drop_incomplete_events(read_events(spark, data_dir))
    )


STALL_RESOLUTIONS_SQL = f"""{EVENTS_CTE}, {_ISLANDS},
episodes AS (
    SELECT order_id, island + 1 AS island, first(facility_id ORDER BY {EVENT_SORT_KEY}) AS facility_id,
           min(rowtime) AS started_at
    FROM islands WHERE {STALL_PREDICATE} GROUP BY order_id, islands.island),
moves AS (SELECT order_id, island, order_state, rowtime FROM islands WHERE NOT {STALL_PREDICATE})
SELECT facility_id, order_state AS next_state, count(*) AS episode_count,
       avg(epoch_ms(rowtime) - epoch_ms(started_at)) AS avg_stuck_ms,
       max(epoch_ms(rowtime) - epoch_ms(started_at)) AS max_stuck_ms
FROM episodes LEFT JOIN moves USING (order_id, island) GROUP BY ALL"""


def order_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and average duration of each observed sequence of order states."""
    return lifecycle.compute_path_variants(
        drop_incomplete_events(read_events(spark, data_dir))
    )


ORDER_PATH_VARIANTS_SQL = f"""{EVENTS_CTE},
marked AS (
    SELECT *, lag(order_state) OVER history IS DISTINCT FROM order_state AS changes
    FROM records WINDOW {_HISTORY}),
paths AS (
    SELECT string_agg(order_state, '>' ORDER BY {EVENT_SORT_KEY}) FILTER (changes) AS state_path,
           epoch_ms(max(rowtime)) - epoch_ms(min(rowtime)) AS span_ms
    FROM marked GROUP BY order_id)
SELECT state_path, count(*) AS order_count, count(*) / (SELECT count(*) FROM paths) AS order_share,
       avg(span_ms) AS avg_span_ms
FROM paths GROUP BY state_path"""


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with signs of ID collisions, missing events or events after a terminal state."""
    return lifecycle.find_inconsistent_orders(
        drop_incomplete_events(read_events(spark, data_dir))
    )


ORDER_CONSISTENCY_AUDIT_SQL = f"""{EVENTS_CTE},
numbered AS (SELECT *, row_number() OVER history AS place FROM records WINDOW {_HISTORY})
SELECT order_id, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT facility_id) AS facility_count, count(DISTINCT order_value) AS value_count,
       NOT bool_or(order_state = 'ORDER_CREATED') AS missing_creation,
       count(DISTINCT order_state) FILTER ({TERMINAL_PREDICATE}) = 2 AS both_endings,
       coalesce(count(*) - min(place) FILTER ({TERMINAL_PREDICATE}), 0) AS events_after_end
FROM numbered GROUP BY order_id
HAVING customer_count > 1 OR facility_count > 1 OR value_count > 1 OR missing_creation
    OR both_endings OR events_after_end > 0"""


def delivery_chance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery and cancellation probabilities per facility and open order state."""
    return compute_delivery_probabilities(
        drop_incomplete_events(read_events(spark, data_dir))
    )
