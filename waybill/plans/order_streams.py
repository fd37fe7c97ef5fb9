"""Per-order streaming queries: previous state, current status, completions and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.enrich import drop_incomplete_events
from waybill.plans._sql import (
    EVENT_SORT_KEY,
    STALL_PREDICATE,
    TERMINAL_PREDICATE,
    EVENTS_CTE,
)
from waybill.session import new_run_path
from waybill.sources.tables import stream_events
from waybill.streaming import orders
from waybill.streaming.runtime import finish
from waybill.streaming.serving import OrderStatus

_HISTORY = f"history AS (PARTITION BY order_id ORDER BY {EVENT_SORT_KEY})"
_WITHIN_A_DAY = "lag(rowtime) OVER history >= rowtime - INTERVAL 24 HOUR"


def _build_runs_sql(same_run_predicate: str) -> str:
    """Build a CTE that groups each order's records into runs while ``same_run_predicate`` holds."""
    return f"""
runs AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER history AS run
    FROM (SELECT *, {same_run_predicate} AS continues FROM records WINDOW {_HISTORY})
    WINDOW {_HISTORY})"""


def previous_state_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream each record with its order's previous state."""
    job = orders.PreviousStates(spark, output or new_run_path(spark, "previous-states"))
    finish(job.start(stream_events(spark, data_dir), every))
    return job.read()


PREVIOUS_STATE_STREAM_SQL = f"""{EVENTS_CTE}
SELECT source_partition, source_offset, order_id, rowtime, order_state,
       CASE WHEN {_WITHIN_A_DAY} AND NOT lag({TERMINAL_PREDICATE}) OVER history
            THEN lag(order_state) OVER history END AS derived_previous_state
FROM (SELECT DISTINCT * FROM events WHERE order_id IS NOT NULL AND order_state IS NOT NULL)
WINDOW {_HISTORY}"""


def order_completion_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream one summary for each delivery and each cancellation."""
    job = orders.Completions(spark, output or new_run_path(spark, "completions"))
    finish(job.start(stream_events(spark, data_dir), every))
    return job.read()


ORDER_COMPLETION_STREAM_SQL = f"""{EVENTS_CTE},
{_build_runs_sql(f"{_WITHIN_A_DAY} AND NOT lag({TERMINAL_PREDICATE}) OVER history")}
SELECT source_partition, source_offset, order_id, facility_id, order_state AS final_state,
       min(rowtime) OVER whole AS started_at, rowtime AS ended_at,
       epoch_ms(rowtime) - epoch_ms(started_at) AS duration_ms, count(*) OVER whole AS event_count,
       count(*) FILTER ({STALL_PREDICATE}) OVER whole AS stall_events
FROM runs WINDOW whole AS (PARTITION BY order_id, run) QUALIFY {TERMINAL_PREDICATE}"""


def stuck_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Emit one alert as soon as an order's consecutive stall events span eight minutes."""
    job = orders.StuckOrderAlerts(spark, output or new_run_path(spark, "stuck-orders"))
    finish(job.start(stream_events(spark, data_dir), every))
    return job.read()


STUCK_ORDER_ALERTS_SQL = f"""{EVENTS_CTE},
{_build_runs_sql(f"{_WITHIN_A_DAY} AND lag({STALL_PREDICATE}) OVER history")},
stalls AS (
    SELECT *, min(rowtime) OVER episode AS stalled_since, row_number() OVER episode AS stall_events
    FROM runs WHERE {STALL_PREDICATE} WINDOW episode AS (PARTITION BY order_id, run ORDER BY {EVENT_SORT_KEY}))
SELECT source_partition, source_offset, order_id, facility_id, stalled_since, rowtime AS alert_at,
       stall_events
FROM stalls WHERE rowtime >= stalled_since + INTERVAL 480 SECOND
QUALIFY row_number() OVER (PARTITION BY order_id, run ORDER BY stall_events) = 1"""


def silent_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Emit alerts for open orders that have had no events for six hours."""
    output = output or new_run_path(spark, "silent-orders")
    finish(
        orders.start_silent_order_alerts(
            stream_events(spark, data_dir), output, every=every
        )
    )
    return spark.read.schema(orders.SILENT_ORDER_SCHEMA).parquet(output)


SILENT_ORDER_ALERTS_SQL = f"""{EVENTS_CTE},
{_build_runs_sql("lag(rowtime) OVER history >= rowtime - INTERVAL 6 HOUR")}
SELECT order_id, min(rowtime) AS first_seen, max(rowtime) AS last_seen,
       max(rowtime) + INTERVAL 6 HOUR AS due_at,
       last(facility_id ORDER BY {EVENT_SORT_KEY}) AS facility_id,
       last(order_state ORDER BY {EVENT_SORT_KEY}) AS last_state
FROM runs GROUP BY order_id, run
HAVING NOT bool_or({TERMINAL_PREDICATE}) AND due_at <= (SELECT max(rowtime) FROM kept) - INTERVAL 30 SECOND"""


def order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the event stream into a table of each order's current status."""
    table = OrderStatus(spark, output or new_run_path(spark, "order-status"))
    finish(table.start(drop_incomplete_events(stream_events(spark, data_dir)), every))
    return table.read()


ORDER_STATUS_UPSERT_SQL = f"""{EVENTS_CTE}
SELECT order_id, facility_id, order_state, customer_id, order_value,
       coalesce(priority_tier, 'STANDARD') AS priority_tier, event_timestamp, rowtime,
       {TERMINAL_PREDICATE} AS is_terminal, min(rowtime) OVER (PARTITION BY order_id) AS first_seen
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_timestamp DESC NULLS LAST, rowtime DESC, source_partition DESC,
             source_offset DESC
) = 1"""
