"""Operations dashboard queries: tiles, drill-downs and the live serving table.

The four tiles are computed from the raw events, or from the warehouse tables when ``warehouse``
is set. Both sources support filtering by date range.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch.backfill import DistinctCountHistory
from waybill.functions.times import DAY, is_in_date_range
from waybill.operators import breaches, dashboard
from waybill.operators.enrich import enrich
from waybill.operators.metrics import facility_metrics
from waybill.plans._sql import MEASURES, METRICS, STALL_PREDICATE, EVENTS_CTE
from waybill.session import new_run_path
from waybill.sources.tables import read_events, read_table, stream_events
from waybill.streaming.runtime import finish
from waybill.streaming.serving import LiveDashboard
from waybill.streaming.warehouse import ENRICHED_EVENTS, Warehouse


def facility_throughput(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the event count and peak five-minute window for each facility."""
    return dashboard.compute_facility_throughput(
        _load_metrics(spark, data_dir, warehouse, first_day, last_day)
    )


FACILITY_THROUGHPUT_SQL = f"""{EVENTS_CTE}
SELECT facility_id, sum(size)::BIGINT AS total_orders, count(*) AS active_windows,
       max(size) AS peak_orders, first(slot ORDER BY size DESC, slot) AS peak_window_start
FROM (SELECT facility_id, slot, count(*) AS size FROM kept GROUP BY ALL) GROUP BY ALL"""


def sla_breach_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count SLA breaches per day across all facilities."""
    return dashboard.compute_sla_breach_trend(
        _load_metrics(spark, data_dir, warehouse, first_day, last_day)
    )


SLA_BREACH_TREND_SQL = f"""{EVENTS_CTE}
SELECT rowtime::DATE AS event_day, count(*) AS total_orders,
       count(*) FILTER ({STALL_PREDICATE}) AS sla_breach_count,
       sla_breach_count / total_orders AS breach_rate,
       count(DISTINCT facility_id) FILTER ({STALL_PREDICATE}) AS facilities_in_breach
FROM kept GROUP BY event_day"""


def order_state_distribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return the distribution of enriched events by order state."""
    return dashboard.compute_state_distribution(
        _load_events(spark, data_dir, warehouse, first_day, last_day)
    )


ORDER_STATE_DISTRIBUTION_SQL = f"""{EVENTS_CTE}
SELECT order_state, count(*) AS event_count, count(*) / (SELECT count(*) FROM kept) AS event_share
FROM kept GROUP BY order_state"""


def avg_order_value(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute each facility's weighted average order value from its five-minute metrics."""
    return dashboard.compute_average_order_value(
        _load_metrics(spark, data_dir, warehouse, first_day, last_day)
    )


AVG_ORDER_VALUE_SQL = f"""{EVENTS_CTE}
SELECT facility_id, sum(m.total_orders)::BIGINT AS total_orders,
       sum(m.avg_order_value * m.total_orders)
           / sum(m.total_orders) FILTER (m.avg_order_value IS NOT NULL) AS avg_order_value
FROM ({METRICS}) m GROUP BY facility_id"""


def warehouse_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Refresh the warehouse at ``output`` and compute the four dashboard tiles from its tables.

    By default, the reporting periods are the latest stored day, the last three days and all days.
    If either date bound is set, only that ``range`` period is returned.
    """
    warehouse = Warehouse(spark, output or new_run_path(spark, "warehouse"))
    finish(warehouse.start_event_load(enrich(stream_events(spark, data_dir))))
    warehouse.restate_metrics()
    latest_day = max(warehouse.table(ENRICHED_EVENTS).days(), default=date.max)
    periods = {
        "last_day": (latest_day, latest_day),
        "last_3_days": (latest_day - 2 * DAY, latest_day),
        "all": (),
    }
    if first_day or last_day:
        periods = {"range": (first_day, last_day)}
    tile_dfs = (
        dashboard.build_dashboard_tiles(
            warehouse.events(*date_range), warehouse.metrics(*date_range)
        ).select(F.lit(period).alias("period"), "*")
        for period, date_range in periods.items()
    )
    return reduce(DataFrame.union, tile_dfs)


WAREHOUSE_DASHBOARD_JOB_SQL = f"""{EVENTS_CTE},
dated AS (
    SELECT period, kept.*
    FROM kept, (VALUES ('last_day', 1), ('last_3_days', 3), ('all', NULL)) periods(period, days)
    WHERE days IS NULL OR rowtime::DATE > (SELECT max(rowtime)::DATE FROM kept) - days),
windows AS (
    SELECT period, facility_id, count(*) AS size, avg(order_value) AS mean
    FROM dated GROUP BY period, facility_id, facility_type, region, slot)
SELECT period, 'throughput' AS tile, facility_id AS label, count(*)::DOUBLE AS tile_value
FROM dated GROUP BY ALL
UNION ALL
SELECT period, 'sla_breaches', rowtime::DATE::VARCHAR, count(*) FILTER ({STALL_PREDICATE})
FROM dated GROUP BY ALL
UNION ALL
SELECT period, 'state_share', order_state, count(*) / sum(count(*)) OVER (PARTITION BY period)
FROM dated GROUP BY period, order_state
UNION ALL
SELECT period, 'avg_order_value', facility_id,
       sum(mean * size) / sum(size) FILTER (mean IS NOT NULL)
FROM windows GROUP BY ALL"""


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily metrics by region and facility type, with subtotals."""
    return dashboard.network_rollup(enrich(read_events(spark, data_dir)))


NETWORK_ROLLUP_SQL = f"""{EVENTS_CTE},
levels AS (SELECT *, unnest(['region_type', 'region', 'type', 'all']) AS rollup_level FROM kept)
SELECT rowtime::DATE AS event_day, rollup_level,
       CASE WHEN rollup_level LIKE 'region%' THEN region END AS region,
       CASE WHEN rollup_level LIKE '%type' THEN facility_type END AS facility_type, {MEASURES}
FROM levels GROUP BY 1, 2, 3, 4"""


def interval_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility window with the previous window and the same window a day earlier."""
    return dashboard.interval_comparison(
        facility_metrics(enrich(read_events(spark, data_dir)))
    )


INTERVAL_COMPARISON_SQL = f"""{EVENTS_CTE},
windows AS (
    SELECT facility_id, slot, count(*) AS size, count(*) FILTER ({STALL_PREDICATE}) AS breaches
    FROM kept GROUP BY ALL)
SELECT w.facility_id, w.slot AS window_start, w.size AS total_orders,
       w.breaches AS sla_breach_count,
       w.size - coalesce(p.size, 0) AS orders_change,
       w.breaches - coalesce(p.breaches, 0) AS breach_change,
       w.size - coalesce(d.size, 0) AS orders_change_day,
       w.breaches - coalesce(d.breaches, 0) AS breach_change_day
FROM windows w
LEFT JOIN windows p ON p.facility_id = w.facility_id AND p.slot = w.slot - INTERVAL 5 MINUTE
LEFT JOIN windows d ON d.facility_id = w.facility_id AND d.slot = w.slot - INTERVAL 24 HOUR"""


def worst_facilities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three facilities by stalled order count for each region and day."""
    return breaches.rank_facilities_by_stalled_orders(
        enrich(read_events(spark, data_dir)), read_table(spark, data_dir, "facilities")
    )


WORST_FACILITIES_DAILY_SQL = f"""{EVENTS_CTE},
daily AS (
    SELECT rowtime::DATE AS event_day, facility_id, count(DISTINCT order_id) AS stuck_orders,
           count(*) AS sla_breach_count
    FROM kept WHERE {STALL_PREDICATE} GROUP BY ALL)
SELECT event_day, region,
       (row_number() OVER (PARTITION BY event_day, region
                           ORDER BY stuck_orders DESC, sla_breach_count DESC, facility_id))::INT
           AS place,
       facility_id, stuck_orders, sla_breach_count
FROM daily LEFT JOIN facilities USING (facility_id) QUALIFY place <= 3"""


def sla_breach_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each facility's consecutive windows with SLA breaches into incidents."""
    return breaches.find_breach_incidents(enrich(read_events(spark, data_dir)))


SLA_BREACH_INCIDENTS_SQL = f"""{EVENTS_CTE},
breaches AS (
    SELECT *, count(*) OVER (PARTITION BY facility_id, slot) AS in_window,
           slot - to_minutes(5 * dense_rank() OVER (PARTITION BY facility_id ORDER BY slot))
               AS incident
    FROM kept WHERE {STALL_PREDICATE})
SELECT facility_id, min(slot) AS incident_start, max(slot) + INTERVAL 5 MINUTE AS incident_end,
       count(DISTINCT slot) AS window_count, count(*) AS sla_breach_count,
       max(in_window) AS peak_breaches, count(DISTINCT order_id) AS stuck_orders
FROM breaches GROUP BY facility_id, incident"""


def distinct_reach_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Store daily sketches of distinct orders and customers, and roll up all the stored days."""
    sketches = DistinctCountHistory(spark, output or new_run_path(spark, "reach"))
    sketches.backfill(enrich(read_events(spark, data_dir)), first_day, last_day)
    return dashboard.rollup_reach_sketches(sketches.read())


def live_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream events into the live dashboard table, aggregated by day, facility and order state."""
    table = LiveDashboard(spark, output or new_run_path(spark, "live-dashboard"))
    finish(table.start(enrich(stream_events(spark, data_dir)), every))
    return table.read()


LIVE_DASHBOARD_JOB_SQL = f"""{EVENTS_CTE}
SELECT rowtime::DATE AS event_day, facility_id, order_state, count(*) AS event_count,
       count(*) FILTER ({STALL_PREDICATE}) AS sla_breach_count, count(order_value) AS valued_events,
       avg(order_value) AS avg_order_value, max(rowtime) AS last_rowtime
FROM kept GROUP BY ALL"""


def _load_events(
    spark: SparkSession, data_dir: str, warehouse: str | None, *days: date | None
) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).events(*days)
    return enrich(read_events(spark, data_dir)).filter(
        is_in_date_range("rowtime", *days)
    )


def _load_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None, *days: date | None
) -> DataFrame:
    if warehouse:
        return Warehouse(spark, warehouse).metrics(*days)
    return facility_metrics(_load_events(spark, data_dir, None, *days))
