"""Ingestion latency, watermark analysis, and metrics that handle late-arriving events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch.corrections import CorrectedMetrics
from waybill.functions.times import SECOND
from waybill.operators import lateness
from waybill.operators.enrich import enrich, drop_incomplete_events
from waybill.operators.metrics import facility_metrics, with_business_time
from waybill.plans._sql import (
    WINDOW_CLOSED_PREDICATE,
    REQUIRED_FIELDS_PREDICATE,
    MEASURES,
    EVENTS_CTE,
)
from waybill.schema import RECORD_ID
from waybill.session import new_run_path
from waybill.sinks.reports import write_report
from waybill.sources.tables import read_events, stream_events
from waybill.streaming import core
from waybill.streaming.late_events import ArrivalOrderMetrics, BusinessTimeMetrics
from waybill.streaming.runtime import finish, run_in_stages
from waybill.streaming.scheduled import ScheduledRuns
from waybill.streaming.serving import LatencyMonitor

_DATED = """
dated AS (
    SELECT *, make_timestamp(event_timestamp // 300000 * 300000000) AS window_start
    FROM kept WHERE event_timestamp >= 0 AND event_timestamp < epoch_ms(TIMESTAMP '3000-01-01'))"""
_CAPPED = """
capped AS (
    SELECT *, make_timestamp(least(event_timestamp, epoch_ms(rowtime)) * 1000) AS happened,
           time_bucket(INTERVAL 5 MINUTE, happened) + INTERVAL 5 MINUTE AS window_end
    FROM kept WHERE event_timestamp >= 0)"""
_ARRIVALS = """
arrivals AS (
    SELECT *, slot + INTERVAL 5 MINUTE AS window_end,
           max(rowtime) OVER (PARTITION BY source_partition ORDER BY source_offset
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 30 SECOND AS watermark
    FROM kept)"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from event time to broker arrival, per facility and hour."""
    return lateness.compute_hourly_latency(
        drop_incomplete_events(read_events(spark, data_dir))
    )


INGEST_LATENCY_SQL = f"""{EVENTS_CTE}
SELECT facility_id, date_trunc('hour', rowtime) AS hour_start, count(*) AS event_count,
       min(ms) AS min_ms, avg(ms) AS avg_ms, max(ms) AS max_ms,
       count(*) FILTER (ms > 30000) AS over_30s, count(*) FILTER (ms < 0) AS clock_ahead
FROM (SELECT *, epoch_ms(rowtime) - event_timestamp AS ms FROM kept WHERE event_timestamp >= 0)
GROUP BY ALL"""


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail ingestion latency per day and order state."""
    return lateness.compute_latency_percentiles(
        drop_incomplete_events(read_events(spark, data_dir))
    )


def processing_latency_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Run the enrichment job and monitor its processing latency per facility."""
    output = output or new_run_path(spark, "latency-monitor")
    enriched_path = f"{output}/enriched"
    monitor = LatencyMonitor(spark, f"{output}/latency")
    run_in_stages(
        [
            lambda: core.start_enrichment(
                stream_events(spark, data_dir), enriched_path, every=every
            )
        ],
        [lambda: monitor.start(core.stream_enriched(spark, enriched_path), every)],
        overlap=every is not None,
    )
    return monitor.read()


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of events dropped by each candidate business-time watermark delay."""
    return lateness.compute_watermark_losses(
        drop_incomplete_events(read_events(spark, data_dir))
    )


WATERMARK_SIZING_SQL = f"""{EVENTS_CTE}, {_CAPPED}
SELECT facility_type, delay_seconds, count(*) AS event_count,
       count(*) FILTER (rowtime >= window_end + to_seconds(delay_seconds)) AS late_events,
       late_events / event_count AS late_share
FROM (SELECT *, unnest([0, 5, 30, 60, 300, 900, 3600]) AS delay_seconds FROM capped)
GROUP BY facility_type, delay_seconds"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a 30-second watermark drops because their window had closed."""
    return lateness.find_late_records(
        drop_incomplete_events(read_events(spark, data_dir))
    )


LATE_EVENT_AUDIT_SQL = f"""{EVENTS_CTE}, {_ARRIVALS}
SELECT DISTINCT source_partition, source_offset, order_id, facility_id, rowtime, window_end,
       watermark, epoch_ms(watermark) - epoch_ms(window_end) AS late_by_ms
FROM arrivals WHERE window_end <= watermark"""


def facility_metrics_drop_late(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    partitions: int | None = None,
    finished: bool = False,
) -> DataFrame:
    """Stream facility metrics in per-partition arrival order, dropping late events.

    Windows stay open until the slowest partition catches up or the input is marked ``finished``.
    A run without ``output`` cannot be resumed, so its input is treated as finished.
    """
    output_path = output or new_run_path(spark, "arrival-order-metrics")
    job = ArrivalOrderMetrics(spark, output_path, partitions)
    finish(job.start(stream_events(spark, data_dir), every))
    if finished or not output:
        job.close_out()
    write_report(spark, output_path, job.progress().rows)
    return job.read().drop("key")


FACILITY_METRICS_DROP_LATE_SQL = f"""{EVENTS_CTE}, {_ARRIVALS}
SELECT facility_id, facility_type, region, slot AS window_start, window_end, {MEASURES}
FROM arrivals WHERE (watermark IS NULL OR watermark < window_end) AND {WINDOW_CLOSED_PREDICATE} GROUP BY ALL"""


def scheduled_run_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Run enrichment and metrics once per arrival date and reconcile row counts for each run."""
    history = read_events(spark, data_dir)
    partitions = partitions or history.select("source_partition").distinct().count()
    runs = ScheduledRuns(
        spark, output or new_run_path(spark, "scheduled-runs"), partitions
    )
    runs.replay(stream_events(spark, data_dir), history)
    return runs.ledger()


SCHEDULED_RUN_LEDGER_SQL = f"""{EVENTS_CTE},
landed AS (
    SELECT source_partition, rowtime, {REQUIRED_FIELDS_PREDICATE} AS is_kept,
           time_bucket(INTERVAL 5 MINUTE, rowtime) + INTERVAL 5 MINUTE AS window_end,
           (max(rowtime) OVER so_far)::DATE AS run_day,
           max(rowtime) FILTER ({REQUIRED_FIELDS_PREDICATE}) OVER so_far - INTERVAL 30 SECOND AS watermark
    FROM events WINDOW so_far AS (PARTITION BY source_partition ORDER BY source_offset)),
runs AS (
    SELECT run_day, count(*) AS landed_rows, count(*) FILTER (NOT is_kept) AS gated_rows,
           count(*) FILTER (is_kept AND window_end <= watermark) AS late_rows
    FROM landed GROUP BY run_day),
clocks AS (
    SELECT r.run_day, max(watermark) FILTER (l.run_day <= r.run_day) AS watermark
    FROM runs r, landed l GROUP BY r.run_day, source_partition),
closings AS (
    SELECT run_day, CASE WHEN count(watermark) = count(*) THEN min(watermark) END AS closed_until
    FROM clocks GROUP BY run_day),
balances AS (
    SELECT c.run_day, closed_until, count(window_end) AS on_time,
           count(*) FILTER (window_end <= closed_until) AS written
    FROM closings c LEFT JOIN (FROM landed WHERE is_kept AND window_end > watermark) l
        ON l.run_day <= c.run_day
    GROUP BY ALL)
SELECT runs.*, written - lag(written, 1, 0) OVER (ORDER BY run_day) AS written_events,
       on_time - written AS open_events, closed_until
FROM runs JOIN balances USING (run_day)"""


def facility_metrics_business_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics by business time (event time) rather than arrival time."""
    events = with_business_time(enrich(read_events(spark, data_dir)))
    return facility_metrics(events, "business_time")


FACILITY_METRICS_BUSINESS_TIME_SQL = f"""{EVENTS_CTE}, {_DATED}
SELECT facility_id AS key, facility_id, facility_type, region, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, {MEASURES}
FROM dated GROUP BY ALL"""


def business_time_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    partitions: int | None = None,
    finished: bool = False,
) -> DataFrame:
    """Stream business-time metrics, using the stored events' p99 latency as the watermark delay.

    Windows stay open until the slowest partition catches up or the input is marked ``finished``.
    A run without ``output`` cannot be resumed, so its input is treated as finished.
    """
    output_path = output or new_run_path(spark, "business-time-metrics")
    job = BusinessTimeMetrics.sized_to(
        drop_incomplete_events(read_events(spark, data_dir)), output_path, partitions
    )
    finish(job.start(stream_events(spark, data_dir), every))
    if finished or not output:
        job.close_out()
    delay_seconds = job.wait // SECOND
    write_report(
        spark, output_path, {"delay_seconds": delay_seconds, **job.progress().rows}
    )
    return (
        job.read()
        .drop("key")
        .withColumn("delay_seconds", F.lit(delay_seconds).cast("bigint"))
    )


BUSINESS_TIME_METRICS_STREAM_SQL = f"""{EVENTS_CTE}, {_CAPPED},
covered AS (
    SELECT seconds, count(*) OVER (ORDER BY seconds) AS reached, count(*) OVER () AS everything
    FROM (SELECT (epoch_ms(rowtime) - epoch_ms(happened) + 999) // 1000 AS seconds FROM capped)),
on_time AS (
    SELECT * FROM (
        SELECT *, (SELECT min(seconds) FROM covered WHERE 100 * reached >= 99 * everything)
                      AS delay_seconds
        FROM capped)
    WHERE rowtime < window_end + to_seconds(delay_seconds))
SELECT facility_id, facility_type, region, window_end - INTERVAL 5 MINUTE AS window_start,
       window_end, {MEASURES}, delay_seconds
FROM on_time WHERE window_end + to_seconds(delay_seconds) <= (SELECT max(happened) FROM on_time)
GROUP BY ALL"""


def late_correction_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each day's arrivals into business-time metrics, correcting earlier windows."""
    table = CorrectedMetrics(spark, output or new_run_path(spark, "corrected-metrics"))
    table.load(enrich(read_events(spark, data_dir), RECORD_ID))
    return table.read()


LATE_CORRECTION_UPSERT_SQL = f"""{EVENTS_CTE}, {_DATED}
SELECT facility_id, facility_type, region, window_start, {MEASURES},
       count(DISTINCT rowtime::DATE)::INT AS load_count, max(rowtime::DATE) AS last_load_day
FROM dated GROUP BY ALL"""
