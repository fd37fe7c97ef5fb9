"""Queries that filter, enrich, deduplicate and route events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import facilities
from waybill.operators.enrich import enrich
from waybill.plans._sql import (
    EVENT_FIELDS,
    EVENT_FIELDS_V1,
    EVENT_SORT_KEY,
    TERMINAL_PREDICATE,
    EVENTS_CTE,
)
from waybill.schema import FACILITY, RECORD_ID
from waybill.session import new_run_path
from waybill.sources.tables import read_events, read_table, stream_events
from waybill.streaming import core, routing
from waybill.streaming.orders import EventDeduplicator
from waybill.streaming.runtime import finish

_ENRICHED = f"""
    facility_id AS key, {EVENT_FIELDS_V1}, order_value > 200 AS is_high_value,
    {TERMINAL_PREDICATE} AS is_terminal, rowtime"""


def enrichment_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream events into the enriched table and return it without ``processing_time``."""
    output = output or new_run_path(spark, "enrichment")
    finish(core.start_enrichment(stream_events(spark, data_dir), output, every=every))
    return core.read_enriched(spark, output).drop("processing_time")


ENRICHMENT_JOB_SQL = f"{EVENTS_CTE} SELECT {_ENRICHED} FROM kept"


def enrichment_tier_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored events in batch, passing through the ``priority_tier`` column."""
    return enrich(read_events(spark, data_dir), ["priority_tier"]).drop(
        "processing_time"
    )


ENRICHMENT_TIER_PASSTHROUGH_SQL = f"""{EVENTS_CTE}
SELECT {_ENRICHED}, coalesce(priority_tier, 'STANDARD') AS priority_tier FROM kept"""


def attach_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each event's facility type and region, flagging mismatches with the event's values."""
    joined_df = facilities.attach_facility(
        read_events(spark, data_dir), read_table(spark, data_dir, "facilities")
    )
    return joined_df.select(*RECORD_ID, "order_id", *FACILITY, "lookup_result")


ATTACH_FACILITY_SQL = """
SELECT source_partition, source_offset, order_id, e.facility_id, f.facility_type, f.region,
       CASE WHEN f.facility_id IS NULL THEN 'unknown'
            WHEN e.facility_type = f.facility_type AND e.region = f.region THEN 'same'
            ELSE 'differs' END AS lookup_result
FROM order_events e LEFT JOIN facilities f ON e.facility_id = f.facility_id"""


def event_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream valid events, dropping duplicates and producer resends that would inflate metrics."""
    job = EventDeduplicator(spark, output or new_run_path(spark, "deduplication"))
    finish(job.start(stream_events(spark, data_dir), every))
    return job.read()


EVENT_DEDUP_STREAM_SQL = f"""{EVENTS_CTE}
SELECT source_partition, source_offset, rowtime, {EVENT_FIELDS} FROM records
QUALIFY coalesce(
    lag(rowtime) OVER (PARTITION BY {EVENT_FIELDS} ORDER BY {EVENT_SORT_KEY})
        < rowtime - INTERVAL 1 HOUR, true)"""


def high_value_routing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Route enriched events to the priority or normal lane and count them by lane and facility."""
    output = output or new_run_path(spark, "lanes")
    finish(
        routing.start_priority_routing(
            enrich(stream_events(spark, data_dir)), output, every
        )
    )
    return routing.count_by_lane(spark, output)


HIGH_VALUE_ROUTING_SQL = f"""{EVENTS_CTE}
SELECT CASE WHEN order_value > 200 THEN 'priority' ELSE 'normal' END AS lane, facility_id,
       count(*) AS event_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER ({TERMINAL_PREDICATE}) AS terminal_events
FROM kept GROUP BY ALL"""
