"""Jobs that route one stream to multiple tables.

The tables are partition directories under one root. They are written in a single pass and committed
atomically, so each row is in exactly one table regardless of when the job stops.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.enrich import get_enriched_schema
from waybill.operators.messages import decode_messages
from waybill.schema import EVENT_SCHEMA, MESSAGE_SCHEMA
from waybill.sinks.layout import read_route
from waybill.streaming.runtime import append_stream

LANES = PRIORITY_LANE, NORMAL_LANE = ("priority", "normal")


def start_priority_routing(
    enriched: DataFrame, path: str, every: timedelta | None = None
) -> StreamingQuery:
    """Route high-value order events to the priority lane and all others to the normal lane."""
    lane = F.when(F.col("is_high_value"), PRIORITY_LANE).otherwise(NORMAL_LANE)
    return append_stream(enriched.withColumn("route", lane), path, ["route"], every)


def read_lane(spark: SparkSession, path: str, lane: str) -> DataFrame:
    """Read the enriched events routed to ``lane``."""
    return read_route(spark, path, lane, get_enriched_schema())


def count_by_lane(spark: SparkSession, path: str) -> DataFrame:
    """Count events, distinct orders and terminal events per lane and facility."""
    priority, normal = (
        read_lane(spark, path, lane).withColumn("lane", F.lit(lane)) for lane in LANES
    )
    return (
        priority.unionByName(normal)
        .groupBy("lane", "facility_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_if("is_terminal").alias("terminal_events"),
        )
    )


def start_message_ingest(
    messages: DataFrame, path: str, every: timedelta | None = None
) -> StreamingQuery:
    """Decode topic messages into an event table, sending failures intact to a dead-letter table."""
    is_ok = F.col("status") == "ok"
    routed = decode_messages(messages).withColumns(
        {
            "route": F.when(is_ok, "events").otherwise("dead_letters"),
            **{
                name: F.when(~is_ok, F.col(name))
                for name in ("message_key", "message_value")
            },
        }
    )
    return append_stream(routed, path, ["route"], every)


def read_decoded_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the decoded events, with the ``schema_version`` of each source message."""
    return read_route(spark, path, "events", f"{EVENT_SCHEMA}, schema_version int")


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages that failed to decode, with the failure reason in ``status``."""
    return read_route(spark, path, "dead_letters", f"{MESSAGE_SCHEMA}, status string")
