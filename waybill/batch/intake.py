"""Validate incoming rows against the event schema and quarantine failures with their violations.

Each run writes a new version of its tables. Invalid rows never fail a job and are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.messages import encode_messages
from waybill.operators.payloads import parse_payloads
from waybill.operators.validation import validate_events
from waybill.schema import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    PAYLOAD_SCHEMA,
    RECORD_ID,
    RECORD_ID_SCHEMA,
    to_ddl,
)
from waybill.sinks.layout import EVENT_BUCKETS, read_route, with_bucket, write_routed
from waybill.sinks.tables import get_latest_version_path, next_version

REJECTED_SCHEMA = f"{EVENT_SCHEMA}, violations string, violation_count int"
OUTBOX_SCHEMA = f"{RECORD_ID_SCHEMA}, message_key binary, message_value binary"
# Explode duplicates in blocks of this size to limit the array size in any single row.
_COPIES_PER_BLOCK = 1 << 20


def ingest_payloads(payloads_df: DataFrame, path: str) -> None:
    """Parse JSON payloads into typed event and quarantine tables, in one pass and one commit."""
    is_valid = F.col("status") == "ok"
    routed_df = parse_payloads(payloads_df).withColumns(
        {
            "route": F.when(is_valid, "events").otherwise("quarantine"),
            "rowtime": F.when(is_valid, F.col("received_at")),
            **{
                name: F.when(~is_valid, F.col(name))
                for name in ("received_at", "payload")
            },
        }
    )
    with next_version(payloads_df.sparkSession, path) as version_path:
        write_routed(routed_df, version_path)


def read_payload_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events parsed from valid payloads, with the receive time as ``rowtime``."""
    schema = f"payload_id bigint, {to_ddl(EVENT_FIELDS)}, rowtime timestamp"
    return read_route(spark, get_latest_version_path(spark, path), "events", schema)


def read_quarantined_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw quarantined payloads with their ``status`` and ``violations``."""
    schema = f"{PAYLOAD_SCHEMA}, status string, violations string"
    return read_route(spark, get_latest_version_path(spark, path), "quarantine", schema)


def quarantine_events(events_df: DataFrame, path: str) -> None:
    """Split typed events into a valid and a rejected table, in one pass and one commit."""
    with next_version(events_df.sparkSession, path) as version_path:
        write_routed(validate_events(events_df), version_path)


def read_valid_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events that passed schema validation, with defaults applied."""
    return read_route(
        spark, get_latest_version_path(spark, path), "valid", EVENT_SCHEMA
    )


def read_rejected_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events that failed schema validation, with all columns and their ``violations``."""
    return read_route(
        spark, get_latest_version_path(spark, path), "rejected", REJECTED_SCHEMA
    )


def publish_events(events_df: DataFrame, path: str) -> None:
    """Write valid records to an outbox as deduplicated, keyed messages and quarantine the rest.

    The input is scanned once, and each record's occurrence count is stored in ``copies``.
    """
    validated_df = validate_events(events_df)
    is_valid = F.col("route") == "valid"
    rejected_struct = F.struct(*validated_df.drop("route", *RECORD_ID).columns)
    records_df = encode_messages(validated_df, wanted=is_valid).select(
        *RECORD_ID,
        "message_key",
        "message_value",
        F.when(is_valid, "outbox").otherwise("refused").alias("route"),
        F.when(~is_valid, rejected_struct).alias("refusal"),
    )
    records_df = records_df.groupBy(records_df.columns).agg(
        F.count("*").alias("copies")
    )
    records_df = records_df.select("*", "refusal.*").drop("refusal")
    with next_version(events_df.sparkSession, path) as version_path:
        write_routed(
            with_bucket(records_df, EVENT_BUCKETS, "message_key"),
            version_path,
            "bucket",
        )


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages pending replay, each with the ``bucket`` of its key."""
    return read_route(
        spark,
        get_latest_version_path(spark, path),
        "outbox",
        f"{OUTBOX_SCHEMA}, bucket int",
    )


def read_unpublishable_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the unpublishable rows with all columns and ``violations``, restoring duplicates."""
    schema = f"{REJECTED_SCHEMA}, copies bigint"
    records_df = read_route(
        spark, get_latest_version_path(spark, path), "refused", schema
    )
    remaining_copies = F.explode(
        F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BLOCK))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(_COPIES_PER_BLOCK)))
    )
    return (
        records_df.withColumn("copies", remaining_copies)
        .withColumn("copies", copy_index)
        .drop("copies")
    )
