"""Event ingestion and publishing: topic messages, JSON payloads, schema evolution and validation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch import intake
from waybill.operators.compatibility import check_compatibility
from waybill.operators.enrich import fill_defaults
from waybill.operators.messages import decode_messages, order_format
from waybill.plans._sql import EVENT_FIELDS_V1
from waybill.schema import EVENT_COLUMNS, RECORD_ID
from waybill.session import new_run_path
from waybill.sources.tables import (
    read_schema_definitions,
    read_event_versions,
    read_events,
    read_table,
    stream_table,
)
from waybill.streaming import routing
from waybill.streaming.runtime import finish


def topic_message_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream framed Avro messages into event and dead-letter tables and return their union."""
    output = output or new_run_path(spark, "message-ingest")
    messages_df = stream_table(spark, data_dir, "order_messages")
    finish(routing.start_message_ingest(messages_df, output, every))
    return (
        routing.read_decoded_events(spark, output)
        .withColumn("status", F.lit("ok"))
        .unionByName(routing.read_dead_letters(spark, output), allowMissingColumns=True)
        .select(*RECORD_ID, "rowtime", "status", "schema_version", *EVENT_COLUMNS)
    )


def partner_message_decode(
    spark: SparkSession, data_dir: str, subject: str = "order-topic"
) -> DataFrame:
    """Decode partner messages using the schemas submitted under ``subject``."""
    message_format = order_format(read_schema_definitions(spark, data_dir, subject))
    decoded_df = decode_messages(
        read_table(spark, data_dir, "partner_messages"), message_format
    )
    schema_id = F.element_at(
        F.lit(list(message_format.versions)), F.col("schema_version")
    )
    return decoded_df.withColumn("schema_id", schema_id.cast("bigint")).drop(
        "message_key", "message_value", "schema_version"
    )


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each schema's compatibility with its subject's prior versions; list breaking fields."""
    return check_compatibility(read_table(spark, data_dir, "schema_history"))


def order_event_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish stored events to an outbox as keyed messages, quarantining schema violations."""
    output = output or new_run_path(spark, "publish")
    intake.publish_events(read_events(spark, data_dir), output)
    return intake.read_outbox(spark, output).select(
        *RECORD_ID,
        F.hex("message_key").alias("key_hex"),
        F.hex("message_value").alias("value_hex"),
    )


def json_payload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse JSON payloads into typed event and quarantine tables; return each payload's status."""
    output = output or new_run_path(spark, "payload-ingest")
    intake.ingest_payloads(read_table(spark, data_dir, "order_payloads"), output)
    return (
        intake.read_payload_events(spark, output)
        .withColumn("status", F.lit("ok"))
        .unionByName(
            intake.read_quarantined_payloads(spark, output), allowMissingColumns=True
        )
        .select("payload_id", "status", "violations", *EVENT_COLUMNS)
    )


def contract_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split events into valid and rejected tables and return the rejected rows with violations."""
    output = output or new_run_path(spark, "schema-check")
    intake.quarantine_events(read_events(spark, data_dir), output)
    return intake.read_rejected_events(spark, output).select(
        *RECORD_ID, "order_id", "facility_id", "violations", "violation_count"
    )


CONTRACT_CHECK_SQL = """
WITH checked AS (
    SELECT *, list_filter([
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN facility_id IS NULL THEN 'facility_id' END,
        CASE WHEN coalesce(facility_type, '')
            NOT IN ('WAREHOUSE', 'FULFILLMENT_CENTER', 'DARK_KITCHEN') THEN 'facility_type' END,
        CASE WHEN region IS NULL THEN 'region' END,
        CASE WHEN coalesce(order_state, '') NOT IN ('ORDER_CREATED', 'FACILITY_ASSIGNED',
            'PROCESSING', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED') THEN 'order_state' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN item_count IS NULL THEN 'item_count' END,
        CASE WHEN order_value IS NULL THEN 'order_value' END,
        CASE WHEN event_timestamp IS NULL THEN 'event_timestamp' END,
        CASE WHEN priority_tier NOT IN ('STANDARD', 'EXPRESS', 'PRIORITY') THEN 'priority_tier' END
    ], lambda name: name IS NOT NULL) AS failing
    FROM order_events)
SELECT source_partition, source_offset, order_id, facility_id,
       array_to_string(failing, ',') AS violations, len(failing)::INT AS violation_count
FROM checked WHERE len(failing) > 0"""


def schema_version_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union events from both schema versions, filling missing priority tiers with the default."""
    return fill_defaults(read_event_versions(spark, data_dir))


SCHEMA_VERSION_UNION_SQL = f"""
SELECT schema_version, {EVENT_FIELDS_V1}, coalesce(priority_tier, 'STANDARD') AS priority_tier,
       make_timestamp(epoch_us(rowtime)) AS rowtime, source_partition, source_offset
FROM (SELECT 1 AS schema_version, * FROM order_events_v1
      UNION ALL BY NAME SELECT 2 AS schema_version, * FROM order_events)"""
