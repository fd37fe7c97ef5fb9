"""Multi-job pipelines and their output tables and topics."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch.keyed_tables import get_key_distribution, write_keyed_tables
from waybill.operators.enrich import enrich
from waybill.operators.messages import order_format
from waybill.operators.metrics import facility_metrics
from waybill.operators.validation import compute_dead_letter_queue_depth
from waybill.plans import _sql
from waybill.plans._sql import WINDOW_CLOSED_PREDICATE, METRICS, EVENTS_CTE
from waybill.schema import FACILITY, RECORD_ID
from waybill.session import new_run_path
from waybill.sinks.layout import EVENT_BUCKETS, WINDOW_BUCKETS
from waybill.sinks.reports import write_report
from waybill.sources.tables import read_events, read_table, stream_events, stream_table
from waybill.sources.topics import FolderTopic
from waybill.streaming.broker import (
    INCOMPLETE_EVENT_REASON,
    TopicFlow,
    decode_messages_strict,
)
from waybill.streaming.flow import FulfillmentFlow, reconcile
from waybill.streaming.runtime import finish, run_in_stages
from waybill.streaming.warehouse import ENRICHED_EVENTS, Warehouse

_IS_DEAD_LETTER = """
    e.facility_type IS NULL OR e.region IS NULL OR customer_id IS NULL OR item_count IS NULL
    OR order_value IS NULL OR event_timestamp IS NULL"""


def fulfillment_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Run enrichment, metrics, features and the warehouse load; reconcile outputs per facility."""
    flow = FulfillmentFlow(spark, output or new_run_path(spark, "end-to-end"), every)
    flow.run(stream_events(spark, data_dir))
    return reconcile(flow.enriched(), flow.metrics(), flow.features())


FULFILLMENT_END_TO_END_SQL = f"""{EVENTS_CTE},
metrics AS (
    SELECT facility_id, count(*) AS metric_rows, sum(total_orders) AS metric_events,
           sum(sla_breach_count) AS sla_breaches
    FROM ({METRICS}) WHERE {WINDOW_CLOSED_PREDICATE} GROUP BY ALL),
features AS (
    SELECT facility_id, count(*) AS feature_rows, sum(rolling_order_volume) AS feature_events,
           count(*) FILTER (sla_breach_flag) AS flagged_windows
    FROM ({_sql.features()}) WHERE {WINDOW_CLOSED_PREDICATE} GROUP BY ALL)
SELECT facility_id, coalesce(COLUMNS(* EXCLUDE (facility_id)), 0)::BIGINT
FROM (SELECT facility_id, count(*) AS enriched_rows FROM kept GROUP BY ALL)
LEFT JOIN metrics USING (facility_id) LEFT JOIN features USING (facility_id)"""


def broker_topic_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    schemas: Mapping[int, str] | None = None,
) -> DataFrame:
    """Run the three core jobs from topic to topic and reconcile the decoded outputs per facility.

    The topics are backed by directories, so no broker is required. ``TopicFlow`` also accepts Kafka
    topics. ``schemas`` maps schema IDs to the order topic's Avro schemas, oldest first. The run
    report counts enriched, incomplete (``gated``) and unreadable messages.
    """
    output = output or new_run_path(spark, "topics")
    enriched_topic = FolderTopic(f"{output}/enriched-events", EVENT_BUCKETS)
    metrics_topic = FolderTopic(f"{output}/facility-metrics", WINDOW_BUCKETS)
    features_topic = FolderTopic(f"{output}/ml-features", WINDOW_BUCKETS)
    dead_letter_topic = FolderTopic(f"{output}/dead-letters", WINDOW_BUCKETS)
    topics = (enriched_topic, metrics_topic, features_topic, dead_letter_topic)
    flow = TopicFlow(spark, *topics, f"{output}/offsets", every, order_format(schemas))
    flow.run(stream_table(spark, data_dir, "order_messages"))
    is_incomplete = F.col("reason") == INCOMPLETE_EVENT_REASON
    rejected_counts_df = decode_messages_strict(
        dead_letter_topic.read(spark), flow.dead_letter_format
    ).agg(
        F.count_if(is_incomplete).alias("gated"),
        F.count_if(~is_incomplete).alias("unreadable"),
    )
    write_report(
        spark,
        output,
        {
            "enriched": enriched_topic.read(spark).count(),
            **rejected_counts_df.first().asDict(),
        },
    )
    return reconcile(
        decode_messages_strict(enriched_topic.read(spark), flow.enriched_format),
        decode_messages_strict(metrics_topic.read(spark), flow.metric_format),
        decode_messages_strict(features_topic.read(spark), flow.feature_format),
    )


def warehouse_sink_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream enriched events and metrics into the warehouse and return daily load counts."""
    warehouse = Warehouse(spark, output or new_run_path(spark, "warehouse"))
    enriched_df = enrich(stream_events(spark, data_dir))
    run_in_stages(
        [
            lambda: warehouse.start_event_load(enriched_df, every),
            lambda: warehouse.start_metric_load(facility_metrics(enriched_df), every),
        ]
    )
    return warehouse.load_report()


WAREHOUSE_SINK_JOB_SQL = f"""{EVENTS_CTE}
SELECT 'enriched_events' AS table_name, rowtime::DATE AS event_day, count(*) AS row_count,
       count(DISTINCT facility_id) AS facility_count, count(*) AS event_count
FROM kept GROUP BY event_day
UNION ALL
SELECT 'facility_metrics', window_start::DATE AS event_day, count(*), count(DISTINCT facility_id),
       sum(total_orders)::BIGINT
FROM ({METRICS}) WHERE {WINDOW_CLOSED_PREDICATE} GROUP BY event_day"""


def warehouse_compaction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse in hourly batches, compact completed days and return daily statistics.

    The oldest load is replayed after compaction to show that appends remain idempotent.
    """
    warehouse = Warehouse(spark, output or new_run_path(spark, "warehouse"))
    finish(warehouse.start_hourly_event_load(enrich(stream_events(spark, data_dir))))
    warehouse.compact()
    table = warehouse.table(ENRICHED_EVENTS)
    for oldest_load in sorted(table.loads())[:1]:
        table.append(table.read([oldest_load]), oldest_load)
    daily_counts_df = (
        table.read()
        .groupBy("event_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("item_count").alias("item_total"),
        )
    )
    file_stats_df = table.file_report()
    columns = [
        *file_stats_df.columns[:3],
        *daily_counts_df.columns[1:],
        *file_stats_df.columns[3:],
    ]
    return file_stats_df.join(daily_counts_df, "event_day").select(columns)


def dead_letter_depth(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Load the warehouse, route invalid rows to a dead-letter queue and report its depth over time."""
    return compute_dead_letter_queue_depth(
        _build_validated_warehouse(spark, data_dir, output, every).dead_letters.read()
    )


DEAD_LETTER_DEPTH_SQL = f"""{EVENTS_CTE}
SELECT slot AS window_start, count(*) AS new_letters,
       (sum(count(*)) OVER (ORDER BY slot))::BIGINT AS depth, depth > 100 AS alert
FROM kept e WHERE {_IS_DEAD_LETTER} GROUP BY slot"""


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair dead letters from the facility lookup and replay the valid ones into the warehouse."""
    warehouse = _build_validated_warehouse(spark, data_dir, output)
    dead_letters_df = warehouse.replay_dead_letters(
        read_table(spark, data_dir, "facilities")
    )
    return dead_letters_df.select(*RECORD_ID, "order_id", *FACILITY, "status")


DEAD_LETTER_REPLAY_SQL = f"""{EVENTS_CTE},
repaired AS (
    SELECT e.* REPLACE (coalesce(e.facility_type, f.facility_type) AS facility_type,
                        coalesce(e.region, f.region) AS region)
    FROM records e LEFT JOIN facilities f ON e.facility_id = f.facility_id
    WHERE {_IS_DEAD_LETTER})
SELECT source_partition, source_offset, order_id, facility_id, facility_type, region,
       CASE WHEN {_IS_DEAD_LETTER} THEN 'parked' ELSE 'replayed' END AS status
FROM repaired e"""


def keyed_bucket_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write enriched events, metrics and features bucketed by key; return the key distribution."""
    output = output or new_run_path(spark, "buckets")
    write_keyed_tables(enrich(read_events(spark, data_dir)), output)
    return get_key_distribution(spark, output)


def _build_validated_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    every: timedelta | None = None,
) -> Warehouse:
    warehouse = Warehouse(spark, output or new_run_path(spark, "checked-warehouse"))
    finish(
        warehouse.start_checked_load(
            enrich(stream_events(spark, data_dir), RECORD_ID), every
        )
    )
    return warehouse
