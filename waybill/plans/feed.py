"""Data quality and monitoring queries for the raw feed and the facilities that produce it."""

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import facilities, feed_health
from waybill.plans._sql import EVENT_FIELDS, REQUIRED_FIELDS_PREDICATE, EVENTS_CTE
from waybill.sources.tables import read_event_versions, read_events, read_table


def data_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and silently dropped incomplete events per day and facility."""
    return feed_health.compute_daily_quality(read_events(spark, data_dir))


DATA_QUALITY_DAILY_SQL = f"""{EVENTS_CTE}
SELECT rowtime::DATE AS event_day, facility_id, count(*) AS landed_rows,
       count(*) - count(DISTINCT (source_partition, source_offset)) AS repeated_rows,
       count(DISTINCT (source_partition, source_offset)) - count(DISTINCT ({EVENT_FIELDS}))
           AS resent_records,
       count(*) - count(order_id) AS null_order_ids,
       count(*) - count(order_state) AS null_order_states,
       count(*) FILTER (NOT ({REQUIRED_FIELDS_PREDICATE})) AS dropped_rows, dropped_rows / landed_rows AS drop_rate
FROM events GROUP BY event_day, facility_id"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic partition skew and count facility keys that span multiple partitions."""
    return feed_health.partition_balance(read_events(spark, data_dir))


PARTITION_BALANCE_SQL = """
WITH keys AS (
    SELECT source_partition, facility_id, count(DISTINCT source_offset) AS size
    FROM order_events GROUP BY ALL)
SELECT source_partition, sum(size)::BIGINT AS record_count,
       sum(size) / (SELECT sum(size) FROM keys) AS record_share,
       coalesce(max(size) FILTER (facility_id IS NULL), 0) AS keyless_records,
       count(facility_id) AS key_count,
       count(*) FILTER (
           facility_id IN (SELECT facility_id FROM keys GROUP BY 1 HAVING count(*) > 1)
       ) AS split_keys,
       first(facility_id ORDER BY size DESC, facility_id) FILTER (facility_id IS NOT NULL)
           AS top_key,
       coalesce(max(size) FILTER (facility_id IS NOT NULL), 0) AS top_key_records
FROM keys GROUP BY source_partition"""


def tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per priority tier across both schema versions."""
    return feed_health.tier_mix(read_event_versions(spark, data_dir))


TIER_MIX_SQL = """
SELECT coalesce(sent, 'STANDARD') AS priority_tier, count(*) AS event_count,
       count(*) - count(sent) AS defaulted_events, count(*) / sum(count(*)) OVER () AS event_share
FROM (SELECT priority_tier AS sent FROM order_events UNION ALL SELECT NULL FROM order_events_v1)
GROUP BY 1"""


def schema_adoption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema version usage per facility to show when old versions can be retired."""
    return feed_health.compute_schema_adoption(
        read_table(spark, data_dir, "order_messages")
    )


SCHEMA_ADOPTION_DAILY_SQL = """
WITH versions AS (
    SELECT make_timestamp(epoch_us(rowtime))::DATE AS event_day,
           try(decode(message_key)) AS facility_id,
           CASE left(hex(message_value), 10) WHEN '0000001005' THEN 1 WHEN '0000001006' THEN 2 END
               AS schema_version,
           count(*) AS message_count
    FROM order_messages GROUP BY ALL)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY event_day, facility_id) AS share
FROM versions"""


def facility_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each facility's type and region from its events."""
    return facilities.build_attribute_history(read_events(spark, data_dir))


FACILITY_ATTRIBUTE_HISTORY_SQL = f"""{EVENTS_CTE},
days AS (
    SELECT facility_id, facility_type, region, rowtime::DATE AS day FROM events
    WHERE facility_id IS NOT NULL AND facility_type IS NOT NULL AND region IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY facility_id, day
                               ORDER BY count(*) DESC, facility_type, region) = 1),
changes AS (
    SELECT * FROM days WINDOW by_day AS (PARTITION BY facility_id ORDER BY day)
    QUALIFY lag(facility_type) OVER by_day IS DISTINCT FROM facility_type
         OR lag(region) OVER by_day IS DISTINCT FROM region)
SELECT facility_id, facility_type, region, day AS valid_from,
       lead(day) OVER (PARTITION BY facility_id ORDER BY day) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes"""


def facility_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 minutes without events for each facility in the lookup table."""
    facilities_df = read_table(spark, data_dir, "facilities")
    return facilities.find_activity_gaps(read_events(spark, data_dir), facilities_df)


FACILITY_SILENCES_SQL = f"""{EVENTS_CTE},
times AS (
    SELECT facility_id, rowtime FROM events JOIN facilities USING (facility_id)
    UNION SELECT facility_id, (SELECT min(rowtime) FROM events) FROM facilities
    UNION SELECT facility_id, (SELECT max(rowtime) FROM events) FROM facilities)
SELECT facility_id, lag(rowtime) OVER (PARTITION BY facility_id ORDER BY rowtime) AS silent_from,
       rowtime AS silent_until, epoch_ms(rowtime) - epoch_ms(silent_from) AS silence_ms
FROM times QUALIFY silence_ms >= 1800000"""
