"""Data quality metrics for the raw feed: missing fields, duplicates and data distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import arrival_order_struct, tier_or_default
from waybill.functions.times import utc_day
from waybill.functions.totals import share_of_total, sum_if
from waybill.operators.enrich import has_required_fields
from waybill.operators.messages import schema_version
from waybill.operators.resends import build_arrival_timeline
from waybill.operators.timeline import running_last
from waybill.schema import RECORD_ID


def compute_daily_quality(events: DataFrame) -> DataFrame:
    """Count duplicate rows, resent events and rows missing required fields per day and facility."""
    arrivals = (
        build_arrival_timeline(events)
        .with_earlier(before=running_last(arrival_order_struct()))
        .rows
    )
    is_new_record = ~F.col("before").eqNullSafe(arrival_order_struct())
    was_sent_same_day = utc_day("before.rowtime") == utc_day("rowtime")
    return (
        arrivals.select("*", "event.*")
        .groupBy(utc_day("rowtime").alias("event_day"), "facility_id")
        .agg(
            F.sum("copies").alias("landed_rows"),
            (F.sum("copies") - F.count_if(is_new_record)).alias("repeated_rows"),
            F.count_if(is_new_record & was_sent_same_day).alias("resent_records"),
            sum_if(F.isnull("order_id"), "copies").alias("null_order_ids"),
            sum_if(F.isnull("order_state"), "copies").alias("null_order_states"),
            sum_if(~has_required_fields(), "copies").alias("dropped_rows"),
        )
        .withColumn("drop_rate", F.col("dropped_rows") / F.col("landed_rows"))
    )


def compute_schema_adoption(messages: DataFrame) -> DataFrame:
    """Compute each schema version's share of messages per UTC day and producing facility.

    Only keys and headers are read. An unparseable key or header gives a null facility or version.
    """
    facility_id = F.try_validate_utf8(F.col("message_key").cast("string"))
    facility_day_window = Window.partitionBy("event_day", "facility_id")
    return (
        messages.groupBy(
            utc_day("rowtime").alias("event_day"),
            facility_id.alias("facility_id"),
            schema_version().alias("schema_version"),
        )
        .agg(F.count("*").alias("message_count"))
        .withColumn(
            "share",
            F.col("message_count") / F.sum("message_count").over(facility_day_window),
        )
    )


def partition_balance(events: DataFrame) -> DataFrame:
    """Compute each topic partition's record share, top key and count of multi-partition keys."""
    has_key = F.isnotnull("facility_id")
    key_counts = (
        events.select(*RECORD_ID, "facility_id")
        .distinct()
        .groupBy("source_partition", "facility_id")
        .agg(F.count("*").alias("records"))
    )
    top_key = F.min(
        F.when(has_key, F.struct(-F.col("records"), "facility_id", "records"))
    )
    partition_stats = (
        key_counts.withColumn(
            "partitions", F.count("*").over(Window.partitionBy("facility_id"))
        )
        .groupBy("source_partition")
        .agg(
            F.sum("records").alias("record_count"),
            sum_if(~has_key, "records").alias("keyless_records"),
            F.count("facility_id").alias("key_count"),
            F.count_if(has_key & (F.col("partitions") > 1)).alias("split_keys"),
            top_key["facility_id"].alias("top_key"),
            F.zeroifnull(top_key["records"]).alias("top_key_records"),
        )
    )
    share = share_of_total(partition_stats, "record_count").alias("record_share")
    return partition_stats.select(
        *partition_stats.columns[:2], share, *partition_stats.columns[2:]
    )


def tier_mix(events: DataFrame) -> DataFrame:
    """Count events per priority tier, including how many fell back to the default tier."""
    raw_tier_counts = events.groupBy("priority_tier").agg(
        F.count("*").alias("event_count")
    )
    return (
        raw_tier_counts.groupBy(tier_or_default().alias("tier"))
        .agg(
            F.sum("event_count").alias("event_count"),
            sum_if(F.isnull("priority_tier"), "event_count").alias("defaulted_events"),
        )
        .withColumn("event_share", share_of_total(raw_tier_counts, "event_count"))
        .withColumnRenamed("tier", "priority_tier")
    )
