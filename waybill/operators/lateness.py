"""Event latency metrics and analysis of the late data that a watermark would drop."""

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import capped_business_time, latency_ms
from waybill.functions.times import (
    HOUR,
    WATERMARK_DELAY,
    to_millis,
    millis_between,
    shift_timestamp,
    utc_day,
    window_end,
    window_start,
)
from waybill.functions.totals import percentiles_ms
from waybill.operators.timeline import Timeline, running_max
from waybill.schema import RECORD_ID

CANDIDATE_DELAY_SECONDS = (0, 5, 30, 60, 300, 900, 3600)
PROCESSING_LATENCY_SCHEMA = (
    "facility_id string, event_count bigint, min_ms bigint, avg_ms double, p50_ms bigint, "
    "p95_ms bigint, p99_ms bigint, max_ms bigint, latest_ms bigint, last_processed_at timestamp"
)

_DIGIT_BITS = 16


def filter_valid_event_timestamps(events: DataFrame) -> DataFrame:
    """Keep events whose ``event_timestamp`` is non-null and non-negative."""
    return events.filter(F.col("event_timestamp") >= 0)


def compute_hourly_latency(events: DataFrame) -> DataFrame:
    """Summarize arrival latency per facility and hour. Clock skew is not corrected."""
    latency = latency_ms()
    return (
        filter_valid_event_timestamps(events)
        .groupBy("facility_id", window_start("rowtime", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.min(latency).alias("min_ms"),
            F.avg(latency).alias("avg_ms"),
            F.max(latency).alias("max_ms"),
            F.count_if(latency > 30_000).alias("over_30s"),
            F.count_if(latency < 0).alias("clock_ahead"),
        )
    )


def compute_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p95 and p99 arrival latency per UTC day and order state."""
    return (
        filter_valid_event_timestamps(events)
        .groupBy(utc_day("rowtime").alias("event_day"), "order_state")
        .agg(
            F.count("*").alias("event_count"),
            *percentiles_ms(latency_ms(), (50, 95, 99)),
        )
    )


def compute_processing_latency(enriched: DataFrame) -> DataFrame:
    """Summarize the latency from business time to enrichment over all of each facility's events.

    ``latest_ms`` is the latest event's latency. Streaming keeps one bounded sketch per facility.
    """
    latency = latency_ms("processing_time")
    return (
        filter_valid_event_timestamps(enriched)
        .groupBy("facility_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min(latency).alias("min_ms"),
            F.avg(latency).alias("avg_ms"),
            *percentiles_ms(latency, (50, 95, 99)),
            F.max(latency).alias("max_ms"),
            F.max_by(latency, F.struct("rowtime", latency)).alias("latest_ms"),
            F.max("processing_time").alias("last_processed_at"),
        )
    )


def misses_business_window(delay: timedelta) -> Column:
    """Check whether an event arrives at least ``delay`` after its business-time window ends."""
    return millis_between(window_end(capped_business_time()), "rowtime") >= to_millis(
        delay
    )


def compute_watermark_losses(
    events: DataFrame, delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count events that business-time windows would drop, per facility type and candidate delay."""
    losses = (
        F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.count("*").alias("event_count"),
            F.count_if(misses_business_window(timedelta(seconds=seconds))).alias(
                "late_events"
            ),
        )
        for seconds in delay_seconds
    )
    return (
        filter_valid_event_timestamps(events)
        .groupBy("facility_type")
        .agg(F.array(*losses).alias("losses"))
        .select("facility_type", F.inline("losses"))
        .withColumn("late_share", F.col("late_events") / F.col("event_count"))
    )


def compute_tail_latency(
    events: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> timedelta:
    """Compute the exact ``quantile`` of arrival latency, rounded up to whole seconds.

    Uses radix selection on 16-bit digits, so no pass collects more than 65,536 counts to the
    driver. A result under 18 hours takes a single pass.
    """
    seconds = F.ceil(millis_between(capped_business_time(), "rowtime") / 1000).alias(
        "seconds"
    )
    latencies = filter_valid_event_timestamps(events).select(seconds)
    max_digit = 2**_DIGIT_BITS - 1
    counts = _collect_digit_counts(latencies, F.least("seconds", F.lit(max_digit)))
    rank = math.ceil(quantile * sum(count for _, count in counts))
    result, _ = _find_digit_at_rank(counts, rank)
    if result < max_digit:
        return timedelta(seconds=result)
    result = 0
    for shift in (2 * _DIGIT_BITS, _DIGIT_BITS, 0):
        candidates = latencies.filter(
            F.shiftright("seconds", shift + _DIGIT_BITS) == result
        )
        counts = _collect_digit_counts(candidates, F.shiftright("seconds", shift))
        result, rank = _find_digit_at_rank(counts, rank)
    return timedelta(seconds=result)


def find_window_closing_offsets(
    events: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find the ``closing_offset`` per partition and ``window_end``, or null for open windows.

    This is the first offset whose ``rowtime`` is at least ``delay`` past the window's end, so the
    window's records at higher offsets are late. Every window with a record is included. The result
    grows with the time span rather than the event volume, and identifies late events without
    sorting them.
    """
    passed_until = window_start(shift_timestamp("rowtime", -delay)).alias(
        "passed_until"
    )
    candidate_offset = F.when(
        F.col("window_end") == F.col("passed_until"), F.col("first_offset")
    )
    descending_window = Window.partitionBy("source_partition").orderBy(
        F.desc("window_end")
    )
    return (
        events.groupBy(
            "source_partition", passed_until, window_end("rowtime").alias("own_end")
        )
        .agg(F.min("source_offset").alias("first_offset"))
        .withColumn("window_end", F.explode(F.array("passed_until", "own_end")))
        .withColumn("closing_offset", F.min(candidate_offset).over(descending_window))
        .select("source_partition", "window_end", "closing_offset")
        .distinct()
    )


def find_late_records(
    events: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find records that arrived after their five-minute window closed, and how late they were.

    A record's watermark is the maximum ``rowtime`` at lower offsets in its partition, minus
    ``delay``. Topic partitions are few and large, so each is split into offset ranges.
    """
    records = events.select(*RECORD_ID, "order_id", "facility_id", "rowtime")
    arrivals = Timeline.of(records, ["source_partition"], ["source_offset"])
    return (
        arrivals.with_earlier(newest=running_max(F.col("rowtime")))
        .rows.select(
            *records.columns,
            window_end("rowtime").alias("window_end"),
            shift_timestamp("newest", -delay).alias("watermark"),
        )
        .filter(F.col("window_end") <= F.col("watermark"))
        .distinct()
        .withColumn("late_by_ms", millis_between("window_end", "watermark"))
    )


def _collect_digit_counts(latencies: DataFrame, digit: Column) -> list[tuple[int, int]]:
    return sorted(latencies.groupBy(digit).count().collect())


def _find_digit_at_rank(counts: list[tuple[int, int]], rank: int) -> tuple[int, int]:
    """Return the digit of the value at ``rank`` and the value's rank within that digit's bucket."""
    for digit, count in counts:
        if rank <= count:
            return digit, rank
        rank -= count
    return 0, 0
