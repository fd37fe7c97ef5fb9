"""The three core jobs (enrichment, metrics and features) and their bucketed output tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import WATERMARK_DELAY
from waybill.operators.enrich import enrich, get_enriched_schema
from waybill.operators.features import compute_rolling_features
from waybill.operators.metrics import facility_metrics
from waybill.schema import ASSIGNED, FEATURE_SCHEMA, METRIC_SCHEMA
from waybill.sinks.layout import (
    EVENT_BUCKETS,
    WINDOW_BUCKETS,
    read_bucketed,
    stream_bucketed,
    with_bucket,
)
from waybill.streaming.runtime import append_stream


def append_bucketed(
    df: DataFrame,
    path: str,
    num_buckets: int = WINDOW_BUCKETS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream to a table hash-partitioned by ``key`` into ``num_buckets`` buckets."""
    return append_stream(with_bucket(df, num_buckets), path, ["bucket"], every)


def start_enrichment(
    events_df: DataFrame,
    path: str,
    passthrough_cols: Sequence[str] = (),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Validate and enrich a stream of order events. The query is stateless and needs no shuffle."""
    return append_bucketed(
        enrich(events_df, passthrough_cols), path, EVENT_BUCKETS, every
    )


def start_metrics(
    enriched_df: DataFrame,
    path: str,
    watermark_delay: timedelta = WATERMARK_DELAY,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each facility's five-minute metrics once, when the window closes."""
    return append_bucketed(
        facility_metrics(enriched_df, wait=watermark_delay), path, every=every
    )


def start_features(
    enriched_df: DataFrame,
    path: str,
    watermark_delay: timedelta = WATERMARK_DELAY,
    breach_from: str = ASSIGNED,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each facility's rolling features once, when the window closes."""
    features_df = compute_rolling_features(
        enriched_df, breach_from=breach_from, wait=watermark_delay
    )
    return append_bucketed(features_df, path, every=every)


def stream_enriched(
    spark: SparkSession, path: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Stream the enrichment job's output."""
    return stream_bucketed(spark, path, get_enriched_schema(passthrough_cols))


def stream_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Stream the metrics job's output."""
    return stream_bucketed(spark, path, METRIC_SCHEMA)


def read_enriched(
    spark: SparkSession, path: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the enrichment job's committed output."""
    return read_bucketed(spark, path, get_enriched_schema(passthrough_cols)).drop(
        "bucket"
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics job's committed output."""
    return read_bucketed(spark, path, METRIC_SCHEMA).drop("bucket")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the features job's committed output."""
    return read_bucketed(spark, path, FEATURE_SCHEMA).drop("bucket")
