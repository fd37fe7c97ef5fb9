"""Enriched event, metrics and feature tables, bucketed by facility key."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.features import compute_metrics_and_features
from waybill.session import run_in_parallel
from waybill.sinks.layout import (
    EVENT_BUCKETS,
    WINDOW_BUCKETS,
    read_bucketed,
    write_bucketed,
)
from waybill.sinks.tables import get_latest_version_path, next_version

BUCKETS = {
    "enriched_events": EVENT_BUCKETS,
    "facility_metrics": WINDOW_BUCKETS,
    "ml_features": WINDOW_BUCKETS,
}


def write_keyed_tables(enriched_df: DataFrame, path: str) -> None:
    """Write a new version of all three tables, including windows that are still open.

    The source is scanned once. Window aggregations read only the columns they need from the
    stored events.
    """
    spark = enriched_df.sparkSession
    with next_version(spark, path) as version_path:

        def write_table(df: DataFrame, name: str) -> None:
            write_bucketed(df, f"{version_path}/{name}", BUCKETS[name])

        write_table(enriched_df, "enriched_events")
        stored_df = read_bucketed(
            spark, f"{version_path}/enriched_events", enriched_df.schema.toDDL()
        )
        metrics_df, features_df = compute_metrics_and_features(stored_df)
        run_in_parallel(
            spark,
            lambda: write_table(metrics_df, "facility_metrics"),
            lambda: write_table(features_df, "ml_features"),
        )


def get_key_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count, distinct bucket count and lowest bucket for each table and key."""
    path = get_latest_version_path(spark, path)
    table_dfs = (
        read_bucketed(spark, f"{path}/{name}", "key string").withColumn(
            "table_name", F.lit(name)
        )
        for name in BUCKETS
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("bucket").cast("int").alias("buckets_used"),
            F.min("bucket").alias("bucket"),
        )
    )
