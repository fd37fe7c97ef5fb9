"""Batch and streaming readers for the input tables, using explicit schemas.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. Columns missing from
older files are read as null, so one schema covers every version of the event.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.schema import (
    EVENT_SCHEMA,
    FACILITY_SCHEMA,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    SCHEMA_HISTORY_SCHEMA,
)

SCHEMAS = {
    "order_events": EVENT_SCHEMA,
    "order_events_v1": EVENT_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "order_payloads": PAYLOAD_SCHEMA,
    "facilities": FACILITY_SCHEMA,
    "partner_messages": MESSAGE_SCHEMA,
    "schema_history": SCHEMA_HISTORY_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order events as a batch DataFrame."""
    return read_table(spark, data_dir, "order_events")


def read_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived and current events, with ``schema_version`` as the first column."""
    archived_df = read_table(spark, data_dir, "order_events_v1")
    current_df = read_events(spark, data_dir)
    return archived_df.select(F.lit(1).alias("schema_version"), "*").unionByName(
        current_df.withColumn("schema_version", F.lit(2))
    )


def read_schema_definitions(
    spark: SparkSession, data_dir: str, subject: str
) -> dict[int, str]:
    """Return the Avro schemas submitted for ``subject``, keyed by schema ID, oldest first."""
    history_df = read_table(spark, data_dir, "schema_history").filter(
        F.col("subject") == subject
    )
    return dict(history_df.sort("version").select("schema_id", "definition").collect())


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files that land in a directory, oldest first.

    By default, each micro-batch reads all unprocessed files, so file order cannot cause backlog
    rows to be treated as late. Set ``files_per_batch`` only if files land in event-time order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, but a glob can match a single file.
    parent, _, name = re.sub(
        r"([{}\[\]*?,\\])", r"\\\1", str(path).rstrip("/")
    ).rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_files(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order events as a streaming DataFrame."""
    return stream_table(spark, data_dir, "order_events")


def stream_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived and current events into one stream with the latest schema."""
    return stream_table(spark, data_dir, "order_events_v1").union(
        stream_events(spark, data_dir)
    )
