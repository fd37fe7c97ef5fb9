"""Kafka and file-backed message topics, exposed as streams with MESSAGE_SCHEMA."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from waybill.schema import MESSAGE_SCHEMA
from waybill.sinks.layout import compute_bucket_id


class Topic(Protocol):
    """A streaming source and sink for keyed messages."""

    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the start of the topic, or resume from a checkpoint."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``message_key`` and ``message_value``, partitioned by key."""


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    ``options``, such as the ``kafka.sasl.*`` settings, are passed to the connector unchanged.
    Writes are at-least-once, as with any Kafka sink in Spark.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def follow(self, spark: SparkSession) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }
        return from_broker_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        options = {"topic": self.name, **self._connection()}
        return (
            to_broker_records(messages_df)
            .writeStream.format("kafka")
            .options(**options)
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one directory per partition and exactly-once writes.

    Consumers track progress by file, so messages have no offsets.
    """

    path: str
    partitions: int

    def follow(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.path)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        records_df = messages_df.select(
            "message_key",
            "message_value",
            F.current_timestamp().alias("rowtime"),
            compute_bucket_id("message_key", self.partitions).alias("source_partition"),
        )
        writer = records_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy("source_partition")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)


def from_broker_records(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match MESSAGE_SCHEMA."""
    return records_df.select(
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.col("timestamp").alias("rowtime"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def to_broker_records(messages_df: DataFrame) -> DataFrame:
    """Select the ``key`` and ``value`` columns expected by the Kafka sink."""
    return messages_df.select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")
    )
