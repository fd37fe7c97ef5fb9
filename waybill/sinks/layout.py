"""Output partitioning by key bucket, day or route.

No layout sends a whole bucket or day through a single task. Each task writes its own files to the
partitions, so a skewed key, such as a facility with a third of all rows, is still written and read
in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import utc_day

# The event bucket count matches the order topic's partition count; window aggregates use fewer.
EVENT_BUCKETS = 6
WINDOW_BUCKETS = 3


def compute_bucket_id(key_col: Column | str, num_buckets: int) -> Column:
    """Return the bucket ID for ``key_col``, using the same hashing as Spark's bucketed tables."""
    return F.pmod(F.hash(key_col), F.lit(num_buckets))


def with_bucket(df: DataFrame, num_buckets: int, key_col: str = "key") -> DataFrame:
    """Add the ``bucket`` partition column by hashing ``key_col``."""
    return df.withColumn("bucket", compute_bucket_id(key_col, num_buckets))


def with_event_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``event_day`` partition column from the UTC date of ``time_col``."""
    return df.withColumn("event_day", utc_day(time_col))


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, key_col: str = "key"
) -> None:
    """Write a new table, hash-partitioned by ``key_col`` into ``num_buckets`` buckets."""
    with_bucket(df, num_buckets, key_col).write.partitionBy("bucket").parquet(path)


def read_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a bucketed table, including its ``bucket`` partition column."""
    return spark.read.schema(f"{schema}, bucket int").parquet(path)


def stream_bucketed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a bucketed table that another query appends to, reading only complete commits."""
    return spark.readStream.schema(f"{schema}, bucket int").parquet(path).drop("bucket")


def write_routed(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write one new table per value of the ``route`` column, in a single pass and commit."""
    df.write.partitionBy("route", *partition_by).parquet(path)


def read_route(spark: SparkSession, path: str, route: str, schema: str) -> DataFrame:
    """Read one route's table, scanning only its partition and the columns in ``schema``."""
    routes_df = spark.read.schema(f"{schema}, route string").parquet(path)
    return routes_df.filter(F.col("route") == route).drop("route")
