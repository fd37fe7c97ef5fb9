"""Helpers for starting and awaiting streaming queries.

Every job takes a trigger interval, ``every``. If omitted, the job processes the available input and
terminates, which suits scheduled runs. If set, it keeps running with one micro-batch per interval.
In both cases the checkpoint is in the output directory, so restarting on that path resumes the job.
"""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.functions.times import to_interval_string
from waybill.session import PARQUET_DEFAULTS, cached, is_local
from waybill.sinks.folders import Folder
from waybill.sinks.reports import write_batch_report

# With one open writer per output partition, a task writes rows as they arrive. Otherwise it buffers
# them in memory to sort by partition, as it still does for the remaining rows after this limit.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = "32"

# Applied to each job unless already set in the session.
STREAM_DEFAULTS = {
    **PARQUET_DEFAULTS,
    MAX_FILE_WRITERS_KEY: MAX_FILE_WRITERS,
    # RocksDB keeps state off-heap and spills to disk; each commit uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge events into sessions before the shuffle to reduce skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_query_start_lock = threading.RLock()
_sessions_to_restore: set[SparkSession] = set()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start ``writer`` with its checkpoint under ``path``, which is also the query's name."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    writer = writer.queryName(path).option("checkpointLocation", f"{path}/_checkpoint")
    with _temporary_session_defaults(spark, _get_stream_defaults(spark, path)):
        return writer.trigger(**trigger).start()


def append_stream(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append ``df`` to the Parquet table at ``path`` with exactly-once semantics.

    A file sink reads ``MAX_FILE_WRITERS_KEY`` from the caller's session on every batch, so this
    default stays set until ``finish`` finds that the session has no active streams.
    """
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", path)
    with _query_start_lock:
        if partition_by and spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None:
            spark.conf.set(MAX_FILE_WRITERS_KEY, MAX_FILE_WRITERS)
            _sessions_to_restore.add(spark)
        return start(spark, writer.partitionBy(*partition_by), path, every)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. A restart may replay the last batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler)
    return start(df.sparkSession, writer, path, every)


def for_each_nonempty_batch(
    aggregated: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``for_each_batch`` on a streaming aggregation, skipping empty batches.

    State is only updated when a batch is evaluated, so every batch is fully materialized here,
    including replayed batches that ``handler`` would skip.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return for_each_batch(aggregated, materialize_and_handle, path, every, output_mode)


def finish(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error.

    While waiting, write a dropped-row report for each batch of any query with a watermark.
    """
    active_queries = dict.fromkeys(queries, -1)
    try:
        while active_queries:
            for query, last_reported_id in list(active_queries.items()):
                has_terminated = query.awaitTermination(1)
                active_queries[query] = _report_dropped_rows(query, last_reported_id)
                if has_terminated:
                    del active_queries[query]
    finally:
        for query in active_queries:
            query.stop()
        _restore_idle_sessions()


def run_in_stages(
    *stages: Sequence[Callable[[], StreamingQuery]], overlap: bool = False
) -> None:
    """Run stages of jobs in dependency order, with the jobs in each stage running concurrently.

    Set ``overlap`` for long-running jobs. Otherwise each stage waits for the previous one to end.
    """
    queries = []
    with ExitStack() as stack:
        for stage in stages:
            for start_job in stage:
                queries.append(start_job())
                stack.callback(queries[-1].stop)
            if not overlap:
                finish(*queries)
        finish(*queries)


def _report_dropped_rows(query: StreamingQuery, last_reported_id: int) -> int:
    """Report dropped rows for batches after ``last_reported_id`` and return the last ID reported.

    Spark counts dropped rows after each task's partial aggregation by window. The count is zero
    if and only if nothing was dropped, but it may be lower than the number of dropped events.
    """
    latest = query.lastProgress if query.name else None
    if (
        not latest
        or latest.batchId <= last_reported_id
        or "watermark" not in latest.eventTime
    ):
        return last_reported_id
    for progress in query.recentProgress:
        if progress.batchId > last_reported_id and "addBatch" in progress.durationMs:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            batch_counts = {
                "rows": progress.numInputRows,
                "dropped_by_watermark": dropped,
            }
            write_batch_report(
                SparkSession.active(), query.name, progress.batchId, batch_counts
            )
            last_reported_id = progress.batchId
    return last_reported_id


def _restore_idle_sessions() -> None:
    with _query_start_lock:
        for spark in [
            session for session in _sessions_to_restore if not session.streams.active
        ]:
            _sessions_to_restore.remove(spark)
            if spark.conf.get(MAX_FILE_WRITERS_KEY, None) == MAX_FILE_WRITERS:
                spark.conf.unset(MAX_FILE_WRITERS_KEY)


def _get_stream_defaults(spark: SparkSession, path: str) -> dict[str, str]:
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Folder(spark, path).scheme == "file":
        # Local renames are atomic, and the default manager spawns several processes per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    return defaults


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset keys; a query copies the session config on start."""
    with _query_start_lock, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
