"""Two strategies for dropping late events from the streaming five-minute metrics.

``ArrivalOrderMetrics`` drops events whose window is behind their partition's watermark.
``BusinessTimeMetrics`` allows lateness up to the observed tail latency and drops the rest. To keep
all events and update stored windows instead, see ``waybill.batch.corrections``.

Spark's built-in watermark is global and advances between micro-batches, so the rows it drops depend
on batch boundaries. These jobs track one watermark per topic partition.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.events import capped_business_time, is_high_value
from waybill.functions.times import (
    HOUR,
    SECOND,
    WATERMARK_DELAY,
    WINDOW,
    to_millis,
    shift_timestamp,
    window_end,
)
from waybill.functions.totals import sum_if
from waybill.operators import lateness, metrics
from waybill.operators.enrich import has_required_fields
from waybill.operators.metrics import METRIC_INPUT_COLUMNS, PARTIAL_AGG_FIELDS
from waybill.schema import FACILITY, FACILITY_SCHEMA, METRIC_SCHEMA, POSITION, to_ddl
from waybill.session import caching, run_in_parallel
from waybill.sinks.daily import DailyTable
from waybill.sinks.folders import Folder
from waybill.sinks.hourly_log import HourlyLog
from waybill.sinks.layout import with_event_day
from waybill.sinks.reports import write_batch_report
from waybill.streaming.runtime import for_each_batch

# Possible outcomes for a row. A gated row failed validation. A missed row is on time by its job's
# rule, but its window was already written: its partition was previously unseen, went back in time,
# or had been marked finished.
ROW_OUTCOME_COLUMNS = ("gated_rows", "late_rows", "missed_rows", "counted_rows")

_WINDOW_KEY = (*FACILITY, "window_end")
_WINDOW_AGGREGATE_SCHEMA = (
    f"{FACILITY_SCHEMA}, window_end timestamp, {to_ddl(PARTIAL_AGG_FIELDS)}"
)

Cache = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Progress:
    """Job progress after a batch. Times are epoch milliseconds; ``rows`` counts are cumulative."""

    batch_id: int = -1
    watermarks: dict[str, int | None] = field(default_factory=dict)
    closed_until: int | None = None
    rows: dict[str, int] = field(
        default_factory=lambda: dict.fromkeys(ROW_OUTCOME_COLUMNS, 0)
    )

    def after(self, summaries: list[Row], partitions: int) -> "Progress":
        """Return the progress after applying the next batch's per-partition ``summaries``."""
        watermarks = dict(self.watermarks)
        for row in summaries:
            partition = str(row.source_partition)
            watermarks[partition] = _max_timestamp(
                watermarks.get(partition), row.watermark
            )
        all_known = len(watermarks) >= partitions and None not in watermarks.values()
        return Progress(
            self.batch_id + 1,
            watermarks,
            _max_timestamp(
                self.closed_until, min(watermarks.values()) if all_known else None
            ),
            {
                name: self.rows[name] + sum(row[name] for row in summaries)
                for name in ROW_OUTCOME_COLUMNS
            },
        )

    def finished(self) -> "Progress":
        """Return the progress at end of input, closing windows up to the highest watermark."""
        return replace(self, closed_until=_max_timestamp(*self.watermarks.values()))

    @property
    def last_window_end(self) -> int:
        """The end time of the latest closed window."""
        return (self.closed_until or 0) // to_millis(WINDOW) * to_millis(WINDOW)

    def has_closed(self) -> Column:
        """Return a predicate that is true if the window ending at ``window_end`` is closed."""
        return F.unix_millis("window_end") <= self.last_window_end


class PartitionWatermarkMetrics(ABC):
    """Base metrics job that writes each window once, when all partition watermarks have passed it.

    Only partitions seen so far are considered. If a partition may be idle at first, set
    ``partitions`` to the topic's partition count to delay output until all have been seen.
    Each batch appends partial aggregates for open windows and reports a row count for each of
    ``ROW_OUTCOME_COLUMNS``.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int | None, wait: timedelta
    ):
        self._spark = spark
        self._path = path
        self._partitions = partitions or 1
        self.wait = wait
        self.table = DailyTable(
            spark, f"{path}/metrics", f"{METRIC_SCHEMA}, event_day date"
        )
        self._open = HourlyLog(
            spark,
            f"{path}/tallies",
            _WINDOW_AGGREGATE_SCHEMA,
            "window_end",
            _WINDOW_KEY,
        )
        self._steps = Folder(spark, f"{path}/_progress")

    @abstractmethod
    def _judge(self, df: DataFrame, previous: Progress, cache: Cache) -> DataFrame:
        """Add ``time`` (the windowing timestamp, null for invalid rows) and ``is_late``."""

    @staticmethod
    def narrow(events: DataFrame) -> DataFrame:
        """Select the columns the job needs, keeping invalid rows so they can be counted."""
        flagged = events.withColumns(
            {"is_kept": has_required_fields(), "is_high_value": is_high_value()}
        )
        return flagged.select(
            *FACILITY, *POSITION, *METRIC_INPUT_COLUMNS, "event_timestamp", "is_kept"
        )

    def start(
        self, events: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of order events."""
        return for_each_batch(self.narrow(events), self.process, self._path, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ``narrow`` output. Safe to retry after any partial failure."""
        if (self._steps / f"batch={batch_id}").exists():
            return
        previous = self.progress(batch_id - 1)
        with caching() as cache:
            partials = cache(
                self._tally(self._judge(batch_df, previous, cache), previous)
            )
            summaries = (
                partials.groupBy("source_partition")
                .agg(
                    (F.max("newest_ms") - to_millis(self.wait)).alias("watermark"),
                    *(
                        sum_if(F.col("fate") == name, "total_orders").alias(name)
                        for name in ROW_OUTCOME_COLUMNS
                    ),
                )
                .collect()
            )
            current = previous.after(summaries, self._partitions)
            counted = partials.filter(F.col("fate") == "counted_rows")
            open_windows = (
                counted.filter(~current.has_closed())
                .groupBy(*_WINDOW_KEY)
                .agg(*metrics.sum_columns())
            )
            latest_hour = current.finished().last_window_end // to_millis(HOUR)
            run_in_parallel(
                self._spark,
                lambda: self._open.append(open_windows, batch_id, latest_hour),
                lambda: self._write_windows(previous, current, counted),
            )
        batch_counts = {
            name: current.rows[name] - previous.rows[name]
            for name in ROW_OUTCOME_COLUMNS
        }
        write_batch_report(self._spark, self._path, batch_id, batch_counts)
        self._steps.write_text(f"batch={batch_id}", json.dumps(asdict(current)))

    def close_out(self) -> None:
        """Mark the input as finished and flush windows up to the highest partition watermark.

        Unlike stopping the query, this is final: later rows for these windows count as missed.
        """
        (self._steps / f"finished={self.progress().batch_id}").create()
        self.progress()

    def progress(self, batch_id: int | None = None) -> Progress:
        """Return the progress and cumulative row counts after ``batch_id`` (default: the latest).

        If the input was marked finished at that batch, this also completes any pending flush.
        """
        if batch_id is None:
            batch_id = max(map(int, self._steps.values_of("batch")), default=-1)
        if batch_id < 0:
            return Progress()
        progress = Progress(**json.loads(self._steps.read_text(f"batch={batch_id}")))
        if not (self._steps / f"finished={batch_id}").exists():
            return progress
        self._write_windows(progress, progress.finished())
        return progress.finished()

    def read(self) -> DataFrame:
        """Read the windows written so far."""
        return self.table.read().drop("event_day")

    @staticmethod
    def _tally(classified: DataFrame, previous: Progress) -> DataFrame:
        outcome = (
            F.when(F.isnull("time"), "gated_rows")
            .when(F.col("is_late"), "late_rows")
            .when(previous.has_closed(), "missed_rows")
            .otherwise("counted_rows")
        )
        on_time_ms = F.when(F.col("fate") != "late_rows", F.unix_millis("time"))
        return (
            classified.withColumn("window_end", window_end("time"))
            .withColumn("fate", outcome)
            .groupBy("source_partition", *_WINDOW_KEY, "fate")
            .agg(*metrics.partial_aggregates(), F.max(on_time_ms).alias("newest_ms"))
        )

    def _write_windows(
        self,
        previous: Progress,
        current: Progress,
        new_partials: DataFrame | None = None,
    ) -> None:
        """Write the newly closed windows, using the last window's end time as the load ID."""
        if current.last_window_end == previous.last_window_end:
            return
        first_hour, last_hour = (
            p.last_window_end // to_millis(HOUR) for p in (previous, current)
        )
        partials = self._open.read(
            range(first_hour, last_hour + 1), previous.batch_id + 1
        ).drop("batch")
        if new_partials is not None:
            partials = partials.unionByName(new_partials.select(partials.columns))
        windows = (
            partials.filter(current.has_closed() & ~previous.has_closed())
            .groupBy(*_WINDOW_KEY)
            .agg(*metrics.sum_columns())
            .select(
                F.col("facility_id").alias("key"),
                *_WINDOW_KEY,
                shift_timestamp("window_end", -WINDOW).alias("window_start"),
                *metrics.measure_columns(),
            )
        )
        self.table.append(
            with_event_day(windows, "window_start"), current.last_window_end
        )


class ArrivalOrderMetrics(PartitionWatermarkMetrics):
    """Metrics job that determines lateness from offset order within each partition.

    A record is late if an earlier offset in its partition was already ``wait`` past its window end.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int | None = None,
        wait: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(spark, path, partitions, wait)

    def _judge(self, df: DataFrame, previous: Progress, cache: Cache) -> DataFrame:
        closing_offsets = cache(
            lateness.find_window_closing_offsets(df.filter("is_kept"), self.wait)
        )
        # Materialize the cache so Spark knows its size and can broadcast it if it is small.
        closing_offsets.count()
        watermarks = F.from_json(
            F.lit(json.dumps(previous.watermarks)), "map<string, bigint>"
        )
        previous_watermark = watermarks[F.col("source_partition").cast("string")]
        is_late = (F.col("source_offset") > F.col("closing_offset")) | (
            F.unix_millis("window_end") <= previous_watermark
        )
        return (
            df.withColumn("window_end", window_end("rowtime"))
            .join(closing_offsets, ["source_partition", "window_end"], "left")
            .withColumns(
                {"time": F.when(F.col("is_kept"), F.col("rowtime")), "is_late": is_late}
            )
        )


class BusinessTimeMetrics(PartitionWatermarkMetrics):
    """Metrics windowed by business time. An event is late if it arrives ``wait`` after its window.

    Lateness depends only on the event's own business and arrival timestamps. Events without a
    producer timestamp count as ``gated_rows``.
    """

    @classmethod
    def sized_to(
        cls, history: DataFrame, path: str, partitions: int | None = None
    ) -> "BusinessTimeMetrics":
        """Create a job whose allowed lateness is the tail latency of ``history``.

        The value is measured before the first run and persisted, so a resumed job uses the same
        threshold.
        """
        settings = Folder(history.sparkSession, f"{path}/_settings")
        if not (settings / "delay_seconds").exists():
            settings.write_text(
                "delay_seconds", str(lateness.compute_tail_latency(history) // SECOND)
            )
        wait = int(settings.read_text("delay_seconds")) * SECOND
        return cls(history.sparkSession, path, partitions, wait)

    def _judge(self, df: DataFrame, previous: Progress, cache: Cache) -> DataFrame:
        is_valid = F.col("is_kept") & (F.col("event_timestamp") >= 0)
        return df.withColumns(
            {
                "time": F.when(is_valid, capped_business_time()),
                "is_late": F.when(is_valid, lateness.misses_business_window(self.wait)),
            }
        )


def _max_timestamp(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)
