"""Base class for streaming jobs that maintain per-key state across records.

Spark's arbitrary stateful operators send all rows for a key to one task and call Python once per
key. These jobs instead append their state to a table and join each micro-batch with the relevant
hours and keys of that table. Processing then runs as ordinary DataFrame operators in the JVM,
skewed keys are split, and each batch writes only its own changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import HOUR, to_window_index
from waybill.operators.timeline import Census
from waybill.schema import POSITION_FIELDS, RECORD_ID, to_ddl
from waybill.session import caching, run_in_parallel
from waybill.sinks.hourly_log import HourlyLog
from waybill.sinks.reports import ReportMetrics, write_batch_report
from waybill.sinks.tables import AppendTable
from waybill.streaming.runtime import for_each_batch


@dataclass(frozen=True)
class MicroBatch:
    """Input to one step: all ``rows`` in the batch, and the ``records`` not seen in earlier ones."""

    id: int
    rows: DataFrame
    records: DataFrame
    census: Census
    cache: Callable[[DataFrame], DataFrame]

    @property
    def hours(self) -> Collection[int]:
        """The epoch hours in which the rows arrived, based on ``rowtime``."""
        return self.census.slots


@dataclass(frozen=True)
class StepResult:
    """Result of one step: ``output`` rows, state updates (``notes``) and metrics (``figures``)."""

    output: DataFrame
    notes: DataFrame
    figures: ReportMetrics = field(default_factory=dict)


class StatefulJob(ABC):
    """A job that computes append-only output from each micro-batch and its stored state.

    Late records are never dropped, and duplicates count once no matter how late they arrive.
    """

    output_schema: str
    memory_schema: str
    memory_time: str
    memory_key: Sequence[str] = ()
    # A state table that stores every record ID by rowtime also serves as the deduplication log.
    notes_every_record = False

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._output = AppendTable(spark, f"{path}/output", self.output_schema)
        self._memory = HourlyLog(
            spark,
            f"{path}/memory",
            self.memory_schema,
            self.memory_time,
            self.memory_key,
        )
        dedup_log = HourlyLog(
            spark, f"{path}/seen_records", to_ddl(POSITION_FIELDS), "rowtime"
        )
        self._seen = self._memory if self.notes_every_record else dedup_log

    def followed_key(self) -> Column:
        """Return the key used to sequence rows. Each batch's ``Census`` lists its skewed values."""
        return F.col("order_id")

    @abstractmethod
    def narrow(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs, including each record's source position."""

    @abstractmethod
    def advance(self, batch: MicroBatch) -> StepResult:
        """Compute the result for one batch, reading only state written by earlier batches."""

    def start(
        self, events: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of order events."""
        return for_each_batch(
            self.narrow(events), self.process, self._path, trigger_interval
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of rows selected by ``narrow``. Safe to retry after any failure.

        The input is scanned several times rather than cached, which is no slower for Parquet and
        avoids spilling a large backlog to local disk.
        """
        batch_stats = Census.of(
            batch_df, self.followed_key(), to_window_index("rowtime", HOUR)
        )
        if not batch_stats.rows:
            return
        hours = batch_stats.slots
        with caching() as cache:
            new_records, duplicate_count = batch_df, 0
            # Duplicates share the original's rowtime, so only this batch's hours need checking.
            if self._seen.periods(hours):
                seen_ids = self._seen.read(hours, before=batch_id).select(*RECORD_ID)
                duplicate_ids = cache(
                    seen_ids.join(batch_df, [*RECORD_ID], "left_semi").distinct()
                )
                if duplicate_count := duplicate_ids.count():
                    new_records = batch_df.join(
                        duplicate_ids, [*RECORD_ID], "left_anti"
                    )
            result = self.advance(
                MicroBatch(batch_id, batch_df, new_records, batch_stats, cache)
            )
            records_to_log = result.notes if self.notes_every_record else new_records
            run_in_parallel(
                self._spark,
                lambda: self._output.append(result.output, batch_id),
                lambda: self._seen.append(records_to_log, batch_id, max(hours)),
            )
            # Write state after the output; a concurrent write would recompute their shared cache.
            if not self.notes_every_record:
                self._memory.append(result.notes, batch_id, max(hours))
        metrics = {"rows": batch_stats.rows, "records_landed_again": duplicate_count}
        write_batch_report(
            self._spark, self._path, batch_id, {**metrics, **result.figures}
        )

    def read(self) -> DataFrame:
        """Return all output rows written by the job."""
        return self._output.read()
