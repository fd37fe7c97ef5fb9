"""Scheduled incremental runs of enrichment and metrics, with an audit ledger of row outcomes."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.times import utc_day
from waybill.operators.metrics import sum_columns
from waybill.schema import EVENT_SCHEMA
from waybill.sinks.folders import Folder
from waybill.sinks.tables import AppendTable
from waybill.sources.tables import stream_files
from waybill.streaming.core import start_enrichment
from waybill.streaming.late_events import ArrivalOrderMetrics, Progress
from waybill.streaming.runtime import finish, for_each_batch, run_in_stages

_PER_RUN_COUNT_COLUMNS = ("landed_rows", "gated_rows", "late_rows", "written_events")
_LEDGER_SCHEMA = (
    "run_day date, landed_rows bigint, gated_rows bigint, late_rows bigint, written_events bigint, "
    "open_events bigint, closed_until timestamp, last_batch bigint"
)


class ScheduledRuns:
    """Maintains the ``enriched``, ``windows/metrics`` and ``ledger`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str, partitions: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.metrics = ArrivalOrderMetrics(spark, f"{path}/windows", partitions)
        self._ledger = AppendTable(spark, f"{path}/ledger", _LEDGER_SCHEMA)

    def run(self, events: DataFrame, run_day: date) -> None:
        """Process new data in the ``events`` stream and add a ledger entry if there was any."""
        enriched_path = (self._folder / "enriched").path
        run_in_stages(
            [
                lambda: start_enrichment(events, enriched_path),
                lambda: self.metrics.start(events),
            ]
        )
        last_recorded_id = max(map(int, self._ledger.loads()), default=-1)
        if (current := self.metrics.progress()).batch_id > last_recorded_id:
            entry = self._entry(
                run_day, self.metrics.progress(last_recorded_id), current
            )
            self._ledger.append(entry, current.batch_id)

    def replay(self, events: DataFrame, history: DataFrame) -> None:
        """Backfill with one run per arrival day, simulating a daily schedule.

        ``events`` is a stream over the ``history`` table. New rows are staged by day in one pass,
        and each day moves to the jobs' input directory only after the previous day's run ends.
        """
        schema = f"{EVENT_SCHEMA}, run_day date"
        staging = AppendTable(
            self._spark, (self._folder / "waiting").path, schema, ["run_day"]
        )
        input_dir = self._folder / "inbox"
        partition_glob = "load=*/run_day=*"

        def stage_by_day(batch_df: DataFrame, batch_id: int) -> None:
            staging.append(with_arrival_day(batch_df, history), f"{batch_id:09}")

        def run_for_partition(partition_path: str) -> None:
            run_day = date.fromisoformat(partition_path.rpartition("=")[2])
            self.run(stream_files(self._spark, input_dir.path, EVENT_SCHEMA), run_day)

        finish(for_each_batch(events, stage_by_day, staging.folder.path))
        # Retry the last published partition in case its run was interrupted.
        for partition_path in input_dir.matches(partition_glob)[-1:]:
            run_for_partition(partition_path)
        for partition_path in staging.folder.matches(partition_glob):
            (staging.folder / partition_path).publish_as(input_dir / partition_path)
            run_for_partition(partition_path)

    def ledger(self) -> DataFrame:
        """Return one row per run day, with its total counts and the state after its last run."""
        return (
            self._ledger.read()
            .groupBy("run_day")
            .agg(
                *sum_columns(_PER_RUN_COUNT_COLUMNS),
                F.max_by("open_events", "last_batch").alias("open_events"),
                F.max("closed_until").alias("closed_until"),
            )
        )

    def _entry(self, run_day: date, previous: Progress, current: Progress) -> DataFrame:
        """Build the ledger row for the run that advanced from ``previous`` to ``current``."""
        outcome_counts = {
            name: current.rows[name] - previous.rows[name] for name in current.rows
        }
        first_day = datetime.fromtimestamp(previous.last_window_end / 1000, UTC).date()
        new_windows = self.metrics.table.read_days(first_day).filter(
            ~previous.has_closed()
        )
        previous_entry = self._ledger.read(
            [previous.batch_id] if previous.batch_id >= 0 else []
        )
        previous_open = F.zeroifnull(previous_entry.agg(F.max("open_events")).scalar())
        counts = {
            "landed_rows": sum(outcome_counts.values()),
            "gated_rows": outcome_counts["gated_rows"],
            "late_rows": outcome_counts["late_rows"] + outcome_counts["missed_rows"],
            "last_batch": current.batch_id,
        }
        return new_windows.agg(
            F.zeroifnull(F.sum("total_orders")).alias("written_events")
        ).withColumns(
            {
                "run_day": F.lit(run_day),
                **{name: F.lit(count).cast("bigint") for name, count in counts.items()},
                "open_events": previous_open
                + outcome_counts["counted_rows"]
                - F.col("written_events"),
                "closed_until": F.timestamp_millis(
                    F.lit(current.closed_until).cast("bigint")
                ),
            }
        )


def with_arrival_day(events: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``run_day``: the latest UTC day seen in the row's partition up to its offset.

    Each partition has one contiguous offset range per day, so the events do not need sorting. The
    ranges are broadcast because a shuffle join would send all of a partition's events to a single
    task.
    """
    newest_first = Window.partitionBy("source_partition").orderBy(F.desc("run_day"))
    offset_ranges = (
        history.groupBy("source_partition", utc_day("rowtime").alias("run_day"))
        .agg(F.min("source_offset").alias("first_offset"))
        .withColumn(
            "next_offset",
            F.min("first_offset").over(
                newest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    return (
        events.join(F.broadcast(offset_ranges), "source_partition")
        .filter(
            "source_offset >= first_offset AND (source_offset < next_offset) IS NOT FALSE"
        )
        .drop("first_offset", "next_offset")
    )
