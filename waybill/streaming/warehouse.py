"""Load streams into warehouse tables, routing rejected rows to a dead-letter table."""

import json
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from waybill.functions.times import HOUR, to_window_index
from waybill.operators.enrich import get_enriched_schema
from waybill.operators.metrics import facility_metrics
from waybill.operators.validation import list_missing_columns, repair_dead_letters
from waybill.schema import METRIC_SCHEMA, RECORD_ID
from waybill.sinks.daily import DailyTable
from waybill.sinks.folders import Folder
from waybill.sinks.layout import read_route, with_event_day, write_routed
from waybill.sinks.tables import MergeTable, filter_days_between, save
from waybill.streaming.runtime import for_each_batch, for_each_nonempty_batch

ENRICHED_EVENTS = "enriched_events"
FACILITY_METRICS = "facility_metrics"


class Warehouse:
    """A directory of append-only Parquet tables, partitioned by load and UTC day.

    Each table is fed by a single stream and created from that stream's schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.dead_letters = MergeTable(
            spark,
            f"{path}/dead_letters",
            f"{get_enriched_schema(RECORD_ID)}, event_day date, missing_columns string, batch bigint",
            partition_by="batch",
        )
        self._restated = MergeTable(
            spark,
            f"{path}/restated_metrics",
            f"{METRIC_SCHEMA}, event_day date",
            "event_day",
        )

    def create_table(self, name: str, schema: StructType) -> DailyTable:
        """Create the table if it does not exist, or add any new columns from ``schema``."""
        stored_schema = self._stored_schema(name)
        for field in schema:
            if (
                field.name in stored_schema.names
                and stored_schema[field.name].dataType != field.dataType
            ):
                raise ValueError(f"{name}.{field.name} is stored with another type")
        new_fields = [
            field for field in schema if field.name not in stored_schema.names
        ]
        if new_fields:
            merged_schema = StructType([*stored_schema, *new_fields]).toNullable()
            (self._folder / "_schemas" / name).write_text(
                f"columns={len(merged_schema)}", merged_schema.json()
            )
        return self.table(name)

    def table(self, name: str) -> DailyTable:
        """Return the named table, raising ``KeyError`` if it does not exist."""
        schema = self._stored_schema(name)
        if not schema.fields:
            raise KeyError(f"{self._folder.path} has no table {name}")
        return DailyTable(self._spark, (self._folder / name).path, schema)

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table, including the ``event_day`` column."""
        return self.table(name).read()

    def events(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read enriched events for a date range, pruning all other day partitions."""
        return self.table(ENRICHED_EVENTS).read_days(first_day, last_day)

    def metrics(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read metrics for a date range, preferring up-to-date restated metrics to streamed ones."""
        restated_days = filter_days_between(
            self._restated.partitions(), first_day, last_day
        )
        if FACILITY_METRICS not in self.table_names():
            return self._restated.read(restated_days)
        fresh_days = (
            set(restated_days) - self._unstated_days().keys()
            if restated_days
            else set()
        )
        streamed_metrics = self.table(FACILITY_METRICS).read_days(first_day, last_day)
        is_restated = F.col("event_day").isin(
            sorted(map(date.fromisoformat, fresh_days))
        )
        return self._restated.read(fresh_days).unionByName(
            streamed_metrics.filter(~is_restated)
        )

    def restate_metrics(self) -> None:
        """Recompute metrics from the stored events for each day that has new events.

        Unlike streamed metrics, these include late events and windows that are still open.
        """
        if stale_days := self._unstated_days():
            days = sorted(map(date.fromisoformat, stale_days))
            events = self.events(days[0], days[-1]).filter(
                F.col("event_day").isin(days)
            )
            metrics = with_event_day(facility_metrics(events), "window_start")
            self._restated.replace(metrics, loads=stale_days.values())

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables created by loads."""
        return sorted((self._folder / "_schemas").names())

    def compact(self) -> None:
        """Compact small files in the completed day partitions of every table."""
        for name in self.table_names():
            self.table(name).compact()

    def start_hourly_event_load(self, enriched: DataFrame) -> StreamingQuery:
        """Append a backlog of events as one load per UTC hour, named ``<batch>-<hour>``."""
        dated_events = with_event_day(enriched, "rowtime")
        table = self.create_table(ENRICHED_EVENTS, dated_events.schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append_each(
                batch_df,
                F.concat_ws("-", F.lit(batch_id), to_window_index("rowtime", HOUR)),
            )

        return for_each_batch(dated_events, write_batch, table.folder.path)

    def start_event_load(
        self, enriched: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Append a stream of enriched events, partitioned by arrival day."""
        dated_events = with_event_day(enriched, "rowtime")
        table = self.create_table(ENRICHED_EVENTS, dated_events.schema)
        return for_each_batch(
            dated_events, table.append, table.folder.path, trigger_interval
        )

    def start_metric_load(
        self, metrics: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Append a stream of closed metric windows, partitioned by window start day."""
        dated_metrics = with_event_day(metrics, "window_start")
        table = self.create_table(FACILITY_METRICS, dated_metrics.schema)
        return for_each_nonempty_batch(
            dated_metrics, table.append, table.folder.path, trigger_interval
        )

    def load_report(self) -> DataFrame:
        """Return row, distinct facility and underlying event counts per table and day."""
        events_per_row = {
            ENRICHED_EVENTS: F.lit(1),
            FACILITY_METRICS: F.col("total_orders"),
        }
        events, metrics = (
            self.read(name).select(
                F.lit(name).alias("table_name"),
                "event_day",
                "facility_id",
                event_count.alias("events"),
            )
            for name, event_count in events_per_row.items()
        )
        return (
            events.unionByName(metrics)
            .groupBy("table_name", "event_day")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("facility_id").alias("facility_count"),
                F.sum("events").alias("event_count"),
            )
        )

    def start_checked_load(
        self, enriched: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Load enriched events, routing rows missing required values to the dead-letter table.

        ``enriched`` must include each record's partition and offset, used to deduplicate replays.
        Each batch is read once and partitioned by route on write.
        """
        dated_events = with_event_day(enriched, "rowtime")
        table = self.create_table(ENRICHED_EVENTS, dated_events.schema)
        # Only batches from a previous run can be retried, so listing once at startup is enough.
        dead_letter_batches = self.dead_letters.partitions()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with table.folder.scratch() as staging_dir:
                write_routed(batch_df, staging_dir.path, "event_day")
                if (loadable_dir := staging_dir / "route=loadable").exists():
                    table.adopt(loadable_dir, batch_id)
                if str(batch_id) not in dead_letter_batches:
                    dead_letters = read_route(
                        self._spark,
                        staging_dir.path,
                        "dead",
                        dated_events.schema.toDDL(),
                    )
                    audit_columns = {
                        "missing_columns": list_missing_columns(),
                        "batch": F.lit(batch_id),
                    }
                    self.dead_letters.replace(dead_letters.withColumns(audit_columns))

        route = F.when(list_missing_columns() == "", "loadable").otherwise("dead")
        return for_each_batch(
            dated_events.withColumn("route", route),
            write_batch,
            table.folder.path,
            trigger_interval,
        )

    def replay_dead_letters(self, facilities: DataFrame) -> DataFrame:
        """Repair dead letters, load the valid ones and keep only the rest in the dead-letter table.

        Returns each record with a ``status`` of ``replayed`` or ``parked``. Records loaded by an
        earlier replay are skipped, so an interrupted replay is safe to retry. Run this only while
        the ``start_checked_load`` query is stopped.
        """
        replay_id = f"replay-{uuid.uuid4().hex}"
        batch_ids = list(self.dead_letters.partitions())
        is_valid = F.col("missing_columns") == ""
        dead_letters = save(
            repair_dead_letters(self.dead_letters.read(batch_ids), facilities),
            (self._folder / "replays" / replay_id).path,
        )
        table = self.table(ENRICHED_EVENTS)
        already_replayed = table.read(
            load_id for load_id in table.loads() if load_id.startswith("replay-")
        )
        table.append(
            dead_letters.filter(is_valid).join(
                already_replayed, [*RECORD_ID], "left_anti"
            ),
            replay_id,
        )
        self.dead_letters.replace(dead_letters.filter(~is_valid), emptying=batch_ids)
        return dead_letters.withColumn(
            "status", F.when(is_valid, "replayed").otherwise("parked")
        )

    def _unstated_days(self) -> dict[str, str]:
        """Map each day with new loads since its last restatement to a restatement load ID."""
        restated_load_ids = self._restated.loads()
        load_id_by_day = {
            day: f"{day}_{count}"
            for day, count in self.table(ENRICHED_EVENTS).load_counts().items()
        }
        return {
            day: load_id
            for day, load_id in load_id_by_day.items()
            if load_id not in restated_load_ids
        }

    def _stored_schema(self, name: str) -> StructType:
        schema_dir = self._folder / "_schemas" / name
        column_counts = [int(count) for count in schema_dir.values_of("columns")]
        if not column_counts:
            return StructType()
        return StructType.fromJson(
            json.loads(schema_dir.read_text(f"columns={max(column_counts)}"))
        )
