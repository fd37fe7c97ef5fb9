"""Serving tables maintained by streaming upserts, for dashboards and online lookups.

Writes are versioned by micro-batch ID, so replaying a batch is idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.dashboard import (
    DASHBOARD_SCHEMA,
    compute_dashboard_deltas,
    merge_dashboard,
)
from waybill.operators.features import get_latest_features, compute_rolling_features
from waybill.operators.lateness import (
    PROCESSING_LATENCY_SCHEMA,
    compute_processing_latency,
)
from waybill.operators.lifecycle import (
    STATUS_SCHEMA,
    merge_statuses,
    get_latest_order_status,
)
from waybill.schema import FEATURE_SCHEMA
from waybill.sinks.tables import AppendTable, MergeTable, SnapshotTable
from waybill.streaming.runtime import for_each_batch, for_each_nonempty_batch


class LiveDashboard:
    """Throughput, breaches and mean value per UTC day, facility and state.

    Each batch is merged into the affected day partitions, so late events are always counted and the
    streaming query itself is stateless.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, DASHBOARD_SCHEMA, partition_by="event_day"
        )

    def start(
        self, enriched: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of enriched events."""
        projected = enriched.select(
            "rowtime", "facility_id", "order_state", "previous_state", "order_value"
        )
        return for_each_batch(
            projected, self.upsert, self._table.folder.path, trigger_interval
        )

    def upsert(self, enriched: DataFrame, batch_id: int) -> None:
        """Merge one batch of events into the dashboard aggregates."""
        self._table.merge(compute_dashboard_deltas(enriched), merge_dashboard, batch_id)

    def read(self) -> DataFrame:
        """Return the current dashboard aggregates."""
        return self._table.read().drop("value_sum")


class OrderStatus:
    """A merge-on-read table of each order's current status.

    Each batch appends one row per affected order without reading the table. Merging statuses is
    commutative and idempotent, so these changes are applied at read time. Every ``compact_every``
    batches, the table is compacted into a snapshot to keep reads cheap.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 1_000):
        self._path = path
        self._compact_every = compact_every
        self._changes = AppendTable(spark, f"{path}/changes", STATUS_SCHEMA)
        self._merged = SnapshotTable(spark, f"{path}/merged", STATUS_SCHEMA)

    def start(
        self, events: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of validated events."""
        projected = events.drop(
            "facility_type", "region", "item_count", "previous_state"
        )
        return for_each_batch(projected, self.upsert, self._path, trigger_interval)

    def upsert(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the latest status of each order in the batch."""
        self._changes.append(get_latest_order_status(events), batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            self._merged.write(self._current(), version=batch_id)

    def read(self) -> DataFrame:
        """Return the current status of each order."""
        return self._current().drop("source_partition", "source_offset")

    def _current(self) -> DataFrame:
        snapshot_version = self._merged.newest()
        changes = self._changes.read(
            load_id
            for load_id in self._changes.loads()
            if int(load_id) > snapshot_version
        )
        return merge_statuses(self._merged.read().unionByName(changes)).select(
            changes.columns
        )


class LatestFeatures:
    """Features from each facility's latest closed window, for online scoring."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, FEATURE_SCHEMA)

    def start(
        self, enriched: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start updating the table from a stream of enriched events."""
        features = compute_rolling_features(enriched)
        return for_each_nonempty_batch(
            features, self.upsert, self._table.folder.path, trigger_interval
        )

    def upsert(self, features: DataFrame, batch_id: int) -> None:
        """Upsert features from closed windows. An older window never replaces a newer one."""
        self._table.write(
            get_latest_features(self._table.read().unionByName(features)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest feature row for each facility."""
        return self._table.read().drop("key")


class LatencyMonitor:
    """Enrichment latency per facility, aggregated since the job first started."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, PROCESSING_LATENCY_SCHEMA)

    def start(
        self, enriched: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start updating the table from the enrichment job's output."""
        latency_metrics = compute_processing_latency(enriched)
        return for_each_nonempty_batch(
            latency_metrics,
            self._table.write,
            self._table.folder.path,
            trigger_interval,
            "complete",
        )

    def read(self) -> DataFrame:
        """Return one row of latency metrics per facility."""
        return self._table.read()
