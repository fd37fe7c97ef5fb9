"""End-to-end streaming pipeline from raw order events to metrics, features and the warehouse.

    events -> enrichment -> enriched -+-> metrics --> warehouse
                                      +-> features
                                      +-------------> warehouse

Each arrow is a streaming query that reads its upstream table and has its own checkpoint, so it can
stop, lag and resume independently of the others.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.streaming import core
from waybill.streaming.runtime import run_in_stages
from waybill.streaming.warehouse import Warehouse


@dataclass(frozen=True)
class FulfillmentFlow:
    """The pipeline's streaming jobs and their tables, stored under the ``output`` directory."""

    spark: SparkSession
    output: str
    every: timedelta | None = None
    passthrough: tuple[str, ...] = ()

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse, which receives enriched events and metrics but not features."""
        return Warehouse(self.spark, f"{self.output}/warehouse")

    def run(
        self,
        events: DataFrame,
        metrics: bool = True,
        features: bool = True,
        warehouse: bool = True,
    ) -> None:
        """Run enrichment on the ``events`` stream, followed by the enabled downstream jobs.

        Returns once all available input is processed. If ``every`` is set, jobs run until stopped.
        """
        consumers = {
            self.start_metrics: metrics,
            self.start_features: features,
            self.start_event_load: warehouse,
        }
        run_in_stages(
            [lambda: self.start_enrichment(events)],
            [start_job for start_job, is_enabled in consumers.items() if is_enabled],
            [self.start_metric_load] if metrics and warehouse else [],
            overlap=self.every is not None,
        )

    def start_enrichment(self, events: DataFrame) -> StreamingQuery:
        """Start the job that writes the enriched events shared by all downstream jobs."""
        return core.start_enrichment(
            events, self._path("enriched"), self.passthrough, self.every
        )

    def start_metrics(self) -> StreamingQuery:
        """Start the job that writes the five-minute metrics."""
        return core.start_metrics(
            self._follow_enriched(), self._path("metrics"), every=self.every
        )

    def start_features(self) -> StreamingQuery:
        """Start the job that writes the rolling features."""
        enriched = self._follow_enriched()
        return core.start_features(enriched, self._path("features"), every=self.every)

    def start_event_load(self) -> StreamingQuery:
        """Start the job that loads the enriched events into the warehouse."""
        return self.warehouse.start_event_load(self._follow_enriched(), self.every)

    def start_metric_load(self) -> StreamingQuery:
        """Start the job that loads the metrics into the warehouse."""
        metrics = core.stream_metrics(self.spark, self._path("metrics"))
        return self.warehouse.start_metric_load(metrics, self.every)

    def enriched(self) -> DataFrame:
        """Read the enriched events written so far."""
        return core.read_enriched(self.spark, self._path("enriched"), self.passthrough)

    def metrics(self) -> DataFrame:
        """Read the closed metric windows written so far."""
        return core.read_metrics(self.spark, self._path("metrics"))

    def features(self) -> DataFrame:
        """Read the closed feature windows written so far."""
        return core.read_features(self.spark, self._path("features"))

    def _path(self, table: str) -> str:
        return f"{self.output}/{table}"

    def _follow_enriched(self) -> DataFrame:
        return core.stream_enriched(
            self.spark, self._path("enriched"), self.passthrough
        )


def reconcile(
    enriched: DataFrame, metrics: DataFrame, features: DataFrame
) -> DataFrame:
    """Return per-facility totals from the three tables, to check that they are consistent."""
    one = F.lit(1)
    metric_counts = metrics.select(
        "facility_id",
        one.alias("metric_rows"),
        F.col("total_orders").alias("metric_events"),
        F.col("sla_breach_count").alias("sla_breaches"),
    )
    feature_counts = features.select(
        "facility_id",
        one.alias("feature_rows"),
        F.col("rolling_order_volume").alias("feature_events"),
        F.col("sla_breach_flag").cast("int").alias("flagged_windows"),
    )
    all_counts = (
        enriched.select("facility_id", one.alias("enriched_rows"))
        .unionByName(metric_counts, allowMissingColumns=True)
        .unionByName(feature_counts, allowMissingColumns=True)
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns[1:])
    return all_counts.groupBy("facility_id").agg(*totals)
