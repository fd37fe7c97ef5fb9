"""Five-minute facility metrics: streaming, restart recovery, schema upgrades and backfills."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch.backfill import MetricsHistory
from waybill.operators import metrics
from waybill.operators.enrich import enrich
from waybill.plans._sql import (
    WINDOW_CLOSED_PREDICATE,
    METRICS,
    EVENTS_CTE,
    build_events_cte,
)
from waybill.schema import FACILITY, METRIC_SCHEMA
from waybill.session import new_run_path
from waybill.sinks.layout import read_bucketed
from waybill.sources.tables import (
    read_events,
    stream_event_versions,
    stream_events,
    stream_files,
)
from waybill.streaming import core
from waybill.streaming.flow import FulfillmentFlow
from waybill.streaming.runtime import finish

# Two minutes into a window, so the job stops with that window partially aggregated.
DRILL_STOP = datetime(2025, 3, 6, 12, 2, tzinfo=UTC)


def facility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute metrics for each facility in batch from the stored events."""
    return metrics.facility_metrics(enrich(read_events(spark, data_dir)))


FACILITY_METRICS_SQL = f"{EVENTS_CTE} {METRICS}"


def facility_metrics_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream the enriched table into five-minute metrics, each window written once as it closes."""
    flow = FulfillmentFlow(spark, output or new_run_path(spark, "metrics"), every)
    flow.run(stream_events(spark, data_dir), features=False, warehouse=False)
    return flow.metrics()


FACILITY_METRICS_JOB_SQL = (
    f"{EVENTS_CTE} SELECT * FROM ({METRICS}) WHERE {WINDOW_CLOSED_PREDICATE}"
)


def facility_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill metrics for the dates the stored events cover, leaving other dates unchanged."""
    table = MetricsHistory(spark, output or new_run_path(spark, "metrics-backfill"))
    table.backfill(enrich(read_events(spark, data_dir)), first_day, last_day)
    return table.read()


FACILITY_METRICS_BACKFILL_SQL = FACILITY_METRICS_SQL


def metrics_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = DRILL_STOP
) -> DataFrame:
    """Simulate a restart by running the metrics job up to ``stop_at`` and then resuming it.

    Later events are added to the job's input only after the first run ends. Each window records
    which run wrote it, and the metrics match those of an uninterrupted run.
    """
    run_path = new_run_path(spark, "restart-drill")
    landing_path = f"{run_path}/landing"
    metrics_path = f"{run_path}/metrics"
    required_columns = (*FACILITY, *metrics.METRIC_INPUT_COLUMNS, "rowtime")
    events = enrich(read_events(spark, data_dir)).select(*required_columns)
    is_before_stop = F.col("rowtime") < stop_at
    for run_number, run_filter in enumerate([is_before_stop, ~is_before_stop], start=1):
        events.filter(run_filter).write.mode("append").parquet(landing_path)
        window_metrics = metrics.facility_metrics(
            stream_files(spark, landing_path, events.schema)
        )
        finish(
            core.append_bucketed(
                window_metrics.withColumn("written_in_run", F.lit(run_number)),
                metrics_path,
            )
        )
    return read_bucketed(
        spark, metrics_path, f"{METRIC_SCHEMA}, written_in_run int"
    ).drop("key", "bucket")


METRICS_RESTART_AFTER_STOP_SQL = f"""{EVENTS_CTE}
SELECT * EXCLUDE (key),
       CASE WHEN window_end + INTERVAL 30 SECOND <= (
           SELECT max(rowtime) FROM kept WHERE rowtime < TIMESTAMP '2025-03-06 12:02:00'
       ) THEN 1 ELSE 2 END AS written_in_run
FROM ({METRICS}) WHERE {WINDOW_CLOSED_PREDICATE}"""


def schema_upgrade_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream both event schema versions through one enrichment job, keeping the metrics schema."""
    output = output or new_run_path(spark, "upgrade")
    flow = FulfillmentFlow(spark, output, every, passthrough=("priority_tier",))
    flow.run(stream_event_versions(spark, data_dir), features=False, warehouse=False)
    return flow.metrics()


_BOTH_VERSIONS = "(FROM order_events_v1 UNION ALL BY NAME FROM order_events)"
SCHEMA_UPGRADE_JOB_SQL = f"{build_events_cte(_BOTH_VERSIONS)} SELECT * FROM ({METRICS}) WHERE {WINDOW_CLOSED_PREDICATE}"
