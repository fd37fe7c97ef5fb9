"""Per-run and per-batch job metrics, such as late row counts or model error."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from waybill.sinks.folders import Folder

ReportMetrics = Mapping[str, float | None]

log = logging.getLogger(__name__)


def write_report(spark: SparkSession, output_dir: str, metrics: ReportMetrics) -> None:
    """Log ``metrics`` and write them to the next numbered JSON file in ``_reports``."""
    log.info("%s: %s", output_dir, dict(metrics))
    reports_dir = Folder(spark, f"{output_dir}/_reports")
    run_number = len(reports_dir.values_of("run")) + 1
    reports_dir.write_text(
        f"run={run_number:06}.json", json.dumps(dict(metrics), indent=2)
    )


def write_batch_report(
    spark: SparkSession, output_dir: str, batch_id: int, metrics: ReportMetrics
) -> None:
    """Write a micro-batch's ``metrics`` to ``_reports/batches``, unless its report exists."""
    reports_dir = Folder(spark, f"{output_dir}/_reports/batches")
    name = f"batch={batch_id:09}.json"
    if not (reports_dir / name).exists():
        reports_dir.write_text(name, json.dumps({"batch_id": batch_id, **metrics}))


def read_batch_reports(spark: SparkSession, output_dir: str) -> list[ReportMetrics]:
    """Read the metrics of each micro-batch from ``output_dir``, oldest first."""
    reports_dir = Folder(spark, f"{output_dir}/_reports/batches")
    return [
        json.loads(reports_dir.read_text(name))
        for name in reports_dir.matches("batch=*")
    ]


def read_reports(spark: SparkSession, output_dir: str) -> list[ReportMetrics]:
    """Read the metrics of each job run from ``output_dir``, oldest first."""
    reports_dir = Folder(spark, f"{output_dir}/_reports")
    return [
        json.loads(reports_dir.read_text(f"run={run}"))
        for run in sorted(reports_dir.values_of("run"))
    ]
