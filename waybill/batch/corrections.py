"""Event-time metrics, incrementally corrected with each day's newly arrived events."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.metrics import (
    CORRECTED_SCHEMA,
    apply_corrections,
    prepare_daily_arrivals,
    compute_daily_corrections,
    measure_columns,
    find_uncounted_records,
)
from waybill.schema import FACILITY, RECORD_ID_SCHEMA
from waybill.session import checkpoint_dataframe, run_in_parallel
from waybill.sinks.tables import AppendTable, MergeTable


class CorrectedMetrics:
    """Five-minute metrics table that updates stored windows instead of dropping late events.

    A ledger tracks the records counted by each load. An entry only takes effect once its load ID
    is committed to the metrics table, so a load that fails between the two writes is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = MergeTable(
            spark, path, CORRECTED_SCHEMA, partition_by="event_day"
        )
        self._ledger = AppendTable(
            spark, f"{path}/_counted", f"{RECORD_ID_SCHEMA}, copies bigint"
        )

    def load(self, enriched_df: DataFrame) -> None:
        """Merge events into the metrics table, with one commit per UTC arrival day.

        ``enriched_df`` must include each record's partition and offset. Days may be loaded in any
        order and split across loads, which may overlap: each record is counted as many times as it
        appears in the load with the most copies of it. Deduplication against earlier loads reads
        only the record IDs for the same days.
        """
        arrivals_df = self._without_counted(prepare_daily_arrivals(enriched_df))
        partition_cols = ("load_day", "event_day")
        corrections_df = compute_daily_corrections(arrivals_df).hint(
            "rebalance", *partition_cols
        )
        ledger_df = arrivals_df.select(*self._ledger.schema.names, "load_day")
        with self._table.folder.scratch() as staging_dir:
            corrections_dir = staging_dir / "tallies"
            ledger_dir = staging_dir / "entries"
            run_in_parallel(
                self._spark,
                lambda: corrections_df.write.partitionBy(*partition_cols).parquet(
                    corrections_dir.path
                ),
                lambda: ledger_df.write.partitionBy("load_day").parquet(
                    ledger_dir.path
                ),
            )
            reader = self._spark.read.schema(corrections_df.schema).option(
                "basePath", corrections_dir.path
            )
            for day in sorted(corrections_dir.values_of("load_day")):
                load_id, partition_dir = (
                    f"{day}_{uuid.uuid4().hex}",
                    corrections_dir / f"load_day={day}",
                )
                self._ledger.adopt(ledger_dir / f"load_day={day}", load_id)
                existing_df = self._table.read(partition_dir.values_of("event_day"))
                corrected_df = apply_corrections(
                    existing_df, reader.parquet(partition_dir.path)
                )
                self._table.replace(corrected_df, loads=[load_id])

    def read(self) -> DataFrame:
        """Read the corrected windows, each with its number of load days and latest load day."""
        return self._table.read().select(
            *FACILITY,
            "window_start",
            *measure_columns(),
            F.size("load_days").alias("load_count"),
            F.array_max("load_days").alias("last_load_day"),
        )

    def _without_counted(self, arrivals_df: DataFrame) -> DataFrame:
        """Drop already counted records. Duplicates share a day, so new days need no shuffle."""
        day_by_load_id = {
            load_id: date.fromisoformat(load_id.partition("_")[0])
            for load_id in self._table.loads()
        }
        is_loaded_day = F.col("load_day").isin(sorted(set(day_by_load_id.values())))
        overlap_df = arrivals_df.filter(is_loaded_day)
        overlap_days = {
            day for (day,) in overlap_df.select("load_day").distinct().collect()
        }
        if not overlap_days:
            return arrivals_df
        counted_df = self._ledger.read(
            load_id for load_id, day in day_by_load_id.items() if day in overlap_days
        )
        return arrivals_df.filter(~is_loaded_day).unionByName(
            checkpoint_dataframe(find_uncounted_records(overlap_df, counted_df))
        )
