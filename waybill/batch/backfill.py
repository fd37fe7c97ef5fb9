"""Backfill day partitions of the metrics, feature and reach tables from stored events.

Each backfill commits its partitions atomically, so readers see all of them replaced or none.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import (
    DAY,
    LOOKBACK,
    WINDOW,
    is_in_date_range,
    shift_timestamp,
    utc_day,
)
from waybill.operators.dashboard import REACH_SCHEMA, build_reach_sketches
from waybill.operators.features import (
    PANE_SCHEMA,
    aggregate_feature_panes,
    compute_features_from_panes,
)
from waybill.operators.metrics import facility_metrics
from waybill.schema import FACILITY, FEATURE_SCHEMA, METRIC_SCHEMA
from waybill.session import cached, run_in_parallel
from waybill.sinks.layout import with_event_day
from waybill.sinks.tables import MergeTable

# Interval between the start of a window and the start of its last pane.
_LOOKBACK_OVERLAP = LOOKBACK - WINDOW


class _DayPartitionedTable:
    """Base class for tables partitioned by UTC day."""

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, f"{self.schema}, event_day date", "event_day"
        )

    def read(self) -> DataFrame:
        """Read the windows from all partitions."""
        return self._table.read().drop("event_day")


class MetricsHistory(_DayPartitionedTable):
    """Five-minute metrics table, partitioned by window start date."""

    schema = METRIC_SCHEMA

    def backfill(
        self,
        enriched_df: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite only the day partitions that have events in the optional date range."""
        events_df = enriched_df.filter(is_in_date_range("rowtime", first_day, last_day))
        self._table.replace(with_event_day(facility_metrics(events_df), "window_start"))


class DistinctCountHistory(_DayPartitionedTable):
    """Table of distinct-count sketches of orders and customers per facility and day."""

    schema = REACH_SCHEMA

    def backfill(
        self,
        enriched_df: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite only the day partitions that have events in the optional date range."""
        events_df = enriched_df.filter(is_in_date_range("rowtime", first_day, last_day))
        self._table.replace(build_reach_sketches(events_df))

    def read(self) -> DataFrame:
        """Read the sketches from all partitions."""
        return self._table.read()


class FeatureHistory(_DayPartitionedTable):
    """Rolling features table, partitioned by window start date.

    Panes near each day boundary are also stored, so a window that spans midnight can be recomputed
    after the adjacent day's events have expired.
    """

    schema = FEATURE_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{PANE_SCHEMA}, facility_type string, region string, event_day date"
        self._edges = MergeTable(spark, f"{path}/_edge_panes", schema, "event_day")

    def backfill(
        self,
        enriched_df: DataFrame,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Overwrite every window that overlaps a day with events in the optional date range.

        Windows that extend into a day outside this backfill use that day's last backfilled panes.
        """
        events_df = enriched_df.filter(is_in_date_range("rowtime", first_day, last_day))
        with cached(
            with_event_day(aggregate_feature_panes(events_df, FACILITY), "pane_start")
        ) as panes_df:
            days = sorted(map(date.fromisoformat, self._table.partitions_of(panes_df)))
            prev_days, next_days = (
                {day + offset for day in days}.difference(days)
                for offset in (-DAY, DAY)
            )
            is_affected = utc_day("window_start").isin(days) | utc_day(
                shift_timestamp("window_start", _LOOKBACK_OVERLAP)
            ).isin(days)

            adjacent_panes_df = self._edges.read(map(str, prev_days | next_days))
            recomputed_df = compute_features_from_panes(
                panes_df.unionByName(adjacent_panes_df), FACILITY
            ).filter(is_affected)
            unchanged_df = self._table.read(map(str, prev_days)).filter(~is_affected)
            windows_df = with_event_day(recomputed_df, "window_start").unionByName(
                unchanged_df
            )
            is_edge_pane = utc_day(
                shift_timestamp("pane_start", -_LOOKBACK_OVERLAP)
            ) != utc_day(shift_timestamp("pane_start", _LOOKBACK_OVERLAP))
            run_in_parallel(
                enriched_df.sparkSession,
                lambda: self._table.replace(windows_df, emptying=map(str, prev_days)),
                lambda: self._edges.replace(
                    panes_df.filter(is_edge_pane), emptying=map(str, days)
                ),
            )
