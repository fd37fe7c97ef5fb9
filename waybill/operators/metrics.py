"""Operational metrics per facility in tumbling windows.

The metrics are derived from additive partial aggregates. These can be summed across any split of
the data, which enables rollups, corrections and map-side combining for high-volume facilities.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import in_state, is_stall
from waybill.functions.times import (
    WATERMARK_DELAY,
    WINDOW,
    to_interval_string,
    utc_day,
    window_start,
)
from waybill.schema import (
    CANCELLED,
    FACILITY,
    FACILITY_SCHEMA,
    RECORD_ID,
    Field,
    to_ddl,
    names,
)

# The enriched event columns that the partial aggregates read.
METRIC_INPUT_COLUMNS = ("order_state", "previous_state", "order_value", "is_high_value")
PARTIAL_AGG_FIELDS = (
    Field("total_orders", "bigint"),
    Field("value_sum", "double", nullable=True),
    Field("valued_events", "bigint"),
    Field("cancellation_count", "bigint"),
    Field("high_value_count", "bigint"),
    Field("sla_breach_count", "bigint"),
)
PARTIAL_AGG_COLUMNS = names(PARTIAL_AGG_FIELDS)

CORRECTED_SCHEMA = (
    f"{FACILITY_SCHEMA}, window_start timestamp, {to_ddl(PARTIAL_AGG_FIELDS)}, load_days array<date>, "
    "event_day date"
)

_YEAR_3000_MS = int(datetime(3000, 1, 1, tzinfo=UTC).timestamp()) * 1000


def partial_aggregates() -> list[Column]:
    """Return the expressions that aggregate enriched events into PARTIAL_AGG_COLUMNS."""
    return [
        F.count("*").alias("total_orders"),
        F.sum("order_value").alias("value_sum"),
        F.count("order_value").alias("valued_events"),
        F.count_if(in_state(CANCELLED)).alias("cancellation_count"),
        F.count_if("is_high_value").alias("high_value_count"),
        F.count_if(is_stall()).alias("sla_breach_count"),
    ]


def sum_columns(columns: Sequence[str] = PARTIAL_AGG_COLUMNS) -> list[Column]:
    """Return a sum expression for each of ``columns``, aliased to the same name."""
    return [F.sum(name).alias(name) for name in columns]


def mean_order_value() -> Column:
    """Return the mean order value from partial aggregates, or null if no event had a value."""
    return F.try_divide("value_sum", "valued_events")


def measure_columns() -> list[Column | str]:
    """Return the five output measures, derived from partial aggregates."""
    return [
        "total_orders",
        mean_order_value().alias("avg_order_value"),
        "cancellation_count",
        "high_value_count",
        "sla_breach_count",
    ]


def window_key_columns(group_columns: Sequence[str] = FACILITY) -> list[Column | str]:
    """Return the output key columns and window bounds for rows grouped by ``window``."""
    return [
        F.col("facility_id").alias("key"),
        *group_columns,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def facility_metrics(
    enriched: DataFrame,
    time_column: str = "rowtime",
    window_size: timedelta = WINDOW,
    wait: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute volume, mean value, cancellations, high-value events and SLA breaches.

    Results are per facility and window. ``total_orders`` counts events rather than orders,
    including duplicates. In batch mode every window is emitted. In streaming mode a window is
    emitted once, when ``time_column`` has passed its end by the watermark delay ``wait``.
    """
    return (
        enriched.withWatermark(time_column, to_interval_string(wait))
        .groupBy(*FACILITY, F.window(time_column, to_interval_string(window_size)))
        .agg(*partial_aggregates())
        .select(*window_key_columns(), *measure_columns())
    )


def with_business_time(events: DataFrame) -> DataFrame:
    """Add the sender's uncorrected timestamp as ``business_time``; keep only years 1970 to 2999."""
    in_range_events = events.filter(
        F.col("event_timestamp").between(0, _YEAR_3000_MS - 1)
    )
    return in_range_events.withColumn(
        "business_time", F.timestamp_millis("event_timestamp")
    )


def prepare_daily_arrivals(enriched: DataFrame) -> DataFrame:
    """Select each row's metric inputs with its window, UTC ``load_day`` and ``copies`` set to 1."""
    return with_business_time(enriched).select(
        *RECORD_ID,
        *FACILITY,
        *METRIC_INPUT_COLUMNS,
        window_start("business_time").alias("window_start"),
        utc_day("rowtime").alias("load_day"),
        F.lit(1).cast("bigint").alias("copies"),
    )


def find_uncounted_records(arrivals: DataFrame, counted: DataFrame) -> DataFrame:
    """Return records with more ``copies`` in ``arrivals`` than in ``counted``, and the difference."""
    attribute_columns = [
        name for name in arrivals.columns if name not in counted.columns
    ]
    negated_counts = counted.withColumn("copies", -F.col("copies"))
    return (
        arrivals.unionByName(negated_counts, allowMissingColumns=True)
        .groupBy(*RECORD_ID)
        .agg(
            *sum_columns(["copies"]),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in attribute_columns
            ),
        )
        .filter(F.col("copies") > 0)
    )


def compute_daily_corrections(arrivals: DataFrame) -> DataFrame:
    """Aggregate ``prepare_daily_arrivals`` rows into deltas by load day and business-time window."""
    group_columns = [*FACILITY, "window_start", "load_day"]
    return (
        arrivals.groupBy(*group_columns, "copies")
        .agg(*partial_aggregates())
        .select(
            *group_columns,
            *(
                (F.col(name) * F.col("copies")).alias(name)
                for name in PARTIAL_AGG_COLUMNS
            ),
        )
        .withColumn("event_day", utc_day("window_start"))
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the deltas from ``compute_daily_corrections`` to stored windows in CORRECTED_SCHEMA."""
    deltas = corrections.withColumn("load_days", F.array("load_day")).drop("load_day")
    return (
        stored.unionByName(deltas)
        .groupBy(*FACILITY, "window_start", "event_day")
        .agg(
            *sum_columns(),
            F.array_distinct(F.flatten(F.collect_set("load_days"))).alias("load_days"),
        )
    )
