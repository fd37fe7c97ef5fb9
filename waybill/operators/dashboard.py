"""Tile and drill-down aggregations for the operations dashboard.

Most take the five-minute metrics, so they can run on the stored table instead of raw events.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import is_stall
from waybill.functions.times import DAY, WINDOW, to_window_index, utc_day
from waybill.functions.totals import share_of_total, sum_if
from waybill.operators.metrics import (
    mean_order_value,
    measure_columns,
    sum_columns,
    partial_aggregates,
)

DASHBOARD_SCHEMA = (
    "event_day date, facility_id string, order_state string, event_count bigint, "
    "sla_breach_count bigint, valued_events bigint, avg_order_value double, "
    "last_rowtime timestamp, value_sum double"
)

REACH_SCHEMA = "facility_id string, event_count bigint, orders binary, customers binary"

_DASHBOARD_KEY = ("event_day", "facility_id", "order_state")
# A sketch of 2 ** 14 registers takes at most 8 kB and has a standard error under 1%.
_HLL_PRECISION = 14


def compute_facility_throughput(metrics: DataFrame) -> DataFrame:
    """Count events per facility and find its peak window, breaking ties by earliest start."""
    peak_window = F.min(F.struct(-F.col("events"), "window_start"))
    return (
        metrics.groupBy("facility_id", "window_start")
        .agg(F.sum("total_orders").alias("events"))
        .groupBy("facility_id")
        .agg(
            F.sum("events").alias("total_orders"),
            F.count("*").alias("active_windows"),
            F.max("events").alias("peak_orders"),
            peak_window["window_start"].alias("peak_window_start"),
        )
    )


def compute_sla_breach_trend(metrics: DataFrame) -> DataFrame:
    """Compute the SLA breach count, breach rate and number of affected facilities per UTC day."""
    count_columns = ("total_orders", "sla_breach_count")
    return (
        metrics.groupBy(utc_day("window_start").alias("event_day"), "facility_id")
        .agg(*sum_columns(count_columns))
        .groupBy("event_day")
        .agg(
            *sum_columns(count_columns),
            (F.sum("sla_breach_count") / F.sum("total_orders")).alias("breach_rate"),
            F.count_if(F.col("sla_breach_count") > 0).alias("facilities_in_breach"),
        )
    )


def compute_state_distribution(enriched: DataFrame) -> DataFrame:
    """Compute the count and share of events per order state."""
    state_counts = enriched.groupBy("order_state").agg(
        F.count("*").alias("event_count")
    )
    return state_counts.withColumn(
        "event_share", share_of_total(state_counts, "event_count")
    )


def compute_average_order_value(metrics: DataFrame) -> DataFrame:
    """Compute the mean order value per facility, weighting each window by its event count."""
    weighted_sum = F.sum(F.col("avg_order_value") * F.col("total_orders"))
    total_weight = sum_if(F.isnotnull("avg_order_value"), "total_orders")
    return metrics.groupBy("facility_id").agg(
        F.sum("total_orders").alias("total_orders"),
        F.try_divide(weighted_sum, total_weight).alias("avg_order_value"),
    )


def build_dashboard_tiles(enriched: DataFrame, metrics: DataFrame) -> DataFrame:
    """Union the four tiles into one table of ``tile``, ``label`` and ``tile_value``."""
    sources = {
        "throughput": (
            compute_facility_throughput(metrics),
            "facility_id",
            "total_orders",
        ),
        "sla_breaches": (
            compute_sla_breach_trend(metrics),
            "event_day",
            "sla_breach_count",
        ),
        "state_share": (
            compute_state_distribution(enriched),
            "order_state",
            "event_share",
        ),
        "avg_order_value": (
            compute_average_order_value(metrics),
            "facility_id",
            "avg_order_value",
        ),
    }
    tile_dfs = (
        df.select(
            F.lit(tile).alias("tile"),
            F.col(label_column).cast("string").alias("label"),
            F.col(value_column).cast("double").alias("tile_value"),
        )
        for tile, (df, label_column, value_column) in sources.items()
    )
    return reduce(DataFrame.union, tile_dfs)


def interval_comparison(metrics: DataFrame) -> DataFrame:
    """Compare each facility window with those five minutes and 24 hours earlier (0 if missing)."""
    count_columns = {"orders": "total_orders", "breach": "sla_breach_count"}
    facility_window = Window.partitionBy("facility_id").orderBy("slot")
    deltas = {
        f"{prefix}_change{suffix}": F.col(column)
        - F.zeroifnull(F.sum(column).over(facility_window.rangeBetween(-lag, -lag)))
        for suffix, lag in (("", 1), ("_day", DAY // WINDOW))
        for prefix, column in count_columns.items()
    }
    return (
        metrics.groupBy("facility_id", "window_start")
        .agg(*sum_columns(list(count_columns.values())))
        .withColumn("slot", to_window_index("window_start"))
        .withColumns(deltas)
        .drop("slot")
    )


def network_rollup(enriched: DataFrame) -> DataFrame:
    """Roll up daily metrics by region and facility type, by each alone, and network-wide."""
    levels = F.lit(["region_type", "region", "type", "all"])
    dimensions = ["event_day", "region", "facility_type"]
    grouping_sets = [
        dimensions,
        ["event_day", "region"],
        ["event_day", "facility_type"],
        ["event_day"],
    ]
    return (
        enriched.withColumn("event_day", utc_day("rowtime"))
        .groupBy(*dimensions)
        .agg(*partial_aggregates())
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            *sum_columns(),
            F.get(levels, F.grouping_id().cast("int")).alias("rollup_level"),
        )
        .select(
            "event_day", "rollup_level", "region", "facility_type", *measure_columns()
        )
    )


def build_reach_sketches(enriched: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of distinct orders and customers per facility and UTC day.

    IDs are hashed first because the sketch ignores empty strings.
    """
    customer_hash = F.when(F.isnotnull("customer_id"), F.xxhash64("customer_id"))
    return enriched.groupBy("facility_id", utc_day("rowtime").alias("event_day")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("order_id"), _HLL_PRECISION).alias("orders"),
        F.hll_sketch_agg(customer_hash, _HLL_PRECISION).alias("customers"),
    )


def rollup_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by facility and day, by each alone, and overall."""
    levels = F.lit(["facility_day", "facility", "day", "all"])
    estimates = sketches.cube("facility_id", "event_day").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.get(levels, F.grouping_id().cast("int")).alias("rollup_level"),
    )
    return estimates.select("rollup_level", *estimates.columns[:-1])


def compute_dashboard_deltas(enriched: DataFrame) -> DataFrame:
    """Aggregate events into incremental live dashboard updates per UTC day, facility and state."""
    return (
        enriched.withColumn("event_day", utc_day("rowtime"))
        .groupBy(*_DASHBOARD_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_stall()).alias("sla_breach_count"),
            F.count("order_value").alias("valued_events"),
            F.sum("order_value").alias("value_sum"),
            F.max("rowtime").alias("last_rowtime"),
        )
    )


def merge_dashboard(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``compute_dashboard_deltas`` into stored DASHBOARD_SCHEMA rows."""
    return (
        stored.unionByName(changes, allowMissingColumns=True)
        .groupBy(*_DASHBOARD_KEY)
        .agg(
            *sum_columns(
                ["event_count", "sla_breach_count", "valued_events", "value_sum"]
            ),
            F.max("last_rowtime").alias("last_rowtime"),
        )
        .withColumn("avg_order_value", mean_order_value())
    )
