"""Build incidents and facility rankings from the SLA breach events of stalled orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import is_stall
from waybill.functions.times import to_window_index, window_index_to_start, utc_day
from waybill.operators.facilities import with_facility_lookup


def find_breach_incidents(events: DataFrame) -> DataFrame:
    """Merge each facility's consecutive five-minute windows with breaches into incidents.

    Incidents are identified on one row per window, before orders are joined back and counted.
    """
    # Filter nulls explicitly: the join would add the filter to one side only, preventing scan reuse.
    stall_counts = (
        events.withColumn("slot", to_window_index("rowtime"))
        .filter(is_stall() & F.isnotnull("slot"))
        .groupBy("facility_id", "slot", "order_id")
        .count()
    )
    # Gaps and islands: the window index minus the row number is constant for consecutive windows.
    row_number = F.row_number().over(Window.partitionBy("facility_id").orderBy("slot"))
    breach_windows = (
        stall_counts.groupBy("facility_id", "slot")
        .agg(F.sum("count").alias("window_breaches"))
        .withColumn("incident", F.col("slot") - row_number)
    )
    return (
        stall_counts.join(breach_windows, ["facility_id", "slot"])
        .groupBy("facility_id", "incident")
        .agg(
            window_index_to_start(F.min("slot")).alias("incident_start"),
            window_index_to_start(F.max("slot") + 1).alias("incident_end"),
            (F.max("slot") - F.min("slot") + 1).alias("window_count"),
            F.sum("count").alias("sla_breach_count"),
            F.max("window_breaches").alias("peak_breaches"),
            F.count_distinct("order_id").alias("stuck_orders"),
        )
        .drop("incident")
    )


def rank_facilities_by_stalled_orders(
    events: DataFrame, facilities: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` facilities by stalled order count per UTC day and lookup region."""
    daily_counts = (
        events.filter(is_stall())
        .groupBy(utc_day("rowtime").alias("event_day"), "facility_id")
        .agg(
            F.count_distinct("order_id").alias("stuck_orders"),
            F.count("*").alias("sla_breach_count"),
        )
    )
    rank_window = Window.partitionBy("event_day", "lookup.region").orderBy(
        F.desc("stuck_orders"), F.desc("sla_breach_count"), "facility_id"
    )
    return (
        with_facility_lookup(daily_counts, facilities)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "event_day",
            "lookup.region",
            "place",
            "facility_id",
            "stuck_orders",
            "sla_breach_count",
        )
    )
