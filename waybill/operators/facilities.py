"""Facility lookup joins, attribute history and activity gaps.

Events are pre-aggregated to one row per facility and time slot, so the size of each per-facility
sort grows with the time span rather than the event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.times import to_millis, millis_between, to_window_index, utc_day
from waybill.schema import FACILITY


def with_facility_lookup(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add a ``lookup`` struct with the facility's type and region, or null if there is no match.

    The broadcast hint is omitted on purpose: Spark broadcasts the lookup table if it is small
    enough, and otherwise falls back to a shuffle join and splits the skewed partitions.
    """
    lookup = facilities.select(
        "facility_id", F.struct("facility_type", "region").alias("lookup")
    )
    return df.join(lookup, "facility_id", "left").select(*df.columns, "lookup")


def attach_facility(events: DataFrame, facilities: DataFrame) -> DataFrame:
    """Overwrite each event's facility type and region with the lookup table's values.

    ``lookup_result`` records whether the producer's values matched or differed, or whether the
    facility is unknown, in which case both columns become null.
    """
    matches_lookup = F.struct("facility_type", "region") == F.col("lookup")
    result = (
        F.when(F.isnull("lookup"), "unknown")
        .when(matches_lookup, "same")
        .otherwise("differs")
    )
    return (
        with_facility_lookup(events, facilities)
        .withColumn("lookup_result", result)
        .withColumns(
            {name: F.col("lookup")[name] for name in ("facility_type", "region")}
        )
        .drop("lookup")
    )


def build_attribute_history(events: DataFrame) -> DataFrame:
    """Build a daily SCD Type 2 history of each facility's reported type and region.

    Each day uses its most frequent pair, so a few misconfigured producers do not create a version.
    """
    facility_window = Window.partitionBy("facility_id").orderBy("valid_from")
    attributes = F.struct("facility_type", "region").alias("pair")
    return (
        events.dropna(subset=list(FACILITY))
        .groupBy(*FACILITY, utc_day("rowtime").alias("valid_from"))
        .count()
        .groupBy("facility_id", "valid_from")
        .agg(F.min(F.struct(-F.col("count"), attributes))["pair"].alias("pair"))
        .withColumn(
            "continues", F.lag("pair").over(facility_window).eqNullSafe(F.col("pair"))
        )
        .filter(~F.col("continues"))
        .select("facility_id", "pair.*", "valid_from")
        .withColumn("valid_to", F.lead("valid_from").over(facility_window))
        .withColumn("is_current", F.isnull("valid_to"))
    )


def find_activity_gaps(
    events: DataFrame, facilities: DataFrame, min_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find each known facility's gaps of at least ``min_gap`` over the events' full time span."""
    # A gap cannot fit inside a ``min_gap`` slot, so each slot's first and last timestamps suffice.
    slots = events.groupBy(
        "facility_id", to_window_index("rowtime", min_gap).alias("slot")
    ).agg(F.min("rowtime").alias("first"), F.max("rowtime").alias("last"))
    time_span = slots.agg(F.array(F.min("first"), F.max("last"))).scalar()
    boundary_rows = (
        facilities.select("facility_id", time_span.alias("span"))
        .select("facility_id", F.explode("span").alias("first"))
        .withColumns({"last": F.col("first"), "is_listed": F.lit(True)})
    )
    facility_window = Window.partitionBy("facility_id")
    return (
        slots.unionByName(boundary_rows, allowMissingColumns=True)
        .select(
            "facility_id",
            F.lag("last")
            .over(facility_window.orderBy("first", "last"))
            .alias("silent_from"),
            F.col("first").alias("silent_until"),
            F.bool_or("is_listed").over(facility_window).alias("is_listed"),
        )
        .withColumn("silence_ms", millis_between("silent_from", "silent_until"))
        .filter(F.col("is_listed") & (F.col("silence_ms") >= to_millis(min_gap)))
        .drop("is_listed")
    )
