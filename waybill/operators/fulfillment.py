"""Metrics that count each order once: revenue, losses, stage durations, funnel and backlog.

An order's milestones are minimums over its events. They are partially aggregated before the
shuffle, so a skewed order ID shuffles one row per task, and duplicates do not affect the result.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import (
    arrival_order_struct,
    in_state,
    is_high_value,
    is_terminal,
)
from waybill.functions.times import millis_between, utc_day, window_start
from waybill.functions.totals import percentiles_ms
from waybill.operators.timeline import Timeline
from waybill.schema import (
    ASSIGNED,
    CANCELLED,
    CREATED,
    DELIVERED,
    DELIVERY_LINE,
    IN_TRANSIT,
    POSITION,
    PROCESSING,
    RECORD_ID,
)

FUNNEL_STEPS = ("created", "assigned", "processing", "in_transit", "delivered")


def first_record_in_state(state: str, *columns: Column | str) -> Column:
    """Aggregate to the position and ``columns`` of the first record in ``state``, or null."""
    return F.min(F.when(in_state(state), arrival_order_struct(*columns)))


def get_first_records(events: DataFrame, state: str, *columns: str) -> DataFrame:
    """Return the position and ``columns`` of each order's first record in ``state``, if any."""
    return (
        events.filter(in_state(state))
        .groupBy("order_id")
        .agg(F.min(arrival_order_struct(*columns)).alias("first"))
        .select("order_id", "first.*")
    )


def get_orders_with_delivery_time(events: DataFrame, *columns: str) -> DataFrame:
    """Return each order's creation record, with ``delivered_at`` if its first delivery is later."""
    orders = (
        events.filter(in_state(CREATED, DELIVERED))
        .groupBy("order_id")
        .agg(
            first_record_in_state(CREATED, *columns).alias("creation"),
            F.min(F.when(in_state(DELIVERED), F.col("rowtime"))).alias("delivery"),
        )
    )
    delivered_at = F.when(
        F.col("delivery") > F.col("creation.rowtime"), F.col("delivery")
    )
    return orders.filter(F.isnotnull("creation")).select(
        "order_id", "creation.*", delivered_at.alias("delivered_at")
    )


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Total delivered orders, revenue, items and customers per facility and UTC delivery day."""
    columns = ("facility_id", "customer_id", "item_count", "order_value")
    return (
        get_first_records(events, DELIVERED, *columns)
        .groupBy("facility_id", utc_day("rowtime").alias("event_day"))
        .agg(
            F.count("*").alias("delivered_orders"),
            F.sum("order_value").alias("revenue"),
            F.avg("order_value").alias("avg_order_value"),
            F.sum("item_count").alias("item_total"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def compute_cancellation_losses(events: DataFrame) -> DataFrame:
    """Count cancelled orders and sum their value per facility and cancellation stage."""
    previous_state = F.col("previous_state")
    stage = (
        F.when(previous_state.isin(CREATED, ASSIGNED), previous_state)
        .when(previous_state.isin(PROCESSING, IN_TRANSIT, DELIVERED), "too_late")
        .otherwise("unknown")
    )
    events_with_stage = events.withColumn("stage", stage)
    return (
        get_first_records(
            events_with_stage, CANCELLED, "facility_id", "stage", "order_value"
        )
        .groupBy("facility_id", "stage")
        .agg(
            F.count("*").alias("cancelled_orders"),
            F.count_if(is_high_value()).alias("high_value_orders"),
            F.sum("order_value").alias("lost_value"),
        )
    )


def compute_delivery_time_percentiles(events: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 creation-to-delivery time per facility type and priority tier."""
    duration = millis_between("rowtime", "delivered_at")
    return (
        get_orders_with_delivery_time(events, "facility_type", "priority_tier")
        .filter(F.isnotnull("delivered_at"))
        .groupBy("facility_type", "priority_tier")
        .agg(F.count("*").alias("order_count"), *percentiles_ms(duration, (50, 90, 99)))
    )


def compute_stage_durations(events: DataFrame) -> DataFrame:
    """Summarize the time from entering a stage to entering the next, per facility and stage."""
    stage_entries = (
        events.filter(in_state(*DELIVERY_LINE))
        .groupBy("order_id")
        .agg(
            *(
                first_record_in_state(state, "facility_id").alias(state)
                for state in DELIVERY_LINE
            )
        )
    )
    durations = (
        F.struct(
            f"{state}.facility_id",
            F.lit(state).alias("stage"),
            millis_between(f"{state}.rowtime", f"{next_state}.rowtime").alias(
                "stay_ms"
            ),
        )
        for state, next_state in pairwise(DELIVERY_LINE)
    )
    return (
        stage_entries.select(F.inline(F.array(*durations)))
        .filter(F.col("stay_ms") >= 0)
        .groupBy("facility_id", "stage")
        .agg(
            F.count("*").alias("order_count"),
            F.min("stay_ms").alias("min_ms"),
            F.avg("stay_ms").alias("avg_ms"),
            F.max("stay_ms").alias("max_ms"),
        )
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count orders that reach each funnel step in sequence, per day and facility type at creation.

    An order advances when an event matches its next expected step. Each chunk of its history is
    reduced to a small transition table that maps steps completed before the chunk to steps
    completed after it, so chunks are processed independently and then composed.
    """
    step_index = F.array_position(F.lit(list(DELIVERY_LINE)), F.col("order_state")) - 1
    step_events = events.filter(in_state(*DELIVERY_LINE)).select(
        "order_id",
        *POSITION,
        # Break timestamp ties by funnel step order, regardless of offset.
        (F.unix_millis("rowtime") * len(FUNNEL_STEPS) + step_index).alias("moment"),
        F.when(in_state(CREATED), arrival_order_struct("facility_type")).alias(
            "creation"
        ),
    )
    timeline = Timeline.of(step_events, ["order_id"], ["moment", *RECORD_ID])
    chunks = timeline.rows.groupBy(*timeline.chunk_columns).agg(
        F.sort_array(F.collect_list("moment")).alias("moments"),
        F.min("creation").alias("creation"),
    )
    max_steps_before = F.when(F.col("chunk") == 0, 0).otherwise(len(FUNNEL_STEPS))
    transition_table = F.transform(
        F.sequence(F.lit(0), max_steps_before), _advance_funnel
    ).alias("after")
    orders = chunks.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk", transition_table))).alias(
            "chunks"
        ),
        F.min("creation").alias("creation"),
    )
    step_counts = (
        F.count_if(F.col("taken") > i).alias(name)
        for i, name in enumerate(FUNNEL_STEPS)
    )
    return (
        orders.filter(F.isnotnull("creation"))
        .withColumn(
            "taken",
            F.aggregate("chunks.after", F.lit(0), lambda acc, table: table[acc]),
        )
        .groupBy(
            utc_day("creation.rowtime").alias("created_day"), "creation.facility_type"
        )
        .agg(*step_counts)
        .withColumn("delivery_rate", F.col("delivered") / F.col("created"))
    )


def _advance_funnel(steps_before: Column) -> Column:
    def advance_step(completed: Column, sort_key: Column) -> Column:
        return completed + (
            F.pmod(sort_key, F.lit(len(FUNNEL_STEPS))) == completed
        ).cast("int")

    return F.aggregate("moments", steps_before, advance_step)


def compute_open_backlog(events: DataFrame) -> DataFrame:
    """Count opened, closed and still-open orders per facility and five-minute window.

    Windows in which no order opened or closed are omitted.
    """
    orders = events.groupBy("order_id").agg(
        F.min(arrival_order_struct("facility_id")).alias("opening"),
        F.min(F.when(is_terminal(), F.col("rowtime"))).alias("closed_at"),
    )
    changes = orders.select(
        "opening.facility_id",
        F.posexplode(F.array("opening.rowtime", "closed_at")).alias(
            "closes", "changed_at"
        ),
    )
    cumulative_window = Window.partitionBy("facility_id").orderBy("window_start")
    return (
        changes.filter(F.isnotnull("changed_at"))
        .groupBy("facility_id", window_start("changed_at").alias("window_start"))
        .agg(
            F.sum(1 - F.col("closes")).alias("opened"), F.sum("closes").alias("closed")
        )
        .withColumn(
            "open_orders",
            F.sum(F.col("opened") - F.col("closed")).over(cumulative_window),
        )
    )
