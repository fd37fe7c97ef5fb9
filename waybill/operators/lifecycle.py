"""Order lifecycle analysis: outcomes, stall episodes, state paths and consistency checks.

An order id can be a hot key too: a stuck scanner repeats one, and many senders share the empty id.
Every operation that needs an order's records in sequence therefore uses a ``Timeline``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import (
    arrival_order_struct,
    in_state,
    is_stall,
    is_terminal,
    tier_or_default,
)
from waybill.functions.times import SECOND, millis_between, to_window_index
from waybill.functions.totals import share_of_total
from waybill.operators.timeline import Timeline, running_max, running_last
from waybill.schema import CANCELLED, CREATED, DELIVERED, POSITION, RECORD_ID
from waybill.session import checkpoint_dataframe

# An order that has been reporting a stall for this long is overdue.
STALL_THRESHOLD = timedelta(minutes=8)

STATUS_SCHEMA = (
    "order_id string, facility_id string, order_state string, customer_id string, "
    "order_value float, priority_tier string, event_timestamp bigint, rowtime timestamp, "
    "is_terminal boolean, first_seen timestamp, source_partition int, source_offset bigint"
)


def build_order_timeline(events: DataFrame, *columns: Column | str) -> Timeline:
    """Build a timeline keyed by order id, selecting only the POSITION columns and ``columns``."""
    return Timeline.of(
        events.select("order_id", *POSITION, *columns), ["order_id"], POSITION
    )


def derive_previous_state(events: DataFrame) -> DataFrame:
    """Derive each record's previous state from its order's history and compare it to the sender's.

    Pass events that have not been filtered for required fields: a record without a facility still
    belongs to its order.
    """
    valid_events = events.dropna(subset=["order_id", "order_state"])
    timeline = build_order_timeline(valid_events, "order_state", "previous_state")
    records = timeline.with_earlier(
        derived_previous_state=running_last(F.col("order_state"))
    ).distinct()
    return records.rows.select(
        *RECORD_ID,
        "order_id",
        "rowtime",
        "order_state",
        "previous_state",
        "derived_previous_state",
        F.equal_null("previous_state", "derived_previous_state").alias("agrees"),
    )


def order_outcomes(events: DataFrame) -> DataFrame:
    """Assign each order the first matching outcome: sla_breach, cancel, complete or open."""
    records = (
        build_order_timeline(events, "order_state", is_stall().alias("stalled"))
        .distinct()
        .rows
    )
    return records.groupBy("order_id").agg(
        F.when(F.bool_or("stalled"), "sla_breach")
        .when(F.bool_or(in_state(CANCELLED)), "cancel")
        .when(F.bool_or(in_state(DELIVERED)), "complete")
        .otherwise("open")
        .alias("outcome"),
        F.count("*").alias("event_count"),
        F.count_if("stalled").alias("stall_events"),
        F.min("rowtime").alias("first_rowtime"),
        F.max("rowtime").alias("last_rowtime"),
    )


def stall_episodes(
    events: DataFrame, overdue_after: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return each run of consecutive stall events per order, with its duration in whole seconds."""
    return (
        _with_stall_episode(events)
        .filter("stalled")
        .groupBy("order_id", F.col("episode").cast("int").alias("episode_number"))
        .agg(
            F.min_by("facility_id", arrival_order_struct()).alias("facility_id"),
            F.count("*").alias("stall_events"),
            F.min("rowtime").alias("started_at"),
            F.max("rowtime").alias("ended_at"),
        )
        .withColumn(
            "duration_seconds",
            to_window_index("ended_at", SECOND) - to_window_index("started_at", SECOND),
        )
        .withColumn(
            "overdue", F.col("duration_seconds") >= overdue_after.total_seconds()
        )
    )


def summarize_stall_resolutions(events: DataFrame) -> DataFrame:
    """Aggregate stall episode counts and resolution times by facility and next state.

    An episode is attributed to the facility of its first stall event. Its ``next_state`` comes from
    the record after its last stall event, and is null while the order is still stalled.
    """
    is_resolved = ~F.col("stalled")
    episodes = (
        _with_stall_episode(events, "order_state")
        .filter(F.col("stalled") | F.col("was_stalled"))
        .groupBy("order_id", "episode")
        .agg(
            F.min_by("facility_id", arrival_order_struct()).alias("facility_id"),
            F.max(F.when(is_resolved, F.col("order_state"))).alias("next_state"),
            millis_between(
                F.min("rowtime"), F.max(F.when(is_resolved, F.col("rowtime")))
            ).alias("ms"),
        )
    )
    return episodes.groupBy("facility_id", "next_state").agg(
        F.count("*").alias("episode_count"),
        F.avg("ms").alias("avg_stuck_ms"),
        F.max("ms").alias("max_stuck_ms"),
    )


def find_inconsistent_orders(events: DataFrame) -> DataFrame:
    """Find orders with signs of an id collision, lost events or events after a terminal state."""
    distinct_count_columns = {
        "customer_count": "customer_id",
        "facility_count": "facility_id",
        "value_count": "order_value",
    }
    timeline = build_order_timeline(
        events, "order_state", *distinct_count_columns.values()
    )
    records = (
        timeline.with_earlier(had_ended=running_max(is_terminal())).distinct().rows
    )
    variants = records.groupBy(
        *timeline.chunk_columns, *distinct_count_columns.values()
    ).agg(
        F.bool_or(in_state(CREATED)).alias("created"),
        F.bool_or(in_state(DELIVERED)).alias("delivered"),
        F.bool_or(in_state(CANCELLED)).alias("cancelled"),
        F.count_if("had_ended").alias("after_end"),
    )
    # Most orders have a single, consistent variant, so filter them out before the next shuffle.
    is_only_variant = ~F.col("is_heavy") & (F.col("variants") == 1)
    is_consistent = (
        F.col("created")
        & ~(F.col("delivered") & F.col("cancelled"))
        & (F.col("after_end") == 0)
    )
    orders = (
        variants.withColumn("variants", F.count("*").over(timeline.whole_chunk()))
        .filter(~(is_only_variant & is_consistent))
        .groupBy("order_id")
        .agg(
            *(
                F.count_distinct(column).alias(name)
                for name, column in distinct_count_columns.items()
            ),
            (~F.bool_or("created")).alias("missing_creation"),
            (F.bool_or("delivered") & F.bool_or("cancelled")).alias("both_endings"),
            F.sum("after_end").alias("events_after_end"),
        )
    )
    return orders.filter(
        (F.greatest(*distinct_count_columns) > 1)
        | F.col("missing_creation")
        | F.col("both_endings")
        | (F.col("events_after_end") > 0)
    )


def compute_path_variants(events: DataFrame) -> DataFrame:
    """Return each distinct sequence of order states with its frequency and mean duration.

    Consecutive duplicate states are dropped and each chunk is concatenated first, so the per-order
    aggregation collects only the path itself.
    """
    timeline = build_order_timeline(events, "order_state")
    records = timeline.with_earlier(before=running_last(F.col("order_state"))).rows
    transition = F.when(
        ~F.equal_null("order_state", "before"), arrival_order_struct("order_state")
    )
    segments = records.groupBy(*timeline.chunk_columns).agg(
        F.sort_array(F.collect_list(transition))["order_state"].alias("states"),
        F.min("rowtime").alias("first"),
        F.max("rowtime").alias("last"),
    )
    segment_text = F.array_join("states", ">").alias("text")
    segment = F.when(F.size("states") > 0, F.struct("chunk", segment_text))
    orders = segments.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_list(segment))["text"], ">").alias(
            "state_path"
        ),
        millis_between(F.min("first"), F.max("last")).alias("span_ms"),
    )
    paths = orders.groupBy("state_path").agg(
        F.count("*").alias("order_count"), F.avg("span_ms").alias("avg_span_ms")
    )
    paths = checkpoint_dataframe(paths)
    share = share_of_total(paths, "order_count").alias("order_share")
    return paths.select("state_path", "order_count", share, "avg_span_ms")


def get_latest_order_status(events: DataFrame) -> DataFrame:
    """Return each order's latest status in STATUS_SCHEMA, by business time rather than arrival."""
    statuses = events.withColumns(
        {"priority_tier": tier_or_default(), "first_seen": F.col("rowtime")}
    )
    return merge_statuses(statuses)


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Reduce each order's statuses to the latest one, regardless of row order or duplicates."""
    attribute_columns = [
        "facility_id",
        "order_state",
        "customer_id",
        "order_value",
        "priority_tier",
    ]
    return (
        statuses.groupBy("order_id")
        .agg(
            F.max(F.struct("event_timestamp", *POSITION, *attribute_columns)).alias(
                "current"
            ),
            F.min("first_seen").alias("first_seen"),
        )
        .select("order_id", "current.*", "first_seen")
        .withColumn("is_terminal", is_terminal())
    )


def _with_stall_episode(events: DataFrame, *columns: str) -> DataFrame:
    """Return distinct records with ``stalled``, ``was_stalled`` and a running ``episode`` number."""
    is_episode_start = F.col("stalled") & ~F.col("was_stalled").eqNullSafe(True)
    return (
        build_order_timeline(
            events, "facility_id", is_stall().alias("stalled"), *columns
        )
        .with_earlier(was_stalled=running_last(F.col("stalled")))
        .distinct()
        .with_run_number("episode", is_episode_start)
        .rows
    )
