"""Sliding-window features per facility and point-in-time feature joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import in_state, has_transition
from waybill.functions.times import (
    LOOKBACK,
    WATERMARK_DELAY,
    WINDOW,
    to_interval_string,
    shift_timestamp,
    window_start,
)
from waybill.operators.metrics import (
    mean_order_value,
    measure_columns,
    sum_columns,
    partial_aggregates,
    window_key_columns,
)
from waybill.schema import ASSIGNED, CANCELLED, FACILITY, PROCESSING
from waybill.session import checkpoint_dataframe

FEATURES = (
    "rolling_order_volume",
    "rolling_cancel_rate",
    "rolling_avg_value",
    "sla_breach_flag",
)

# A pane holds a facility's partial aggregates for one slide interval. A window sums its panes.
PANE_SUMS = ("events", "cancellations", "value_sum", "valued_events", "breaches")
PANE_SCHEMA = (
    "facility_id string, pane_start timestamp, events bigint, cancellations bigint, "
    "value_sum double, valued_events bigint, breaches bigint"
)


def compute_rolling_features(
    events: DataFrame,
    group: Sequence[str] = FACILITY,
    breach_from: str = ASSIGNED,
    time_column: str = "rowtime",
    size: timedelta = LOOKBACK,
    slide: timedelta = WINDOW,
    wait: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute volume, cancel rate, mean value and a breach flag per ``group`` and sliding window.

    The flag marks windows with a transition from ``breach_from`` to PROCESSING. The default matches
    the normal transition that healthy orders also make, which differs from the breach condition in
    the metrics; pass ``breach_from="PROCESSING"`` to flag only stalled orders.

    In batch mode, every window is returned. In streaming mode, each window is emitted once, when
    ``time_column`` has passed its end by the watermark delay ``wait``.
    """
    if not events.isStreaming and not size % slide:
        panes = aggregate_feature_panes(events, group, breach_from, time_column, slide)
        return compute_features_from_panes(panes, group, size, slide)
    windows = (
        events.withWatermark(time_column, to_interval_string(wait))
        .groupBy(
            *group,
            F.window(time_column, to_interval_string(size), to_interval_string(slide)),
        )
        .agg(*_pane_aggregates(breach_from))
    )
    return _publish(windows, group)


def aggregate_feature_panes(
    events: DataFrame,
    group: Sequence[str] = ("facility_id",),
    breach_from: str = ASSIGNED,
    time_column: str = "rowtime",
    slide: timedelta = WINDOW,
) -> DataFrame:
    """Pre-aggregate events per slide interval to avoid copying them into overlapping windows."""
    pane_start = window_start(time_column, slide).alias("pane_start")
    return events.groupBy(*group, pane_start).agg(*_pane_aggregates(breach_from))


def compute_features_from_panes(
    panes: DataFrame,
    group: Sequence[str] = ("facility_id",),
    size: timedelta = LOOKBACK,
    slide: timedelta = WINDOW,
) -> DataFrame:
    """Compute rolling features for every window that contains at least one of ``panes``."""
    window = F.window("pane_start", to_interval_string(size), to_interval_string(slide))
    return _publish(panes.groupBy(*group, window).agg(*sum_columns(PANE_SUMS)), group)


def compute_metrics_and_features(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the standard metrics and features from one shared aggregation of stored events."""
    slots = checkpoint_dataframe(
        enriched.groupBy(
            *FACILITY, F.window("rowtime", to_interval_string(WINDOW))
        ).agg(
            *partial_aggregates(), F.struct(*_pane_aggregates(ASSIGNED)).alias("pane")
        )
    )
    panes = slots.select(*FACILITY, F.col("window.start").alias("pane_start"), "pane.*")
    return slots.select(
        *window_key_columns(), *measure_columns()
    ), compute_features_from_panes(panes, FACILITY)


def estimate_active_orders(
    events: DataFrame, wait: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count events and estimate distinct orders per facility and sliding window.

    The HLL sketch is nearly exact up to a few hundred orders, and beyond that takes 1 kB for a
    standard error of about 2%. IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        events.withWatermark("rowtime", to_interval_string(wait))
        .select("facility_id", "rowtime", F.xxhash64("order_id").alias("order_hash"))
        .groupBy(
            "facility_id",
            F.window(
                "rowtime", to_interval_string(LOOKBACK), to_interval_string(WINDOW)
            ),
        )
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("order_hash", 11).alias("orders"),
        )
        .select(
            *window_key_columns(["facility_id"]),
            F.col("events").alias("rolling_order_volume"),
            F.least(F.hll_sketch_estimate("orders"), "events").alias("approx_orders"),
        )
        .drop("key")
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return each facility's latest row, breaking ties by highest volume, then type and region."""
    columns = [name for name in features.columns if name != "facility_id"]
    sort_key = F.struct(
        -F.unix_millis("window_end"),
        -F.col("rolling_order_volume"),
        F.isnull("facility_type"),
        "facility_type",
        F.isnull("region"),
        "region",
        F.struct(*columns).alias("row"),
    )
    latest = features.groupBy("facility_id").agg(F.min(sort_key).alias("best"))
    return latest.select("facility_id", "best.row.*")


def closed_until(timestamp: Column | str) -> Column:
    """Return the end of the latest window closed as of ``timestamp``.

    This is the start of either the pane containing ``timestamp`` or the previous pane.
    """
    return window_start(shift_timestamp(timestamp, -WATERMARK_DELAY))


def join_features_as_of(
    observations: DataFrame, features: DataFrame, time_column: str
) -> DataFrame:
    """Join each observation to its facility's latest feature window closed as of ``time_column``.

    ``features`` must have one row per ``facility_id`` and window, computed from events that include
    the observations. An observation's own event then produces a feature row one or two slides after
    ``closed_until``, so each row only needs to match at most the two slides before the next row.
    This turns the as-of join into an equi-join and avoids sorting observations per facility.
    """
    facility_window = Window.partitionBy("facility_id").orderBy("window_end")
    join_timestamps = F.array(
        shift_timestamp("_next_end", -WINDOW), shift_timestamp("_next_end", -2 * WINDOW)
    )
    feature_lookup = (
        features.withColumn("_next_end", F.lead("window_end").over(facility_window))
        .withColumn("_closed_until", F.explode(join_timestamps))
        .filter(F.col("_closed_until") >= F.col("window_end"))
        .drop("key", "_next_end")
    )
    return (
        observations.withColumn("_closed_until", closed_until(time_column))
        .join(feature_lookup, ["facility_id", "_closed_until"], "left")
        .drop("_closed_until")
    )


def prune_expired_panes(panes: DataFrame, now: Column) -> DataFrame:
    """Keep the panes that ``join_features_as_of`` needs for observations at or after ``now``."""
    closed_pane_start = F.when(
        F.col("pane_start") < closed_until(now), F.col("pane_start")
    )
    latest_closed_start = F.max(closed_pane_start).over(
        Window.partitionBy("facility_id")
    )
    return (
        panes.withColumn("_horizon", shift_timestamp(latest_closed_start, -LOOKBACK))
        .filter(F.isnull("_horizon") | (F.col("pane_start") > F.col("_horizon")))
        .drop("_horizon")
    )


def _pane_aggregates(breach_from: str) -> list[Column]:
    return [
        F.count("*").alias("events"),
        F.count_if(in_state(CANCELLED)).alias("cancellations"),
        F.sum("order_value").alias("value_sum"),
        F.count("order_value").alias("valued_events"),
        F.count_if(has_transition(breach_from, PROCESSING)).alias("breaches"),
    ]


def _publish(windows: DataFrame, group: Sequence[str]) -> DataFrame:
    return windows.select(
        *window_key_columns(group),
        F.col("events").alias("rolling_order_volume"),
        (F.col("cancellations") / F.col("events")).alias("rolling_cancel_rate"),
        mean_order_value().alias("rolling_avg_value"),
        (F.col("breaches") > 0).alias("sla_breach_flag"),
    )
