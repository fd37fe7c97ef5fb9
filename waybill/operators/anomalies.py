"""Score each facility's rolling features against its own trailing baseline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.functions.times import (
    DAY,
    LOOKBACK,
    WINDOW,
    to_window_index,
    window_index_to_start,
)

_SCORED_FEATURES = ("rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value")
_MIN_STDDEV = 1e-6


def compute_anomaly_scores(
    features: DataFrame, baseline_period: timedelta = DAY, min_windows: int = 12
) -> DataFrame:
    """Return each facility window's maximum feature z-score against the prior ``baseline_period``.

    The baseline excludes windows that overlap the scored window. Features with a near-constant
    baseline are not scored, and rows with fewer than ``min_windows`` baseline windows are dropped.

    A sliding frame would be re-aggregated for every row. Instead, time is partitioned into blocks
    of baseline length, so each baseline is the tail of one block plus the head of the next. Both
    are running aggregates, and no window partition holds more than one block of a facility.
    """
    min_lag = LOOKBACK // WINDOW
    max_lag = baseline_period // WINDOW
    block_size = max_lag - min_lag + 1
    slot = F.col("slot")
    windows = features.select(
        "facility_id",
        to_window_index("window_start").alias("slot"),
        *(F.col(name).cast("double").alias(name) for name in _SCORED_FEATURES),
    )
    # Each window yields two data rows that feed its block's running aggregates (one per direction),
    # and two lookup rows (``asks=True``) that read the aggregates at both ends of its baseline.
    current_block = F.floor(slot / block_size)
    tail_block = F.floor((slot - max_lag) / block_size)
    roles = F.array(
        _build_role_struct("tail", current_block, -slot, asks=False),
        _build_role_struct("head", current_block, slot, asks=False),
        _build_role_struct("tail", tail_block, max_lag - slot, asks=True),
        _build_role_struct("head", tail_block + 1, slot - min_lag, asks=True),
    )
    running_window = (
        Window.partitionBy("facility_id", "side", "block")
        .orderBy("place", "asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_aggregates = (
        windows.select("*", F.inline(roles))
        .withColumn("windows", F.count_if(~F.col("asks")).over(running_window))
        .select(
            "*",
            *(
                column
                for name in _SCORED_FEATURES
                for column in _running_moments(name, running_window)
            ),
        )
        .filter("asks")
    )
    return (
        partial_aggregates.groupBy(
            "facility_id", window_index_to_start(slot).alias("window_start")
        )
        .agg(
            F.sum("windows").alias("baseline_windows"),
            F.greatest(*map(_pooled_z_score, _SCORED_FEATURES)).alias("anomaly_score"),
        )
        .filter(F.col("baseline_windows") >= min_windows)
    )


def _build_role_struct(
    side: str, block: Column, sort_key: Column, asks: bool
) -> Column:
    return F.struct(
        F.lit(side).alias("side"),
        block.alias("block"),
        sort_key.alias("place"),
        F.lit(asks).alias("asks"),
    )


def _running_moments(name: str, running_window: WindowSpec) -> list[Column]:
    value = F.when(~F.col("asks"), F.col(name))
    agg_funcs = {
        "count": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "min": F.min,
        "max": F.max,
    }
    return [
        agg_func(value).over(running_window).alias(f"{name}_{stat}")
        for stat, agg_func in agg_funcs.items()
    ]


def _pooled_z_score(name: str) -> Column:
    """Return an aggregate that computes a feature's z-score from pooled head and tail statistics."""
    count, mean, variance = (
        F.col(f"{name}_{stat}") for stat in ("count", "mean", "variance")
    )
    total_count = F.sum(count)
    between_group_term = (F.max(mean) - F.min(mean)) ** 2 * F.min(count) * F.max(count)
    sum_squares = F.sum(variance * count) + F.try_divide(
        between_group_term, total_count
    )
    deviation = F.abs(F.max(name) - F.try_divide(F.sum(mean * count), total_count))
    has_variation = F.max(f"{name}_max") - F.min(f"{name}_min") >= _MIN_STDDEV
    return F.when(has_variation, deviation / F.sqrt(sum_squares / (total_count - 1)))
