"""Detect drift in the rolling features relative to the models' training period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bin width in dollars and highest bin index for mean values; larger values go in the last bin.
_VALUE_STEP, _VALUE_STEPS = 25, 40
# Floor on bin proportions, which keeps the logarithm finite for empty bins.
_MIN_PROPORTION = 1e-4


def compute_population_stability_index(features: DataFrame, cut: datetime) -> DataFrame:
    """Compute the population stability index (PSI) per facility type and feature.

    Compares the histogram of windows ending after ``cut`` with the baseline of windows ending at or
    before it. PSI is 0 for identical distributions; 0.1 is commonly read as a shift and 0.25 as a
    reason to retrain. It is null if either period has no windows.
    """
    is_after_cutoff = F.col("window_end") > cut
    bins = (
        F.struct(F.lit(name).alias("feature"), bin_index.cast("bigint").alias("bin"))
        for name, bin_index in _bin_features().items()
    )
    histograms = (
        features.select("facility_type", "window_end", F.inline(F.array(*bins)))
        .groupBy("facility_type", "feature", "bin")
        .agg(
            F.count_if(~is_after_cutoff).alias("earlier"),
            F.count_if(is_after_cutoff).alias("later"),
        )
        .withColumns(
            {"was": _bin_proportion("earlier"), "now": _bin_proportion("later")}
        )
    )
    expected, actual = F.col("was"), F.col("now")
    return histograms.groupBy("facility_type", "feature").agg(
        F.sum("earlier").alias("earlier_windows"),
        F.sum("later").alias("later_windows"),
        F.sum((actual - expected) * F.log(actual / expected)).alias("stability_index"),
    )


def _bin_features() -> dict[str, Column]:
    """Bin each feature: volume by powers of two, the rate by tenths. Nulls get their own bin."""
    value_bin = F.floor(F.col("rolling_avg_value") / _VALUE_STEP)
    return {
        "rolling_order_volume": F.length(F.bin("rolling_order_volume")),
        "rolling_cancel_rate": F.ceil(F.col("rolling_cancel_rate") * 10),
        "rolling_avg_value": (
            F.when(value_bin < 0, -1)
            .when(value_bin > _VALUE_STEPS, _VALUE_STEPS)
            .otherwise(value_bin)
        ),
        "sla_breach_flag": F.col("sla_breach_flag"),
    }


def _bin_proportion(count_column: str) -> Column:
    share = F.try_divide(
        count_column,
        F.sum(count_column).over(Window.partitionBy("facility_type", "feature")),
    )
    return F.when(share < _MIN_PROPORTION, _MIN_PROPORTION).otherwise(share)
