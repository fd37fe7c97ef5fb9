"""Shared helpers for building numeric features and fitting models, even with little or no data."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import is_high_value, tier_or_default
from waybill.schema import FACILITY_TYPES, PRIORITY_TIERS

ORDER_DETAILS = (
    "facility_id",
    "facility_type",
    "priority_tier",
    "item_count",
    "order_value",
)

_PRIOR_WEIGHT = 0.01
_TYPICAL_ITEMS, _MANY_ITEMS = 4, 20
_TYPICAL_VALUE, _BULK_VALUE = 100.0, 5_000.0


def build_order_inputs() -> dict[str, Column]:
    """Build numeric inputs from ``ORDER_DETAILS``. All are finite and bounded, even for outliers."""
    item_count = impute_and_clamp("item_count", _TYPICAL_ITEMS, _MANY_ITEMS)
    return {
        **_one_hot_encode(F.col("facility_type"), FACILITY_TYPES),
        **_one_hot_encode(tier_or_default(), PRIORITY_TIERS),
        "items": item_count,
        "log_items": F.log1p(item_count),
        "log_value": F.log1p(
            impute_and_clamp("order_value", _TYPICAL_VALUE, _BULK_VALUE)
        ),
        "high_value": to_indicator(is_high_value()),
    }


def build_rolling_inputs() -> dict[str, Column]:
    """Build numeric inputs from the four rolling features, imputing them if a facility has none."""
    return {
        "log_volume": F.log1p(F.zeroifnull("rolling_order_volume")),
        "cancel_rate": F.zeroifnull("rolling_cancel_rate"),
        "log_mean_value": F.log1p(
            impute_and_clamp("rolling_avg_value", _TYPICAL_VALUE, _BULK_VALUE)
        ),
        "breach_flag": to_indicator(F.col("sla_breach_flag")),
    }


def impute_and_clamp(column: str, fill_value: float, upper: float) -> Column:
    """Replace nulls in ``column`` with ``fill_value`` and clamp it between 0 and ``upper``."""
    return clamp(F.coalesce(column, F.lit(fill_value)), 0.0, float(upper))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` between ``lower`` and ``upper``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def to_indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def fit(
    examples: DataFrame,
    inputs: Mapping[str, Column],
    stages: Sequence[Transformer | Estimator],
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Add ``inputs`` and a ``weight`` column to ``examples``, then fit ``stages`` to ``label``.

    ``prior_labels`` are added as low-weight pseudo-observations with null attributes. They only
    matter when data is missing, such as on a cold start with no history or no cancellations.
    """
    prior_df = examples.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    train_df = examples.withColumn("weight", F.lit(1.0)).unionByName(
        prior_df, allowMissingColumns=True
    )
    return Pipeline(stages=list(stages)).fit(train_df.withColumns(dict(inputs)))


def _one_hot_encode(column: Column, categories: Sequence[str]) -> dict[str, Column]:
    return {
        f"is_{category.lower()}": to_indicator(F.upper(F.trim(column)) == category)
        for category in categories
    }
