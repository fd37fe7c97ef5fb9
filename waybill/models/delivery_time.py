"""Predict delivery time in minutes at order creation.

Facility, tier, order size and current load have multiplicative effects on delivery time, so the
model is a ridge regression on log minutes. It is solved from aggregates computed in a single pass.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import MINUTE, to_millis, millis_between
from waybill.models.training import (
    ORDER_DETAILS,
    clamp,
    fit,
    build_order_inputs,
    build_rolling_inputs,
)
from waybill.operators.features import join_features_as_of, compute_rolling_features
from waybill.operators.fulfillment import get_orders_with_delivery_time

# Number of hash buckets for facility IDs. Keeps model size independent of the facility count.
_FACILITY_EFFECTS = 512
_PRIOR_MINUTES = 60.0
_LEAST_MINUTES, _MOST_MINUTES = 0.01, 525_600.0


def build_delivery_examples(events: DataFrame) -> DataFrame:
    """Return each order's details, facility features at creation and nullable ``actual_minutes``."""
    orders = (
        get_orders_with_delivery_time(events, *ORDER_DETAILS)
        .withColumnRenamed("rowtime", "created_at")
        .withColumn(
            "actual_minutes",
            millis_between("created_at", "delivered_at") / to_millis(MINUTE),
        )
    )
    return join_features_as_of(
        orders, compute_rolling_features(events, ["facility_id"]), "created_at"
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """A trained delivery time regression model."""

    stages: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame, cutoff: datetime) -> "DeliveryTimeModel":
        """Train on the orders from ``build_delivery_examples`` delivered before ``cutoff``."""
        train_df = _filter_delivered_before(examples, cutoff).withColumn(
            "label", F.log("actual_minutes")
        )
        inputs = _build_model_inputs()
        stages = [
            FeatureHasher(
                inputCols=["facility_id"],
                outputCol="facility",
                numFeatures=_FACILITY_EFFECTS,
            ),
            VectorAssembler(inputCols=[*inputs, "facility"], outputCol="features"),
            GeneralizedLinearRegression(
                family="gaussian", regParam=0.005, weightCol="weight"
            ),
        ]
        return cls(fit(train_df, inputs, stages, [math.log(_PRIOR_MINUTES)]))

    @classmethod
    def load(cls, path: str) -> "DeliveryTimeModel":
        """Load a saved model."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.stages.save(path)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to rows containing order details and rolling features."""
        minutes = clamp(F.exp("prediction"), _LEAST_MINUTES, _MOST_MINUTES)
        scored = self.stages.transform(orders.withColumns(_build_model_inputs()))
        return scored.select(*orders.columns, minutes.alias("predicted_minutes"))


def evaluate_delivery_predictions(
    predictions: DataFrame, baseline: float | None
) -> dict[str, float | None]:
    """Compute the mean absolute error of ``predictions`` and of a constant ``baseline``."""
    actual = F.col("actual_minutes")
    metrics = predictions.agg(
        F.count(actual).alias("orders"),
        F.avg(F.abs(actual - F.col("predicted_minutes"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.lit(baseline))).alias("baseline_mean_absolute_error"),
    )
    return metrics.first().asDict()


def compute_median_delivery_minutes(
    examples: DataFrame, cutoff: datetime
) -> float | None:
    """Compute the baseline: the median delivery time of orders delivered before ``cutoff``."""
    median = F.percentile_approx("actual_minutes", 0.5)
    return _filter_delivered_before(examples, cutoff).agg(median).first()[0]


def _filter_delivered_before(examples: DataFrame, cutoff: datetime) -> DataFrame:
    return examples.filter(F.col("delivered_at") < cutoff)


def _build_model_inputs() -> dict[str, Column]:
    return {**build_order_inputs(), **build_rolling_inputs()}
