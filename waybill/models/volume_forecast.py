"""Forecast each facility's event volume one hour ahead.

The forecast starts from the facility's hour-of-day seasonal baseline. A regression on the residuals
of the previous two hours then corrects it to track surges and outages.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.times import (
    HOUR,
    to_millis,
    millis_between,
    to_window_index,
    window_index_to_start,
)
from waybill.models.training import fit
from waybill.sinks.tables import save

# Network-wide seasonality dominates a facility's hour of day until it has about this many events.
_PRIOR_EVENTS = 5.0
_LAGS = (1, 2)


def compute_hourly_volume(events: DataFrame) -> DataFrame:
    """Return the event count and first event time per facility and non-empty epoch ``hour``."""
    return events.groupBy(
        "facility_id", to_window_index("rowtime", HOUR).alias("hour")
    ).agg(F.count("*").alias("events"), F.min("rowtime").alias("first_seen"))


@dataclass(frozen=True)
class VolumeForecast:
    """A trained model: a table of seasonal baselines and the regression that corrects them."""

    rhythms: DataFrame
    correction: PipelineModel

    @classmethod
    def train(cls, volume: DataFrame, cutoff: datetime, path: str) -> "VolumeForecast":
        """Train on ``compute_hourly_volume`` rows before ``cutoff`` and save to a new ``path``."""
        history = volume.filter(F.col("hour") < _to_epoch_hour(cutoff))
        history_start = F.timestamp_millis(
            F.lit(history.agg(F.min(F.unix_millis("first_seen"))).first()[0]).cast(
                "bigint"
            )
        )
        hours = F.sequence(
            to_window_index(history_start, HOUR), _to_epoch_hour(cutoff) - 1
        )
        span_ms = millis_between(history_start, F.lit(cutoff))
        seasonality = save(
            _estimate_hourly_seasonality(history, hours, span_ms), f"{path}/rhythms"
        )
        examples = _with_lagged_residuals(seasonality, history, hours).withColumn(
            "label", F.col("events")
        )
        inputs = _build_model_inputs()
        stages = [
            VectorAssembler(inputCols=list(inputs), outputCol="features"),
            GeneralizedLinearRegression(
                family="gaussian", regParam=1e-6, weightCol="weight"
            ),
        ]
        correction = fit(examples, inputs, stages, [0.0])
        correction.save(f"{path}/correction")
        return cls(seasonality, correction)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VolumeForecast":
        """Load a saved model."""
        return cls(
            spark.read.parquet(f"{path}/rhythms"),
            PipelineModel.load(f"{path}/correction"),
        )

    def predict(self, volume: DataFrame, start: datetime, hours: int) -> DataFrame:
        """Return one-step-ahead forecasts per known facility for ``hours`` hours from ``start``.

        ``flat_events`` is a constant mean forecast, included for comparison.
        """
        start_hour = _to_epoch_hour(start)
        hours_with_lookback = F.sequence(
            start_hour - max(_LAGS), start_hour + hours - 1
        )
        features = _with_lagged_residuals(
            self.rhythms, volume, hours_with_lookback
        ).filter(F.col("hour") >= start_hour)
        return self.correction.transform(
            features.withColumns(_build_model_inputs())
        ).select(
            "facility_id",
            window_index_to_start(F.col("hour"), HOUR).alias("hour_start"),
            F.col("events").alias("actual_events"),
            F.greatest("prediction", F.lit(0.0)).alias("predicted_events"),
            "flat_events",
        )


def evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Compute the root mean squared error of ``forecast`` and of the constant mean forecast."""

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_events")) ** 2))

    metrics = forecast.agg(
        compute_rmse("predicted_events").alias("root_mean_squared_error"),
        compute_rmse("flat_events").alias("baseline_root_mean_squared_error"),
    )
    return metrics.first().asDict()


def _to_epoch_hour(timestamp: datetime) -> Column:
    return to_window_index(F.lit(timestamp), HOUR)


def _fill_missing_hours(
    facilities: DataFrame, volume: DataFrame, hours: Column
) -> DataFrame:
    """Return one row per facility and hour in ``hours``, filling missing event counts with 0."""
    grid = (
        facilities.select("facility_id").distinct().withColumn("hour", F.explode(hours))
    )
    return grid.join(volume, ["facility_id", "hour"], "left").select(
        "facility_id",
        "hour",
        F.pmod("hour", F.lit(24)).alias("hour_of_day"),
        F.zeroifnull("events").alias("events"),
    )


def _estimate_hourly_seasonality(
    history: DataFrame, hours: Column, span_ms: Column
) -> DataFrame:
    """Estimate events per facility and hour of day, shrunk towards network-wide seasonality."""
    facility_totals = (
        _fill_missing_hours(history, history, hours)
        .groupBy("facility_id", "hour_of_day")
        .agg(F.sum("events").alias("events"), F.count("*").alias("days"))
        .withColumn(
            "facility_events", F.sum("events").over(Window.partitionBy("facility_id"))
        )
    )
    network_totals = history.groupBy(
        F.pmod("hour", F.lit(24)).alias("hour_of_day")
    ).agg(F.sum("events").alias("network_events"))
    network_events = F.zeroifnull("network_events")
    hourly_share = network_events / F.sum(network_events).over(
        Window.partitionBy("facility_id")
    )
    expected_events = F.col("facility_events") * hourly_share
    facility_factor = (F.col("events") + _PRIOR_EVENTS) / (
        expected_events + _PRIOR_EVENTS
    )
    seasonal_mean = expected_events * facility_factor / F.col("days")
    return facility_totals.join(network_totals, "hour_of_day", "left").select(
        "facility_id",
        "hour_of_day",
        seasonal_mean.alias("usual_events"),
        (F.col("facility_events") * to_millis(HOUR) / span_ms).alias("flat_events"),
    )


def _with_lagged_residuals(
    seasonality: DataFrame, volume: DataFrame, hours: Column
) -> DataFrame:
    """Return the seasonal baseline and lagged residuals per facility and hour in ``hours``."""
    facility_window = Window.partitionBy("facility_id")
    ordered_window = facility_window.orderBy("hour")
    residual = F.col("events") - F.col("usual_events")
    return (
        _fill_missing_hours(seasonality, volume, hours)
        .join(seasonality, ["facility_id", "hour_of_day"], "left")
        .withColumn("flat_events", F.max("flat_events").over(facility_window))
        .withColumn("usual_events", F.coalesce("usual_events", "flat_events"))
        .withColumns(
            {
                f"surprise_{lag}": F.lag(residual, lag).over(ordered_window)
                for lag in _LAGS
            }
        )
    )


def _build_model_inputs() -> dict[str, Column]:
    columns = ("usual_events", *(f"surprise_{lag}" for lag in _LAGS))
    return {name: F.zeroifnull(name) for name in columns}
