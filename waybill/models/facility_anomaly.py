"""Learn a baseline for each facility and flag anomalous feature windows.

Each of the four rolling features is scored on a z-score scale. Scores account for sample size: one
cancellation in one event may be noise, but thirty in a hundred is significant. Facilities with
little history are shrunk towards the network baseline, and unseen facilities fall back to it.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import utc_hour
from waybill.operators.features import compute_rolling_features
from waybill.operators.metrics import sum_columns
from waybill.schema import PROCESSING
from waybill.sinks.folders import Folder
from waybill.sinks.tables import save

# A profile is a set of sums over windows. Only volume is also profiled by hour of day.
_VOLUME_SUMS = ("windows", "log_volume", "log_volume_squared")
_SUMS = (
    *_VOLUME_SUMS,
    "events",
    "cancellations",
    "flagged_windows",
    "valued_windows",
    "valued_events",
    "log_value",
    "log_value_squared",
)
# Smooth each profile with this many average windows from its parent (hour -> facility -> network).
_PRIOR_WINDOWS = 12
_MIN_VARIANCE = 0.01


def build_anomaly_features(events: DataFrame) -> DataFrame:
    """Compute rolling features per facility, setting the breach flag only for stalled orders."""
    return compute_rolling_features(
        events, group=["facility_id"], breach_from=PROCESSING
    ).drop("key")


@dataclass(frozen=True)
class FacilityAnomalyModel:
    """A trained model: facility profiles, network-wide window averages and an alert threshold."""

    profiles: DataFrame
    network: dict[str, float]
    threshold: float | None

    @classmethod
    def train(
        cls, features: DataFrame, path: str, contamination: float = 0.01
    ) -> "FacilityAnomalyModel":
        """Train on the output of ``build_anomaly_features`` and save the model to ``path``.

        ``contamination`` is the fraction of training windows to flag as anomalous.
        """
        profiles = save(_build_profiles(features), f"{path}/profiles")
        averages = (
            F.zeroifnull(F.sum(name) / F.sum("windows")).alias(name) for name in _SUMS
        )
        model = cls(profiles, profiles.agg(*averages).first().asDict(), threshold=None)
        threshold_expr = F.percentile_approx("anomaly_score", 1 - contamination)
        model = replace(
            model, threshold=model.score(features).agg(threshold_expr).first()[0]
        )
        settings = {"network": model.network, "threshold": model.threshold}
        Folder(features.sparkSession, path).write_text(
            "model.json", json.dumps(settings, indent=2)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FacilityAnomalyModel":
        """Load a saved model."""
        settings = json.loads(Folder(spark, path).read_text("model.json"))
        return cls(spark.read.parquet(f"{path}/profiles"), **settings)

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``main_cause`` (the highest-scoring feature) and ``is_anomaly``.

        Supports batch DataFrames and streams of closed windows.
        """
        profiles = self.profiles.select(
            "facility_id", F.struct(*_SUMS, "by_hour").alias("own")
        )
        smoothed_sums = (
            (
                F.zeroifnull(F.col("own")[name]) + _PRIOR_WINDOWS * self.network[name]
            ).alias(name)
            for name in _SUMS
        )
        feature_scores = (
            F.struct(
                F.zeroifnull(feature_score).alias("size"), F.lit(name).alias("feature")
            )
            for name, feature_score in _feature_anomaly_scores().items()
        )
        sum_squares = F.aggregate(
            "surprises.size", F.lit(0.0), lambda acc, x: acc + x * x
        )
        is_anomaly = F.coalesce(
            F.col("anomaly_score") > F.lit(self.threshold), F.lit(False)
        )
        return (
            features.join(profiles, "facility_id", "left")
            .withColumn("normal", F.struct(*smoothed_sums))
            .withColumn("surprises", F.array(*feature_scores))
            .select(
                *features.columns,
                F.sqrt(sum_squares).alias("anomaly_score"),
                F.array_max("surprises")["feature"].alias("main_cause"),
            )
            .withColumn("is_anomaly", is_anomaly)
        )


def _log_value() -> Column:
    return F.when(F.col("rolling_avg_value") >= 0, F.log1p("rolling_avg_value"))


def _build_profiles(features: DataFrame) -> DataFrame:
    volume = F.col("rolling_order_volume")
    log_value = _log_value()
    terms = {
        "windows": F.lit(1),
        "log_volume": F.log(volume),
        "log_volume_squared": F.log(volume) ** 2,
        "events": volume,
        "cancellations": volume * F.col("rolling_cancel_rate"),
        "flagged_windows": F.col("sla_breach_flag"),
        "valued_windows": log_value.isNotNull(),
        "valued_events": F.when(log_value.isNotNull(), volume),
        "log_value": volume * log_value,
        "log_value_squared": volume * log_value**2,
    }
    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*_VOLUME_SUMS)))
    )
    return (
        features.groupBy("facility_id", utc_hour("window_start").alias("hour"))
        .agg(*(F.sum(terms[name].cast("double")).alias(name) for name in _SUMS))
        .groupBy("facility_id")
        .agg(*sum_columns(_SUMS), by_hour.alias("by_hour"))
    )


def _feature_anomaly_scores() -> dict[str, Column]:
    """Return a score expression per feature. Requires the ``own`` and ``normal`` profile columns."""
    return {
        "rolling_order_volume": _volume_anomaly_score(),
        "rolling_cancel_rate": _cancellation_anomaly_score(),
        "rolling_avg_value": _value_anomaly_score(),
        "sla_breach_flag": _stall_anomaly_score(),
    }


def _volume_anomaly_score() -> Column:
    """Return the z-score of log volume against the facility's baseline for this hour of day."""
    baseline = F.col("normal")
    hourly_profile = F.try_element_at("own.by_hour", utc_hour("window_start"))
    window_count, total, sum_squares = (
        F.zeroifnull(hourly_profile[name])
        + _PRIOR_WINDOWS * F.try_divide(baseline[name], baseline["windows"])
        for name in _VOLUME_SUMS
    )
    mean = total / window_count
    return _z_score(
        F.log("rolling_order_volume") - mean, sum_squares / window_count - mean**2
    )


def _cancellation_anomaly_score() -> Column:
    """Return the square root of the binomial deviance if the rate is above baseline, else null."""
    rate = F.col("rolling_cancel_rate")
    baseline_rate = (F.col("normal.cancellations") + 0.5) / (F.col("normal.events") + 1)
    complement_term = F.zeroifnull((1 - rate) * F.log((1 - rate) / (1 - baseline_rate)))
    kl_divergence = rate * F.log(rate / baseline_rate) + complement_term
    return F.when(
        rate > baseline_rate,
        F.sqrt(2 * F.col("rolling_order_volume") * F.abs(kl_divergence)),
    )


def _value_anomaly_score() -> Column:
    """Return the z-score of the log mean value, whose variance decreases with the event count."""
    baseline = F.col("normal")
    mean = F.try_divide(baseline["log_value"], baseline["valued_events"])
    sum_squares = baseline["log_value_squared"] - mean * baseline["log_value"]
    variance = F.try_divide(
        sum_squares, baseline["valued_windows"] * F.col("rolling_order_volume")
    )
    return _z_score(_log_value() - mean, variance)


def _stall_anomaly_score() -> Column:
    """Score how unlikely a stall is given the window's event count; null if there is no stall."""
    stall_rate = (F.col("normal.flagged_windows") + 0.5) / (F.col("normal.events") + 1)
    probability = -F.expm1(-stall_rate * F.col("rolling_order_volume"))
    return F.when(F.col("sla_breach_flag"), F.sqrt(F.abs(2 * F.log(probability))))


def _z_score(deviation: Column, variance: Column) -> Column:
    return F.abs(deviation) / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE)))
