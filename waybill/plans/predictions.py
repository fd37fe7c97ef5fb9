"""Models trained on events before a cutoff time and applied to events at or after it.

Each query saves its model in ``<output>/model``. Queries that can be evaluated write their holdout
metrics to ``<output>/_reports``. A resumed stream reuses its saved model.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import LOOKBACK
from waybill.models.delivery_time import (
    DeliveryTimeModel,
    evaluate_delivery_predictions,
    build_delivery_examples,
    compute_median_delivery_minutes,
)
from waybill.models.facility_anomaly import FacilityAnomalyModel, build_anomaly_features
from waybill.models.order_outcome import (
    RISK_OUTCOME_COLUMNS,
    OrderOutcomeModel,
    compute_roc_auc,
    build_outcome_examples,
)
from waybill.models.volume_forecast import (
    VolumeForecast,
    evaluate_forecast,
    compute_hourly_volume,
)
from waybill.operators.drift import compute_population_stability_index
from waybill.operators.enrich import drop_incomplete_events
from waybill.operators.features import compute_rolling_features
from waybill.plans import _sql
from waybill.session import cached, new_run_path
from waybill.sinks.folders import Folder
from waybill.sinks.reports import write_report
from waybill.sinks.tables import save
from waybill.sources.tables import read_events, stream_events
from waybill.streaming.runtime import append_stream, finish
from waybill.streaming.scoring import DeliveryTimeScorer

# Default cutoff between training and prediction data. Override it per query with ``cut``.
TRAINING_CUT = datetime(2025, 3, 8, tzinfo=UTC)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Return predicted and actual delivery times for orders created at or after the cutoff."""
    output = output or new_run_path(spark, "delivery-time")
    examples = save(
        build_delivery_examples(drop_incomplete_events(read_events(spark, data_dir))),
        f"{output}/examples",
    )
    model = DeliveryTimeModel.train(examples, cut)
    model.save(f"{output}/model")
    predictions = model.predict(examples.filter(F.col("created_at") >= cut)).select(
        "order_id", "created_at", "actual_minutes", "predicted_minutes"
    )
    predictions = save(predictions, f"{output}/predictions")
    write_report(
        spark,
        output,
        evaluate_delivery_predictions(
            predictions, baseline=compute_median_delivery_minutes(examples, cut)
        ),
    )
    return predictions


def delivery_time_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Stream events from the cutoff onward, scoring new orders with a saved delivery time model."""
    output = output or new_run_path(spark, "delivery-scoring")
    history = drop_incomplete_events(read_events(spark, data_dir)).filter(
        F.col("rowtime") < cut
    )
    model_dir = Folder(spark, f"{output}/model")
    if not model_dir.exists():
        with cached(
            build_delivery_examples(history)
        ) as examples, model_dir.drafted() as staging_dir:
            DeliveryTimeModel.train(examples, cut).save(staging_dir.path)
    scorer = DeliveryTimeScorer(
        spark, f"{output}/scores", DeliveryTimeModel.load(model_dir.path)
    )
    scorer.warm_up(history, cut)
    finish(
        scorer.start(
            stream_events(spark, data_dir).filter(F.col("rowtime") >= cut), every
        )
    )
    return scorer.read()


def order_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Return predicted cancellation and stall risks with actual outcomes for holdout orders."""
    output = output or new_run_path(spark, "order-outcome")
    examples = save(
        build_outcome_examples(drop_incomplete_events(read_events(spark, data_dir))),
        f"{output}/examples",
    )
    model = OrderOutcomeModel.train(examples, cut)
    model.save(f"{output}/model")
    predictions = model.predict(examples.filter(F.col("created_at") >= cut)).select(
        "order_id",
        F.isnotnull("cancelled_at").alias("was_cancelled"),
        F.isnotnull("stalled_at").alias("was_stalled"),
        *RISK_OUTCOME_COLUMNS,
    )
    predictions = save(predictions, f"{output}/predictions")
    auc_scores = {
        "cancel_risk_auc": compute_roc_auc(predictions, "cancel_risk", "was_cancelled"),
        "stall_risk_auc": compute_roc_auc(predictions, "stall_risk", "was_stalled"),
    }
    write_report(spark, output, auc_scores)
    return predictions


def facility_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
    hours: int = 48,
) -> DataFrame:
    """Forecast each facility's event volume one hour ahead for ``hours`` hours after the cutoff."""
    output = output or new_run_path(spark, "volume-forecast")
    volume = save(
        compute_hourly_volume(drop_incomplete_events(read_events(spark, data_dir))),
        f"{output}/volume",
    )
    forecast = VolumeForecast.train(volume, cut, f"{output}/model").predict(
        volume, cut, hours
    )
    forecast = save(forecast, f"{output}/forecast")
    write_report(spark, output, evaluate_forecast(forecast))
    return forecast.drop("flat_events")


def facility_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Train a facility anomaly model on pre-cutoff data and score later windows as they close."""
    output = output or new_run_path(spark, "facility-anomalies")
    model_dir = Folder(spark, f"{output}/model")
    if not model_dir.exists():
        features = build_anomaly_features(
            drop_incomplete_events(read_events(spark, data_dir)).filter(
                F.col("rowtime") < cut
            )
        )
        with cached(
            features.filter(F.col("window_end") <= cut)
        ) as closed_windows, model_dir.drafted() as staging_dir:
            FacilityAnomalyModel.train(closed_windows, staging_dir.path)
    model = FacilityAnomalyModel.load(spark, model_dir.path)
    # Include the lookback period because the first windows ending after the cutoff start before it.
    events = drop_incomplete_events(stream_events(spark, data_dir)).filter(
        F.col("rowtime") >= cut - LOOKBACK
    )
    scores = model.score(
        build_anomaly_features(events).filter(F.col("window_end") > cut)
    )
    finish(append_stream(scores, f"{output}/scores", every=every))
    return spark.read.schema(scores.schema).parquet(f"{output}/scores")


def feature_drift(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUT
) -> DataFrame:
    """Measure each rolling feature's drift (PSI) since the cutoff to decide when to retrain."""
    return compute_population_stability_index(
        compute_rolling_features(drop_incomplete_events(read_events(spark, data_dir))),
        cut,
    )


FEATURE_DRIFT_SQL = f"""{_sql.EVENTS_CTE},
binned AS (
    SELECT facility_type, window_end > TIMESTAMP '2025-03-08' AS is_later,
           unnest(['rolling_order_volume', 'rolling_cancel_rate', 'rolling_avg_value',
                   'sla_breach_flag']) AS feature,
           unnest([floor(log2(rolling_order_volume)), ceil(rolling_cancel_rate * 10),
                   CASE WHEN rolling_avg_value IS NOT NULL
                        THEN least(greatest(floor(rolling_avg_value / 25), -1), 40) END,
                   sla_breach_flag::INT]) AS bin
    FROM ({_sql.features()})),
shares AS (
    SELECT facility_type, feature, count(*) FILTER (NOT is_later) AS earlier,
           count(*) FILTER (is_later) AS later,
           greatest(earlier / sum(earlier) OVER whole, 0.0001) AS was,
           greatest(later / sum(later) OVER whole, 0.0001) AS now
    FROM binned GROUP BY facility_type, feature, bin
    WINDOW whole AS (PARTITION BY facility_type, feature))
SELECT facility_type, feature, sum(earlier)::BIGINT AS earlier_windows,
       sum(later)::BIGINT AS later_windows,
       CASE WHEN earlier_windows > 0 AND later_windows > 0 THEN sum((now - was) * ln(now / was)) END
           AS stability_index
FROM shares GROUP BY facility_type, feature"""
