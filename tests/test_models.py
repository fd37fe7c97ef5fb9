"""Tests for model accuracy on held-out days, edge-case inputs and temporal data leakage."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, records, values
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    event,
    kept,
    append_to_tables,
    stall,
    read_table_rows,
)
from waybill.models.order_outcome import OrderOutcomeModel, build_outcome_examples
from waybill.models.volume_forecast import VolumeForecast, compute_hourly_volume
from waybill.operators.enrich import drop_incomplete_events
from waybill.plans import predictions
from waybill.plans.predictions import TRAINING_CUT
from waybill.sinks.reports import read_reports
from waybill.sources.tables import read_events

MIDWAY = TRAINING_CUT + timedelta(hours=19)


def get_first_event_times(rows: list[dict], state: str) -> pd.Series:
    events_pdf = pd.DataFrame(row for row in rows if row["order_state"] == state)
    return events_pdf.groupby("order_id")["rowtime"].min()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_delivery_time_model_beats_median_baseline_and_matches_streaming_scores(
    spark, medium_dir, tmp_path, output
):
    rows = kept(read_table_rows(medium_dir))
    created_at, delivered_at = get_first_event_times(rows, "ORDER_CREATED").align(
        get_first_event_times(rows, "DELIVERED")
    )
    minutes = (delivered_at - created_at).dt.total_seconds() / 60
    minutes = minutes.where(minutes > 0)
    batch_df = predictions.delivery_time_model(spark, medium_dir, output)
    batch_pdf = pd.DataFrame(records(batch_df)).set_index("order_id").sort_index()
    np.testing.assert_allclose(
        batch_pdf["actual_minutes"], minutes[created_at >= TRAINING_CUT]
    )
    model_mae = (
        (batch_pdf["actual_minutes"] - batch_pdf["predicted_minutes"]).abs().mean()
    )
    baseline_mae = (
        (batch_pdf["actual_minutes"] - minutes[delivered_at < TRAINING_CUT].median())
        .abs()
        .mean()
    )
    assert model_mae <= 0.55 * baseline_mae
    (metrics,) = read_reports(spark, output)
    assert metrics["mean_absolute_error"] == pytest.approx(model_mae)
    assert metrics["baseline_mean_absolute_error"] == pytest.approx(
        baseline_mae, rel=0.01
    )

    # The first streaming run has no data after MIDWAY, so equal scores rule out leakage in both.
    for is_first_run in (True, False):
        new_rows = [row for row in rows if (row["rowtime"] < MIDWAY) == is_first_run]
        data_dir = append_to_tables(tmp_path / "data", order_events=new_rows)
        stream_scores_df = predictions.delivery_time_scoring_stream(
            spark, data_dir, str(tmp_path / "live")
        )
    stream_scores_pdf = pd.DataFrame(
        records(stream_scores_df.sort("rowtime", "source_partition", "source_offset"))
    )
    creation_offsets = {
        (row["source_partition"], row["source_offset"])
        for row in rows
        if row["order_state"] == "ORDER_CREATED" and row["rowtime"] >= TRAINING_CUT
    }
    assert sorted(
        zip(stream_scores_pdf["source_partition"], stream_scores_pdf["source_offset"])
    ) == sorted(creation_offsets)
    first_scores = stream_scores_pdf.groupby("order_id")["predicted_minutes"].first()
    np.testing.assert_allclose(
        first_scores[batch_pdf.index], batch_pdf["predicted_minutes"], rtol=1e-6
    )


def test_outcome_model_meets_holdout_auc_and_reproduces_scores_after_reload(
    spark, large_dir, output
):
    result_df = predictions.order_outcome_model(spark, large_dir, output)
    result_pdf = result_df.toPandas()
    auc_scores = {
        "cancel_risk_auc": compute_roc_auc(
            result_pdf["cancel_risk"], result_pdf["was_cancelled"]
        ),
        "stall_risk_auc": compute_roc_auc(
            result_pdf["stall_risk"], result_pdf["was_stalled"]
        ),
    }
    assert auc_scores["cancel_risk_auc"] >= 0.58
    assert auc_scores["stall_risk_auc"] >= 0.62
    assert read_reports(spark, output) == [pytest.approx(auc_scores, abs=0.001)]
    holdout_df = spark.read.parquet(f"{output}/examples").where(
        F.col("created_at") >= TRAINING_CUT
    )
    rescored_df = OrderOutcomeModel.load(f"{output}/model").predict(holdout_df)
    columns = ["order_id", "cancel_risk", "stall_risk"]
    assert_same_rows(rescored_df.select(columns), result_df.select(columns))


def test_creation_time_features_do_not_leak_later_events(skewed_spark, awkward_dir):
    events_df = drop_incomplete_events(read_events(skewed_spark, awkward_dir))
    cutoff = timestamp_at(24 * HOURS + 300)
    point_in_time_df, full_history_df = (
        build_outcome_examples(input_df)
        .where(F.col("created_at") < cutoff)
        .drop("cancelled_at", "stalled_at")
        for input_df in (events_df.where(F.col("rowtime") < cutoff), events_df)
    )
    assert_same_rows(point_in_time_df, full_history_df)


def test_volume_forecast_beats_mean_baseline_without_leakage(spark, medium_dir, output):
    rows = kept(read_table_rows(medium_dir))
    hourly_counts = Counter(
        (row["facility_id"], row["rowtime"].replace(minute=0, second=0, microsecond=0))
        for row in rows
    )
    training_counts = Counter(
        row["facility_id"] for row in rows if row["rowtime"] < TRAINING_CUT
    )
    training_hours = (TRAINING_CUT - min(row["rowtime"] for row in rows)) / timedelta(
        hours=1
    )
    result_df = predictions.facility_volume_forecast(spark, medium_dir, output)
    forecasts = records(result_df)
    assert Counter(row["facility_id"] for row in forecasts) == dict.fromkeys(
        training_counts, 48
    )
    observed_counts = [
        hourly_counts[row["facility_id"], row["hour_start"]] for row in forecasts
    ]
    assert [row["actual_events"] for row in forecasts] == observed_counts
    model_error = math.dist(
        observed_counts, [row["predicted_events"] for row in forecasts]
    )
    baseline_error = math.dist(
        observed_counts,
        [training_counts[row["facility_id"]] / training_hours for row in forecasts],
    )
    assert model_error <= 0.9 * baseline_error
    (metrics,) = read_reports(spark, output)
    assert list(metrics.values()) == pytest.approx(
        np.array([model_error, baseline_error]) / len(forecasts) ** 0.5
    )

    history_df = compute_hourly_volume(
        drop_incomplete_events(read_events(spark, medium_dir)).where(
            F.col("rowtime") < MIDWAY
        )
    )
    next_hour_df = VolumeForecast.load(spark, f"{output}/model").predict(
        history_df, MIDWAY, hours=1
    )
    columns = ["facility_id", "hour_start", "predicted_events"]
    expected_df = result_df.where(F.col("hour_start") == MIDWAY)
    assert_same_rows(next_hour_df.select(columns), expected_df.select(columns))


def test_anomalous_windows_are_flagged_with_their_cause(spark, tmp_path):
    # Four synthetic facilities emit steady traffic for three days; three have a day-three anomaly.
    incident_seconds = 2 * DAYS + 10 * HOURS
    normal_events = [
        event(seconds, facility_id=facility, order_value=40.0 + seconds % 23)
        for facility in ("calm", "surge", "cancelling", "stuck")
        for seconds in range(0, 3 * DAYS, 131)
    ]
    anomalous_events = [
        *(event(incident_seconds, facility_id="surge") for _ in range(60)),
        *(
            event(incident_seconds, "CANCELLED", facility_id="cancelling")
            for _ in range(3)
        ),
        stall(incident_seconds, facility_id="stuck"),
    ]
    scores_df = predictions.facility_anomaly_model(
        spark, append_to_tables(tmp_path, order_events=normal_events + anomalous_events)
    )
    anomalies_df = scores_df.where(
        F.col("is_anomaly") & (F.col("window_start") == timestamp_at(incident_seconds))
    )
    assert values(anomalies_df, "facility_id", "main_cause") == [
        ("cancelling", "rolling_cancel_rate"),
        ("stuck", "sla_breach_flag"),
        ("surge", "rolling_order_volume"),
    ]
    assert np.mean(values(scores_df.where("facility_id = 'calm'"), "is_anomaly")) < 0.05


@pytest.mark.parametrize(
    ("query", "columns", "most"),
    [
        (predictions.delivery_time_model, ["predicted_minutes"], math.inf),
        (predictions.delivery_time_scoring_stream, ["predicted_minutes"], math.inf),
        (predictions.order_outcome_model, ["cancel_risk", "stall_risk"], 1),
        (predictions.facility_volume_forecast, ["predicted_events"], math.inf),
        (predictions.facility_anomaly_model, ["anomaly_score"], math.inf),
    ],
)
@pytest.mark.parametrize(
    "cut", [timestamp_at(HOURS), TRAINING_CUT], ids=["first hour", "two days"]
)
def test_edge_case_rows_get_finite_scores(
    spark, awkward_dir, side_by_side, query, columns, most, cut
):
    def check(query, columns, most, cut):
        scored_rows = records(query(spark, awkward_dir, cut=cut))
        assert scored_rows
        assert all(0 <= row[column] < most for row in scored_rows for column in columns)

    side_by_side(check)
