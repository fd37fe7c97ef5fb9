"""Rolling facility feature queries: streaming, backfill, serving, lookup and anomaly scoring."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.batch.backfill import FeatureHistory
from waybill.operators.anomalies import compute_anomaly_scores
from waybill.operators.enrich import enrich, drop_incomplete_events
from waybill.operators.features import (
    FEATURES,
    estimate_active_orders,
    join_features_as_of,
    compute_rolling_features,
)
from waybill.operators.fulfillment import get_first_records
from waybill.plans import _sql
from waybill.plans._sql import WINDOW_CLOSED_PREDICATE, EVENTS_CTE
from waybill.schema import CREATED, PROCESSING
from waybill.session import new_run_path
from waybill.sources.tables import read_events, stream_events
from waybill.streaming.flow import FulfillmentFlow
from waybill.streaming.runtime import append_stream, finish
from waybill.streaming.serving import LatestFeatures


def ml_features_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream rolling features from the enriched table, writing each window once when it closes."""
    flow = FulfillmentFlow(spark, output or new_run_path(spark, "features"), every)
    flow.run(stream_events(spark, data_dir), metrics=False, warehouse=False)
    return flow.features()


ML_FEATURES_JOB_SQL = (
    f"{EVENTS_CTE} SELECT * FROM ({_sql.features()}) WHERE {WINDOW_CLOSED_PREDICATE}"
)


def ml_features_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill features for the days covered by the stored events, leaving other days unchanged."""
    table = FeatureHistory(spark, output or new_run_path(spark, "features-backfill"))
    table.backfill(enrich(read_events(spark, data_dir)), first_day, last_day)
    return table.read()


ML_FEATURES_BACKFILL_SQL = f"{EVENTS_CTE} {_sql.features()}"


def ml_features_stall_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features, using the metrics' stalled-order rule for the SLA breach flag."""
    return compute_rolling_features(
        drop_incomplete_events(read_events(spark, data_dir)), breach_from=PROCESSING
    )


ML_FEATURES_STALL_RULE_SQL = f"{EVENTS_CTE} {_sql.features(breach_from=PROCESSING)}"


def latest_features_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert the features from each facility's latest closed window into a serving table."""
    table = LatestFeatures(spark, output or new_run_path(spark, "latest-features"))
    finish(table.start(enrich(stream_events(spark, data_dir)), every))
    return table.read()


LATEST_FEATURES_UPSERT_SQL = f"""{EVENTS_CTE}
SELECT * EXCLUDE (key) FROM ({_sql.features()}) WHERE {WINDOW_CLOSED_PREDICATE}
QUALIFY row_number() OVER (
    PARTITION BY facility_id
    ORDER BY window_end DESC, rolling_order_volume DESC, facility_type NULLS LAST, region NULLS LAST
) = 1"""


def active_orders_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stream each facility's approximate distinct count of active orders and its rolling volume."""
    output = output or new_run_path(spark, "active-orders")
    active_orders_df = estimate_active_orders(
        drop_incomplete_events(stream_events(spark, data_dir))
    )
    finish(append_stream(active_orders_df, output, every=every))
    return spark.read.schema(active_orders_df.schema).parquet(output)


def order_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new order to its facility's latest closed feature window as of order creation."""
    events_df = drop_incomplete_events(read_events(spark, data_dir))
    orders_df = get_first_records(events_df, CREATED, "facility_id").select(
        "order_id", "facility_id", F.col("rowtime").alias("created_at")
    )
    joined_df = join_features_as_of(
        orders_df, compute_rolling_features(events_df, ["facility_id"]), "created_at"
    )
    return joined_df.select(*orders_df.columns, "window_end", *FEATURES)


ORDER_FEATURE_LOOKUP_SQL = f"""{EVENTS_CTE}
SELECT order_id, o.facility_id, rowtime AS created_at, window_end, rolling_order_volume,
       rolling_cancel_rate, rolling_avg_value, sla_breach_flag
FROM ({_sql.build_first_records_sql(CREATED)}) o ASOF LEFT JOIN ({_sql.features("facility_id")}) f
  ON o.facility_id = f.facility_id AND o.rowtime - INTERVAL 30 SECOND >= f.window_end"""


def facility_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feature window's deviation from the facility's trailing 24-hour baseline."""
    return compute_anomaly_scores(
        compute_rolling_features(
            drop_incomplete_events(read_events(spark, data_dir)), ["facility_id"]
        )
    )


_DEVIATIONS = ", ".join(
    f"""CASE WHEN max({name}) OVER baseline - min({name}) OVER baseline >= 0.000001
        THEN abs({name} - avg({name}) OVER baseline) / stddev_samp({name}) OVER baseline END"""
    for name in ("rolling_order_volume", "rolling_cancel_rate", "rolling_avg_value")
)
FACILITY_ANOMALY_SCORES_SQL = f"""{EVENTS_CTE}
SELECT facility_id, window_start, count(*) OVER baseline AS baseline_windows,
       greatest({_DEVIATIONS}) AS anomaly_score
FROM ({_sql.features("facility_id")})
WINDOW baseline AS (PARTITION BY facility_id ORDER BY window_start
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 15 MINUTE PRECEDING)
QUALIFY baseline_windows >= 12"""
