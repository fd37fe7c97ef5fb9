"""Predict cancellation and stall risk at order creation.

Cancellations correlate with customer and order attributes, while stalls cluster in time at a
facility. The two logistic regressions share the same inputs, all available at creation time.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import in_state, is_stall
from waybill.functions.times import WINDOW, to_window_index
from waybill.models.training import ORDER_DETAILS, fit, build_order_inputs
from waybill.operators.features import closed_until, aggregate_feature_panes
from waybill.operators.fulfillment import first_record_in_state
from waybill.operators.timeline import Timeline, total
from waybill.schema import CANCELLED, CREATED, POSITION, PROCESSING, RECORD_ID

# Maps each risk column to the timestamp column of its outcome.
RISK_OUTCOME_COLUMNS = {"cancel_risk": "cancelled_at", "stall_risk": "stalled_at"}

_LOOKBACK_MINUTES = (15, 60, 180)
_RECENT_COUNTS = ("events", "cancellations", "breaches")
_CUSTOMER_HISTORY = ("earlier_orders", "earlier_cancellations")
_RISK_BINS = 100_000


def build_outcome_examples(events: DataFrame) -> DataFrame:
    """Return each order's features as of ``created_at`` and first cancellation and stall times."""
    outcome_events = events.filter(in_state(CANCELLED) | is_stall())
    outcomes = outcome_events.select("order_id", "order_state", "rowtime")
    orders = (
        _get_orders_with_customer_history(events)
        .unionByName(outcomes, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            first_record_in_state(CREATED, *ORDER_DETAILS, *_CUSTOMER_HISTORY).alias(
                "creation"
            ),
            F.min(F.when(in_state(CANCELLED), F.col("rowtime"))).alias("cancelled_at"),
            F.min(F.when(in_state(PROCESSING), F.col("rowtime"))).alias("stalled_at"),
        )
        .filter(F.isnotnull("creation"))
        .select("order_id", "creation.*", *RISK_OUTCOME_COLUMNS.values())
        .withColumnRenamed("rowtime", "created_at")
    )
    return _with_facility_activity(orders, events)


@dataclass(frozen=True)
class OrderOutcomeModel:
    """One trained classifier per risk in ``RISK_OUTCOME_COLUMNS``."""

    models: dict[str, PipelineModel]

    @classmethod
    def train(cls, examples: DataFrame, cutoff: datetime) -> "OrderOutcomeModel":
        """Train on ``build_outcome_examples`` output as of ``cutoff``, ignoring later outcomes."""
        train_df = examples.filter(F.col("created_at") < cutoff)
        inputs = _build_model_inputs()

        @inheritable_thread_target(examples.sparkSession)
        def fit_risk_model(outcome_col: str) -> PipelineModel:
            label = F.when(F.col(outcome_col) < cutoff, 1.0).otherwise(0.0)
            stages = [
                VectorAssembler(inputCols=list(inputs), outputCol="features"),
                # The loss is strictly convex, so training always stops on ``tol``, not ``maxIter``.
                LogisticRegression(
                    regParam=0.001, maxIter=2**31 - 1, tol=1e-4, weightCol="weight"
                ),
            ]
            return fit(train_df.withColumn("label", label), inputs, stages, [0.0, 1.0])

        # Each fit runs a series of short jobs, so fit concurrently to use the idle time between them.
        with ThreadPoolExecutor(len(RISK_OUTCOME_COLUMNS)) as pool:
            return cls(
                dict(
                    zip(
                        RISK_OUTCOME_COLUMNS,
                        pool.map(fit_risk_model, RISK_OUTCOME_COLUMNS.values()),
                        strict=True,
                    )
                )
            )

    @classmethod
    def load(cls, path: str) -> "OrderOutcomeModel":
        """Load saved models."""
        return cls(
            {
                risk: PipelineModel.load(f"{path}/{risk}")
                for risk in RISK_OUTCOME_COLUMNS
            }
        )

    def save(self, path: str) -> None:
        """Save the models to a new directory."""
        for risk, model in self.models.items():
            model.save(f"{path}/{risk}")

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a probability column for each risk in ``RISK_OUTCOME_COLUMNS``."""
        df = examples.withColumns(_build_model_inputs())
        for risk, model in self.models.items():
            probability = vector_to_array(F.col("probability"))[1].alias(risk)
            df = model.transform(df).select(*df.columns, probability)
        return df.select(*examples.columns, *RISK_OUTCOME_COLUMNS)


def compute_roc_auc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the area under the ROC curve for ``score_col`` against the boolean ``label_col``.

    Uses a score histogram with a bin width of 0.00001. Returns None if either class is missing.
    """
    histogram = predictions.groupBy(F.floor(F.col(score_col) * _RISK_BINS)).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None


def _get_orders_with_customer_history(events: DataFrame) -> DataFrame:
    """Return creation events with the customer's prior order and cancellation counts."""
    # A creation event yields a lookup row that reads the counts and a history row that adds to them.
    history_flags = F.array(
        F.when(in_state(CREATED), False), F.when(F.col("customer_id") != "", True)
    )
    customer_events = events.filter(in_state(CREATED, CANCELLED)).select(
        F.coalesce("customer_id", F.lit("")).alias("customer"),
        F.explode(history_flags).alias("is_history"),
        "order_id",
        "order_state",
        *POSITION,
        *ORDER_DETAILS,
    )
    # Lookup rows sort before history rows with the same timestamp, so they only see earlier events.
    sort_cols = ["rowtime", "is_history", *RECORD_ID]
    timeline = Timeline.of(
        customer_events.filter(F.isnotnull("is_history")), ["customer"], sort_cols
    ).distinct()
    return timeline.with_earlier(
        earlier_orders=total(F.col("is_history") & in_state(CREATED)),
        earlier_cancellations=total(in_state(CANCELLED)),
    ).rows.filter(~F.col("is_history"))


def _with_facility_activity(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add facility event, cancellation and stall counts for windows closed before order creation."""
    # An order's lookback ends at the start of its own pane or the previous one, so emit both slots.
    slot = to_window_index("pane_start")
    slots = aggregate_feature_panes(events, breach_from=PROCESSING).withColumn(
        "slot", F.explode(F.array(slot, slot - 1))
    )
    facility_window = Window.partitionBy("facility_id").orderBy("slot")

    def sum_before(count_col: str, minutes_ago: int) -> Column:
        end_offset = -(timedelta(minutes=minutes_ago) // WINDOW) - 1
        pane_value = F.when(F.col("slot") == slot, F.col(count_col))
        frame = facility_window.rangeBetween(Window.unboundedPreceding, end_offset)
        return F.zeroifnull(F.sum(pane_value).over(frame))

    lookback_counts = (
        (sum_before(count_col, 0) - sum_before(count_col, minutes)).alias(
            f"{count_col}_{minutes}m"
        )
        for minutes in _LOOKBACK_MINUTES
        for count_col in _RECENT_COUNTS
    )
    activity = slots.select("facility_id", "slot", *lookback_counts).distinct()
    return (
        orders.withColumn("slot", to_window_index(closed_until("created_at")))
        .join(activity, ["facility_id", "slot"], "left")
        .drop("slot")
    )


def _build_model_inputs() -> dict[str, Column]:
    lookback_cols = (
        f"{count_col}_{minutes}m"
        for minutes in _LOOKBACK_MINUTES
        for count_col in _RECENT_COUNTS
    )
    prior_orders, prior_cancellations = map(F.zeroifnull, _CUSTOMER_HISTORY)
    return {
        **build_order_inputs(),
        **{f"log_{name}": F.log1p(F.zeroifnull(name)) for name in lookback_cols},
        # Smooth with pseudo-counts so that a single cancellation does not dominate the rate.
        "log_customer_cancel_rate": F.log(
            (prior_cancellations + 0.3) / (prior_orders + 4)
        ),
    }
