"""Score streaming events with saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.events import in_state
from waybill.functions.times import HOUR, to_window_index
from waybill.models.delivery_time import DeliveryTimeModel
from waybill.models.training import ORDER_DETAILS
from waybill.operators import features
from waybill.operators.enrich import drop_incomplete_events
from waybill.operators.metrics import sum_columns
from waybill.schema import CREATED, POSITION
from waybill.sinks.hourly_log import MAX_EPOCH_HOUR
from waybill.streaming.tracker import MicroBatch, StepResult, StatefulJob


class DeliveryTimeScorer(StatefulJob):
    """Predicts each new order's delivery time from its facility's latest closed feature window.

    The job keeps each facility's five-minute panes as state and joins features as of each order's
    event time, no matter how late the order arrives. Predictions are therefore independent of batch
    boundaries and consistent with training.
    """

    output_schema = (
        "source_partition int, source_offset bigint, order_id string, facility_id string, "
        "rowtime timestamp, predicted_minutes double"
    )
    memory_schema = features.PANE_SCHEMA
    memory_time = "pane_start"
    memory_key = ("facility_id", "pane_start")

    def __init__(self, spark: SparkSession, path: str, model: DeliveryTimeModel):
        super().__init__(spark, path)
        self._model = model

    def warm_up(self, history: DataFrame, start_time: datetime) -> None:
        """Bootstrap state from validated events preceding ``start_time``, before the first run."""
        if not (marker := self._memory.folder / "_warmed_up").exists():
            panes = features.aggregate_feature_panes(
                history.filter(F.col("rowtime") < start_time)
            )
            self._memory.append(
                features.prune_expired_panes(panes, F.lit(start_time)),
                -1,
                MAX_EPOCH_HOUR,
            )
            marker.create()

    def narrow(self, events: DataFrame) -> DataFrame:
        return drop_incomplete_events(events).select(
            "order_id", "order_state", "previous_state", *ORDER_DETAILS, *POSITION
        )

    def advance(self, batch: MicroBatch) -> StepResult:
        # Features count every row, including duplicates, regardless of which batch it arrives in.
        new_panes = batch.cache(features.aggregate_feature_panes(batch.rows))
        orders = batch.records.filter(in_state(CREATED)).distinct()
        panes = (
            new_panes.unionByName(self._earlier_panes(batch, orders))
            .groupBy(*self.memory_key)
            .agg(*sum_columns(features.PANE_SUMS))
        )
        model_input = features.join_features_as_of(
            orders, features.compute_features_from_panes(panes), "rowtime"
        )
        return StepResult(self._model.predict(model_input), new_panes)

    def _earlier_panes(self, batch: MicroBatch, orders: DataFrame) -> DataFrame:
        """Read stored panes far enough back to cover a closed window per facility in ``orders``."""
        first_hour, lookback_hours = min(batch.hours), 3
        while True:
            oldest_hour = first_hour - lookback_hours
            panes = self._memory.read(
                range(oldest_hour - 1, max(batch.hours) + 1), batch.id
            )
            closed_panes = panes.filter(
                to_window_index("pane_start", HOUR).between(oldest_hour, first_hour - 2)
            )
            unmatched_facilities = (
                orders.select("facility_id")
                .distinct()
                .join(closed_panes, "facility_id", "anti")
            )
            if (
                not self._memory.periods(range(oldest_hour - 1))
                or unmatched_facilities.isEmpty()
            ):
                return panes.drop("batch")
            lookback_hours *= 16
