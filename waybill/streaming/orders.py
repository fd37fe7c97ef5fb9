"""Stateful streaming jobs that track each order as its events arrive."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.events import arrival_order_struct, is_stall, is_terminal
from waybill.functions.times import (
    DAY,
    HOUR,
    WATERMARK_DELAY,
    to_interval_string,
    millis_between,
    shift_timestamp,
)
from waybill.operators.enrich import drop_incomplete_events
from waybill.operators.lifecycle import STALL_THRESHOLD
from waybill.operators.resends import (
    ARRIVAL_SCHEMA,
    DIGEST_COLUMNS,
    compute_arrival_digests,
    deduplicate_events,
    event_hash,
)
from waybill.operators.timeline import Census, Timeline, running_last, total
from waybill.schema import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    POSITION,
    RECORD_ID_SCHEMA,
    to_ddl,
)
from waybill.sinks.hourly_log import MAX_EPOCH_HOUR
from waybill.streaming.runtime import append_stream
from waybill.streaming.tracker import MicroBatch, StepResult, StatefulJob

# An order's state expires when it is inactive for longer than this. Later events start a new state.
ORDER_TIMEOUT = DAY

SILENT_ORDER_SCHEMA = (
    "order_id string, first_seen timestamp, last_seen timestamp, due_at timestamp, "
    "facility_id string, last_state string"
)


class OrderTracker(StatefulJob):
    """Base class for jobs that keep one state row per order across micro-batches.

    Records are ordered by ``rowtime`` within a batch. Output is append-only, so a record that
    arrives in a later batch than a newer record of the same order is treated as next in sequence.
    Each batch reports the number of such records as ``out_of_order_rows``.
    """

    state_schema: str
    memory_time = "heard_at"

    @property
    def memory_schema(self) -> str:
        return f"order_id string, heard_at timestamp, state struct<{self.state_schema}>"

    @abstractmethod
    def follow(self, df: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Return the output rows and state updates for ``df``.

        In ``df``, each order's stored state precedes its new records. Each state update has a
        ``turn`` (its sort key) and a ``rowtime``. The last update per order is persisted; a null
        ``state`` clears the order's state.
        """

    def advance(self, batch: MicroBatch) -> StepResult:
        hours = range(min(batch.hours) - ORDER_TIMEOUT // HOUR, MAX_EPOCH_HOUR)
        state_log = self._memory.read(hours, before=batch.id)
        prior_states = _get_latest_states(
            state_log.join(batch.records, "order_id", "left_semi")
        )
        out_of_order_count = 0
        if self._memory.periods(hours):
            prior_states = batch.cache(prior_states)
            out_of_order_count = (
                batch.records.join(prior_states, "order_id")
                .filter("rowtime < heard_at")
                .count()
            )

        seed_rows = prior_states.filter(F.isnotnull("state")).select(
            "order_id", "state.*"
        )
        seed_position = {
            "is_new": F.lit(False),
            "source_partition": F.lit(-1),
            "source_offset": F.lit(-1),
        }
        df = batch.records.withColumn("is_new", F.lit(True))
        df = df.unionByName(
            seed_rows.withColumns(seed_position), allowMissingColumns=True
        )
        output, states = self.follow(df, batch)

        # A state entry is never timestamped earlier than the one it replaces, so reading a range
        # of hours cannot miss the update.
        state_updates = (
            states.unionByName(prior_states.drop("state"), allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max(F.greatest("rowtime", "heard_at")).alias("heard_at"),
                F.max_by("state", "turn").alias("state"),
            )
        )
        return StepResult(
            output, state_updates, {"out_of_order_rows": out_of_order_count}
        )

    def remembered(self) -> DataFrame:
        """Return the state of each order that has neither ended nor timed out."""
        state_log = self._memory.read(range(MAX_EPOCH_HOUR))
        latest_time = state_log.agg(F.max("heard_at")).scalar()
        is_open = F.isnotnull("state") & (
            shift_timestamp("heard_at", ORDER_TIMEOUT) >= latest_time
        )
        return (
            _get_latest_states(state_log).filter(is_open).select("order_id", "state.*")
        )


class PreviousStates(OrderTracker):
    """Adds the order's previous state to each record, or null if it was absent or terminal."""

    output_schema = (
        f"{RECORD_ID_SCHEMA}, order_id string, rowtime timestamp, order_state string, "
        "derived_previous_state string"
    )
    state_schema = "rowtime timestamp, order_state string"

    def narrow(self, events: DataFrame) -> DataFrame:
        return events.select("order_id", "order_state", *POSITION).dropna()

    def follow(self, df: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        open_state = F.when(~is_terminal(), F.col("order_state")).alias("open_state")
        sequenced = _with_previous_record(df, open_state, batch.census).rows
        output = sequenced.filter("is_new").withColumn(
            "derived_previous_state",
            F.when(_has_previous_within_timeout(), F.col("before.open_state")),
        )
        state = F.when(~is_terminal(), F.struct("rowtime", "order_state"))
        return output, _select_state_rows(df, arrival_order_struct(), state)


class Completions(OrderTracker):
    """Summarizes each delivered or cancelled order with its duration and stall count.

    An order's records are split into sessions (``run``), each ending at a terminal event or a
    timeout. An open session is stored as one state row holding its running totals.
    """

    output_schema = (
        f"{RECORD_ID_SCHEMA}, order_id string, facility_id string, final_state string, "
        "started_at timestamp, ended_at timestamp, duration_ms bigint, event_count bigint, "
        "stall_events bigint"
    )
    state_schema = "rowtime timestamp, started_at timestamp, event_count bigint, stall_events bigint"

    def narrow(self, events: DataFrame) -> DataFrame:
        terminal_event = F.struct(
            "facility_id", F.col("order_state").alias("final_state")
        )
        return drop_incomplete_events(events).select(
            "order_id",
            *POSITION,
            F.when(is_terminal(), terminal_event).alias("ending"),
            is_stall().cast("bigint").alias("stall_events"),
        )

    def follow(self, df: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        starts_session = ~_has_previous_within_timeout() | F.col("before.has_ended")
        sessions = batch.cache(
            _with_previous_record(
                df, F.isnotnull("ending").alias("has_ended"), batch.census
            )
            .with_run_number("run", starts_session)
            .rows.groupBy("order_id", "run")
            .agg(
                F.min(F.coalesce("started_at", "rowtime")).alias("started_at"),
                F.max("rowtime").alias("rowtime"),
                F.sum(F.coalesce("event_count", F.lit(1))).alias("event_count"),
                F.sum("stall_events").alias("stall_events"),
                F.max(
                    F.when(F.isnotnull("ending"), arrival_order_struct("ending.*"))
                ).alias("ending"),
            )
        )
        output = (
            sessions.filter(F.isnotnull("ending"))
            .select("order_id", "started_at", "event_count", "stall_events", "ending.*")
            .withColumnRenamed("rowtime", "ended_at")
            .withColumn("duration_ms", millis_between("started_at", "ended_at"))
        )
        totals = F.struct("rowtime", "started_at", "event_count", "stall_events")
        return output, _select_state_rows(
            sessions, F.col("run"), F.when(F.isnull("ending"), totals)
        )


class StuckOrderAlerts(OrderTracker):
    """Emits one alert per episode of consecutive stall events, at the first to reach the threshold.

    Each record is labelled with the start of its order's latest episode. An episode stays open
    while all records with its label are stalls, and is stored as one state row with their count.
    Orders that never stall have no state, so they are excluded from ``out_of_order_rows``.
    """

    output_schema = (
        f"{RECORD_ID_SCHEMA}, order_id string, facility_id string, stalled_since timestamp, "
        "alert_at timestamp, stall_events bigint"
    )
    state_schema = "rowtime timestamp, stalled_since timestamp, stalls bigint"

    def __init__(
        self, spark: SparkSession, path: str, threshold: timedelta = STALL_THRESHOLD
    ):
        super().__init__(spark, path)
        self._limit = threshold

    def narrow(self, events: DataFrame) -> DataFrame:
        stalls = is_stall().cast("bigint").alias("stalls")
        return drop_incomplete_events(events).select(
            "order_id", "facility_id", *POSITION, stalls
        )

    def follow(self, df: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        is_stalled = F.col("stalls") > 0
        starts_episode = is_stalled & ~(
            _has_previous_within_timeout() & F.col("before.stalled")
        )
        stalled_since = F.coalesce("stalled_since", "rowtime").alias("since")
        episode_start = F.when(starts_episode, arrival_order_struct(stalled_since))
        df = (
            _with_previous_record(df, is_stalled.alias("stalled"), batch.census)
            .with_earlier(
                episode=running_last(episode_start),
                earlier_stalls=total(F.col("stalls")),
            )
            .rows.withColumn("episode", F.coalesce(episode_start, "episode"))
        )
        is_overdue = is_stalled & (
            F.col("rowtime") >= shift_timestamp("episode.since", self._limit)
        )
        # The state row of an already overdue episode sorts first, suppressing a duplicate alert.
        alert = F.struct("is_new", *POSITION, "facility_id", "earlier_stalls")
        episodes = batch.cache(
            df.filter(F.isnotnull("episode"))
            .groupBy("order_id", "episode")
            .agg(
                F.min(F.when(is_overdue, alert)).alias("alert"),
                F.min("earlier_stalls").alias("stalls_before_episode"),
                F.max("rowtime").alias("rowtime"),
                F.sum("stalls").alias("stalls"),
                F.bool_and(is_stalled).alias("goes_on"),
            )
            .withColumn("stalled_since", F.col("episode.since"))
        )
        stall_events = (
            F.col("alert.earlier_stalls") - F.col("stalls_before_episode") + 1
        )
        output = (
            episodes.filter("alert.is_new")
            .select(
                "order_id",
                "stalled_since",
                "alert.*",
                stall_events.alias("stall_events"),
            )
            .withColumnRenamed("rowtime", "alert_at")
        )
        state = F.when(F.col("goes_on"), F.struct("rowtime", "stalled_since", "stalls"))
        return output, _select_state_rows(
            episodes, F.col("stalls_before_episode"), state
        )


class EventDeduplicator(StatefulJob):
    """Deduplicates events that are ingested more than once or resent within an hour."""

    output_schema = f"{RECORD_ID_SCHEMA}, rowtime timestamp, {to_ddl(EVENT_FIELDS)}"
    memory_schema = ARRIVAL_SCHEMA
    memory_time = "arrived_at"
    notes_every_record = True

    def followed_key(self) -> Column:
        return event_hash()

    def narrow(self, events: DataFrame) -> DataFrame:
        return drop_incomplete_events(events).select(*EVENT_COLUMNS, *POSITION)

    def advance(self, batch: MicroBatch) -> StepResult:
        arrivals = compute_arrival_digests(batch.records)
        hours = {hour + offset for hour in batch.hours for offset in (-1, 0, 1)}
        prior_arrivals = self._memory.read(hours, before=batch.id).join(
            arrivals, [*DIGEST_COLUMNS], "left_semi"
        )
        prior_arrivals = prior_arrivals.select(*DIGEST_COLUMNS, "arrived_at").distinct()
        return StepResult(
            deduplicate_events(batch.records, prior_arrivals, census=batch.census),
            arrivals,
        )


def start_silent_order_alerts(
    events: DataFrame,
    path: str,
    inactivity_timeout: timedelta = timedelta(hours=6),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a job that alerts once on each open order with no events for ``inactivity_timeout``.

    An order's events form a session window, which Spark emits and evicts from state once the
    watermark passes its end.
    """
    sessions = (
        drop_incomplete_events(events)
        .select("order_id", "facility_id", "order_state", *POSITION)
        .withWatermark("rowtime", to_interval_string(WATERMARK_DELAY))
        .groupBy(
            "order_id",
            F.session_window("rowtime", to_interval_string(inactivity_timeout)),
        )
        .agg(
            F.max(arrival_order_struct("facility_id", "order_state")).alias("last"),
            F.bool_or(is_terminal()).alias("has_ended"),
        )
    )
    alerts = sessions.filter(~F.col("has_ended")).select(
        "order_id",
        F.col("session_window.start").alias("first_seen"),
        F.col("last.rowtime").alias("last_seen"),
        F.col("session_window.end").alias("due_at"),
        "last.facility_id",
        F.col("last.order_state").alias("last_state"),
    )
    return append_stream(alerts, path, every=every)


def _get_latest_states(state_log: DataFrame) -> DataFrame:
    return state_log.groupBy("order_id").agg(
        F.max("heard_at").alias("heard_at"), F.max_by("state", "batch").alias("state")
    )


def _select_state_rows(df: DataFrame, sort_key: Column, state: Column) -> DataFrame:
    return df.select(
        "order_id", "rowtime", sort_key.alias("turn"), state.alias("state")
    )


def _with_previous_record(df: DataFrame, value: Column, census: Census) -> Timeline:
    """Deduplicate rows and add ``before``: the order's previous ``rowtime`` and ``value``."""
    timeline = Timeline.of(df, ["order_id"], ["is_new", *POSITION], census)
    return timeline.with_earlier(
        before=running_last(F.struct("rowtime", value))
    ).distinct()


def _has_previous_within_timeout() -> Column:
    """Return a predicate that is true if the order has a previous row within ``ORDER_TIMEOUT``."""
    return F.coalesce(
        F.col("rowtime") <= shift_timestamp("before.rowtime", ORDER_TIMEOUT),
        F.lit(False),
    )
