"""Business rules that apply to a single order event."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.schema import (
    ASSIGNED,
    CANCELLED,
    CREATED,
    DEFAULT_TIER,
    DELIVERY_LINE,
    POSITION,
    PROCESSING,
    TERMINAL_STATES,
)

HIGH_VALUE_DOLLARS = 200.0


def in_state(*states: str) -> Column:
    """Check whether ``order_state`` is one of ``states`` (case- and whitespace-sensitive)."""
    return F.col("order_state").isin(*states)


def is_terminal() -> Column:
    """Check whether the event reports a terminal order state."""
    return in_state(*TERMINAL_STATES)


def is_high_value() -> Column:
    """Check whether ``order_value`` is strictly above the threshold; null if the value is null."""
    return F.col("order_value") > HIGH_VALUE_DOLLARS


def has_transition(from_state: str, to_state: str) -> Column:
    """Check for a reported transition from ``from_state`` to ``to_state``; never null."""
    matches_to_state = F.col("order_state").eqNullSafe(to_state)
    return matches_to_state & F.col("previous_state").eqNullSafe(from_state)


def is_stall() -> Column:
    """Check whether the order remained in processing. Each such event counts as an SLA breach."""
    return has_transition(PROCESSING, PROCESSING)


def classify_transition() -> Column:
    """Classify the event's state transition as start, advance, stall, cancel or invalid."""
    transition_type = F.when(
        F.col("previous_state").isNull() & in_state(CREATED), "start"
    )
    for state, next_state in pairwise(DELIVERY_LINE):
        transition_type = transition_type.when(
            has_transition(state, next_state), "advance"
        )
    return (
        transition_type.when(is_stall(), "stall")
        .when(
            has_transition(CREATED, CANCELLED) | has_transition(ASSIGNED, CANCELLED),
            "cancel",
        )
        .otherwise("invalid")
    )


def tier_or_default() -> Column:
    """Return the priority tier, or the default for producers that do not send the field."""
    return F.coalesce("priority_tier", F.lit(DEFAULT_TIER))


def latency_ms(observed_at_col: str = "rowtime") -> Column:
    """Return the milliseconds from event time, by the producer's clock, to ``observed_at_col``."""
    return F.unix_millis(observed_at_col) - F.col("event_timestamp")


def capped_business_time() -> Column:
    """Cap event time at arrival time, so a fast producer clock cannot close windows early."""
    return F.timestamp_millis(F.least("event_timestamp", F.unix_millis("rowtime")))


def arrival_order_struct(*columns: Column | str) -> Column:
    """Build a struct ordered by arrival, so ``min`` and ``max`` select one record's ``columns``."""
    return F.struct(*POSITION, *columns)


def failed_check_names(checks: Iterable[tuple[str, Column]]) -> Column:
    """Return comma-separated names of checks whose failure condition is true; empty if none."""
    return F.concat_ws(",", *(F.when(has_failed, name) for name, has_failed in checks))
