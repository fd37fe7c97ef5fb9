"""Deduplication of events that a sender has submitted more than once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import HOUR, to_millis, millis_between
from waybill.operators.timeline import Census, Timeline, running_max
from waybill.schema import EVENT_COLUMNS, POSITION, RECORD_ID, RECORD_ID_SCHEMA

DEDUP_HORIZON = HOUR
DIGEST_COLUMNS = ("digest_high", "digest_low")
ARRIVAL_SCHEMA = (
    f"digest_high bigint, digest_low bigint, arrived_at timestamp, {RECORD_ID_SCHEMA}"
)


def event_hash() -> Column:
    """Return a hash of the event fields. Use it as the key when building a ``Census`` of events."""
    return F.xxhash64(F.struct(*EVENT_COLUMNS))


def build_arrival_timeline(events: DataFrame, census: Census | None = None) -> Timeline:
    """Build a timeline of arrivals keyed by ``event``, a struct of the event fields.

    Events are compared on all fields. The hash comes first in the key only to speed up sorting.
    """
    event = F.struct(*EVENT_COLUMNS)
    arrivals = events.select(
        event.alias("event"), *POSITION, event_hash().alias("hash")
    )
    return Timeline.of(arrivals, ["hash", "event"], POSITION, census)


def deduplicate_events(
    events: DataFrame,
    seen_digests: DataFrame | None = None,
    horizon: timedelta = DEDUP_HORIZON,
    census: Census | None = None,
) -> DataFrame:
    """Drop a record if the same event also arrived at most ``horizon`` before it.

    Each duplicate extends the horizon. ``seen_digests`` is the output of ``compute_arrival_digests``
    for previously processed records. Earlier output cannot be retracted, so these digests also
    suppress a late record whose arrival time is up to ``horizon`` before theirs.
    """
    timeline = build_arrival_timeline(events, census)
    arrivals = timeline.with_earlier(arrived_at=running_max(F.col("rowtime"))).rows
    is_within_horizon = F.abs(millis_between("arrived_at", "rowtime")) <= to_millis(
        horizon
    )
    deduplicated = arrivals.filter(~is_within_horizon.eqNullSafe(True)).select(
        *RECORD_ID, "rowtime", "event.*"
    )
    if seen_digests is None:
        return deduplicated
    digest_conditions = [
        F.col(name) == digest for name, digest in _build_digest_columns().items()
    ]
    return deduplicated.join(
        seen_digests, [*digest_conditions, is_within_horizon], "left_anti"
    )


def compute_arrival_digests(events: DataFrame) -> DataFrame:
    """Return each row's 128-bit event digest, arrival time and record id in ARRIVAL_SCHEMA."""
    arrived_at = F.col("rowtime").alias("arrived_at")
    return events.withColumns(_build_digest_columns()).select(
        *DIGEST_COLUMNS, arrived_at, *RECORD_ID
    )


def _build_digest_columns() -> dict[str, Column]:
    # xxhash64 skips nulls, so also hash a bitmask of the null fields.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(EVENT_COLUMNS)
    )
    return {
        name: F.xxhash64(F.lit(name), null_mask, *EVENT_COLUMNS)
        for name in DIGEST_COLUMNS
    }
