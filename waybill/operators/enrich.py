"""Required-field filtering and derived columns shared by all downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import is_high_value, is_terminal
from waybill.schema import (
    ENRICHED_FIELDS,
    EVENT_FIELDS,
    EVENT_FIELDS_V1,
    LANDED_EVENT_FIELDS,
    to_ddl,
    names,
)


def has_required_fields() -> Column:
    """Check that the order ID, facility ID and state are not null. Empty strings are valid."""
    return (
        F.isnotnull("order_id")
        & F.isnotnull("facility_id")
        & F.isnotnull("order_state")
    )


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Drop events with a null required field. No other validation is applied."""
    return events.filter(has_required_fields())


def fill_defaults(events: DataFrame) -> DataFrame:
    """Upgrade events to the latest schema version, using defaults for missing or null fields."""
    filled_columns = {}
    for field in EVENT_FIELDS:
        default = F.lit(field.default).cast(field.type)
        if field.name not in events.columns and not field.required:
            filled_columns[field.name] = default
        elif field.default is not None:
            filled_columns[field.name] = F.coalesce(field.name, default)
    return events.withColumns(filled_columns)


def enrich(
    events: DataFrame, passthrough: Sequence[str] = (), clock: Column | None = None
) -> DataFrame:
    """Drop incomplete events and add the derived columns.

    Adds ``key``, ``is_high_value``, ``is_terminal`` and ``processing_time``. The output schema is
    fixed, so a new source field reaches consumers only if it is listed in ``passthrough``.
    ``clock`` overrides the current timestamp. Supports batch and streaming DataFrames.
    """
    clock = (
        F.date_trunc("millisecond", F.current_timestamp()) if clock is None else clock
    )
    return fill_defaults(drop_incomplete_events(events)).select(
        F.col("facility_id").alias("key"),
        *names(EVENT_FIELDS_V1),
        is_high_value().alias("is_high_value"),
        is_terminal().alias("is_terminal"),
        clock.alias("processing_time"),
        "rowtime",
        *passthrough,
    )


def get_enriched_schema(passthrough: Sequence[str] = ()) -> str:
    """Return the DDL schema for reading back the output of ``enrich``."""
    source_fields = {field.name: field for field in LANDED_EVENT_FIELDS}
    return to_ddl([*ENRICHED_FIELDS, *(source_fields[name] for name in passthrough)])
