"""Schemas and enum values for order events and the records derived from them.

Each record is declared once as a tuple of fields. The Spark schemas, validation checks and Avro
encoding are all derived from these declarations.
"""

from collections.abc import Iterable
from dataclasses import dataclass

# The enum symbols of the event schema. A symbol's position is its index in the Avro encoding.
FACILITY_TYPES = ("WAREHOUSE", "FULFILLMENT_CENTER", "DARK_KITCHEN")
ORDER_STATES = (
    "ORDER_CREATED",
    "FACILITY_ASSIGNED",
    "PROCESSING",
    "IN_TRANSIT",
    "DELIVERED",
    "CANCELLED",
)
PRIORITY_TIERS = ("STANDARD", "EXPRESS", "PRIORITY")

CREATED, ASSIGNED, PROCESSING, IN_TRANSIT, DELIVERED, CANCELLED = ORDER_STATES
OPEN_STATES = (CREATED, ASSIGNED, PROCESSING, IN_TRANSIT)
TERMINAL_STATES = (DELIVERED, CANCELLED)
DELIVERY_LINE = (*OPEN_STATES, DELIVERED)
DEFAULT_TIER = "STANDARD"

# Avro type promotion: maps each primitive reader type to the writer types it can read.
READABLE_AS = {
    "null": ["null"],
    "boolean": ["boolean"],
    "int": ["int"],
    "long": ["int", "long"],
    "float": ["int", "long", "float"],
    "double": ["int", "long", "float", "double"],
    "bytes": ["bytes", "string"],
    "string": ["bytes", "string"],
}


@dataclass(frozen=True)
class Field:
    """One field of a record; ``type`` is a Spark SQL type name, and an enum has ``symbols``.

    Three attributes apply only to Avro serialization: ``null_index`` is the position of null in a
    nullable field's union, ``defaults_to_null`` is whether null is that field's default, and
    ``fallback`` is the enum symbol that unknown symbols resolve to.
    """

    name: str
    type: str = "string"
    symbols: tuple[str, ...] = ()
    nullable: bool = False
    default: str | float | bool | None = None
    null_index: int = 0
    defaults_to_null: bool = True
    fallback: str | None = None

    @property
    def required(self) -> bool:
        """Whether a producer must supply a value."""
        return self.default is None and not (self.nullable and self.defaults_to_null)


def names(fields: Iterable[Field]) -> tuple[str, ...]:
    """Return the column names of a record."""
    return tuple(field.name for field in fields)


def to_ddl(fields: Iterable[Field]) -> str:
    """Build a Spark DDL schema string. Every column is nullable, since stored data may be dirty."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


EVENT_FIELDS_V1 = (
    Field("order_id"),
    Field("facility_id"),
    Field("facility_type", symbols=FACILITY_TYPES),
    Field("region"),
    Field("order_state", symbols=ORDER_STATES),
    Field("customer_id"),
    Field("item_count", "int"),
    Field("order_value", "float"),
    Field("event_timestamp", "bigint"),
    Field("previous_state", nullable=True),
)
EVENT_FIELDS = (
    *EVENT_FIELDS_V1,
    Field("priority_tier", symbols=PRIORITY_TIERS, default=DEFAULT_TIER),
)

ENRICHED_FIELDS = (
    Field("key"),
    Field("order_id"),
    Field("facility_id"),
    Field("facility_type", nullable=True),
    Field("region", nullable=True),
    Field("order_state"),
    Field("customer_id", nullable=True),
    Field("item_count", "int", nullable=True),
    Field("order_value", "float", nullable=True),
    Field("event_timestamp", "bigint", nullable=True),
    Field("previous_state", nullable=True),
    Field("is_high_value", "boolean", nullable=True),
    Field("is_terminal", "boolean"),
    Field("processing_time", "timestamp"),
    Field("rowtime", "timestamp"),
)

_FACILITY_WINDOW_FIELDS = (
    Field("key"),
    Field("facility_id"),
    Field("facility_type", nullable=True),
    Field("region", nullable=True),
    Field("window_start", "timestamp"),
    Field("window_end", "timestamp"),
)
METRIC_FIELDS = (
    *_FACILITY_WINDOW_FIELDS,
    Field("total_orders", "bigint"),
    Field("avg_order_value", "double", nullable=True),
    Field("cancellation_count", "bigint"),
    Field("high_value_count", "bigint"),
    Field("sla_breach_count", "bigint"),
)
FEATURE_FIELDS = (
    *_FACILITY_WINDOW_FIELDS,
    Field("rolling_order_volume", "bigint"),
    Field("rolling_cancel_rate", "double"),
    Field("rolling_avg_value", "double", nullable=True),
    Field("sla_breach_flag", "boolean"),
)

# Broker metadata added to every record: arrival time, topic partition and offset.
POSITION_FIELDS = (
    Field("rowtime", "timestamp"),
    Field("source_partition", "int"),
    Field("source_offset", "bigint"),
)
LANDED_EVENT_FIELDS = (*EVENT_FIELDS, *POSITION_FIELDS)

EVENT_COLUMNS = names(EVENT_FIELDS)
FACILITY = ("facility_id", "facility_type", "region")
# RECORD_ID is the deduplication key. POSITION is the sort key.
RECORD_ID = ("source_partition", "source_offset")
POSITION = names(POSITION_FIELDS)

RECORD_ID_SCHEMA = to_ddl(field for field in POSITION_FIELDS if field.name in RECORD_ID)
EVENT_SCHEMA = to_ddl(LANDED_EVENT_FIELDS)
METRIC_SCHEMA = to_ddl(METRIC_FIELDS)
FEATURE_SCHEMA = to_ddl(FEATURE_FIELDS)
MESSAGE_SCHEMA = f"message_key binary, message_value binary, {to_ddl(POSITION_FIELDS)}"
PAYLOAD_SCHEMA = "payload_id bigint, received_at timestamp, payload string"
SCHEMA_HISTORY_SCHEMA = (
    "schema_id bigint, subject string, version int, definition string"
)
FACILITY_SCHEMA = "facility_id string, facility_type string, region string"
