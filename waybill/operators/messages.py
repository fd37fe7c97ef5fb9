"""Encoding and decoding of topic messages.

The key is raw bytes. The value is a zero magic byte, a schema id and one Avro record.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.avro import decode_record, encode_record
from waybill.schema import EVENT_FIELDS, EVENT_FIELDS_V1, READABLE_AS, Field

_HEADER_BYTES = 5
_SPARK_TO_AVRO_NAMES = {"bigint": "long", "binary": "bytes"}
_SPARK_TO_AVRO_TYPES = {
    **_SPARK_TO_AVRO_NAMES,
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
}
_AVRO_TO_SPARK_TYPES = {avro: spark for spark, avro in _SPARK_TO_AVRO_NAMES.items()}


@dataclass(frozen=True)
class MessageFormat:
    """The schema versions of one record type, keyed by schema id, oldest first.

    The latest version must be backward compatible with all others. Under Avro's schema evolution
    rules it may drop and reorder fields, add fields with defaults, widen types and add enum symbols.
    """

    name: str
    versions: Mapping[int, tuple[Field, ...]]

    def __post_init__(self) -> None:
        if not all(
            can_read(self.fields, writer_fields)
            for writer_fields in self.versions.values()
        ):
            raise ValueError(
                f"schema {self.schema_id} cannot read earlier {self.name} messages"
            )

    @classmethod
    def from_avro(cls, definitions: Mapping[int, str]) -> "MessageFormat":
        """Build a format from JSON Avro record schemas, keyed by schema id, oldest first.

        Versions that the latest cannot read are skipped, so their messages decode as unknown_schema.
        """
        schemas = {
            schema_id: json.loads(schema_json)
            for schema_id, schema_json in definitions.items()
        }
        versions = {
            id_: tuple(map(_from_avro_field, schema["fields"]))
            for id_, schema in schemas.items()
        }
        *_, latest_id = versions
        compatible = {
            id_: fields
            for id_, fields in versions.items()
            if can_read(versions[latest_id], fields)
        }
        return cls(schemas[latest_id]["name"], compatible)

    @property
    def schema_id(self) -> int:
        """The schema id of the latest version."""
        return list(self.versions)[-1]

    @property
    def fields(self) -> tuple[Field, ...]:
        """The fields of the latest version."""
        return self.versions[self.schema_id]

    def registered_as(self, schema_id: int) -> "MessageFormat":
        """Return a copy with the latest version under the id assigned by a schema registry."""
        other_versions = {
            id_: fields for id_, fields in self.versions.items() if id_ != schema_id
        }
        return MessageFormat(self.name, {**other_versions, schema_id: self.fields})

    def avro_schema(self) -> dict:
        """Return the latest version as an Avro schema, to be registered under ``schema_id``."""
        return {
            "type": "record",
            "name": self.name,
            "fields": [*map(_to_avro_field, self.fields)],
        }


def can_read(reader: Sequence[Field], writer: Sequence[Field]) -> bool:
    """Return whether every reader field resolves to a compatible writer field or to a default."""

    def is_compatible(reader_field: Field, writer_field: Field) -> bool:
        if (
            writer_field.nullable
            and not reader_field.nullable
            or bool(reader_field.symbols) != bool(writer_field.symbols)
        ):
            return False
        if reader_field.symbols:
            return bool(reader_field.fallback) or set(writer_field.symbols) <= set(
                reader_field.symbols
            )
        reader_type, writer_type = (
            _SPARK_TO_AVRO_NAMES.get(f.type, f.type)
            for f in (reader_field, writer_field)
        )
        return writer_type in READABLE_AS.get(reader_type, [reader_type])

    writer_fields = {field.name: field for field in writer}
    return all(
        (
            is_compatible(field, writer_fields[field.name])
            if field.name in writer_fields
            else not field.required
        )
        for field in reader
    )


ORDER_EVENT_FORMAT = MessageFormat(
    "OrderEvent", {4101: EVENT_FIELDS_V1, 4102: EVENT_FIELDS}
)


def order_format(definitions: Mapping[int, str] | None) -> MessageFormat:
    """Return the order topic's format from the given Avro schemas, or the built-in default."""
    return MessageFormat.from_avro(definitions) if definitions else ORDER_EVENT_FORMAT


def encode_messages(
    df: DataFrame,
    message_format: MessageFormat = ORDER_EVENT_FORMAT,
    key: str = "facility_id",
    wanted: Column | bool = True,
) -> DataFrame:
    """Add ``message_key`` to all rows, and encode ``message_value`` where ``wanted`` is true.

    The encoded rows must conform to the format's latest schema version.
    """
    header = F.lit(_encode_header(message_format.schema_id))
    return df.withColumns(
        {
            "message_key": F.col(key).cast("binary"),
            "message_value": F.concat(
                header, encode_record(message_format.fields, wanted)
            ),
        }
    )


def schema_version(message_format: MessageFormat = ORDER_EVENT_FORMAT) -> Column:
    """Return the 1-based schema version for a message's header, or null if it is unrecognized."""
    header = F.substring("message_value", 1, _HEADER_BYTES)
    versions = enumerate(message_format.versions, start=1)
    return F.coalesce(
        *(F.when(header == _encode_header(id_), version) for version, id_ in versions)
    )


def decode_messages(
    messages: DataFrame, message_format: MessageFormat = ORDER_EVENT_FORMAT
) -> DataFrame:
    """Add ``status``, ``schema_version`` and the latest version's fields to each message.

    The status is the first of no_value, bad_frame, unknown_schema and bad_body that applies, or
    ok. Only ok messages have a version and values; missing fields take their defaults.
    """
    value = F.col("message_value")
    body = F.substr(value, F.lit(_HEADER_BYTES + 1))
    record = decode_record(
        body, F.col("_version") - 1, list(message_format.versions.values())
    )
    decoded = messages.withColumn("_version", schema_version(message_format))
    decoded = decoded.withColumn("_record", record)
    is_ok = F.isnotnull("_record")
    has_valid_frame = (F.length(value) >= _HEADER_BYTES) & (
        F.substring(value, 1, 1) == b"\x00"
    )
    return decoded.select(
        *messages.columns,
        F.when(is_ok, "ok")
        .when(value.isNull(), "no_value")
        .when(~has_valid_frame, "bad_frame")
        .when(F.isnull("_version"), "unknown_schema")
        .otherwise("bad_body")
        .alias("status"),
        F.when(is_ok, F.col("_version")).alias("schema_version"),
        "_record.*",
    )


def _encode_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big")


def _from_avro_field(declared: dict) -> Field:
    union = (
        declared["type"] if isinstance(declared["type"], list) else [declared["type"]]
    )
    branches = [
        branch if isinstance(branch, dict) else {"type": branch} for branch in union
    ]
    branch_types = [branch["type"] for branch in branches]
    non_null_branches = [branch for branch in branches if branch["type"] != "null"]
    if len(non_null_branches) != 1 or non_null_branches[0]["type"] not in (
        *READABLE_AS,
        "enum",
    ):
        raise ValueError(
            f"{declared['name']} must be one primitive or enum, with or without null"
        )
    (branch,) = non_null_branches
    return Field(
        declared["name"],
        {**_AVRO_TO_SPARK_TYPES, "enum": "string"}.get(branch["type"], branch["type"]),
        tuple(branch.get("symbols", ())),
        nullable="null" in branch_types,
        default=declared.get("default"),
        null_index=branch_types.index("null") if "null" in branch_types else 0,
        defaults_to_null="default" in declared,
        fallback=branch.get("default"),
    )


def _to_avro_field(field: Field) -> dict:
    avro_type = _SPARK_TO_AVRO_TYPES.get(field.type, field.type)
    if field.symbols:
        enum_name = field.name.title().replace("_", "")
        avro_type = {"type": "enum", "name": enum_name, "symbols": list(field.symbols)}
    if field.nullable:
        avro_type = [avro_type, "null"] if field.null_index else ["null", avro_type]
    avro_field = {"name": field.name, "type": avro_type}
    return avro_field if field.required else {**avro_field, "default": field.default}
