"""Strict parsing of JSON payloads into typed events, without type coercion: "3" is not a number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.events import failed_check_names
from waybill.schema import EVENT_COLUMNS, EVENT_FIELDS, Field

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark reads any JSON value as a string, so "7" and 7 are indistinguishable. To tell them apart,
# insert a marker that no other JSON value starts with after each string's opening quote. Field
# names get the marker too.
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = "_"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``status``, ``violations`` and the event columns to rows with a JSON ``payload``.

    The status is malformed unless the payload is exactly one JSON object, invalid if a field is
    missing, not in its enum, out of range or of the wrong JSON type, and otherwise ok. Only ok rows
    have event values. Unknown fields are ignored, and duplicate fields take their last value.
    """
    violations = failed_check_names(
        (field.name, _is_field_invalid(field)) for field in EVENT_FIELDS
    )
    status = (
        F.when(F.isnull("_members"), "malformed")
        .when(F.col("violations") != "", "invalid")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        _with_raw_fields(payloads)
        .withColumns({field.name: _cast_field(field) for field in EVENT_FIELDS})
        .withColumn("violations", violations)
        .withColumn("status", status)
        .select(
            *payloads.columns,
            "status",
            F.when(F.col("status") == "invalid", F.col("violations")).alias(
                "violations"
            ),
            *(
                F.when(is_ok, F.coalesce(field.name, F.lit(field.default))).alias(
                    field.name
                )
                for field in EVENT_FIELDS
            ),
        )
    )


def _with_raw_fields(payloads: DataFrame) -> DataFrame:
    """Add ``_members``: the raw event fields with string markers, or null for a malformed payload.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    payload is parsed as the first of two array elements. The second is a sentinel with an unmarked
    field name, which no payload can contain. It is at index 1 only if the payload was one value.
    """
    marked_json = F.regexp_replace(
        "payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(',{"is_seal":true}]'))
    fields_ddl = ", ".join(f"{_STRING_MARKER}{name}: string" for name in EVENT_COLUMNS)
    items = F.from_json(
        wrapped_json,
        f"array<struct<{fields_ddl}, is_seal: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return payloads.withColumn("_items", items).withColumn(
        "_members", F.when(F.get("_items", 1)["is_seal"], F.get("_items", 0))
    )


def _get_raw_field(field: Field) -> Column:
    return F.col("_members")[f"{_STRING_MARKER}{field.name}"]


def _cast_field(field: Field) -> Column:
    """Cast a raw field to its type, returning null for a wrong JSON type or an invalid value."""
    raw_value = _get_raw_field(field)
    if field.type == "float":
        number = raw_value.try_cast("double").cast("float")
        return F.when(F.abs(number) < float("inf"), number)
    if field.type != "string":
        return raw_value.try_cast(field.type)
    symbols = [f"{_STRING_MARKER}{symbol}" for symbol in field.symbols]
    return F.when(
        raw_value.isin(symbols) if symbols else raw_value.startswith(_STRING_MARKER),
        F.substr(raw_value, F.lit(2)),
    )


def _is_field_invalid(field: Field) -> Column:
    is_null = F.isnull(field.name)
    return is_null if field.required else is_null & _get_raw_field(field).isNotNull()
