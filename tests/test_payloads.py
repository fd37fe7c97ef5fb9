"""Test strict JSON payload parsing against Python's standard library parser."""

import json
import random

import numpy as np
import pyarrow as pa

from tests.comparing import assert_same_rows, records, values
from tests.samples import timestamp_at, create_df, append_to_tables, read_table_rows
from waybill.batch.intake import read_payload_events, read_quarantined_payloads
from waybill.operators.payloads import parse_payloads
from waybill.plans.ingest import json_payload_ingest
from waybill.schema import EVENT_FIELDS, Field

VALID_PAYLOAD_FIELDS = {
    "order_id": '"O1"',
    "facility_id": '"F1"',
    "facility_type": '"WAREHOUSE"',
    "region": '"north"',
    "order_state": '"PROCESSING"',
    "customer_id": '"C1"',
    "item_count": "3",
    "order_value": "19.99",
    "event_timestamp": "1741219200000",
    "previous_state": '"PROCESSING"',
    "priority_tier": '"EXPRESS"',
}
# Synthetic JSON values, many of them intentionally invalid.
JSON_VALUES = [
    *(
        "null",
        "true",
        "[]",
        "[1]",
        "{}",
        '{"a":1,"a":2}',
        '[{"a":1,"a":2}]',
        "NaN",
        "-Infinity",
    ),
    *(
        '""',
        '"3"',
        '"null"',
        '"NaN"',
        '"warehouse"',
        '"STANDARD"',
        '"\\u0045XPRESS"',
        "'x'",
    ),
    *('"\\ud83d\\ude9a"', '"a\\u0000b"', '"tab\there"', '"\\x"', f'"{"y" * 70_000}"'),
    *(
        "0",
        "-0",
        "-0.0",
        "-1",
        "01",
        "+1",
        "1.",
        ".5",
        "3.0",
        "3e0",
        "3E+2",
        "1e-60",
        "0.1",
    ),
    *(
        str(number)
        for bits in (31, 63)
        for number in (2**bits - 1, 2**bits, -(2**bits) - 1)
    ),
    *(
        "16777217",
        "3.4028235e38",
        "3.5e38",
        "-1e39",
        "1e400",
        "1" + "0" * 38,
        "1" + "0" * 45,
    ),
    *("0." + "1" * 60, '{"b":{"a":1,"a":2},"order_id":"O2"}', '"_3"', '"a\\"b\\\\"'),
]


def make_payload(**overrides: str | None) -> str:
    members = (
        f'"{name}":{text}'
        for name, text in (VALID_PAYLOAD_FIELDS | overrides).items()
        if text is not None
    )
    return "{" + ",".join(members) + "}"


def refuse_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def coerce_to_field_type(value, field: Field):
    """Return the value coerced to the field's type, or None if it is invalid for the field."""
    if field.type == "string":
        is_allowed = not field.symbols or value in field.symbols
        return value if type(value) is str and is_allowed else None
    if field.type == "float":
        fits_float32 = type(value) in (int, float) and abs(value) < 2.0**128 - 2.0**103
        return float(np.float32(float(value))) if fits_float32 else None
    bits = 31 if field.type == "int" else 63
    return value if type(value) is int and -(2**bits) <= value < 2**bits else None


def reference_parse(payload: str | None) -> dict:
    try:
        members = json.loads(payload or "", parse_constant=refuse_constant)
    except ValueError:
        members = None
    if not isinstance(members, dict):
        return {"status": "malformed"}
    parsed, violations = {}, []
    for field in EVENT_FIELDS:
        raw_value = members.get(field.name)
        parsed[field.name] = (
            field.default
            if raw_value is None
            else coerce_to_field_type(raw_value, field)
        )
        if parsed[field.name] is None and (field.required or raw_value is not None):
            violations.append(field.name)
    if violations:
        return {"status": "invalid", "violations": ",".join(violations)}
    return {"status": "ok", **parsed}


def make_payload_rows(payloads) -> list[dict]:
    return [
        {"payload_id": index, "received_at": timestamp_at(index), "payload": payload}
        for index, payload in enumerate(payloads)
    ]


def assert_parse_matches_reference(spark, payloads) -> None:
    parsed = records(
        parse_payloads(create_df(spark, make_payload_rows(payloads), "order_payloads"))
    )
    null_fields = dict.fromkeys(["violations", *VALID_PAYLOAD_FIELDS])
    mismatches = [
        row
        for row in parsed
        if row != row | null_fields | reference_parse(row["payload"])
    ]
    assert len(parsed) == len(payloads)
    assert [
        (row["payload"][-300:], row["status"], row["violations"]) for row in mismatches
    ] == []


def test_each_field_accepts_only_its_json_type(spark):
    payloads = [
        make_payload(**{name: text})
        for name in VALID_PAYLOAD_FIELDS
        for text in (None, *JSON_VALUES)
    ]
    assert_parse_matches_reference(spark, payloads)


def test_unknown_fields_are_ignored_if_valid_json(spark):
    nested = '{"order_id":7,"item_count":"3"}'
    payloads = [
        make_payload(extra=text)
        for text in (*JSON_VALUES, nested, "[" * 200 + "]" * 200)
    ]
    assert_parse_matches_reference(
        spark, [*payloads, make_payload(order_id=None, ORDER_ID='"O1"')]
    )


def test_duplicate_keys_use_last_value(spark):
    payloads = [
        payload
        for name in (
            "item_count",
            "previous_state",
            "priority_tier",
            "previous\\u005fstate",
        )
        for value in ("null", "4", '"PRIORITY"', '{"a":1}', '{"a":1,"a":2}')
        for base in (
            make_payload(),
            make_payload(previous_state="null", priority_tier="null"),
        )
        for payload in (
            f'{base[:-1]},"{name}":{value}}}',
            f'{{"{name}":{value},{base[1:]}',
        )
    ]
    assert_parse_matches_reference(spark, payloads)


def test_payload_must_be_a_single_json_object(spark):
    # Synthetic payloads, most of them intentionally malformed.
    valid_payload = make_payload()
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "text",
            "{}",
            "[]",
            f"[{valid_payload}]",
            f"\ufeff{valid_payload}",
        ),
        *(
            valid_payload + suffix
            for suffix in (
                " \r\n\t",
                valid_payload,
                f",{valid_payload}",
                "]",
                "}",
                " x",
                ",",
                "\x00",
            )
        ),
        *(
            f"{valid_payload[:-1]},}}",
            f"{valid_payload[:-1]}/* note */}}",
            valid_payload.replace(",", ",\n  "),
        ),
        f'{valid_payload},{{"is_seal":true}}]',
        *(valid_payload[:length] for length in range(len(valid_payload))),
    ]
    assert_parse_matches_reference(spark, payloads)


def test_parser_matches_reference_on_corrupted_payloads(spark):
    # Fuzz one synthetic payload with random single-character mutations.
    rng = random.Random(5)
    valid_payload = make_payload()
    payloads = [
        valid_payload[:position]
        + rng.choice('{}[],:"\\ 0-.ex')
        + valid_payload[position + 1 :]
        for position in rng.choices(range(len(valid_payload)), k=1_500)
    ]
    assert_parse_matches_reference(spark, payloads)


def test_pathological_payloads_do_not_fail_the_job(spark, tmp_path):
    # Synthetic payloads that intentionally reach or exceed the limits of Spark's parser.
    cases = [
        (make_payload(extra="[" * 100_000 + "]" * 100_000), "malformed"),
        (make_payload(item_count="9" * 5_000), "malformed"),
        ('{"extra":"' + '\\"' * 500_000, "malformed"),
        (make_payload(extra='"' + '\\"' * 500_000 + '"'), "ok"),
        (make_payload(region='"\\ud800 $1"'), "ok"),
    ]
    data_dir = append_to_tables(
        tmp_path, order_payloads=make_payload_rows(payload for payload, _ in cases)
    )
    statuses = values(json_payload_ingest(spark, data_dir), "status", by="payload_id")
    assert statuses == [status for _, status in cases]


def test_ingest_matches_reference_parser(spark, medium_dir):
    ingested = json_payload_ingest(spark, medium_dir).toArrow()
    rows = read_table_rows(medium_dir, "order_payloads")
    expected = [row | reference_parse(row["payload"]) for row in rows]
    assert_same_rows(ingested, pa.Table.from_pylist(expected, ingested.schema))


def test_valid_events_use_received_time_and_quarantine_preserves_raw_payloads(
    spark, tmp_path, output
):
    payloads = [make_payload(), make_payload(item_count='"3"', region=None), "not json"]
    json_payload_ingest(
        spark,
        append_to_tables(tmp_path / "data", order_payloads=make_payload_rows(payloads)),
        output,
    )
    assert values(read_payload_events(spark, output), "order_id", "rowtime") == [
        ("O1", timestamp_at(0))
    ]
    quarantined_df = read_quarantined_payloads(spark, output)
    assert values(
        quarantined_df, "payload", "status", "violations", by="payload_id"
    ) == [
        (payloads[1], "invalid", "region,item_count"),
        (payloads[2], "malformed", None),
    ]
