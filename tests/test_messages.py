"""Test framed Avro messages against a pure-Python reference decoder and the Avro Java library."""

import json
import random
import struct
from dataclasses import replace
from io import BytesIO

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, records, values
from tests.samples import (
    create_arrow_table,
    timestamp_at,
    event,
    create_df,
    append_to_tables,
    read_table_rows,
)
from waybill.batch.intake import read_outbox, read_unpublishable_events
from waybill.functions.avro import decode_batch, encode_batch
from waybill.operators.messages import (
    ORDER_EVENT_FORMAT,
    MessageFormat,
    encode_messages,
)
from waybill.plans.ingest import order_event_publish, topic_message_ingest
from waybill.schema import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    FACILITY_TYPES,
    ORDER_STATES,
    PRIORITY_TIERS,
    Field,
)
from waybill.streaming.routing import read_dead_letters

V1 = b"\x00\x00\x00\x10\x05"
V2 = b"\x00\x00\x00\x10\x06"
# Avro-encoded fields: order "O", facility "F", WAREHOUSE, region "", PROCESSING, customer "C",
# 3 items, order value 1.5, timestamp 64, null previous state.
BODY_PARTS = (
    b"\x02O",
    b"\x02F",
    b"\x00",
    b"\x00",
    b"\x04",
    b"\x02C",
    b"\x06",
    b"\x00\x00\xc0\x3f",
    b"\x80\x01",
    b"\x00",
)
BODY = b"".join(BODY_PARTS)


def read_exactly(stream: BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise ValueError("cut short")
    return stream.read(size)


def read_integer(stream: BytesIO, bits: int = 64) -> int:
    zigzag = 0
    for shift in range(0, 70, 7):
        (byte,) = read_exactly(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80 and zigzag < 2**bits:
            return zigzag >> 1 ^ -(zigzag & 1)
        if byte < 0x80:
            break
    raise ValueError("out of range")


def read_choice(stream: BytesIO, choices):
    index = read_integer(stream)
    if not 0 <= index < len(choices):
        raise ValueError("no such choice")
    return choices[index]


def read_text(stream: BytesIO) -> str:
    return read_exactly(stream, read_integer(stream)).decode()


def reference_decode(value: bytes | None) -> dict:
    if value is None:
        return {"status": "no_value"}
    if len(value) < 5 or value[0]:
        return {"status": "bad_frame"}
    if value[:5] not in (V1, V2):
        return {"status": "unknown_schema"}
    body = BytesIO(value[5:])
    try:
        return {
            "status": "ok",
            "schema_version": 1 if value[:5] == V1 else 2,
            "order_id": read_text(body),
            "facility_id": read_text(body),
            "facility_type": read_choice(body, FACILITY_TYPES),
            "region": read_text(body),
            "order_state": read_choice(body, ORDER_STATES),
            "customer_id": read_text(body),
            "item_count": read_integer(body, 32),
            "order_value": struct.unpack("<f", read_exactly(body, 4))[0],
            "event_timestamp": read_integer(body),
            "previous_state": (
                read_text(body) if read_choice(body, (False, True)) else None
            ),
            "priority_tier": (
                "STANDARD" if value[:5] == V1 else read_choice(body, PRIORITY_TIERS)
            ),
        }
    except ValueError:
        return {"status": "bad_body"}


def make_message_with_part(index: int, part: bytes) -> bytes:
    return V1 + b"".join((*BODY_PARTS[:index], part, *BODY_PARTS[index + 1 :]))


def make_message_rows(message_values) -> list[dict]:
    return [
        {
            "message_value": value,
            "rowtime": timestamp_at(0),
            "source_partition": 0,
            "source_offset": offset,
        }
        for offset, value in enumerate(message_values)
    ]


def assert_ingest_matches_reference(spark, data_dir: str) -> None:
    ingested = topic_message_ingest(spark, data_dir).toArrow()
    messages = read_table_rows(data_dir, "order_messages")
    expected = [row | reference_decode(row["message_value"]) for row in messages]
    assert_same_rows(ingested, pa.Table.from_pylist(expected, ingested.schema))


def test_ingest_assigns_status_and_preserves_raw_bytes_in_dead_letters(
    spark, tmp_path, output
):
    # Synthetic messages, most of them intentionally corrupted.
    cases = [
        (V1 + BODY, "ok"),
        (V2 + BODY + b"\x04 and more", "ok"),
        (make_message_with_part(6, b"\xff\xff\xff\xff\x0f"), "ok"),
        (None, "no_value"),
        (b"", "bad_frame"),
        (V1[:4], "bad_frame"),
        (b"plain text", "bad_frame"),
        (b"\x00\x00\x00\x00\x01" + BODY, "unknown_schema"),
        (V1, "bad_body"),
        (V2 + BODY, "bad_body"),
        (make_message_with_part(0, b"\x01"), "bad_body"),
        (
            make_message_with_part(0, b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01"),
            "bad_body",
        ),
        (make_message_with_part(1, b"\x04\xc0\x80"), "bad_body"),
        (make_message_with_part(1, b"\x06\xed\xa0\x80"), "bad_body"),
        (make_message_with_part(2, b"\x06"), "bad_body"),
        (make_message_with_part(6, b"\x80\x80\x80\x80\x10"), "bad_body"),
        (make_message_with_part(8, b"\xff" * 9 + b"\x02"), "bad_body"),
        (make_message_with_part(9, b"\x04"), "bad_body"),
    ]
    data_dir = append_to_tables(
        tmp_path / "data", order_messages=make_message_rows(value for value, _ in cases)
    )
    statuses = values(
        topic_message_ingest(spark, data_dir, output), "status", by="source_offset"
    )
    assert statuses == [status for _, status in cases]
    dead_letters = values(
        read_dead_letters(spark, output), "message_value", "status", by="source_offset"
    )
    assert dead_letters == [case for case in cases if case[1] != "ok"]


def test_ingest_matches_reference_decoder(spark, medium_dir):
    assert_ingest_matches_reference(spark, medium_dir)


def test_ingest_matches_reference_decoder_on_corrupted_messages(spark, tmp_path):
    # Fuzz one synthetic message with truncations and random single-byte mutations.
    rng = random.Random(3)
    valid_message = V2 + BODY[:-1] + b"\x02\x06\xe2\x82\xac\x02"
    corrupted = [valid_message[:length] for length in range(len(valid_message))]
    for _ in range(2_000):
        position = rng.randrange(len(valid_message))
        byte = rng.choice([0, 1, 2, 4, 6, 0x7E, 0x80, 0xC2, 0xF4, 0xFE])
        corrupted.append(
            valid_message[:position] + bytes([byte]) + valid_message[position + 1 :]
        )
    assert_ingest_matches_reference(
        spark, append_to_tables(tmp_path, order_messages=make_message_rows(corrupted))
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_published_messages_decode_to_the_valid_events(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    valid_events, rejected_count = {}, 0
    for row in read_table_rows(data_dir):
        fields = {name: row[name] for name in EVENT_COLUMNS}
        if fields["priority_tier"] is None:
            fields["priority_tier"] = "STANDARD"
        has_valid_enums = all(
            fields[field.name] in field.symbols
            for field in EVENT_FIELDS
            if field.symbols
        )
        if has_valid_enums and None not in list(fields.values())[:9]:
            valid_events[row["source_partition"], row["source_offset"]] = fields
        else:
            rejected_count += 1
    published = records(order_event_publish(spark, data_dir, output))
    assert len(published) == len(valid_events)
    for message in published:
        fields = valid_events[message["source_partition"], message["source_offset"]]
        decoded = reference_decode(bytes.fromhex(message["value_hex"]))
        assert decoded == {"status": "ok", "schema_version": 2, **fields}
        assert message["key_hex"] == fields["facility_id"].encode().hex().upper()
    assert read_unpublishable_events(spark, output).count() == rejected_count
    key_bucket_pairs = set(values(read_outbox(spark, output), "message_key", "bucket"))
    assert len(key_bucket_pairs) == len(dict(key_bucket_pairs))


def test_message_round_trips_through_avro_java_library(spark):
    row = event(
        region="são paulo", after="x" * 200, item_count=-(2**31), order_value=0.1
    )
    (value,) = values(encode_messages(create_df(spark, [row])), "message_value")
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(json.dumps(ORDER_EVENT_FORMAT.avro_schema()))
    decoder = avro.io.DecoderFactory.get().binaryDecoder(value[5:], None)
    record = avro.generic.GenericDatumReader(schema).read(None, decoder)
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
    avro.generic.GenericDatumWriter(schema).write(record, encoder)
    assert record.get("region").toString() == row["region"]
    assert V2 + bytes(output_stream.toByteArray()) == value


event_strategy = st.fixed_dictionaries(
    {
        **{
            name: st.text()
            for name in ("order_id", "facility_id", "region", "customer_id")
        },
        **{
            field.name: st.sampled_from(field.symbols)
            for field in EVENT_FIELDS
            if field.symbols
        },
        "item_count": st.integers(-(2**31), 2**31 - 1),
        "order_value": st.floats(width=32, allow_nan=False),
        "event_timestamp": st.integers(-(2**63), 2**63 - 1),
        "previous_state": st.none() | st.text(),
    }
)


@given(st.lists(event_strategy, min_size=1, max_size=6))
@settings(deadline=None, database=None, derandomize=True)
def test_encode_decode_round_trip_preserves_events(events):
    table = create_arrow_table(events)
    bodies = encode_batch(
        [table[name].combine_chunks() for name in EVENT_COLUMNS], EVENT_FIELDS
    )
    assert decode_batch(bodies, EVENT_FIELDS, EVENT_FIELDS).to_pylist() == events


SIZE_FIELD = Field("size", symbols=("S", "L"))


@pytest.mark.parametrize(
    ("older", "newer"),
    [
        (SIZE_FIELD, Field("courier_id")),
        (SIZE_FIELD, Field("courier_id", nullable=True, defaults_to_null=False)),
        (SIZE_FIELD, replace(SIZE_FIELD, symbols=("S",))),
        (SIZE_FIELD, Field("size")),
        (Field("items", "bigint"), Field("items", "int")),
        (Field("note", nullable=True), Field("note")),
    ],
)
def test_backward_incompatible_schema_is_rejected(older, newer):
    with pytest.raises(ValueError, match="cannot read earlier"):
        MessageFormat("Parcel", {1: (older,), 2: (newer,)})


@pytest.mark.parametrize(
    ("older", "written", "newer", "read"),
    [
        (SIZE_FIELD, "L", Field("distance", "double", default=0), 0.0),
        (SIZE_FIELD, "L", replace(SIZE_FIELD, symbols=("XS", "S", "L")), "L"),
        (
            SIZE_FIELD,
            "L",
            replace(SIZE_FIELD, symbols=("S", "OTHER"), fallback="OTHER"),
            "OTHER",
        ),
        (Field("items", "int"), 7, Field("items", "double", nullable=True), 7.0),
        (
            Field("note", nullable=True, null_index=1),
            "a",
            Field("note", "binary", (), True),
            b"a",
        ),
    ],
)
def test_backward_compatible_schema_reads_older_messages(older, written, newer, read):
    MessageFormat("Parcel", {1: (older,), 2: (newer,)})
    bodies = encode_batch([pa.array([written])], [older])
    assert decode_batch(bodies, [older], [newer]).to_pylist() == [{newer.name: read}]
