"""Tests for compatibility checks and message decoding with schemas supplied at runtime."""

import json
import random
from collections import Counter, defaultdict
from operator import itemgetter

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, records, values
from tests.samples import kept, append_to_tables, read_table_rows
from waybill.plans.flows import broker_topic_job
from waybill.plans.ingest import partner_message_decode, schema_compatibility_check
from waybill.sinks.reports import read_reports
from waybill.sources.tables import read_schema_definitions
from waybill.sources.topics import FolderTopic
from waybill.streaming.broker import (
    DEAD_LETTER_FORMAT,
    ENRICHED_FORMAT,
    decode_messages_strict,
)

NUMERIC_TYPES = ["int", "long", "float", "double"]
PRIMITIVE_TYPES = [*NUMERIC_TYPES, "null", "boolean", "bytes", "string"]


def get_union_branches(field: dict) -> list[dict]:
    union = field["type"] if isinstance(field["type"], list) else [field["type"]]
    return [
        branch if isinstance(branch, dict) else {"type": branch} for branch in union
    ]


def parse_schema_fields(definition: str) -> dict[str, dict] | None:
    try:
        record = json.loads(definition)
        fields = {field["name"] + "": field for field in record["fields"] + []}
        all_types_supported = all(
            branch["type"] in PRIMITIVE_TYPES
            or (branch["type"] == "enum" and {"name", "symbols"} <= {*branch})
            for field in fields.values()
            for branch in get_union_branches(field)
        )
        is_valid = (
            all_types_supported
            and record["type"] == "record"
            and len(fields) == len(record["fields"])
        )
    except (ValueError, KeyError, TypeError):
        return None
    return fields if is_valid else None


def is_type_compatible(reader_type: dict, writer_type: dict) -> bool:
    type_names = (writer_type["type"], reader_type["type"])
    if type_names == ("enum", "enum"):
        can_resolve_symbols = "default" in reader_type or {*writer_type["symbols"]} <= {
            *reader_type["symbols"]
        }
        return reader_type["name"] == writer_type["name"] and can_resolve_symbols
    if {*type_names} <= {*NUMERIC_TYPES}:
        return NUMERIC_TYPES.index(type_names[0]) <= NUMERIC_TYPES.index(type_names[1])
    return type_names[0] == type_names[1] or {*type_names} == {"bytes", "string"}


def find_breaking_fields(reader: dict, writer: dict) -> list[str]:
    def is_resolvable(name: str, field: dict) -> bool:
        if name not in writer:
            return "default" in field
        reader_types = get_union_branches(field)
        return all(
            any(
                is_type_compatible(reader_type, writer_type)
                for reader_type in reader_types
            )
            for writer_type in get_union_branches(writer[name])
        )

    return [name for name, field in reader.items() if not is_resolvable(name, field)]


def assert_compatibility_matches_reference(spark, data_dir: str) -> None:
    versions_by_subject = defaultdict(list)
    expected = []
    for row in sorted(
        read_table_rows(data_dir, "schema_history"), key=lambda row: row["version"]
    ):
        fields, versions = (
            parse_schema_fields(row["definition"]),
            versions_by_subject[row["subject"]],
        )
        expected.append(row | {"is_valid": fields is not None})
        if fields is not None:
            previous = versions[-1] if versions else fields
            incompatibilities = [
                find_breaking_fields(fields, old) + find_breaking_fields(old, fields)
                for old in versions
            ]
            expected[-1] |= {
                "backward_ok": not find_breaking_fields(fields, previous),
                "forward_ok": not find_breaking_fields(previous, fields),
                "full_transitive_ok": not any(incompatibilities),
                "breaking_fields": ",".join(find_breaking_fields(fields, previous)),
            }
            versions.append(fields)
    actual = schema_compatibility_check(spark, data_dir).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_compatibility_of_submitted_schemas_matches_pairwise_reference(
    spark, large_dir
):
    assert_compatibility_matches_reference(spark, large_dir)


def test_compatibility_of_random_and_malformed_schemas_matches_pairwise_reference(
    spark, tmp_path
):
    rng = random.Random(0)

    def random_subset(options: list) -> list:
        return [option for option in options if rng.random() < 0.8]

    def random_field(name: str) -> dict:
        enum = {
            "type": "enum",
            "name": rng.choice("EEEEEEF"),
            "symbols": random_subset(["A", "B"]),
        }
        enum |= rng.choice([{}, {"default": "A"}])
        other_types = ["long"] * 6 + [
            ["int", "long"],
            {"type": "int"},
            ["null", "long"],
            [],
            "bytes",
        ]
        field_type = enum if name == "e" else rng.choice(other_types)
        return {"name": name, "type": field_type} | rng.choice(
            [{}, {"default": None}, {"default": 0}]
        )

    # Intentionally malformed schema definitions.
    valid = '{"type": "record", "fields": []}'
    malformed = [
        "",
        "null",
        "[]",
        valid[:-1],
        f"{valid} more",
        f"{valid},{valid}",
        f'{valid},"x"]',
    ]
    malformed += [
        valid.replace("[]", fields)
        for fields in (
            '"[]"',
            "[null]",
            '[{"name": 7, "type": "int"}]',
            '[{"name": "a"}]',
            '[{"name": "a", "type": "enum"}]',
            '[{"name": "a", "type": [["int"]]}]',
            '[{"name": "a", "type": "int"}, {"name": "a", "type": "int"}]',
        )
    ]
    definitions = malformed + [
        json.dumps(
            {"type": "record", "fields": random_subset([*map(random_field, "ae")])}
        )
        for _ in range(3_000)
    ]
    history = [
        {
            "schema_id": -i,
            "subject": f"S{i % 700}",
            "version": i * 7 % 3_019,
            "definition": text,
        }
        for i, text in enumerate(definitions)
    ]
    assert_compatibility_matches_reference(
        spark, append_to_tables(tmp_path, schema_history=history)
    )


def test_partner_message_decoding_matches_java_avro(spark, small_dir):
    avro = spark._jvm.org.apache.avro
    definitions = read_schema_definitions(spark, small_dir, "order-topic")
    schemas = {
        id_: avro.Schema.Parser().parse(text) for id_, text in definitions.items()
    }
    *_, latest_schema = schemas.values()
    readers = {
        id_: avro.generic.GenericDatumReader(schema, latest_schema)
        for id_, schema in schemas.items()
    }
    decoder_factory = avro.io.DecoderFactory.get()

    def decode_with_java(value: bytes | None) -> dict | None:
        try:
            reader = readers[int.from_bytes((value or b"")[:5])]
            return json.loads(
                reader.read(
                    None, decoder_factory.binaryDecoder(value[5:], None)
                ).toString()
            )
        except (KeyError, Py4JJavaError, PySparkException):
            return None

    decoded = {
        (row["source_partition"], row["source_offset"]): row
        for row in records(partner_message_decode(spark, small_dir))
    }
    for message in read_table_rows(small_dir, "partner_messages"):
        row = decoded[message["source_partition"], message["source_offset"]]
        expected = decode_with_java(message["message_value"])
        assert (row["status"] == "ok") == (expected is not None)
        assert not expected or {name: row[name] for name in expected} == pytest.approx(
            expected
        )
    assert len({row["schema_id"] for row in decoded.values()} - {None}) == 5


def test_messages_of_all_schema_versions_are_enriched_or_dead_lettered(
    spark, medium_dir, tmp_path, output
):
    messages = read_table_rows(medium_dir, "partner_messages")
    schemas = read_schema_definitions(spark, medium_dir, "order-topic")
    broker_topic_job(
        spark,
        append_to_tables(tmp_path / "data", order_messages=messages),
        output,
        None,
        schemas,
    )

    decoded = records(partner_message_decode(spark, medium_dir))
    unreadable_count = sum(row["status"] != "ok" for row in decoded)
    rejected_count = len(messages) - unreadable_count - len(kept(decoded))
    assert rejected_count and unreadable_count
    assert read_reports(spark, output) == [
        {
            "enriched": len(kept(decoded)),
            "gated": rejected_count,
            "unreadable": unreadable_count,
        }
    ]
    enriched = decode_messages_strict(
        FolderTopic(f"{output}/enriched-events", 6).read(spark), ENRICHED_FORMAT
    )
    tier_counts = Counter(values(enriched, "priority_tier"))
    assert (
        tier_counts == Counter(row["priority_tier"] for row in kept(decoded))
        and tier_counts["SAME_DAY"]
    )
    source_records = set(
        map(itemgetter("source_partition", "source_offset", "message_value"), messages)
    )
    dead_letters = decode_messages_strict(
        FolderTopic(f"{output}/dead-letters", 3).read(spark), DEAD_LETTER_FORMAT
    )
    assert (
        set(values(dead_letters, "source_partition", "source_offset", "payload"))
        < source_records
    )
