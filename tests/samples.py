"""Synthetic test data: individual order events and complete edge-case tables."""

import random
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from waybill.schema import DELIVERY_LINE, FACILITY_TYPES, ORDER_STATES, PRIORITY_TIERS
from waybill.sources.tables import SCHEMAS, get_table_path

START = datetime(2025, 3, 6, tzinfo=UTC)
MINUTES, HOURS, DAYS = 60, 3_600, 86_400

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_offsets = count()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after START, rounded to the nearest millisecond."""
    return START + timedelta(milliseconds=round(seconds * 1000))


def epoch_ms(timestamp: datetime) -> int:
    return round(timestamp.timestamp() * 1000)


def event(
    seconds: float = 0,
    state: str | None = "ORDER_CREATED",
    after: str | None = None,
    **values,
) -> dict:
    """Build a valid event at START + ``seconds`` with a new offset and previous state ``after``."""
    return {
        "order_id": "O1",
        "facility_id": "F1",
        "facility_type": "WAREHOUSE",
        "region": "north",
        "order_state": state,
        "customer_id": "C1",
        "item_count": 2,
        "order_value": 50.0,
        "event_timestamp": epoch_ms(timestamp_at(seconds)),
        "previous_state": after,
        "priority_tier": "STANDARD",
        "rowtime": timestamp_at(seconds),
        "source_partition": 0,
        "source_offset": next(_offsets),
        **values,
    }


def stall(seconds: float, **values) -> dict:
    return event(seconds, "PROCESSING", "PROCESSING", **values)


def create_arrow_table(rows: Iterable[dict], table: str = "order_events") -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    columns_to_drop = ["priority_tier"] if table == "order_events_v1" else []
    return pa.Table.from_pylist(list(rows), schema).drop_columns(columns_to_drop)


def create_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "order_events"
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, table))


def append_to_tables(data_dir: Path | str, **tables: Iterable[dict]) -> str:
    """Append the given rows as one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(get_table_path(data_dir, name))
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            create_arrow_table(rows, name), table_dir / f"part-{part_number}.parquet"
        )
    return str(data_dir)


def delete_last_commits(output_dir: Path | str) -> None:
    """Delete each job's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(output_dir).glob("**/_checkpoint/commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.glob("[0-9]*")), default=None
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def read_table_rows(data_dir: str, table: str = "order_events") -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def kept(rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a non-null order ID, facility ID and order state."""
    required_columns = ("order_id", "facility_id", "order_state")
    return [
        row for row in rows if all(row[name] is not None for name in required_columns)
    ]


# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_FACILITY_IDS = ("F1", "F1", "F1", "F2", "f2", "F2 ", "", "\uff26", "\U0001f69a")
# Boundary values in seconds: each time threshold used by a job, and 1 ms either side.
_GAPS = [
    max(0, threshold + delta)
    for threshold in (0, 0, 30, 30, 270, 300, 300, 480, 1_800, HOURS, 6 * HOURS, DAYS)
    for delta in (0, 0, 0, -0.001, 0.001)
]
_EDGE_CASE_VALUES = {
    "order_id": [None, ""],
    "facility_id": [None, *_FACILITY_IDS],
    "facility_type": [None, "", "warehouse", "DARK_KITCHEN"],
    "region": [None, "", "s\u00e3o paulo", "\uff26", "\U0001f69a"],
    "order_state": [None, "", "delivered", " PROCESSING", "A>B", *ORDER_STATES],
    "customer_id": [None, "", "x" * 300],
    "item_count": [None, 0, -(2**31), 2**31 - 1],
    "order_value": [None, 0.0, -1.0, 200.0, 200.25, 9e6],
    "event_timestamp": [
        None,
        0,
        -5,
        1_741_219_200,
        32_503_680_000_000,
        -(2**63),
        2**63 - 1,
    ],
    "previous_state": [None, "", "y" * 3_000, *ORDER_STATES],
    "priority_tier": [None, "", "express"],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, resends, late rows and a hot order ID (1/3 of rows)."""
    facilities = [
        ("F1", "north"),
        ("F2", "south"),
        ("\uff26", "north"),
        ("idle", "south"),
    ]
    return {
        "order_events": make_edge_case_events(seed=1, orders=160),
        "order_events_v1": make_edge_case_events(seed=2, orders=30),
        # Synthetic keys and headers, some deliberately malformed.
        "order_messages": [
            event(seconds, message_key=key, message_value=value)
            for seconds in (DAYS - 0.001, DAYS)
            for key in (None, b"", b"F1", b"\xff")
            for value in (None, b"", b"text", b"\0\0\0\x10\x05", b"\0\0\0\x10\x06\x02")
        ],
        "facilities": [
            {"facility_id": facility_id, "facility_type": "WAREHOUSE", "region": region}
            for facility_id, region in facilities
        ],
        "schema_history": [
            {
                "schema_id": schema_id,
                "subject": "",
                "version": -schema_id,
                "definition": text,
            }
            for schema_id, text in enumerate(
                ["", "{", *['{"type": "record", "fields": []}'] * 2]
            )
        ],
    }


def make_edge_case_events(seed: int, orders: int) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        row
        for number in range(orders)
        for row in _generate_order_history(rng, f"O{number}")
    ]
    for row in rows:
        if rng.random() < 0.2:
            for column in rng.sample(sorted(_EDGE_CASE_VALUES), rng.choice([1, 1, 3])):
                row[column] = rng.choice(_EDGE_CASE_VALUES[column])
    for row in rng.sample(rows, len(rows) // 10):
        rows.append(
            row | {"rowtime": row["rowtime"] + timedelta(seconds=rng.choice(_GAPS))}
        )
    rows += [stall(9 * HOURS, order_id="shared") for _ in range(orders // 3)]
    lags = [timedelta()] * 20 + [
        timedelta(seconds=seconds) for seconds in (30, 330, 2 * HOURS)
    ]
    rows.sort(key=lambda row: row["rowtime"] + rng.choice(lags))
    offsets = [count(0, 2) for _ in range(3)]
    for row in rows:
        partition = rng.choice([0, 0, 1, 2])
        row.update(source_partition=partition, source_offset=next(offsets[partition]))
    rows += rng.sample(rows, len(rows) // 20) + [rng.choice(kept(rows))] * (orders // 2)
    rng.shuffle(rows)
    return rows


def _generate_order_history(rng: random.Random, order_id: str) -> Iterator[dict]:
    states = list(DELIVERY_LINE)
    states[3:3] = ["PROCESSING"] * rng.choice([0, 0, 1, 5])
    if rng.random() < 0.35:
        states = states[: rng.randint(1, 5)] + rng.choice([[], ["CANCELLED"]])
    order_fields = {
        "order_id": "shared" if rng.random() < 0.3 else order_id,
        "facility_id": rng.choice(_FACILITY_IDS),
        "facility_type": rng.choice(FACILITY_TYPES[:2]),
        "customer_id": f"C{rng.randrange(12)}",
        "order_value": rng.randrange(60, 1_600) / 4,
        "priority_tier": rng.choice(PRIORITY_TIERS),
    }
    seconds = rng.choice([0, 12, 23.75, 48]) * HOURS + 30 * rng.randrange(60)
    previous_state = None
    for state in states:
        latency = rng.choice([0, 0.4, 0.4, 30, 30.001, 200, -20])
        event_time_ms = epoch_ms(timestamp_at(seconds - latency))
        yield event(
            seconds,
            state,
            previous_state,
            event_timestamp=event_time_ms,
            **order_fields,
        )
        seconds = seconds + rng.choice(_GAPS)
        previous_state = state
