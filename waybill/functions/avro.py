"""Column functions for Avro binary encoding and decoding of flat records.

Spark's own Avro functions require an extra package and accept invalid UTF-8. These functions are
vectorized over Arrow batches, one field at a time, and never loop over rows.
"""

import sys
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill import schema
from waybill.schema import Field, to_ddl, names

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(schema)

_FLOAT_TYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_TIMESTAMP_MILLIS = pa.timestamp("ms", "UTC")
# Maps each integer-encoded type to (Arrow type, min value, max value).
_INTEGER_TYPES = {
    "int": (pa.int32(), -(2**31), 2**31 - 1),
    "bigint": (pa.int64(), -(2**63), 2**63 - 1),
    "timestamp": (_TIMESTAMP_MILLIS, -(2**63 // 1000), 2**63 // 1000),
}
_LENGTH_PREFIXED_TYPES = ("string", "binary")
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    **{name: pa.from_numpy_dtype(dtype) for name, dtype in _FLOAT_TYPES.items()},
    **{name: arrow_type for name, (arrow_type, _, _) in _INTEGER_TYPES.items()},
}
# Matches well-formed UTF-8 byte sequences as defined by RFC 3629.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*$"
)


def encode_record(fields: Sequence[Field], condition: Column | bool = True) -> Column:
    """Encode ``fields`` as an Avro body for rows matching ``condition``; return null otherwise.

    The task fails if a matching row does not conform to the schema.
    """

    def encode(mask: pa.Array, *columns: pa.Array) -> pa.Array:
        bodies = encode_batch([column.filter(mask) for column in columns], fields)
        return pc.replace_with_mask(pa.nulls(len(mask), bodies.type), mask, bodies)

    return F.arrow_udf(encode, "binary")(F.lit(condition), *names(fields))


def decode_record(
    body: Column, writer_index: Column, schemas: Sequence[Sequence[Field]]
) -> Column:
    """Decode an Avro ``body`` into a struct, or null if it is malformed.

    The last entry in ``schemas`` is the reader schema. ``writer_index`` is the index of each row's
    writer schema, or null if it is unknown. Trailing bytes after the record are ignored.
    """

    def decode(bodies: pa.Array, writer_indices: pa.Array) -> pa.Array:
        writer_indices = writer_indices.fill_null(len(schemas) - 1).to_numpy()
        batches = [
            decode_batch(
                bodies.filter(writer_indices == index), schemas[index], schemas[-1]
            )
            for index in np.unique(writer_indices)
        ]
        return pa.concat_arrays(batches).take(
            writer_indices.argsort(stable=True).argsort()
        )

    # Mark the UDF nondeterministic to prevent predicate pushdown, which would decode twice.
    decode_udf = F.arrow_udf(decode, to_ddl(schemas[-1])).asNondeterministic()
    return decode_udf(F.when(writer_index.isNotNull(), body), writer_index)


def encode_batch(columns: Sequence[pa.Array], fields: Sequence[Field]) -> pa.Array:
    """Encode one Arrow array per field into one Avro body per row."""
    parts = []
    for values, field in zip(columns, fields, strict=True):
        if field.symbols:
            values = pc.index_in(values, pa.array(field.symbols))
        if field.nullable:
            parts.append(
                _encode_varints(
                    values.is_null() if field.null_index else values.is_valid()
                )
            )
        elif values.null_count:
            raise ValueError(
                f"{field.name} holds a value that its schema does not allow"
            )
        parts.extend(
            pc.if_else(values.is_valid(), part, b"")
            for part in _encode_field(values, field)
        )
    return pc.binary_join_element_wise(*parts, b"")


def decode_batch(
    bodies: pa.Array, writer_fields: Sequence[Field], reader_fields: Sequence[Field]
) -> pa.Array:
    """Decode bodies from the writer schema into reader schema structs, matching fields by name."""
    batch_reader = _BatchReader(bodies)
    # Strings and bytes share a wire format, so the reader schema determines the type.
    type_overrides = {
        field.name: field.type
        for field in reader_fields
        if field.type in _LENGTH_PREFIXED_TYPES
    }
    decoded = {
        field.name: batch_reader.read(
            replace(field, type=type_overrides.get(field.name, field.type))
        )
        for field in writer_fields
    }
    columns = [
        _resolve_field(decoded.get(field.name), field, len(bodies))
        for field in reader_fields
    ]
    return pa.StructArray.from_arrays(
        columns, names(reader_fields), mask=pa.array(~batch_reader.sound)
    )


def _resolve_field(values: pa.Array | None, field: Field, num_rows: int) -> pa.Array:
    if values is None:
        values = pa.repeat(field.default, num_rows)
    elif field.fallback:
        is_known_symbol = pc.is_in(values, pa.array([*field.symbols, None]))
        values = pc.if_else(is_known_symbol, values, field.fallback)
    return values.cast(_ARROW_TYPES[field.type], safe=False)


def _encode_field(values: pa.Array, field: Field) -> list[pa.Array]:
    if field.type == "timestamp":
        values = values.cast(_TIMESTAMP_MILLIS, safe=False)
    if field.symbols or field.type in _INTEGER_TYPES:
        return [_encode_varints(values)]
    if field.type in _LENGTH_PREFIXED_TYPES:
        return [_encode_varints(pc.binary_length(values)), values.cast(pa.binary())]
    if field.type == "boolean":
        return [pc.if_else(values, b"\x01", b"\x00")]
    numbers = values.to_numpy(zero_copy_only=False).astype(_FLOAT_TYPES[field.type])
    return [
        _build_binary_array(
            numbers, np.arange(len(numbers) + 1) * numbers.itemsize
        ).cast(pa.binary())
    ]


def _encode_varints(values: pa.Array) -> pa.Array:
    numbers = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    data = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)[byte_mask]
    return _build_binary_array(data, np.append(0, byte_mask.sum(axis=1).cumsum())).cast(
        pa.binary()
    )


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _BatchReader:
    """Avro reader with one cursor per body. Malformed bodies are flagged and read no further."""

    def __init__(self, bodies: pa.Array):
        self.sound = np.array(bodies.is_valid())
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1, 8 * bodies.offset)
        # Pad the buffer so a fixed-width read at the end stays in bounds.
        self._data = np.pad(np.frombuffer(data, np.uint8), (0, 8))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]

    def read(self, field: Field) -> pa.Array:
        """Read ``field`` from every body."""
        mask = np.ones(len(self.sound), bool)
        if field.nullable:
            mask = self._varint(mask, 0, 1) != field.null_index
        return pc.if_else(mask, self._values(field, mask), None)

    def _values(self, field: Field, mask: np.ndarray) -> pa.Array:
        if field.symbols:
            return pa.array(field.symbols).take(
                self._varint(mask, 0, len(field.symbols) - 1)
            )
        if field.type in _INTEGER_TYPES:
            arrow_type, min_value, max_value = _INTEGER_TYPES[field.type]
            return pa.array(self._varint(mask, min_value, max_value)).cast(arrow_type)
        if field.type == "string":
            return self._text(mask)
        if field.type == "binary":
            return self._bytes(mask)
        if field.type == "boolean":
            flags = self._fixed(mask, np.dtype(np.uint8))
            self.sound &= ~mask | (flags <= 1)
            return pa.array(flags == 1)
        return pa.array(self._fixed(mask, _FLOAT_TYPES[field.type]))

    def _varint(
        self, mask: np.ndarray, min_value: int, max_value: int | np.ndarray
    ) -> np.ndarray:
        zigzag = np.zeros(len(mask), np.uint64)
        active_rows = np.flatnonzero(mask & self.sound)
        for shift in range(0, 64, 7):
            self.sound[active_rows] = self._at[active_rows] < self._end[active_rows]
            active_rows = active_rows[self.sound[active_rows]]
            byte = self._data[self._at[active_rows]]
            self._at[active_rows] += 1
            zigzag[active_rows] |= (byte & 0x7F).astype(np.uint64) << shift
            # The tenth byte of a 64-bit varint can hold only one bit.
            active_rows = active_rows[byte > (0x7F if shift < 63 else 1)]
        self.sound[active_rows] = False
        numbers = (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)
        self.sound &= (min_value <= numbers) & (numbers <= max_value)
        return np.where(self.sound, numbers, 0)

    def _skip(self, sizes: np.ndarray) -> np.ndarray:
        self.sound &= sizes <= self._end - self._at
        starts = self._at
        self._at = starts + np.where(self.sound, sizes, 0)
        return starts

    def _fixed(self, mask: np.ndarray, dtype: np.dtype) -> np.ndarray:
        starts = self._skip(mask * dtype.itemsize)
        return (
            self._data[starts[:, None] + np.arange(dtype.itemsize)].view(dtype).ravel()
        )

    def _bytes(self, mask: np.ndarray) -> pa.Array:
        starts = self._skip(self._varint(mask, 0, self._end - self._at))
        # Split the buffer at each value's start and end, then skip the gaps in the odd slices.
        offsets = np.append(np.column_stack([starts, self._at]), len(self._data))
        return _build_binary_array(self._data, offsets).take(
            np.arange(0, 2 * len(starts), 2)
        )

    def _text(self, mask: np.ndarray) -> pa.Array:
        raw = self._bytes(mask)
        is_valid_utf8 = pc.match_substring_regex(raw, _UTF8_PATTERN)
        self.sound &= np.array(is_valid_utf8)
        return pc.if_else(is_valid_utf8, raw, None).cast(pa.string())
