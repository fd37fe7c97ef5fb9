"""Pack many short keys into one row per shard to reduce shuffle overhead.

Per-row shuffle overhead exceeds the time and space cost of a key of a few bytes. Keys are therefore
hash-partitioned into shards, and a task emits one bundle per shard id (the ``share`` column). A
bundle stores its keys newline-delimited in ``keys`` and its values in binary columns, which Spark
copies in bulk, whereas arrays are converted element by element. Grouping the bundles by shard
co-locates equal keys.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def choose_shard_count(spark: SparkSession, keys: int, keys_per_shard: int) -> int:
    """Return a shard count that caps shards at about ``keys_per_shard`` and uses every core."""
    return max(ceil(keys / keys_per_shard), spark.sparkContext.defaultParallelism)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard id below ``num_shards``, monotonic in its upper 32 bits."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.int32)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices of uint32 ``values`` using a plain sort (faster than argsort)."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).view(np.int64)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, plus the final end."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack_by_shard(
    shard_ids: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack each run of equal ``shard_ids`` into one row, with each column's slice as one value."""
    offsets = run_offsets(shard_ids)
    packed = {name: _pack_slices(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"share": shard_ids[offsets[:-1]], **packed})


def build_bundles(
    shard_ids: np.ndarray, keys: pa.Array, **columns: np.ndarray
) -> pa.RecordBatch:
    """Bundle ``keys`` and their values in ``columns`` by shard. Keys must not contain newlines."""
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = stable_argsort(shard_ids)
        shard_ids = shard_ids[order]
        keys = keys.take(order)
        columns = {name: values[order] for name, values in columns.items()}
    return pack_by_shard(shard_ids, keys=keys, **columns)


def unpack_keys(bundles: pa.Table) -> pa.Array:
    """Return all keys in ``bundles``, in order."""
    return pc.split_pattern(bundles["keys"].combine_chunks(), "\n").flatten()


def unpack_values(
    bundles: pa.Table | pa.RecordBatch, column: str, dtype: type
) -> np.ndarray:
    """Return all values in ``column``, in order. ``dtype`` must match the type that was packed."""
    return np.frombuffer(
        b"".join(bundles[column].to_numpy(zero_copy_only=False)), dtype
    )


def _pack_slices(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack the slices between ``offsets``: strings newline-delimited, numbers as raw bytes."""
    if isinstance(values, pa.Array):
        return pc.binary_join(pa.ListArray.from_arrays(offsets, values), "\n")
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
