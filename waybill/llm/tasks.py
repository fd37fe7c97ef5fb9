"""Helpers for Python code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Built = TypeVar("Built")

MEGABYTE = 1 << 20


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a function that tasks call to get ``factory(data)``.

    Each Python worker builds the value once and caches it for as long as it holds the broadcast.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_build


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows with the given ``sizes`` into slices that exceed ``limit`` by at most one row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound intermediate array sizes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Convert each text to a string, treating null as empty and invalid UTF-8 as U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def map_texts(
    compute: Callable[[pa.Array], Iterable | pa.Array],
    result: pa.DataType,
    text: Column | str = "text",
    slice_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``compute`` to slices of the ``text`` column as an Arrow UDF.

    ``compute`` must return one value of type ``result`` per input text.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_texts(texts, slice_bytes):
                yield pa.array(compute(texts[rows]), result)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply_to_slices, from_arrow_type(result)).asNondeterministic()(
        text
    )
