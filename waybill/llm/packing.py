"""Pack tokenised documents into fixed-length training sequences.

Spark tokenises the documents, splits them into pieces and builds a histogram of piece lengths. A
packing plan computed from that histogram allocates slots for each length. Spark then ranks the
pieces within each length and assigns them to slots by rank.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.frames import deterministic_salt, staged
from waybill.llm.packing_plan import PackingPattern, plan_patterns
from waybill.llm.tasks import sizes_to_offsets, slice_texts
from waybill.llm.tokens import (
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    build_id_column,
    broadcast_encoder,
)

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Full-window pieces all have the same length, which skews that key. Each length is therefore
# salted into FAN_OUT blocks of FAN_OUT shards.
FAN_OUT = 128


class SlotRange(NamedTuple):
    """Slots for ``pieces`` pieces of one ``length``, starting at rank ``first_rank``.

    ``position`` is the first slot's global token offset across all sequences. Slots are laid out
    in contiguous groups of ``per_sequence``.
    """

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    position: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    Each text is encoded in full with the vocabulary at ``tokenizer_path`` and terminated with
    ``end_id``. Long documents are split into full windows and a remainder. The solver combines up
    to ``depth`` pieces per sequence, and pieces left over after rounding are packed greedily. If
    a sequence's padding ratio would still exceed ``max_padding``, its pieces are instead
    concatenated with other such pieces and split at sequence boundaries.

    Each row holds the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``ids`` as little-endian 32-bit integers, and its ``sequence_id``
    and ``offset``, both contiguous from 0. Null text is treated as empty. Rows with duplicate or
    null ids count as separate documents, and empty input gives empty output. The result does not
    depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    split_fn = partial(
        _split_into_pieces, broadcast_encoder(spark, tokenizer_path), end_id, window
    )
    pieces = staged(
        docs.select("doc_id", "text").mapInArrow(split_fn, PIECE_SCHEMA), "pieces"
    )

    # Safe to collect: the histogram and plan sizes are bounded by the window, not the corpus.
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = _allocate_slots(plan_patterns(histogram, window, depth), window, max_padding)
    columns = np.array(plan, np.int64).reshape(-1, len(SlotRange._fields)).T
    slots = spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, columns))))

    assigned_pieces = (
        _rank_within_length(pieces)
        .join(F.broadcast(slots), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .filter("slot >= 0 AND slot < pieces")
        .withColumn(
            "position",
            F.expr(
                f"position + slot DIV per_sequence * {window} + slot % per_sequence * length"
            ),
        )
    )
    return _split_at_sequence_boundaries(assigned_pieces, window)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    Each row has ``ids`` padded to ``window``, plus the ``doc_ids`` and ``lengths`` of its pieces.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part_ids: F.concat(acc, part_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, window * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _split_into_pieces(
    encoder: Callable[[], Encoder],
    end_id: int,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], SLICE_BYTES):
            ids, offsets = encoder().encode(batch["text"][row_slice], end_id)
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // window)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            start = (
                np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            ) * window
            piece_offsets = np.append(offsets[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx).cast(pa.int64()),
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": build_id_column(ids, piece_offsets),
                }
            )


def _allocate_slots(
    patterns: list[PackingPattern], window: int, max_padding: float
) -> list[SlotRange]:
    """Allocate sequences to patterns within ``max_padding``, then append the rest contiguously."""
    plan = []
    ranks = Counter()
    leftovers = Counter()
    next_position = 0
    for pattern in patterns:
        if window - pattern.tokens > max_padding * window:
            leftovers.update(
                {length: n * pattern.repeats for length, n in pattern.pieces.items()}
            )
            continue
        position = next_position
        for length, count in pattern.pieces.items():
            plan.append(
                SlotRange(
                    length, ranks[length], count * pattern.repeats, count, position
                )
            )
            ranks[length] += count * pattern.repeats
            position += count * length
        next_position += pattern.repeats * window
    for length, count in leftovers.items():
        plan.append(SlotRange(length, ranks[length], count, count, next_position))
        next_position += count * length
    return plan


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting to spread each length across tasks."""

    def preceding_count(order_col: str, *keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*keys).orderBy(order_col)
        ) - F.col("count")

    pieces = pieces.withColumn(
        "share", deterministic_salt("doc_id", "start", salts=FAN_OUT**2)
    )
    shards = (
        pieces.groupBy("length", "share")
        .count()
        .withColumn("block", F.col("share") % FAN_OUT)
    )
    blocks = shards.groupBy("length", "block").agg(F.sum("count").alias("count"))
    blocks = blocks.select(
        "length", "block", preceding_count("block", "length").alias("earlier")
    )
    rank_offset = F.col("earlier") + preceding_count("share", "length", "block")
    shards = shards.join(blocks, ["length", "block"])
    shards = shards.select("length", "share", rank_offset.alias("earlier"))
    by_shard = Window.partitionBy("length", "share").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    return pieces.join(shards, ["length", "share"]).withColumn(
        "rank", F.col("earlier") + F.row_number().over(by_shard) - 1
    )


def _split_at_sequence_boundaries(assigned_pieces: DataFrame, window: int) -> DataFrame:
    """Map global positions to sequence ids and offsets, splitting pieces that cross a boundary."""
    sequence_ids = F.expr(
        f"sequence(position DIV {window}, (position + length - 1) DIV {window})"
    )
    sequence_start = F.col("sequence_id") * window
    segment_start = F.greatest("position", sequence_start)
    offset_in_piece = segment_start - F.col("position")
    length = F.least(
        F.col("length") - offset_in_piece, sequence_start + window - segment_start
    )
    bytes_per_id = ID_TYPE.itemsize
    return assigned_pieces.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (F.col("start") + offset_in_piece).alias("start"),
        length.alias("length"),
        F.substring(
            "ids", offset_in_piece * bytes_per_id + 1, length * bytes_per_id
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )
