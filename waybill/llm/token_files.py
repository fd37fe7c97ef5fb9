"""Read and write a tokenized corpus as Simple-8b encoded binary shards, ordered by ``doc_id``.

A shard contains the little-endian arrays in ``SECTIONS``, followed by a footer with each array's
length as a 64-bit integer and then ``MAGIC``. A Parquet ``manifest`` table alongside the shards
records each shard's offset in the corpus. Every task attempt writes to unique file names, and only
files listed in the manifest are read, so a lost executor at worst leaves orphan files.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.simple8b import BLOCK_IDS, decode, encode
from waybill.llm.tasks import sizes_to_offsets, slice_by_size, slice_texts
from waybill.llm.tokens import (
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    build_id_column,
    broadcast_encoder,
)
from waybill.sinks.folders import Folder

MAGIC = b"SIMPLE8B"
SECTIONS = {
    "words": "<u8",
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "document_offsets": "<i8",
    "doc_ids": "<i8",
    "escapes": "<u4",
    "lacks_id": "?",
}
MANIFEST_SCHEMA = "task int, shard int, file string, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
IDS_PER_READ = 1 << 20
MAX_SHARD_IDS = 1 << 28
MAX_SHARD_DOCUMENTS = 1 << 22


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = MAX_SHARD_IDS,
) -> None:
    """Tokenize each full text with the vocabulary at ``tokenizer_path`` and write it to ``path``.

    Each document ends with ``end_id``; null or empty text produces only that token. Every row is
    written: rows with the same ``doc_id`` are ordered by text hash, and null IDs sort last. Empty
    input produces an empty manifest. ``path`` must not already contain a corpus and must be
    accessible to executors through PyArrow.

    Each task writes a few megabytes at a time and rolls over to a new shard once it reaches
    ``shard_ids`` token IDs or ``MAX_SHARD_DOCUMENTS`` documents. This bounds the size of the index
    that writers and readers keep in memory.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    (folder / "shards").create()
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_fn = partial(
        _write_shards,
        folder.uri,
        broadcast_encoder(spark, tokenizer_path),
        end_id,
        shard_ids,
    )
    shards = sorted_docs.mapInArrow(write_fn, MANIFEST_SCHEMA)
    # This window is the only single-partition step, and it processes just one row per shard.
    start = F.sum("tokens").over(Window.orderBy("task", "shard")) - F.col("tokens")
    shards.withColumn("start", start).write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents at ``path`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` columns.

    ``start`` is the token offset within the corpus. ``ids`` holds little-endian 32-bit integers.
    """
    folder = Folder(spark, path)
    manifest = spark.read.parquet((folder / "manifest").path).select("file", "start")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, folder.uri), DOCUMENT_SCHEMA
    )


class ShardWriter:
    """Streams documents into a shard. Only the index stays in memory."""

    def __init__(self, stream: pa.NativeFile):
        self.n_documents = self.n_ids = 0
        self._stream = stream
        self._pending = np.empty(0, ID_TYPE)
        self._blocks: list[tuple[np.ndarray, ...]] = []
        self._documents: list[tuple[np.ndarray, ...]] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append a batch of documents whose token ``ids`` are delimited by ``offsets``."""
        self._documents.append(
            (
                np.array(doc_ids.fill_null(0)),
                np.array(doc_ids.is_null()),
                np.diff(offsets),
            )
        )
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        aligned_length = len(ids) // BLOCK_IDS * BLOCK_IDS
        self._write_blocks(ids[:aligned_length])
        self._pending = ids[aligned_length:]

    def finish(self) -> tuple[int, int]:
        """Write the last block, index and footer, and return the document and token counts."""
        self._write_blocks(self._pending)
        escapes, word_counts, escape_counts = map(np.concatenate, zip(*self._blocks))
        doc_ids, null_mask, lengths = map(np.concatenate, zip(*self._documents))
        index = {
            "word_offsets": sizes_to_offsets(word_counts),
            "escape_offsets": sizes_to_offsets(escape_counts),
            "document_offsets": sizes_to_offsets(lengths),
            "doc_ids": doc_ids,
            "escapes": escapes,
            "lacks_id": null_mask,
        }
        for name, values in index.items():
            self._stream.write(values.astype(SECTIONS[name]).tobytes())
        sizes = np.array([word_counts.sum(), *map(len, index.values())], "<i8")
        self._stream.write(sizes.tobytes() + MAGIC)
        return self.n_documents, self.n_ids

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, *index_arrays = encode(ids)
        self._stream.write(words.astype(SECTIONS["words"]).tobytes())
        self._blocks.append(tuple(index_arrays))


class ShardReader:
    """Random-access shard reader. It needs no Spark session, so training code can use it too."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = 8 * len(SECTIONS) + len(MAGIC)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if len(footer) < footer_size or not footer.endswith(MAGIC):
            raise ValueError("this is no token shard, or one that was cut short")
        sizes = np.frombuffer(footer, "<i8", len(SECTIONS))
        item_sizes = [np.dtype(dtype).itemsize for dtype in SECTIONS.values()]
        self._places = dict(zip(SECTIONS, sizes_to_offsets(sizes * item_sizes)))
        self._index = {
            name: self._read(name, 0, size)
            for name, size in zip(SECTIONS, sizes)
            if name not in ("words", "escapes")
        }

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, reading only the blocks that contain them."""
        block_range = [start // BLOCK_IDS, -(-stop // BLOCK_IDS)]
        words = self._read("words", *self._index["word_offsets"][block_range])
        escapes = self._read("escapes", *self._index["escape_offsets"][block_range])
        base_offset = block_range[0] * BLOCK_IDS
        return decode(words, escapes, stop - base_offset)[start - base_offset :]

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in bounded batches, with token offsets beginning at ``start``."""
        offsets = self._index["document_offsets"]
        doc_ids = pa.array(self._index["doc_ids"], mask=self._index["lacks_id"])
        for rows in slice_by_size(np.diff(offsets), IDS_PER_READ):
            bounds = offsets[rows.start : rows.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": build_id_column(
                        self.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )

    def _read(self, section: str, start: int, stop: int) -> np.ndarray:
        dtype = np.dtype(SECTIONS[section])
        offset = self._places[section] + start * dtype.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * dtype.itemsize, offset), dtype
        )


def _write_shards(
    uri: str,
    encoder: Callable[[], Encoder],
    end_id: int,
    shard_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    fs, root = FileSystem.from_uri(uri)
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], SLICE_BYTES)
    )
    for shard_index, first_chunk in enumerate(chunks):
        shard_path = f"shards/{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.s8b"
        with fs.open_output_stream(f"{root}/{shard_path}") as stream:
            writer = ShardWriter(stream)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder().encode(chunk["text"], end_id))
                if (
                    writer.n_ids >= shard_ids
                    or writer.n_documents >= MAX_SHARD_DOCUMENTS
                ):
                    break
            n_documents, n_tokens = writer.finish()
        yield pa.record_batch(
            {
                "task": pa.array([partition_id], pa.int32()),
                "shard": pa.array([shard_index], pa.int32()),
                "file": [shard_path],
                "documents": [n_documents],
                "tokens": [n_tokens],
            }
        )


def _read_shards(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for shard in batch.to_pylist():
            with fs.open_input_file(f"{root}/{shard['file']}") as file:
                yield from ShardReader(file).documents(shard["start"])
