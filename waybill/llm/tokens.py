"""Encode batches of texts as token IDs using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats, so texts are split into chunks at boundaries that no token
spans, and each distinct chunk is encoded once per worker and cached. The resulting IDs are
identical to those from encoding each text whole.
"""

import os
from collections.abc import Callable
from itertools import chain, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from waybill.llm.tasks import (
    MEGABYTE,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_strings,
    to_utf8_bytes,
)

# Storage dtype for token IDs in binary columns.
ID_TYPE = np.dtype("<u4")
SLICE_BYTES = MEGABYTE
CACHE_BYTES = 64 * MEGABYTE
CACHE_ENTRY_BYTES = 120

# Covers every kind of split point. If chunking changes its token IDs, texts are encoded whole.
PROBE_TEXT = "It's one, two.  Three!? a#1 b$ c% d& e* f; g:\n\n é \u00a0 x\u0301 \u0301\t \n12 34 "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``directory`` (default: $TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast the vocabulary file at ``path`` and return a getter for the worker's encoder."""
    return broadcast_with_worker_cache(
        spark, Path(path).read_text(encoding="utf-8"), Encoder
    )


def build_id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``ids`` split at ``offsets``, without copying the IDs."""
    data = np.ascontiguousarray(ids, ID_TYPE)
    return _build_binary_array(data, offsets * ID_TYPE.itemsize).cast(pa.binary())


class Encoder:
    """A tokenizer with a cache of encoded chunks that stops growing at ``cache_bytes``."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = cache_bytes
        self._numbers: dict[bytes, int] = {}
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        expected_ids, _ = self._encode_each([probe])
        self._may_cut = np.array_equal(
            self._encode_chunks(pa.array([probe]))[0], expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets, with ``end_id`` appended to each text."""
        if self._may_cut:
            ids, offsets = self._encode_chunks(texts)
        else:
            ids, offsets = self._encode_each(to_strings(texts))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(texts), 256):
            batch = texts[start : start + 256]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.extend(chain.from_iterable(batch_ids))
            lengths.extend(map(len, batch_ids))
        return np.array(ids, ID_TYPE), sizes_to_offsets(lengths)

    def _encode_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        utf8_texts = to_utf8_bytes(texts)
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        split_points = _find_split_points(data, text_offsets)
        chunks = _build_binary_array(data, split_points).dictionary_encode()

        id_buffer, starts, lengths = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        chunk_indices = chunks.indices.to_numpy()
        starts = starts[chunk_indices]
        lengths = lengths[chunk_indices]
        offsets = sizes_to_offsets(lengths)
        gather_indices = np.repeat(starts - offsets[:-1], lengths)
        gather_indices += np.arange(len(gather_indices))
        return (
            id_buffer[gather_indices],
            offsets[np.searchsorted(split_points, text_offsets)],
        )

    def _look_up(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token ID buffer and each distinct chunk's start offset and length within it."""
        cache_indices = np.fromiter(
            map(self._numbers.get, chunks, repeat(-1)), np.int64, len(chunks)
        )
        is_miss = cache_indices < 0
        new_chunks = chunks[is_miss].tolist()
        cache_indices[is_miss] = len(self._numbers) + np.arange(len(new_chunks))
        ids, offsets = self._encode_each(
            [chunk.decode(errors="replace") for chunk in new_chunks]
        )
        self._room -= (
            CACHE_ENTRY_BYTES * len(new_chunks) + sum(map(len, new_chunks)) + ids.nbytes
        )
        ids = np.concatenate([self._ids, ids])
        offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        if self._room >= 0:
            self._numbers.update(zip(new_chunks, cache_indices[is_miss].tolist()))
            self._ids, self._offsets = ids, offsets
        return (
            ids,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACES = [
    chr(codepoint).encode() for codepoint in range(0x3001) if chr(codepoint).isspace()
]
_IS_SPACE = _build_byte_mask(b"".join(space for space in _SPACES if len(space) == 1))
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]
_IS_LETTER = _build_byte_mask(ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?#$%&*")


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries, whitespace starts and punctuation after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_two_bytes = (
        data[space_indices - 2].astype(np.uint16) << 8 | data[space_indices - 1]
    )
    is_split[space_indices] = ~(
        _IS_SPACE[data[space_indices - 1]]
        | np.isin(prev_two_bytes, _MULTIBYTE_SPACE_SUFFIXES)
    )
    punct_indices = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    is_split[punct_indices] = _IS_LETTER[data[punct_indices - 1]]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
