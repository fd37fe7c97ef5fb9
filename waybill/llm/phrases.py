"""Compact, collision-free keys for phrases (word n-grams), and a Bloom filter over those keys.

A phrase key is the space-separated codes of its words. Frequent words get short codes that start
with an uppercase letter, so they cannot collide with lowercased words. Other words are left as is.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice, product
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.bundles import (
    pack_by_shard,
    stable_argsort,
    run_offsets,
    assign_shards,
    unpack_values,
)
from waybill.llm.tasks import sizes_to_offsets

NOT_FOUND = -1
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PHRASES_PER_SLOT = 6
# Cap the Bloom filter at 32 MB. Overfilling it adds false positives but never false negatives.
MAX_SLOTS = 1 << 22
SLOTS_PER_SHARD = 1 << 15
# Small enough for a batch's working arrays to stay in the CPU cache.
PROBE_BATCH_SIZE = 1 << 13
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_TWO_BIT_MASKS = np.array(
    [1 << a | 1 << b for a, b in product(range(64), repeat=2)], np.uint64
)


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lowercase tokens and per-text offsets.

    A space is appended before splitting, so each text ends with an empty token as its end marker.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )
    return tokens.flatten(), sizes_to_offsets(tokens.value_lengths())


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``NOT_FOUND`` if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(NOT_FOUND).to_numpy()


def generate_short_codes(n_codes: int) -> pa.Array:
    """Return ``n_codes`` distinct codes, shortest first."""
    alphabet = ascii_letters + digits + punctuation
    codes = (
        code
        for size in count()
        for code in product(ascii_uppercase, *[alphabet] * size)
    )
    return pa.array(list(map("".join, islice(codes, n_codes))), pa.string())


def encode_words(words: pa.Array, symbols: pa.Array, codes: pa.Array) -> pa.Array:
    """Replace words found in ``symbols`` with their ``codes``, leaving other words unchanged."""
    return pc.coalesce(codes.take(pc.index_in(words, value_set=symbols)), words)


class PhraseCursor:
    """Track the phrase ending at each token in a batch of texts, extending it one word per step.

    The ``symbols`` attribute holds each token's index among the frequent words, or ``NOT_FOUND``.
    """

    def __init__(self, texts: pa.Array, symbols: pa.Array, codes: pa.Array):
        tokens, self.offsets = tokenize_texts(texts)
        # Prepend the frequent words so their dictionary indices match their indices in symbols.
        tokens = pa.concat_arrays(
            [symbols.cast(tokens.type), tokens]
        ).dictionary_encode()
        self._codes = pa.concat_arrays(
            [codes.cast(pa.string()), tokens.dictionary[len(symbols) :]]
        )
        self._tokens = tokens.indices.to_numpy()[len(symbols) :]
        self.symbols = np.where(self._tokens < len(symbols), self._tokens, NOT_FOUND)
        self.hashes = self._word_hashes = hash_words(self._codes).take(self._tokens)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.words_before = np.arange(len(self._tokens)) - self.offsets.take(self.texts)
        self._length = 1

    def lengthen(self) -> None:
        """Extend each phrase one word to the left and update its rolling hash."""
        self.hashes = np.roll(self.hashes, 1) * HASH_MULTIPLIER + self._word_hashes
        self._length += 1

    def passes(self, bloom_filter: np.ndarray) -> np.ndarray:
        """Return a mask of the phrases that lie within one text and may be in ``bloom_filter``."""
        mask = self.words_before >= self._length - 1
        for start in range(0, len(mask), PROBE_BATCH_SIZE):
            batch_slice = slice(start, start + PROBE_BATCH_SIZE)
            slots, bits = _compute_probes(self.hashes[batch_slice], len(bloom_filter))
            mask[batch_slice] &= bloom_filter.take(slots) & bits == bits
        return mask

    def tally(self, end_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the phrases ending at the token indices ``end_idx``.

        Returns a representative token index and a count for each phrase, in shard order. Hash
        collisions are resolved by comparing words, so at worst a phrase appears several times
        with partial counts that sum to its total.
        """
        end_idx = end_idx[stable_argsort(self.hashes[end_idx] >> 32)]
        offsets = run_offsets(
            *(self._tokens.take(end_idx - lag) for lag in range(self._length))
        )
        return end_idx[offsets[:-1]], np.diff(offsets).astype(np.int32)

    def keys(self, end_idx: np.ndarray) -> pa.Array:
        """Return the keys of the phrases ending at the token indices ``end_idx``."""
        words = [
            self._codes.take(self._tokens.take(end_idx - lag))
            for lag in range(self._length)
        ]
        return pc.binary_join_element_wise(*reversed(words), " ")


def build_bloom_filter(phrases: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the keys in the ``phrase`` column. False positives are possible."""
    bitset = np.zeros(
        min(phrases.count() // PHRASES_PER_SLOT + 1, MAX_SLOTS), np.uint64
    )
    schema = "share int, slots binary, bits binary"
    merged = (
        phrases.select("phrase")
        .mapInArrow(partial(_probe_phrases, len(bitset)), schema)
        .repartition("share")
        .mapInArrow(partial(_merge_probes, len(bitset)), schema)
        .toArrow()
    )
    bitset[unpack_values(merged, "slots", np.int32)] = unpack_values(
        merged, "bits", np.uint64
    )
    return bitset


def hash_phrases(keys: pa.Array) -> np.ndarray:
    """Hash each phrase key, matching the rolling hash computed by ``PhraseCursor``."""
    phrases = pc.split_pattern(keys, " ")
    codes = phrases.flatten()
    offsets = sizes_to_offsets(phrases.value_lengths())
    words_after = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(len(codes))
    powers = HASH_MULTIPLIER ** np.arange(
        words_after.max(initial=0) + 1, dtype=np.uint64
    )
    return np.add.reduceat(hash_words(codes) * powers.take(words_after), offsets[:-1])


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, reading 8-byte blocks."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    padded = b"".join([memoryview(data or b"")[offsets[0] : offsets[-1]], bytes(8)])
    blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = offsets[:-1] - offsets[0]
    sizes = np.diff(offsets)
    hashes = _mix_blocks(blocks[starts], sizes)

    long_idx = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_extra)
    block_offsets = np.repeat(sizes_to_offsets(n_extra)[:-1], n_extra)
    pos = 8 * (np.arange(len(word_idx)) - block_offsets + 1)
    np.add.at(
        hashes,
        word_idx,
        _mix_blocks(blocks[starts[word_idx] + pos], sizes[word_idx] - pos),
    )
    return hashes


def _mix_blocks(blocks: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    """Hash each block and its ``bytes_left`` with SplitMix64, masking bytes past the word's end."""
    bits = blocks & _BYTE_PREFIX_MASKS.take(bytes_left, mode="clip")
    bits += bytes_left.view(np.uint64) * HASH_MULTIPLIER + HASH_MULTIPLIER
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def _compute_probes(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot and bitmask (up to four bits) for a filter with ``size`` slots."""
    signed = hashes.view(np.int64)
    bits = _TWO_BIT_MASKS.take(signed >> 8 & 4095) | _TWO_BIT_MASKS.take(
        signed >> 20 & 4095
    )
    return assign_shards(hashes, size), bits


def _probe_phrases(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, bits = _compute_probes(np.sort(hash_phrases(batch["phrase"])), size)
        yield pack_by_shard(slots // SLOTS_PER_SHARD, slots=slots, bits=bits)


def _merge_probes(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's probes into one Bloom filter and yield its non-zero slots by shard.

    Probes are streamed, so memory use does not grow with their number.
    """
    bitset = np.zeros(size, np.uint64)
    for batch in batches:
        slots = unpack_values(batch, "slots", np.int32)
        bits = unpack_values(batch, "bits", np.uint64)
        np.bitwise_or.at(bitset, slots, bits)
    slots = np.flatnonzero(bitset).astype(np.int32)
    yield pack_by_shard(slots // SLOTS_PER_SHARD, slots=slots, bits=bitset[slots])
