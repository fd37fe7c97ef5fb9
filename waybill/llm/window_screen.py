"""A Bloom filter over word n-grams, used to skip texts that contain none of them.

The filter needs a few bytes per n-gram, compared with kilobytes for an automaton. It has no false
negatives, and undersizing it only raises the false positive rate.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waybill.llm.tasks import map_texts, broadcast_with_worker_cache, to_utf8_bytes
from waybill.session import checkpoint_dataframe

Splitter = Callable[[bytes], list[bytes]]

# Each slot is 64 bits, which caps the broadcast at 64 MB.
MAX_SLOTS = 1 << 23
SLOTS_PER_WINDOW = 4
BITS_PER_WINDOW = 6
# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BLOOM_ENTRY_TYPE = pa.struct(
    {"width": pa.int32(), "slot": pa.list_(pa.int64()), "bits": pa.list_(pa.int64())}
)


def may_contain_ngram(
    items: DataFrame, words_of: Splitter, window_words: int, max_slots: int = MAX_SLOTS
) -> Column:
    """Return a column that is false only if ``text`` shares no n-gram with any item's ``text``.

    An n-gram is ``window_words`` consecutive words, or all words of a shorter item. Null text has
    no words. If ``items`` has no n-grams, the column is always false.
    """
    entry_col = map_texts(
        partial(_build_bloom_entries, words_of, window_words), BLOOM_ENTRY_TYPE
    )
    entries = checkpoint_dataframe(items.select(entry_col.alias("marks"))).select(
        "marks.*"
    )
    ngram_count, widths = entries.agg(
        F.sum(F.size("slot")), F.collect_set("width")
    ).first()
    bloom_filter = np.zeros(
        min(SLOTS_PER_WINDOW * (ngram_count or 1), max_slots), np.int64
    )
    slot_masks = (
        entries.select(F.inline(F.arrays_zip("slot", "bits")))
        .groupBy((F.col("slot") % len(bloom_filter)).alias("slot"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    shared = broadcast_with_worker_cache(items.sparkSession, bloom_filter, np.asarray)
    return map_texts(
        partial(_probe_bloom_filter, shared, words_of, set(widths)), pa.bool_()
    )


def _hash_ngrams(
    words: list[bytes], widths: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot hash and bitmask of every n-gram whose length is in ``widths``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    ngram_hashes = [word_hashes[:0]]
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            ngram_hashes.append(hashes)
        hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[width:]
    hashes = np.concatenate(ngram_hashes)
    masks = np.zeros_like(hashes)
    for _ in range(BITS_PER_WINDOW):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return hashes.view(np.int64), masks.view(np.int64)


def _build_bloom_entries(
    words_of: Splitter, window_words: int, texts: pa.Array
) -> Iterator[tuple]:
    for words in map(words_of, to_utf8_bytes(texts)):
        width = min(window_words, len(words))
        yield width, *_hash_ngrams(words, [width])


def _probe_bloom_filter(
    shared: Callable[[], np.ndarray],
    words_of: Splitter,
    widths: set[int],
    texts: pa.Array,
) -> Iterator[bool]:
    bloom_filter = shared()
    for words in map(words_of, to_utf8_bytes(texts)):
        slots, masks = _hash_ngrams(words, widths)
        yield bool((bloom_filter[slots % len(bloom_filter)] & masks == masks).any())
