"""Tests for phrase hashing, the phrase Bloom filter, and bundle serialization."""

import numpy as np
import pyarrow as pa

from waybill.llm.bundles import build_bundles, unpack_keys, unpack_values
from waybill.llm.phrases import (
    SLOTS_PER_SHARD,
    PhraseCursor,
    hash_phrases,
    build_bloom_filter,
    generate_short_codes,
    hash_words,
)


def test_bundle_serializes_numeric_array_as_binary():
    shard_ids = np.array([2, 0, 2, 0], np.int32)
    keys = pa.array(["a b", "", "c", "d "])
    bundles = pa.table(
        build_bundles(shard_ids, keys, lifts=np.array([0.5, -1, 2, 1e-300]))
    )
    assert bundles.schema.field("lifts").type == pa.binary()
    assert bundles["share"].to_pylist() == [0, 2]
    assert unpack_keys(bundles).to_pylist() == ["", "d ", "a b", "c"]
    assert unpack_values(bundles, "lifts", np.float64).tolist() == [-1, 1e-300, 0.5, 2]
    assert unpack_values(bundles[1:], "lifts", np.float64).tolist() == [0.5, 2]
    assert unpack_values(bundles[:0], "lifts", np.float64).tolist() == []


def test_word_hash_uses_every_byte_and_ignores_adjacent_words():
    words = ["a" * size for size in range(27)] + ["a\0", "größe", "x" * 100_000]
    words += ["a" * i + "b" + "a" * (24 - i) for i in range(25)]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == [hash_words(pa.array([word])).item() for word in words]
    assert hashes[5:20] == hash_words(pa.array(words)[5:20]).tolist()
    assert hashes == hash_words(pa.array(words, pa.large_string())).tolist()


def test_phrase_key_hashes_match_cursor_hashes():
    texts = pa.array(["The incomprehensibilities of the sea"])
    cursor = PhraseCursor(
        texts, pa.array(["unused", "the", ""]), generate_short_codes(3)
    )
    assert cursor.symbols.tolist() == [1, -1, -1, 1, -1, 2]
    for depth in range(4):
        positions = np.arange(depth, 6)
        assert (
            hash_phrases(cursor.keys(positions)).tolist()
            == cursor.hashes[positions].tolist()
        )
        cursor.lengthen()


def test_merged_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    size = 250_000
    bloom_filter = build_bloom_filter(
        spark.range(size, numPartitions=3).selectExpr("'w' || id AS phrase")
    )
    assert len(bloom_filter) > SLOTS_PER_SHARD
    text = " ".join(f"w{i}" for i in range(2 * size))
    matches = PhraseCursor(
        pa.array([text]), pa.array([], pa.string()), generate_short_codes(0)
    ).passes(bloom_filter)
    assert matches[:size].all()
    assert matches[size:].mean() < 0.03
