"""Exact round-trip tests for chunked tokenisation, Simple-8b encoding and shard files."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_docs_df,
    write_corpus,
    make_edge_case_corpus,
)
from waybill.llm.queries import token_file_index
from waybill.llm.simple8b import BLOCK_IDS, ESCAPE_THRESHOLD, SELECTORS, decode, encode
from waybill.llm.token_files import (
    ShardReader,
    ShardWriter,
    read_token_files,
    write_token_files,
)
from waybill.llm.tokens import Encoder, get_tokenizer_path

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def assert_same_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_encoding_matches_tokenizer_even_when_cache_is_full(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), cache_bytes=30_000)
    parts = [*" \n\t\r.,!#'aZs1é́  \u0085　Σ", "  ", "'ll", "<|endoftext|>"]

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.lists(st.sampled_from(parts)).map("".join) | st.text(), min_size=1)
    )
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()
    assert_same_ids(encoder, tokenizer, EDGE_CASE_TEXTS)


def test_skips_chunking_for_boundary_sensitive_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARIES[1]))
    tokenizer.normalizer = normalizers.Prepend("start")
    assert_same_ids(Encoder(tokenizer.to_str()), tokenizer, EDGE_CASE_TEXTS)


def test_encoded_word_matches_hand_computed_value():
    blocks = encode(np.array([0x3FFF, 4, 5_000_000, 6], np.uint32))
    assert blocks.words[0] == 12 << 60 | 7 << 45 | 0 << 30 | 5 << 15 | 0x4000
    assert blocks.escapes.tolist() == [5_000_000]


@pytest.mark.parametrize("slots, bits", SELECTORS[2:-2])
def test_uses_densest_selector_for_each_bit_width(slots, bits):
    words = encode(np.full(BLOCK_IDS, (1 << bits) - 2, np.uint32)).words
    assert set(words[: BLOCK_IDS // slots] >> 60) == {SELECTORS.index((slots, bits))}


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=12))
def test_ids_of_any_bit_width_round_trip(runs):
    rng = np.random.default_rng(0)
    boundary_ids = [ESCAPE_THRESHOLD - 1, ESCAPE_THRESHOLD, 2**32 - 1][: len(runs)]
    ids = np.concatenate(
        [boundary_ids, *(rng.integers(0, 1 << bits, size) for bits, size in runs)]
    )
    blocks = encode(ids.astype(np.uint32))
    assert np.array_equal(decode(blocks.words, blocks.escapes, len(ids)), ids)


def test_shard_reader_reads_arbitrary_ranges():
    rng = np.random.default_rng(0)
    ids = (rng.integers(0, 2**32, 5120) >> rng.integers(0, 32, 5120)).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream)
    writer.add(pa.array([1, 2]), ids[:1500], np.array([0, 1, 1500]))
    writer.add(pa.array([3]), ids[1500:], np.array([0, 3620]))
    assert writer.finish() == (3, 5120)
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    for start, stop in [
        (0, 5120),
        (1023, 1025),
        (2048, 3072),
        (5119, 5120),
        (5120, 5120),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(pa.BufferReader(content[:-3]))


def test_token_files_contain_all_documents_sorted_by_doc_id(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARIES[0]))
    expected, start = {}, 0
    for doc_id, text in sorted(make_edge_case_corpus()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        expected[doc_id] = {"start": start, "n_tokens": len(ids), "ids_crc32": checksum}
        start += len(ids)
    assert (
        by_id(
            token_file_index(
                session, write_corpus(tmp_path, make_edge_case_corpus()), output
            )
        )
        == expected
    )
    assert len(list(Path(output, "shards").iterdir())) == 5


def test_large_partition_is_split_into_shards_without_changing_content(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = create_docs_df(session, make_edge_case_corpus())
    tokenizer_path = get_tokenizer_path(VOCABULARIES[0])
    unsplit_path = str(tmp_path / "whole")
    split_path = str(tmp_path / "cut")
    write_token_files(docs, unsplit_path, tokenizer_path, end_id=2)
    write_token_files(docs, split_path, tokenizer_path, end_id=2, shard_ids=100)
    assert len(list(Path(split_path, "shards").iterdir())) > 4
    assert by_id(read_token_files(session, split_path)) == by_id(
        read_token_files(session, unsplit_path)
    )


def test_writes_null_and_duplicate_doc_ids_and_ignores_orphaned_shards(spark, tmp_path):
    output = str(tmp_path / "with space")
    docs = create_docs_df(spark, [(None, "b"), (4, "a a"), (4, "a a"), (0, None)])
    write_token_files(docs, output, get_tokenizer_path(VOCABULARIES[0]), end_id=2)
    Path(output, "shards", "000000-lost.s8b").write_bytes(b"half a shard")
    actual = values(
        read_token_files(spark, output), "doc_id", "start", "n_tokens", by="start"
    )
    assert actual == [(0, 0, 1), (4, 1, 3), (4, 4, 3), (None, 7, 2)]
