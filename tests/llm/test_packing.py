"""Tests for the solver against brute force, and packed sequences against the source token ids."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, records
from tests.llm.corpora import (
    create_docs_df,
    write_corpus,
    make_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from waybill.llm.packing import assemble_sequences, pack_documents
from waybill.llm.packing_plan import (
    generate_integer_partitions,
    non_negative_least_squares,
    plan_patterns,
)
from waybill.llm.queries import packed_sequences
from waybill.llm.tokens import get_tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


def test_integer_partitions_sum_to_window_size():
    expected = [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]
    assert list(generate_integer_partitions(6, 3, 6)) == expected


@pytest.mark.parametrize("seed", range(10))
def test_nnls_residual_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (5, 8)).astype(float)
    target = rng.random(5) * 10
    min_residual = np.linalg.norm(target)
    for size in range(1, 6):
        for support in combinations(range(8), size):
            candidate = np.linalg.lstsq(matrix[:, support], target)[0]
            if (candidate >= 0).all():
                min_residual = min(
                    min_residual,
                    np.linalg.norm(matrix[:, support] @ candidate - target),
                )
    solution = non_negative_least_squares(matrix, target)
    assert (solution >= 0).all()
    assert np.linalg.norm(matrix @ solution - target) == pytest.approx(
        min_residual, abs=1e-7
    )


def test_solver_outperforms_greedy_packing():
    # Greedy longest-first packing would pair the length-4 pieces and need 1167 sequences.
    assert plan_patterns({4: 1000, 3: 2000}, 10) == [(Counter({4: 1, 3: 2}), 1000)]


@settings(max_examples=40, deadline=None, database=None)
@given(st.sampled_from([1, 7, 64, 301]), st.data())
def test_plan_assigns_every_piece_exactly_once(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**11))
    )
    assigned = Counter()
    for pattern in plan_patterns(histogram, window):
        assert 0 < pattern.tokens <= window and pattern.repeats > 0
        assigned.update(
            {length: n * pattern.repeats for length, n in pattern.pieces.items()}
        )
    assert assigned == histogram


def test_packs_every_token_once_with_little_padding(spark, tmp_path, small_dir):
    docs = make_edge_case_corpus() + [
        (row["doc_id"] + 1000, row["text"]) for row in read_table_rows(small_dir)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY))
    token_ids = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in docs
    }
    pieces = records(packed_sequences(spark, write_corpus(tmp_path, docs)))

    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (start, piece["doc_tokens"]) == (
            doc_offsets[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[doc_id][start:][:length], "<u4")
        )
        doc_offsets[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 2048
    )
    assert sum(seq_lengths.values()) > 0.99 * 2048 * len(seq_lengths)


def test_splits_documents_that_pack_poorly_unless_padding_is_allowed(spark):
    docs = create_docs_df(spark, [(i % 40 or None, " a" * 8) for i in range(64)])
    split_df = pack_documents(docs, get_tokenizer_path(VOCABULARY), end_id=1, window=16)
    unsplit_df = pack_documents(
        docs, get_tokenizer_path(VOCABULARY), end_id=1, window=16, max_padding=1
    )
    assert [
        sum(row["lengths"]) for row in records(assemble_sequences(split_df, 0, 16))
    ] == [16] * 36
    padded = np.array([257] * 8 + [1] + [9] * 7, "<u4").tobytes()
    assert [row["ids"] for row in records(assemble_sequences(unsplit_df, 9, 16))] == [
        padded
    ] * 64


def test_packing_is_independent_of_partitioning(spark):
    docs = create_docs_df(spark, [(i, generate_text(i, i % 37)) for i in range(200)])
    single_partition, multi_partition = (
        pack_documents(docs.repartition(n), get_tokenizer_path(VOCABULARY), 1, 64)
        for n in (1, 3)
    )
    assert_same_rows(single_partition, multi_partition)
