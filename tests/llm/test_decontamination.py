"""Tests for contamination matches, their offsets in the original text, and multi-pass matching."""

import pytest

from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_docs_df,
    make_edge_case_corpus,
    generate_text,
)
from waybill.llm.decontamination import PASSAGE_WINDOWS, find_contamination
from waybill.llm.window_screen import MAX_SLOTS, may_contain_ngram


def create_benchmark_df(spark, texts: list[str | None]):
    return create_docs_df(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark questions and answers.
    items = [
        (10, "Which café is the oldest?", "The Blue Door"),
        (9, "is the oldest one", None),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    text = "😀 Q: WHICH  café--is the\noldest one? A: the blue door!"
    docs = create_docs_df(
        spark, [(1, text), (2, "which CAFÉ is the bathe blue doors"), (3, None)]
    )
    result = by_id(
        find_contamination(docs, benchmark, ["question", "answer"], window_words=4)
    )
    assert [text[span["start"] : span["end"]] for span in result[1]["spans"]] == [
        "WHICH  café--is the\noldest one",
        "the blue door",
    ]
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in result.values()
    ] == [
        (12, 9, ["10", "9"]),
        (7, 0, []),
        (0, 0, []),
    ]


def test_benchmark_split_across_automata_matches_single_pass(spark):
    words = generate_text(1, 200).split()
    items = [" ".join(words[7 * i :][:15]) for i in range(20) if i not in (8, 9)]
    benchmark = create_benchmark_df(
        spark, [*items, " ".join(words[3:5]), *EDGE_CASE_TEXTS[:-1]]
    )
    excerpts = [(1000 + i, " ".join(words[9 * i :][:40])) for i in range(22)]
    docs = create_docs_df(spark, excerpts + make_edge_case_corpus())
    single_pass = by_id(find_contamination(docs, benchmark))
    assert {0, 1, 2} <= {len(row["spans"]) for row in single_pass.values()}
    assert (
        by_id(find_contamination(docs, benchmark, automaton_bytes=700)) == single_pass
    )


def test_long_item_matches_all_full_ngrams_and_no_partial_ones(spark):
    words = [f"w{i}" for i in range(2 * PASSAGE_WINDOWS + 12)]
    ngram_starts = range(len(words) - 9)
    docs = [(start, " ".join(words[start : start + 10])) for start in range(len(words))]
    result = find_contamination(
        create_docs_df(spark, docs), create_benchmark_df(spark, [" ".join(words)])
    )
    assert values(result.filter("contaminated"), "doc_id") == list(ngram_starts)


@pytest.mark.parametrize("max_slots, most_suspects", [(MAX_SLOTS, 45), (1, 240)])
def test_ngram_prefilter_has_no_false_negatives(spark, max_slots, most_suspects):
    items = [generate_text(seed, 4 + seed) for seed in range(40)]
    contaminated = [
        f"{generate_text(99, 30)} {' '.join(item.split()[-10:])} end" for item in items
    ]
    docs = create_docs_df(
        spark,
        list(
            enumerate(
                contaminated + [generate_text(seed, 300) for seed in range(100, 300)]
            )
        ),
    )
    prefilter = may_contain_ngram(
        create_benchmark_df(spark, [*items, None, ""]), bytes.split, 10, max_slots
    )
    candidate_ids = values(docs.filter(prefilter), "doc_id")
    assert candidate_ids[:40] == list(range(40)) and len(candidate_ids) <= most_suspects
