"""Test the suffix tree against a recursive reference model and as a probability distribution."""

import random
import zlib
from collections import Counter
from math import log, log10
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan, records, values
from tests.llm.corpora import (
    by_id,
    create_docs_df,
    write_corpus,
    lower,
    make_edge_case_corpus,
    split_words,
)
from waybill.llm import suffix_tree
from waybill.llm.bundles import unpack_keys
from waybill.llm.frames import staged
from waybill.llm.phrases import PhraseCursor, generate_short_codes
from waybill.llm.queries import language_model_scores
from waybill.llm.suffix_tree import score_documents, train_suffix_tree
from waybill.llm.tasks import map_texts

END_TOKEN = None


def generate_context_dependent_text(seed: int) -> str:
    """Generate text in which the word after "of" depends on the word before it."""
    rng = random.Random(seed)
    phrases = [
        "cup of tea",
        "bag of rice",
        "red",
        "Blue",
        "green",
        f"rare{rng.randrange(300)}",
    ]
    return " ".join(rng.choices(phrases, [9, 9, 9, 9, 9, 1], k=rng.randint(0, 60)))


def train_reference_model(texts: list[str | None]):
    """Train with default settings; return P(token | context), n-gram counts and the token count."""
    counts, next_token_counts = Counter(), {}
    for tokens in ([*split_words(lower(text)), END_TOKEN] for text in texts):
        for size in range(1, 5):
            counts.update(zip(*(tokens[offset:] for offset in range(size))))
    unigram_counts = [count for phrase, count in counts.items() if len(phrase) == 1]
    total = sum(unigram_counts) + len(unigram_counts) + 1
    for phrase, count in counts.items():
        if count >= 3:
            next_token_counts.setdefault(phrase[:-1], {})[phrase[-1]] = count

    def token_prob(context: tuple, token: str | None) -> float:
        if not context:
            return (counts[(token,)] + 1) / total
        backoff_prob = token_prob(context[1:], token)
        observed = next_token_counts.get(context)
        if not observed:
            return backoff_prob
        context_count = counts[context]
        expected = {word: token_prob(context[1:], word) for word in observed}
        residual_count = context_count - sum(observed.values())
        residual_prob = 1 - sum(expected.values())
        cells = [(observed[word], expected[word]) for word in observed] + [
            (residual_count, residual_prob)
        ]
        if (
            sum(n * log(n / context_count / prob) for n, prob in cells if n)
            <= len(observed) * log(total) / 2
        ):
            return backoff_prob
        return (
            observed.get(token, residual_count * backoff_prob / residual_prob)
            + 20 * backoff_prob
        ) / (context_count + 20)

    return token_prob, counts, sum(unigram_counts)


def test_scores_match_reference_model(spark, tmp_path):
    docs = [doc for doc in make_edge_case_corpus() if len(split_words(doc[1])) < 100]
    docs += [
        (seed, generate_context_dependent_text(seed)) for seed in range(1000, 1060)
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    token_prob, counts, n_train_tokens = train_reference_model(
        [text for doc_id, text in docs if not held_out[doc_id]]
    )
    actual = by_id(language_model_scores(spark, write_corpus(tmp_path, docs)))
    assert len(actual) == len(docs)
    for doc_id, text in docs:
        tokens = (*split_words(lower(text)), END_TOKEN)
        row = actual[doc_id]
        assert (row["held_out"], row["train_tokens"]) == (
            held_out[doc_id],
            n_train_tokens,
        )
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum((token,) in counts for token in tokens)
        assert row["base_score"] == pytest.approx(
            sum(log10(token_prob((), t)) for t in tokens)
        )
        probs = [
            token_prob(tokens[max(i - 3, 0) : i], token)
            for i, token in enumerate(tokens)
        ]
        assert row["score"] == pytest.approx(sum(map(log10, probs)))


def test_uses_longest_context_and_probabilities_sum_to_one(spark):
    texts = [generate_context_dependent_text(seed) for seed in range(200)]
    tree = train_suffix_tree(create_docs_df(spark, list(enumerate(texts))))
    symbols = tree.contexts.symbols.to_pylist()
    assert tree.contexts.levels[0].is_retained[symbols.index("of")]

    eval_texts = ["cup of tea", "cup of rice", "bag of rice", "bag of tea"]
    scores = values(
        score_documents(create_docs_df(spark, [*enumerate(eval_texts)]), tree),
        "score",
        by="doc_id",
    )
    assert scores[0] > scores[1] + 1.5 and scores[2] > scores[3] + 1.5

    token_prob, counts, _ = train_reference_model(texts)
    tokens = [phrase[0] for phrase in counts if len(phrase) == 1] + ["unseen"]
    for context in [(), ("of",), ("red", "cup", "of"), ("unseen",)]:
        assert sum(token_prob(context, token) for token in tokens) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores_df = language_model_scores(spark, medium_dir).filter("held_out")
    base_score, model_score = scores_df.groupBy().sum("base_score", "score").first()
    assert base_score < model_score < 0


@pytest.mark.parametrize("min_probability, slots", [(0.01, 1 << 22), (1, 1)])
def test_scores_include_contexts_too_rare_to_broadcast(
    spark, monkeypatch, min_probability, slots
):
    monkeypatch.setattr("waybill.llm.phrases.MAX_SLOTS", slots)
    texts = [generate_context_dependent_text(seed) for seed in range(100)] + [
        "hong kong"
    ] * 5
    texts += ["one way to go", "no way to know"] * 30
    docs = create_docs_df(spark, list(enumerate(texts)))
    eval_texts = ["hong", "cup of", "unseen", "hong unseen", "no way to go", *texts]
    tree = train_suffix_tree(docs, min_probability=min_probability)
    assert "hong" not in tree.contexts.symbols.to_pylist()

    actual = by_id(
        score_documents(create_docs_df(spark, list(enumerate(eval_texts))), tree)
    )
    token_prob, _, _ = train_reference_model(texts)
    for doc_id, text in enumerate(eval_texts):
        tokens = (*split_words(lower(text)), END_TOKEN)
        probs = [
            token_prob(tokens[max(i - 3, 0) : i], token)
            for i, token in enumerate(tokens)
        ]
        assert actual[doc_id]["score"] == pytest.approx(sum(map(log10, probs)))
    assert [actual[doc_id]["n_in_context"] for doc_id in range(5)] == [1, 2, 0, 1, 4]


def test_small_partitions_and_batches_preserve_scores_and_leave_no_temp_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("waybill.llm.suffix_tree.TOKENS_PER_SHARE", 300)
    monkeypatch.setattr("waybill.llm.suffix_tree.PHRASES_PER_SHARE", 5)
    monkeypatch.setattr("waybill.llm.suffix_tree.SLICE_BYTES", 1000)
    monkeypatch.setattr("waybill.session.shared_folder", lambda _: str(tmp_path))
    texts = [generate_context_dependent_text(seed) for seed in range(100)] + ["", None]
    docs = create_docs_df(spark, list(enumerate(texts))).repartition(6, "doc_id")
    actual = by_id(score_documents(docs, train_suffix_tree(docs, min_probability=1)))

    token_prob, _, _ = train_reference_model(texts)
    for doc_id, text in enumerate(texts):
        tokens = (*split_words(lower(text)), END_TOKEN)
        probs = [
            token_prob(tokens[max(i - 3, 0) : i], token)
            for i, token in enumerate(tokens)
        ]
        assert actual[doc_id]["score"] == pytest.approx(sum(map(log10, probs)))
        assert actual[doc_id]["n_known"] == len(tokens)
    remaining_tables = {
        table.name.partition("-")[0] for table in (tmp_path / "waybill").iterdir()
    }
    assert remaining_tables == {"phrases", "walks", "sums"}


def test_each_model_phrase_is_shuffled_only_once(spark, monkeypatch):
    shuffled_phrases = []
    original_rare_sums = suffix_tree._rare_sums

    def capture_entries(requests, entries, *args):
        shuffled_phrases.extend(unpack_keys(entries.toArrow()).to_pylist())
        return original_rare_sums(requests, entries, *args)

    monkeypatch.setattr(suffix_tree, "_rare_sums", capture_entries)
    docs = create_docs_df(
        spark, [(seed, generate_context_dependent_text(seed)) for seed in range(50)]
    )
    tree = train_suffix_tree(docs, max_depth=1, min_probability=1)
    score_documents(docs, tree)
    assert sorted(shuffled_phrases) == values(tree.phrases, "phrase")


def test_model_levels_are_combined_without_shuffle(spark, monkeypatch):
    plans = {}

    def capture_plan(df, job):
        plans[job] = get_physical_plan(df)
        return staged(df, job)

    monkeypatch.setattr(suffix_tree, "staged", capture_plan)
    train_suffix_tree(
        create_docs_df(
            spark, [(seed, generate_context_dependent_text(seed)) for seed in range(50)]
        )
    )
    assert "Exchange" not in plans["phrases"]


def test_counts_nested_contexts_once_and_scores_edge_case_rows_independently(spark):
    # "to" and "one way to" are retained; the intermediate "way to" adds no information.
    texts = ["one way to go", "no way to know"] * 60 + [
        f"way to place{n}" for n in range(30)
    ]
    texts += [None, "", " \n", "unseen", "to", None]
    ids = [None, 1, 1] * (len(texts) // 3)
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    tree = train_suffix_tree(docs, min_probability=1)
    is_nested = dict(values(tree.phrases.filter("is_retained"), "phrase", "is_nested"))
    assert [is_nested.get(key) for key in ("to", "way to", "one way to")] == [
        False,
        None,
        True,
    ]

    rows = records(score_documents(docs.selectExpr("*", "text AS original"), tree))
    assert Counter((row["doc_id"], row["original"]) for row in rows) == Counter(
        zip(ids, texts)
    )
    token_prob, _, _ = train_reference_model(texts)
    for row in rows:
        tokens = (*split_words(lower(row["original"])), END_TOKEN)
        probs = [
            token_prob(tokens[max(i - 3, 0) : i], token)
            for i, token in enumerate(tokens)
        ]
        assert row["score"] == pytest.approx(sum(map(log10, probs)))
        assert row["n_in_context"] == sum(
            p != token_prob((), t) for p, t in zip(probs, tokens)
        )


def test_phrases_with_colliding_hashes_are_counted_separately():
    cursor = PhraseCursor(
        pa.array(["a b a b b b a"]), pa.array([], pa.string()), generate_short_codes(0)
    )
    cursor.lengthen()
    cursor.hashes = np.zeros_like(cursor.hashes)
    positions, counts = cursor.tally(np.arange(1, 8))
    totals = Counter(np.repeat(cursor.keys(positions).to_pylist(), counts).tolist())
    assert totals == {"a b": 2, "b a": 2, "b b": 2, "a ": 1}


def test_frequent_phrases_are_scored_without_materialising_keys(spark, monkeypatch):
    texts = ["one way to go", "no way to know"] * 30
    docs = create_docs_df(spark, list(enumerate(texts)))
    map_texts_spy = Mock(wraps=map_texts)
    monkeypatch.setattr("waybill.llm.suffix_tree.map_texts", map_texts_spy)
    actual = by_id(score_documents(docs, train_suffix_tree(docs)))

    materialised = []
    original_keys = PhraseCursor.keys
    monkeypatch.setattr(
        PhraseCursor,
        "keys",
        lambda self, positions: materialised.extend(positions)
        or original_keys(self, positions),
    )
    score_batch = map_texts_spy.call_args.args[0]
    lifts = score_batch(pa.array(texts)).field("lift").to_pylist()
    assert not materialised
    assert min(lifts) > 0
    assert lifts == pytest.approx(
        [actual[n]["score"] - actual[n]["base_score"] for n in range(60)]
    )
