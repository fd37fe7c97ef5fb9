"""Tests for Viterbi decoding against a naive reference, and predictions against held-out labels."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    create_docs_df,
    write_corpus,
    generate_text,
    read_table_rows,
)
from waybill.llm.language import (
    find_viterbi_path,
    identify_languages,
    train_language_model,
)
from waybill.llm.queries import language_predictions


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 10
    docs = [
        (seed, generate_text(seed, 200, language))
        for seed, language in enumerate(languages)
    ]
    return train_language_model(create_docs_df(spark, docs, lang=languages))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "words, penalty", [(1, 5), (2, 0), (40, 3), (40, 500), (4500, 12)]
)
def test_viterbi_path_score_matches_reference_recurrence(words, penalty):
    scores = np.random.default_rng(words).integers(-9, 1, (3, words))
    best_scores = scores[:, 0]
    for word_scores in scores.T[1:]:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    runs = find_viterbi_path(scores, penalty)
    assert (runs[0][0], runs[-1][1]) == (0, words)
    assert all(
        prev[1] == curr[0] and prev[2] != curr[2] for prev, curr in pairwise(runs)
    )
    path_score = sum(scores[language, start:end].sum() for start, end, language in runs)
    assert path_score - penalty * (len(runs) - 1) == best_scores.max()


def test_mixed_text_is_split_into_spans(spark, model):
    parts = [("de", 30), ("es", 60), ("ru", 1), ("en", 20)]
    parts = [
        (language, generate_text(77, num_words, language))
        for language, num_words in parts
    ]
    text = "😀 " + ". ".join(part for _, part in parts)
    loanword_text = (
        f"{generate_text(5, 30)} {generate_text(5, 1, 'de')} {generate_text(6, 30)}"
    )
    result = by_id(
        identify_languages(
            create_docs_df(spark, [(1, text), (2, loanword_text)]), model
        )
    )
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in result[1]["spans"]
    ] == parts
    assert result[1]["lang_pred"] == "es" and 0.4 < result[1]["score"] < 0.6
    assert [span["lang"] for span in result[2]["spans"]] == ["en"] and result[2][
        "score"
    ] > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "жюфц", "ελληνικά λόγια"]
    result = identify_languages(create_docs_df(spark, list(enumerate(texts))), model)
    predictions = dict(zip(texts, values(result, "lang_pred", "score", by="doc_id")))
    for text, (language, score) in predictions.items():
        assert (
            language in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else language == "und"
        )
        assert 0 <= score <= 1
    assert predictions["жюфц"] == ("ru", 1)
    assert predictions["ελληνικά λόγια"][1] == 0


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    predictions = by_id(language_predictions(spark, medium_dir))
    docs = read_table_rows(medium_dir)
    assert all(
        predictions[doc["doc_id"]]["held_out"] == is_held_out(doc["doc_id"])
        for doc in docs
    )
    held_out = [doc for doc in docs if is_held_out(doc["doc_id"])]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


def test_training_excludes_held_out_and_null_labels(spark, tmp_path):
    docs = [
        (n, generate_text(n, 50, "ru" if is_held_out(n) else "en")) for n in range(30)
    ]
    labels = ["ru" if is_held_out(n) else "en" if n % 2 else None for n in range(30)]
    predictions = language_predictions(spark, write_corpus(tmp_path, docs, lang=labels))
    assert values(predictions, "lang_pred") == ["en"] * 30
