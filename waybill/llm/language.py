"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages, which are then scored by its spelling. The
Viterbi path over these scores, with a penalty for each language switch, splits a text into spans.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import deterministic_salt, with_fields
from waybill.llm.scripts import (
    HASH_BITS,
    SCRIPTS,
    Words,
    build_letter_table,
    extract_words,
)
from waybill.llm.tasks import (
    MEGABYTE,
    map_texts,
    sizes_to_offsets,
    broadcast_with_worker_cache,
    to_strings,
    slice_texts,
)

UNDETERMINED = "und"
# The model takes half a megabyte per language, so this bounds what is collected and broadcast.
MAX_LANGUAGES = 256
BUCKETS = 1 << HASH_BITS
TRIGRAM, SPELLING, SCRIPT = range(3)

# Scores are integers, so that tie-breaking does not depend on how texts are batched.
UNITS_PER_NAT = 16
# Interpolation weight for smoothing a language's frequencies towards the all-language average.
SMOOTHING = 0.05
# A language is a candidate for each script that accounts for at least this fraction of its words.
MIN_SCRIPT_SHARE = 0.02
# The maximum per-word penalty for a candidate language, and the penalty for a non-candidate.
MAX_WORD_NATS = 20
WRONG_SCRIPT_NATS = 1000
# Each letter appears in three trigrams and one spelling, which overcounts evidence by this factor.
OVERCOUNT_FACTOR = 4
VITERBI_BLOCK_WORDS = 2048

PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "n_letters": pa.int64(),
        "spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
        ),
    }
)


class LanguageModel(NamedTuple):
    """Per-language weights for trigram and spelling hashes, and the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 5000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of ``labelled``, ignoring rows where either is null.

    About ``texts_per_language`` distinct texts per language are sampled by hash, or all if there
    are fewer. Duplicates count once. Without any labelled text, the model has no languages.
    """
    labelled = labelled.select("lang", "text").dropna()
    text_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(sorted(text_counts.take(MAX_LANGUAGES + 1)))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; does it hold languages?"
        )

    counts = np.zeros((len(text_counts), 3, BUCKETS), np.float32)
    if text_counts:
        lang_index = F.array_position(F.lit(list(text_counts)), F.col("lang")) - 1
        fractions = F.lit(
            [texts_per_language / max(count, 1) for count in text_counts.values()]
        )
        is_sampled = deterministic_salt("text", salts=1 << 30) < fractions[
            lang_index.cast("int")
        ] * (1 << 30)
        sample = (
            labelled.filter(is_sampled)
            .select(lang_index.alias("language"), "text")
            .distinct()
        )
        table = broadcast_with_worker_cache(
            labelled.sparkSession, None, lambda _: build_letter_table()
        )
        partial_counts = sample.mapInArrow(
            partial(_tally, table), "cell long, count long"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    rates = counts / np.maximum(counts.sum(axis=2, keepdims=True), 1)
    pooled = rates[:, :SCRIPT].sum(axis=0) / max(len(text_counts), 1)
    lift = np.divide(
        rates[:, :SCRIPT], pooled, np.ones_like(rates[:, :SCRIPT]), where=pooled > 0
    )
    weights = np.rint(
        UNITS_PER_NAT * np.log((1 - SMOOTHING) * lift + SMOOTHING)
    ).astype(np.int16)
    uses_script = rates[:, SCRIPT, : len(SCRIPTS)] >= MIN_SCRIPT_SHARE
    return LanguageModel(list(text_counts), weights, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_nats: float = 40
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``n_letters`` and ``spans``, scoring each full text separately.

    A span has a ``lang``, and its ``start`` and ``end`` in code points; each language switch is
    penalised by ``switch_nats``. ``lang_pred`` is the language with the most letters, with ties
    broken by name. ``score``, from 0 to 1, is the estimated fraction of letters in that language;
    letters of a script that no language uses are never attributed to it.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Duplicate rows are each labelled, and empty input gives empty output.
    """
    penalty = round(switch_nats * UNITS_PER_NAT)
    get_model = broadcast_with_worker_cache(
        docs.sparkSession, tuple(model), _load_model
    )
    return with_fields(
        docs,
        map_texts(partial(_predict_languages, get_model, penalty), PREDICTION_TYPE),
    )


def find_viterbi_path(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the Viterbi path of a language-by-word matrix as (first word, end, language) runs.

    The best path into a cell scores its language's cumulative total plus an offset that can only
    increase, by switching from another language. A block of words therefore needs one vectorised
    pass per switch rather than one per word.
    """
    totals = scores.cumsum(axis=1)
    offsets = np.zeros_like(totals)
    for block_start in range(0, scores.shape[1] - 1, VITERBI_BLOCK_WORDS):
        block = offsets[:, block_start : block_start + VITERBI_BLOCK_WORDS + 1]
        block_totals = totals[:, block_start : block_start + block.shape[1] - 1]
        block[:, 1:] = block[:, :1]
        while True:
            switch_offsets = (
                (block[:, :-1] + block_totals).max(axis=0) - penalty - block_totals
            )
            if (switch_offsets <= block[:, 1:]).all():
                break
            np.maximum(
                block[:, 1:],
                np.maximum.accumulate(switch_offsets, axis=1),
                out=block[:, 1:],
            )

    runs, end = [], scores.shape[1]
    while end:
        language = int((offsets[:, end - 1] + totals[:, end - 1]).argmax())
        start = int(offsets[language].searchsorted(offsets[language, end - 1]))
        runs.append((start, end, language))
        end = start
    return runs[::-1]


def _load_model(fields: tuple) -> tuple[LanguageModel, np.ndarray]:
    return LanguageModel(*fields), build_letter_table()


def _tally(
    table: Callable[[], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts, keyed by flattened (language, feature type, bucket) index."""
    for batch in batches:
        for rows in slice_texts(batch["text"], MEGABYTE):
            words = extract_words(to_strings(batch["text"][rows]), table())
            base = (
                3
                * BUCKETS
                * np.repeat(batch["language"][rows], np.diff(words.text_offsets))
            )
            feature_indices = [
                np.repeat(base, words.lengths) + TRIGRAM * BUCKETS + words.trigrams,
                base + SPELLING * BUCKETS + words.spellings,
                base + SCRIPT * BUCKETS + words.scripts,
            ]
            counts = pa.array(np.concatenate(feature_indices)).value_counts()
            yield pa.record_batch(counts.flatten(), names=["cell", "count"])


def _score_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Score each language for each word, relative to that word's best candidate language."""
    is_candidate = model.uses_script.take(words.scripts, axis=1)
    word_offsets = sizes_to_offsets(words.lengths)[:-1]
    scores = np.full(is_candidate.shape, -(1 << 48))
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        weights = model.weights[language]
        score = np.add.reduceat(
            weights[TRIGRAM].take(words.trigrams), word_offsets, dtype=np.int64
        )
        score += weights[SPELLING].take(words.spellings)
        np.copyto(scores[language], score, where=is_candidate[language])
    min_scores = -UNITS_PER_NAT * np.where(
        is_candidate, MAX_WORD_NATS, WRONG_SCRIPT_NATS
    )
    return np.maximum(scores - scores.max(axis=0, initial=-(1 << 48)), min_scores)


def _predict_languages(
    loaded: Callable[[], tuple[LanguageModel, np.ndarray]],
    penalty: int,
    texts: pa.Array,
) -> Iterator[tuple]:
    model, letter_table = loaded()
    words = extract_words(to_strings(texts), letter_table)
    scores = _score_words(model, words)
    letter_counts = words.lengths * (words.scripts > 0)
    letter_cumsum = sizes_to_offsets(letter_counts)
    known_cumsum = sizes_to_offsets(
        letter_counts * model.uses_script.any(axis=0)[words.scripts]
    )
    word_ends = words.starts + words.lengths

    for text_start, text_end in pairwise(words.text_offsets.tolist()):
        n_letters = letter_cumsum[text_end] - letter_cumsum[text_start]
        if not n_letters or not model.languages:
            yield UNDETERMINED, 0.0, n_letters, []
            continue
        assigned_letters, expected_letters = np.zeros((2, len(model.languages)))
        spans = []
        for start, end, language in find_viterbi_path(
            scores[:, text_start:text_end], penalty
        ):
            start, end = text_start + start, text_start + end
            logits = scores[:, start:end].sum(axis=1) / (
                UNITS_PER_NAT * OVERCOUNT_FACTOR
            )
            odds = np.exp(logits - logits.max())
            known_letters = known_cumsum[end] - known_cumsum[start]
            assigned_letters[language] += known_letters
            expected_letters[language] += known_letters * (odds[language] / odds.sum())
            spans.append(
                (words.starts[start], word_ends[end - 1], model.languages[language])
            )
        predicted = assigned_letters.argmax()
        yield model.languages[predicted], expected_letters[
            predicted
        ] / n_letters, n_letters, spans
