"""Benchmark decontamination with one Aho-Corasick automaton over all test items.

Items and documents are both normalised to words separated by single spaces. The automaton contains
every word n-gram of every item, so each document is scanned once regardless of the number of items,
with no shuffle. If the benchmark is too large for one automaton, a prefilter selects the documents
that may contain an n-gram, and only those candidates are scanned by multiple automata.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import let, deterministic_salt, unique_column_name, with_fields
from waybill.llm.tasks import (
    MEGABYTE,
    map_texts,
    broadcast_with_worker_cache,
    to_utf8_bytes,
)
from waybill.llm.window_screen import may_contain_ngram
from waybill.session import checkpoint_dataframe

SPACE = ord(" ")
# Lower-cases A-Z and replaces every non-alphanumeric ASCII character with a space.
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in ascii_letters + digits else SPACE
    for byte in range(256)
).lower()
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Items are split into passages of this many n-grams, so that a long item can be sharded too.
PASSAGE_WINDOWS = 500

SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "end", "first_word", "last_word")}
)
HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = MEGABYTE // 2,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to ``docs``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and its answer.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An
    n-gram is ``window_words`` consecutive words of a field, or the whole field if it is shorter.
    ``n_hit`` counts the document's words covered by a matching n-gram. ``item_ids`` are sorted as
    strings. Overlapping matches form one span, from ``start`` to ``end`` in code points of the
    original text.

    Null texts have no words, and a null item id is reported as the empty string. Duplicate rows are
    each scanned, duplicate items count once, and an empty benchmark matches nothing.

    An automaton uses about 300 times the size of its items in memory in each Python worker. A
    benchmark over ``automaton_bytes`` is split into shards of about that size, with the same
    result. The corpus is then read twice regardless of the shard count, and only the candidate
    documents are scanned again for each shard.
    """
    passages = _split_into_passages(benchmark, fields, window_words)
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 1
    num_shards = -(-total_bytes // automaton_bytes)
    hits_col = unique_column_name(docs, "hits")

    def find_hits(shard: DataFrame) -> Column:
        items = [(item_id, bytes(text)) for item_id, text in shard.collect()]
        automaton = broadcast_with_worker_cache(
            docs.sparkSession, items, partial(_build_automaton, window_words)
        )
        return map_texts(partial(_scan, automaton), HITS_TYPE)

    if num_shards == 1:
        return _summarise_hits(docs.withColumn(hits_col, find_hits(passages)), hits_col)

    passages = checkpoint_dataframe(passages)
    is_candidate = may_contain_ngram(passages, _split_normalised_words, window_words)
    no_hits = find_hits(passages.limit(0))
    candidates = docs.filter(is_candidate).withColumn(hits_col, no_hits)
    for shard_id in range(num_shards):
        shard_hits = find_hits(
            passages.filter(
                deterministic_salt("item_id", "text", salts=num_shards) == shard_id
            )
        )
        merged_hits = let(shard_hits, partial(_merged, F.col(hits_col)))
        # Checkpoint between passes so that a worker never holds two automata at once.
        candidates = checkpoint_dataframe(candidates).withColumn(hits_col, merged_hits)
    return _summarise_hits(
        docs.filter(~is_candidate).withColumn(hits_col, no_hits).union(candidates),
        hits_col,
    )


def _split_into_passages(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Split items into distinct (``item_id``, ``text``) passages, overlapped to lose no n-gram."""
    texts = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.explode(F.array(*(F.col(field).cast("string") for field in fields))).alias(
            "text"
        ),
    )

    def chunk_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - window_words + 1, F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), last_start, F.lit(PASSAGE_WINDOWS)),
            lambda pos: F.array_join(
                F.slice(words, pos, PASSAGE_WINDOWS + window_words - 1), " "
            ),
        )

    chunks = let(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), chunk_words)
    passages = texts.dropna().withColumn("text", F.explode(chunks))
    return passages.withColumn("text", F.col("text").cast("binary")).distinct()


def _merged(hits: Column, more: Column) -> Column:
    return F.struct(
        hits["n_words"].alias("n_words"),
        F.array_union(hits["item_ids"], more["item_ids"]).alias("item_ids"),
        _merge_overlapping_spans(F.concat(hits["spans"], more["spans"])).alias("spans"),
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans by sorting starts and ends independently and splitting at gaps."""

    def merge_sorted(bounds: Column) -> Column:
        def is_gap_after(index: Column) -> Column:
            overlaps = (
                F.get(bounds, index + 1)["first_word"]
                <= F.get(bounds, index)["last_word"]
            )
            return ~overlaps.eqNullSafe(True)

        return F.zip_with(
            F.filter(bounds, lambda _, index: is_gap_after(index - 1)),
            F.filter(bounds, lambda _, index: is_gap_after(index)),
            lambda first, last: first.withField("end", last["end"]).withField(
                "last_word", last["last_word"]
            ),
        )

    return let(
        F.arrays_zip(
            *(F.sort_array(spans[field]).alias(field) for field in SPAN_TYPE.names)
        ),
        merge_sorted,
    )


def _summarise_hits(docs: DataFrame, hits_col: str) -> DataFrame:
    """Replace ``hits_col`` with the output columns. Its spans must be sorted and disjoint."""
    hits = F.col(hits_col)
    n_hit = F.aggregate(
        hits["spans"],
        F.lit(0).cast("long"),
        lambda total, span: total + span["last_word"] - span["first_word"] + 1,
    )
    summary = F.struct(
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(hits["item_ids"]).alias("item_ids"),
        hits["spans"].alias("spans"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )
    return with_fields(docs, summary).drop(hits_col)


def _split_normalised_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALISATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join ``words``, one character per byte. Space padding restricts matches to whole words."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(window_words: int, items: list[tuple[str, bytes]]) -> Automaton:
    """Build an automaton mapping each n-gram to its word count and the items that contain it."""
    automaton = Automaton()
    for item_id, text in items:
        words = _split_normalised_words(text)
        ngram_size = min(window_words, len(words))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram = _to_search_string(words[start : start + ngram_size])
            if ngram not in automaton:
                automaton.add_word(ngram, (ngram_size, set()))
            automaton.get(ngram)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def _scan(automaton: Callable[[], Automaton], texts: pa.Array) -> Iterator[tuple]:
    matcher = automaton()
    for text in to_utf8_bytes(texts):
        normalised = text.translate(NORMALISATION_TABLE)
        words = normalised.split()
        search_text = _to_search_string(words)
        item_ids = set()
        spans = []
        last_word = -1
        offset = 1
        for end, (ngram_size, matched_ids) in (
            matcher.iter(search_text) if len(matcher) else ()
        ):
            item_ids |= matched_ids
            last_word += search_text.count(" ", offset, end + 1)
            offset = end + 1
            first_word = last_word - ngram_size + 1
            while spans and spans[-1][1] >= first_word:
                first_word = min(first_word, spans.pop()[0])
            spans.append((first_word, last_word))
        yield len(words), list(item_ids), (
            _to_original_spans(normalised, spans) if spans else []
        )


def _to_original_spans(
    normalised: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple]:
    """Convert word spans to code point spans. Relies on normalisation preserving byte offsets."""
    data = np.frombuffer(normalised, np.uint8)
    leading_bytes = data[data & 0xC0 != 0x80]
    bounds = np.flatnonzero(
        np.diff(leading_bytes != SPACE, prepend=False, append=False)
    )
    return [
        (bounds[2 * first], bounds[2 * last + 1], first, last)
        for first, last in word_spans
    ]
