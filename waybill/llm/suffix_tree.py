"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Symbols are ASCII-lowercased words, plus one end-of-text symbol per document. The root of the tree
is the add-one smoothed unigram distribution. Each deeper node is a context whose next-symbol
distribution diverges significantly from that of its suffix. The vocabulary and the contexts both
grow with the corpus, so they are kept in DataFrames.

Each node is stored as a delta from its suffix, so the prediction from the longest retained suffix
is a sum over all suffixes, and a document's score is a sum over its phrases. Frequent phrases are
broadcast and looked up map-side; rare phrases are joined against the model table. Bloom filters
drop most irrelevant phrases before each shuffle, and the rest are packed into bundles by shard ID
(the ``share`` column). Matching uses exact keys, so false positives do not affect the results.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil, log, log10
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.bundles import (
    build_bundles,
    unpack_keys,
    pack_by_shard,
    run_offsets,
    choose_shard_count,
    assign_shards,
    unpack_values,
)
from waybill.llm.frames import (
    releasing_shuffles,
    staged,
    staging,
    unique_column_name,
    with_fields,
)
from waybill.llm.phrases import (
    NOT_FOUND,
    PhraseCursor,
    encode_words,
    hash_phrases,
    lookup_indices,
    build_bloom_filter,
    generate_short_codes,
    tokenize_texts,
    hash_words,
)
from waybill.llm.tasks import (
    MEGABYTE,
    map_texts,
    broadcast_with_worker_cache,
    slice_texts,
)

SLICE_BYTES = 4 * MEGABYTE
# Target shard size for word counts and phrase lookups, in bytes of input text.
TEXT_BYTES_PER_SHARE = 16 * MEGABYTE
# Shard sizes that bound task memory for phrase counts, model entries and per-document sums.
TOKENS_PER_SHARE = 1_000_000
PHRASES_PER_SHARE = 250_000
TEXTS_PER_SHARE = 1024
# Number of sequential passes used to join the model shards with the documents. Each shard is
# shuffled once, and only one pass's shuffle files are on disk at a time.
PORTIONS = 4

# Per-document metrics that each phrase occurrence contributes to.
SUMS = {
    "n_known": np.int32,
    "n_in_context": np.int32,
    "log_counts": np.float64,
    "lift": np.float64,
}
_SUM_COLUMNS = "n_known int, n_in_context int, log_counts double, lift double"
_PACKED_SUMS = ", ".join(f"{name} binary" for name in SUMS)

RARE_BUNDLE = pa.struct(
    {"share": pa.int32(), "keys": pa.string(), "texts": pa.binary()}
)
# One field per join pass, so that column pruning lets each pass read only its own bundles.
RARE_FIELDS = [f"rare_phrases_{pass_id}" for pass_id in range(PORTIONS)]
PARTIAL_SCORE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "n_in_context": pa.int64(),
        "log_counts": pa.float64(),
        "lift": pa.float64(),
        **dict.fromkeys(RARE_FIELDS, pa.list_(RARE_BUNDLE)),
    }
)


class TreeLevel(NamedTuple):
    """Broadcast phrases of a single length, with their columns from ``SuffixTree.phrases``.

    ``edges`` holds a unique integer ID for each phrase, derived from its context's index in the
    previous level and its last symbol.
    """

    keys: pa.Array
    lifts: np.ndarray
    is_retained: np.ndarray
    is_nested: np.ndarray
    edges: np.ndarray


class BroadcastContexts(NamedTuple):
    """The broadcast part of the tree. The first level has the same order as ``symbols``."""

    symbols: pa.Array
    counts: np.ndarray
    levels: list[TreeLevel]


class SuffixTree(NamedTuple):
    """A trained model. ``phrases`` holds every word and every longer phrase that affects a score.

    Each row is keyed by ``phrase`` and has a ``length``, a ``count`` and the log10 ``lift`` that
    one occurrence adds to a score. ``is_retained`` flags phrases retained as contexts, and
    ``is_nested`` flags retained contexts that also have a shorter retained suffix.
    """

    phrases: DataFrame
    tokens: int
    distinct_tokens: int
    contexts: BroadcastContexts


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_probability: float = 1e-6,
    min_count: int = 3,
    smoothing: float = 20,
) -> SuffixTree:
    """Train a suffix tree on the full ``text`` of ``docs``, with one exact count per depth.

    Every phrase that occurs at least ``min_count`` times is included, regardless of corpus size. A
    context of up to ``max_depth`` words is retained if its count times the Kullback-Leibler
    divergence from its suffix exceeds the Bayesian information criterion penalty. Its distribution
    is smoothed with ``smoothing`` pseudo-counts from its suffix's distribution.

    ``min_probability`` does not affect results. Phrases with at least that relative frequency are
    broadcast instead of joined; there are at most ``1 / min_probability`` of each length.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces
    a tree with no contexts that assigns probability one to every token.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    with releasing_shuffles(spark), staging(spark) as stage:
        vocabulary = stage(_aggregate_word_counts(texts), "vocabulary")
        n_tokens, vocab_size = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        root_total = n_tokens + vocab_size + 1
        meets_min_count = F.col("count") >= min_count
        is_frequent = meets_min_count & (
            F.col("count") >= ceil(min_probability * n_tokens)
        )

        frequent = vocabulary.where(is_frequent).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("phrase", "ascending")])
        symbols = frequent["phrase"].combine_chunks()
        codes = generate_short_codes(frequent.num_rows)
        encode = partial(
            _encode_words, broadcast_with_worker_cache(spark, (symbols, codes), tuple)
        )
        words = stage(
            vocabulary.mapInArrow(encode, "phrase string, count long"), "words"
        )

        words = words.withColumn("lift", F.lit(0.0))
        root_columns = {
            "chance": (F.col("count") + 1) / root_total,
            "in_context": F.lit(False),
        }
        prev_level, context_levels = (
            words.where(meets_min_count).withColumns(root_columns),
            [],
        )
        n_shards = choose_shard_count(spark, n_tokens, TOKENS_PER_SHARE)
        for depth in range(1, max_depth + 1):
            shared = broadcast_with_worker_cache(
                spark, (symbols, codes, build_bloom_filter(prev_level)), tuple
            )
            phrase_counts = _aggregate_phrase_counts(
                texts, shared, depth, n_shards, min_count
            )
            edges = stage(
                _add_expected_probability(phrase_counts, prev_level, depth), "edges"
            )
            if edges.isEmpty():
                break
            contexts = stage(
                _mark_retained_contexts(
                    edges, prev_level, depth, root_total, smoothing
                ),
                "contexts",
            )
            prev_level = stage(
                _smooth_probabilities(edges, contexts, depth, smoothing), "chances"
            )
            context_levels.append(contexts)
        phrases = staged(
            _merged(
                words.where(~meets_min_count), context_levels, prev_level, is_frequent
            ),
            "phrases",
        )

    levels = _build_levels(phrases.where(is_frequent), codes, len(context_levels) + 1)
    broadcast_contexts = BroadcastContexts(
        symbols, frequent["count"].to_numpy(), levels
    )
    return SuffixTree(phrases, n_tokens, vocab_size, broadcast_contexts)


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Replace ``text`` with its log10 probability ``score`` under ``tree`` and related metrics.

    Each token is predicted from the longest retained suffix of the preceding words. ``base_score``
    uses only the root distribution. Of the ``n_tokens``, ``n_known`` were seen in training and
    ``n_in_context`` were predicted from a non-root context. Null or empty text has only the end
    token. Rows are scored independently, regardless of ID, and empty input produces empty output.
    """
    spark = docs.sparkSession
    temp_cols = [unique_column_name(docs, prefix) for prefix in ("row", "part", "rest")]
    row_col, partial_col, rare_col = temp_cols
    shards_per_pass = max(
        choose_shard_count(spark, tree.phrases.count(), PORTIONS * PHRASES_PER_SHARE),
        choose_shard_count(
            spark, _count_text_bytes(docs), PORTIONS * TEXT_BYTES_PER_SHARE
        ),
    )
    n_shards = PORTIONS * shards_per_pass
    with releasing_shuffles(spark), staging(spark) as stage:
        bloom_filter = build_bloom_filter(
            tree.phrases.where("length > 1 AND (lift != 0 OR is_retained)")
        )
        payload = (
            *tree.contexts[:2],
            list(map(tuple, tree.contexts.levels)),
            bloom_filter,
        )
        score_fn = partial(
            _score_frequent_phrases,
            broadcast_with_worker_cache(spark, payload, _build_edge_index),
            n_shards,
        )
        scored = docs.withColumn(
            partial_col, map_texts(score_fn, PARTIAL_SCORE, slice_bytes=SLICE_BYTES)
        )
        # Materialize the row IDs so that they stay stable across task retries.
        with_row_ids = scored.drop("text").withColumn(
            row_col, F.monotonically_increasing_id()
        )
        scored = staged(with_row_ids, "walks")

        entries = stage(_bundle_model_entries(tree.phrases, n_shards), "entries")
        sums = []
        for pass_id, field in enumerate(RARE_FIELDS):
            lookups = scored.select(
                F.col(row_col).alias("first_row"), F.inline(f"{partial_col}.{field}")
            )
            pass_entries = entries.where(F.col("share") % PORTIONS == pass_id)
            sums.append(
                staged(_rare_sums(lookups, pass_entries, shards_per_pass), "sums")
            )
    rare_sums = reduce(DataFrame.unionByName, sums).groupBy(F.col("row").alias(row_col))
    rare_sums = rare_sums.agg(
        F.struct(*(F.sum(name).alias(name) for name in SUMS)).alias(rare_col)
    )
    totals = {
        name: F.col(f"{partial_col}.{name}") + F.zeroifnull(f"{rare_col}.{name}")
        for name in SUMS
    }
    root_total = tree.tokens + tree.distinct_tokens + 1
    base_score = totals["log_counts"] - F.col(f"{partial_col}.n_tokens") * log10(
        root_total
    )
    scores = F.struct(
        f"{partial_col}.n_tokens",
        totals["n_known"].alias("n_known"),
        totals["n_in_context"].alias("n_in_context"),
        base_score.alias("base_score"),
        (base_score + totals["lift"]).alias("score"),
    )
    return with_fields(scored.join(rare_sums, row_col, "left"), scores).drop(*temp_cols)


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def _aggregate_word_counts(texts: DataFrame) -> DataFrame:
    n_shards = choose_shard_count(
        texts.sparkSession, _count_text_bytes(texts), TEXT_BYTES_PER_SHARE
    )
    return _aggregate_counts(texts, partial(_count_words, n_shards), min_count=1)


def _aggregate_phrase_counts(
    texts: DataFrame,
    shared: Callable[[], tuple],
    depth: int,
    shares: int,
    min_count: int,
) -> DataFrame:
    """Count the phrases of ``depth`` + 1 tokens that occur at least ``min_count`` times."""
    return _aggregate_counts(
        texts, partial(_count_phrases, shared, depth, shares), min_count
    )


def _aggregate_counts(texts: DataFrame, count: Callable, min_count: int) -> DataFrame:
    return (
        texts.mapInArrow(count, "share int, keys string, counts binary")
        .groupBy("share")
        .applyInArrow(
            lambda shard: _merge_phrase_counts(shard, min_count),
            "phrase string, count long",
        )
    )


def _bundle_model_entries(phrases: DataFrame, shares: int) -> DataFrame:
    """Bundle the model's phrases by shard, along with their contributions to ``SUMS``."""
    is_word = F.col("length") == 1
    terms = phrases.select(
        "phrase",
        is_word.cast("int").alias("n_known"),
        (F.col("is_retained") & ~F.col("is_nested")).cast("int").alias("n_in_context"),
        F.when(is_word, F.log10(F.col("count") + 1)).otherwise(0.0).alias("log_counts"),
        "lift",
    )
    partition_fn = partial(_partition_model_entries, shares)
    return terms.mapInArrow(partition_fn, f"share int, keys string, {_PACKED_SUMS}")


def _rare_sums(wanted: DataFrame, entries: DataFrame, shares: int) -> DataFrame:
    """Sum the contributions of the ``wanted`` phrases per ``row`` for one join pass.

    Each shard gets its own partition, sorted so that the model ``entries`` precede the lookups.
    """
    return (
        entries.unionByName(wanted, allowMissingColumns=True)
        .repartitionById(shares, (F.col("share") / PORTIONS).cast("int"))
        .sortWithinPartitions("share", F.asc_nulls_first("first_row"))
        .mapInArrow(_join_model_partitions, f"share long, row binary, {_PACKED_SUMS}")
        .groupBy("share")
        .applyInArrow(_merge_partial_sums, f"row long, {_SUM_COLUMNS}")
    )


def _last_words(phrase: str, n_words: int) -> Column:
    return F.substring_index(phrase, " ", -n_words)


def _first_words(phrase: str, n_words: int) -> Column:
    return F.substring_index(phrase, " ", n_words)


def _add_expected_probability(
    phrase_counts: DataFrame, prev_level: DataFrame, depth: int
) -> DataFrame:
    """Add the ``expected`` probability of each phrase's last symbol, as predicted by its suffix.

    ``is_nested`` is true if that probability comes from a retained context.
    """
    suffixes = prev_level.selectExpr("phrase AS suffix", "chance", "in_context")
    return phrase_counts.join(
        suffixes.hint("shuffle_hash"), _last_words("phrase", depth) == F.col("suffix")
    ).selectExpr("phrase", "count", "chance AS expected", "in_context AS is_nested")


def _mark_retained_contexts(
    edges: DataFrame,
    prev_level: DataFrame,
    depth: int,
    root_total: int,
    smoothing: float,
) -> DataFrame:
    """Add ``backoff`` and ``is_nested`` to the ``prev_level`` phrases retained as contexts.

    A context is retained if it passes the divergence test. Both columns are null otherwise.
    """
    count = F.col("count")
    context_count = F.col("seen")
    successor_stats = edges.groupBy(_first_words("phrase", depth).alias("phrase")).agg(
        F.count("*").alias("followers"),
        F.sum("count").alias("count"),
        F.sum("expected").alias("expected"),
        F.sum(count * F.log(count / F.col("expected"))).alias("nats"),
        F.bool_or("is_nested").alias("is_nested"),
    )
    # Successors seen fewer than min_count times are pooled for both testing and smoothing.
    rare_count = context_count - count
    rare_expected = F.greatest(1 - F.col("expected"), F.lit(sys.float_info.epsilon))
    divergence = F.col("nats") - count * F.log(context_count)
    divergence += rare_count * F.log(
        F.greatest(rare_count, F.lit(1)) / (context_count * rare_expected)
    )
    is_retained = divergence > log(root_total) / 2 * F.col("followers")
    backoff = F.log10(
        (rare_count / rare_expected + smoothing) / (context_count + smoothing)
    )
    return (
        prev_level.select("phrase", "lift", count.alias("seen"))
        .join(successor_stats.hint("shuffle_hash"), "phrase", "left")
        .select(
            "phrase",
            context_count.alias("count"),
            "lift",
            F.when(is_retained, backoff).alias("backoff"),
            F.when(is_retained, F.col("is_nested")).alias("is_nested"),
        )
    )


def _smooth_probabilities(
    edges: DataFrame, contexts: DataFrame, depth: int, smoothing: float
) -> DataFrame:
    """Compute each phrase's probability and, if its context is retained, its lift over backoff.

    ``in_context`` is true if the phrase's context or any suffix of that context is retained.
    """
    retained = contexts.where(F.isnotnull("is_nested"))
    retained = retained.selectExpr("phrase AS context", "count AS seen", "backoff")
    join_condition = _first_words("phrase", depth) == F.col("context")
    expected = F.col("expected")
    probability = (F.col("count") + smoothing * expected) / (F.col("seen") + smoothing)
    return edges.join(retained.hint("shuffle_hash"), join_condition, "left").select(
        "phrase",
        "count",
        F.coalesce(probability, expected).alias("chance"),
        (F.log10(probability / expected) - F.col("backoff")).alias("lift"),
        (F.isnotnull("context") | F.col("is_nested")).alias("in_context"),
    )


def _select_tree_nodes(level: DataFrame, length: int, is_frequent: Column) -> DataFrame:
    """Select the phrases that are frequent, have a lift or are retained as contexts.

    A retained context is always followed by a token, so its backoff weight is added to its lift.
    """
    is_retained = F.isnotnull("is_nested")
    return level.where(is_frequent | F.isnotnull("lift") | is_retained).select(
        "phrase",
        F.lit(length).alias("length"),
        "count",
        (F.zeroifnull("lift") + F.zeroifnull("backoff")).alias("lift"),
        is_retained.alias("is_retained"),
        F.coalesce("is_nested", F.lit(False)).alias("is_nested"),
    )


def _merged(
    rare_words: DataFrame,
    context_levels: list[DataFrame],
    last_level: DataFrame,
    is_frequent: Column,
) -> DataFrame:
    """Union all levels into one row per word, frequent phrase, context or context continuation."""
    null_columns = {
        "backoff": F.lit(None).cast("double"),
        "is_nested": F.lit(None).cast("boolean"),
    }
    levels = [*context_levels, last_level.withColumns(null_columns)]
    node_dfs = [
        _select_tree_nodes(level, length, is_frequent)
        for length, level in enumerate(levels, 1)
    ]
    node_dfs.append(
        _select_tree_nodes(rare_words.withColumns(null_columns), 1, is_frequent)
    )
    return reduce(DataFrame.unionByName, node_dfs)


def _build_levels(
    frequent_phrases: DataFrame, codes: pa.Array, max_length: int
) -> list[TreeLevel]:
    phrases = frequent_phrases.drop("count").toArrow()
    levels = []
    for length in range(1, max_length + 1):
        level = phrases.filter(pc.field("length") == length)
        keys = level["phrase"].combine_chunks()
        if length == 1:
            level, edges = level.take(lookup_indices(codes, keys)), np.arange(
                len(codes)
            )
        else:
            key_parts = pc.split_pattern(keys, " ", max_splits=1, reverse=True)
            context_indices = lookup_indices(
                pc.list_element(key_parts, 0), levels[-1].keys
            )
            edges = _encode_edge_ids(
                context_indices,
                lookup_indices(pc.list_element(key_parts, 1), codes),
                len(codes),
            )
        columns = (
            level[name].to_numpy() for name in ("lift", "is_retained", "is_nested")
        )
        levels.append(TreeLevel(level["phrase"].combine_chunks(), *columns, edges))
    return levels


def _encode_edge_ids(
    context_indices: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> np.ndarray:
    return context_indices.astype(np.int64) * n_symbols + symbols


def _count_words(
    shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_texts(batch["text"], SLICE_BYTES):
            tokens, _ = tokenize_texts(batch["text"][rows])
            words, counts = tokens.value_counts().flatten()
            counts = counts.to_numpy().astype(np.int32)
            yield build_bundles(
                assign_shards(hash_words(words), shares), words, counts=counts
            )


def _encode_words(
    shared: Callable[[], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = encode_words(batch["phrase"], *shared())
        yield pa.record_batch({"phrase": keys, "count": batch["count"]})


def _count_phrases(
    shared: Callable[[], tuple],
    depth: int,
    shares: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the phrases whose ``depth``-word prefix and suffix both pass the Bloom filter."""
    symbols, codes, bloom_filter = shared()
    for batch in batches:
        for rows in slice_texts(batch["text"], SLICE_BYTES):
            cursor = PhraseCursor(batch["text"][rows], symbols, codes)
            for _ in range(depth - 1):
                cursor.lengthen()
            is_candidate = cursor.passes(bloom_filter)
            positions = np.flatnonzero(
                is_candidate & np.roll(is_candidate, 1) & (cursor.words_before >= depth)
            )
            cursor.lengthen()
            positions, counts = cursor.tally(positions)
            yield build_bundles(
                assign_shards(cursor.hashes[positions], shares),
                cursor.keys(positions),
                counts=counts,
            )


def _merge_phrase_counts(bundles: pa.Table, min_count: int) -> pa.Table:
    phrases = unpack_keys(bundles).dictionary_encode()
    counts = unpack_values(bundles, "counts", np.int32)
    counts = np.bincount(phrases.indices.to_numpy(), counts).astype(np.int64)
    return pa.table({"phrase": phrases.dictionary, "count": counts}).filter(
        counts >= min_count
    )


def _build_edge_index(head: tuple) -> tuple:
    """Rebuild the broadcast part of the tree and add a hash index over each level's edge IDs."""
    symbols, counts, levels, bloom_filter = head
    levels = [TreeLevel(*level) for level in levels]
    return (
        symbols,
        counts,
        levels,
        [pd.Index(level.edges) for level in levels],
        bloom_filter,
    )


def _score_frequent_phrases(
    shared: Callable[[], tuple], shares: int, texts: pa.Array
) -> pa.Array:
    """Compute each text's partial score from frequent phrases and collect rare phrases to look up.

    The first row holds the rare phrases for the whole batch, each tagged with the index of its
    source text in ``texts``.
    """
    symbols, counts, levels, edge_indexes, bloom_filter = shared()
    cursor = PhraseCursor(texts, symbols, levels[0].keys)
    sum_by_text = partial(np.bincount, minlength=len(texts))
    lift = np.zeros(len(texts))
    n_in_context = np.zeros(len(texts), np.int64)
    rare_keys = []
    rare_shards = []
    rare_text_indices = []
    node_ids, is_candidate = cursor.symbols, True
    for depth, level in enumerate(levels):
        if depth:
            cursor.lengthen()
            is_candidate = cursor.passes(bloom_filter)
            # A phrase can only be frequent if both its prefix and its suffix are frequent.
            is_frequent = node_ids != NOT_FOUND
            positions = np.flatnonzero(
                is_frequent & np.roll(is_frequent, 1) & (cursor.words_before >= depth)
            )
            edges = _encode_edge_ids(
                node_ids[positions - 1], cursor.symbols[positions], len(symbols)
            )
            node_ids = np.full_like(node_ids, NOT_FOUND)
            node_ids[positions] = edge_indexes[depth].get_indexer(edges)
        rare_positions = np.flatnonzero((node_ids == NOT_FOUND) & is_candidate)
        rare_keys.append(cursor.keys(rare_positions))
        rare_shards.append(assign_shards(cursor.hashes[rare_positions], shares))
        rare_text_indices.append(cursor.texts[rare_positions].astype(np.int32))
        positions = np.flatnonzero(node_ids != NOT_FOUND)
        text_indices = cursor.texts[positions]
        matches = node_ids[positions].astype(np.intp)
        if not depth:
            n_known = sum_by_text(text_indices)
            log_counts = sum_by_text(text_indices, np.log10(counts + 1)[matches])
        lift += sum_by_text(text_indices, level.lifts[matches])
        n_in_context += sum_by_text(
            text_indices[(level.is_retained & ~level.is_nested)[matches]]
        )

    keys = pa.concat_arrays(rare_keys)
    text_indices = np.concatenate(rare_text_indices)
    rare_bundles = build_bundles(
        np.concatenate(rare_shards), keys, texts=text_indices
    ).to_struct_array()
    pass_ids = rare_bundles.field("share").to_numpy() % PORTIONS
    bundles_by_pass = (
        rare_bundles.filter(pass_ids == pass_id) for pass_id in range(PORTIONS)
    )
    fields = [
        np.diff(cursor.offsets),
        n_known,
        n_in_context,
        log_counts.astype(np.float64),
        lift,
        *(
            pa.ListArray.from_arrays([0] + [len(bundles)] * len(texts), bundles)
            for bundles in bundles_by_pass
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(PARTIAL_SCORE))


def _partition_model_entries(
    shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["phrase"]
        terms = {name: batch[name].to_numpy() for name in SUMS}
        yield build_bundles(assign_shards(hash_phrases(keys), shares), keys, **terms)


def _join_model_partitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join streamed phrase lookups against the model, buffering one model shard at a time."""
    current_shard, entries = None, []
    for batch in batches:
        shard_ids = batch["share"].to_numpy()
        is_entry = batch["first_row"].is_null().to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_offsets(shard_ids, is_entry)):
            if shard_ids[start] != current_shard:
                current_shard, entries = shard_ids[start], []
            bundles = pa.Table.from_batches([batch[start:end]])
            if is_entry[start]:
                entries.append(bundles)
            elif entries:
                for rows in slice_texts(batch["keys"][start:end], SLICE_BYTES):
                    yield _aggregate_matches(bundles[rows], pa.concat_tables(entries))


def _aggregate_matches(wanted: pa.Table, entries: pa.Table) -> pa.RecordBatch:
    matches = lookup_indices(unpack_keys(wanted), unpack_keys(entries))
    sizes = pc.binary_length(wanted["texts"]).to_numpy() // np.dtype(np.int32).itemsize
    rows = np.repeat(wanted["first_row"].to_numpy(), sizes) + unpack_values(
        wanted, "texts", np.int32
    )
    rows, matches = rows[matches != NOT_FOUND], matches[matches != NOT_FOUND]
    terms = {
        name: unpack_values(entries, name, dtype).take(matches)
        for name, dtype in SUMS.items()
    }
    sums = _sum_by_row(rows, terms)
    return pack_by_shard(sums["row"] // TEXTS_PER_SHARE, **sums)


def _merge_partial_sums(bundles: pa.Table) -> pa.Table:
    terms = {name: unpack_values(bundles, name, dtype) for name, dtype in SUMS.items()}
    return pa.table(_sum_by_row(unpack_values(bundles, "row", np.int64), terms))


def _sum_by_row(
    rows: np.ndarray, terms: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    rows, group_ids = np.unique(rows, return_inverse=True)
    sums = {
        name: np.bincount(group_ids, values).astype(values.dtype)
        for name, values in terms.items()
    }
    return {"row": rows, **sums}
