"""Document quality rules applied as a short-circuit cascade, using only built-in Spark functions.

Each document is evaluated by a single CASE expression that stops at the first rule to reject it.
Rules are ordered by rejections per unit of time on a sample, so most low-quality documents never
reach the expensive rules. Rows are evaluated independently, with no shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import let, text_or_empty, unique_column_name
from waybill.llm.lexicon import extract_terms

PHRASE_WORDS = 3

# English insults. Some also have harmless uses, so documents are rejected on density alone.
INSULTS = (
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)
INSULT_PATTERN = rf"(?i)\b(?:{'|'.join(INSULTS)})s?\b"


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicated ``key``. Sorting ``items`` must order them by ``key``."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a phrase that occurs more than once."""

    def phrase_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*phrase_at(start)).cast("long"), 32).bitwiseOR(start)

    def build_phrase_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *phrase_at(start)).alias("text"), start.alias("start")
        )

    # Integers sort faster than strings, so only compare the text of phrases with equal hashes.
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS), pack_hash_and_start
    )
    candidates = F.transform(
        _filter_duplicated_items(hashed, lambda packed: F.shiftright(packed, 32)),
        lambda packed: build_phrase_struct(packed.bitwiseAND(0xFFFFFFFF).cast("int")),
    )
    covered_indices = F.transform(
        _filter_duplicated_items(candidates, lambda candidate: candidate["text"]),
        lambda phrase: F.sequence(phrase["start"], phrase["start"] + PHRASE_WORDS - 1),
    )
    count = F.size(F.array_distinct(F.flatten(covered_indices)))
    return F.when(F.size(words) > PHRASE_WORDS, count).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_characters(text: Column, char_class: str) -> Column:
    return F.regexp_count(text, F.lit(char_class))


# Metrics available to rules, each computed from a document's text and words.
QUALITY_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_digits": lambda text, words: _count_characters(text, r"\d"),
    "n_lines": lambda text, words: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: let(words, _count_repeated_phrase_words),
    "n_insults": lambda text, words: F.regexp_count(text, F.lit(INSULT_PATTERN)),
}


class QualityRule(NamedTuple):
    """A named rejection rule. ``rejects`` receives ``text`` and the ``QUALITY_METRICS`` by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def make_term_rule(
    name: str, terms: Sequence[str], words_per_hit: int = 200
) -> QualityRule:
    """Build a rule that rejects texts with a high density of ``terms``.

    Terms must be lowercase, like those from ``learn_terms``. One incidental match is allowed, plus
    one more for every ``words_per_hit`` words.
    """

    def rejects(doc: Mapping[str, Column]) -> Column:
        hits = F.filter(extract_terms(doc["text"]), lambda term: term.isin(*terms))
        return F.size(hits) > 1 + doc["n_words"] / words_per_hit

    return QualityRule(name, rejects if terms else lambda doc: F.lit(False))


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    QualityRule(
        "odd_word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 15 * doc["n_words"]),
    ),
    QualityRule("many_symbols", lambda doc: 4 * doc["n_symbols"] > doc["n_words"]),
    QualityRule(
        "mostly_capitals", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]
    ),
    QualityRule("mostly_digits", lambda doc: 2 * doc["n_digits"] > doc["word_chars"]),
    QualityRule(
        "abusive",
        lambda doc: 200 * doc["n_insults"] > F.greatest(doc["n_words"], F.lit(200)),
    ),
)


class RuleProfile(NamedTuple):
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: QualityRule
    selectivity: float
    nanoseconds: float

    @property
    def rejections_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule on a uniform sample of about ``sample_rows`` rows.

    Profiles are sorted by rejections per unit of time, highest first. Metrics in ``report`` are
    computed for every document anyway, so they do not count towards a rule's cost. Rejection counts
    are smoothed by adding 0.5, so rules that rejected nothing are still ordered by cost.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    sample, metrics = _add_metrics(sample, report, "words")
    trials = F.array(*(_time_rule(rule.rejects(metrics)) for rule in rules))
    stats_df = (
        sample.select(trials.alias("trials"))
        .select(F.posexplode("trials").alias("rule", "trial"))
        .groupBy("rule")
        .agg(
            (F.count_if("trial.rejected") + 0.5) / (F.count("*") + 1),
            F.avg("trial.nanoseconds"),
        )
    )
    rule_stats = {rule_idx: stats for rule_idx, *stats in stats_df.collect()}
    profiles = [
        RuleProfile(rule, *rule_stats.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejections_per_cost)


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order to a batch or streaming DataFrame. See ``judge``."""
    words_col = unique_column_name(docs, "words")
    docs, metrics = _add_metrics(docs, report, words_col)
    first_failed = F.when(F.lit(False), "")
    for rule in rules:
        first_failed = first_failed.when(rule.rejects(metrics), rule.name)
    evaluated_df = docs.withColumn("rejected_by", first_failed).drop(words_col)
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def judge(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Apply quality rules, adding ``kept``, ``rejected_by`` and the metrics named in ``report``.

    The sample only determines rule order, which never affects ``kept``. It can affect
    ``rejected_by``, which names the first failing rule; use ``apply_cascade`` for a fixed order.
    Words are delimited by ASCII whitespace, and null text has no words. A rule that evaluates to
    null passes. Duplicate rows are evaluated independently, and empty input gives empty output.
    """
    cascade = [
        profile.rule for profile in profile_rules(docs, rules, report, sample_rows)
    ]
    return apply_cascade(docs, cascade, report)


def _add_metrics(
    docs: DataFrame, report: Sequence[str], words: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Add the ``words`` column and the ``report`` metrics. Other metrics stay lazy expressions."""
    text = text_or_empty()
    metrics = {
        name: fn(text, F.col(words)).cast("long")
        for name, fn in QUALITY_METRICS.items()
    }
    docs = docs.withColumn(words, F.regexp_extract_all(text, F.lit(r"\S+"), 0))
    docs = docs.withColumns({name: metrics[name] for name in report})
    return docs, {"text": text, **metrics, **{name: F.col(name) for name in report}}


def _time_rule(is_rejected: Column) -> Column:
    """Return a struct of the rule's result and its evaluation time on the executor."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    return let(
        nano_time(),
        lambda t0: F.struct(
            is_rejected.alias("rejected"), (nano_time() - t0).alias("nanoseconds")
        ),
    )
