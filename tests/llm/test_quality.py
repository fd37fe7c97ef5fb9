"""Tests for quality metrics against a Python reference, and rule ordering and short-circuiting."""

from collections import Counter

from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, values
from tests.llm.corpora import (
    by_id,
    create_docs_df,
    write_corpus,
    make_edge_case_corpus,
    generate_text,
    read_table_rows,
    split_words,
)
from waybill.llm.quality import (
    RULES,
    TOO_SHORT,
    QualityRule,
    apply_cascade,
    judge,
    profile_rules,
)
from waybill.llm.queries import quality_verdicts


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_python_reference(spark, tmp_path):
    repeated_text = " ".join([generate_text(1, 15)] * 2)
    boundary_texts = [
        generate_text(2, 49),
        generate_text(2, 50),
        f"{repeated_text} {generate_text(3, 30)}",
        f"{repeated_text} {generate_text(3, 29)}",
    ]
    docs = make_edge_case_corpus() + list(
        enumerate([*boundary_texts, "spam " * 20_000], 1000)
    )
    result = by_id(quality_verdicts(spark, write_corpus(tmp_path, docs)))
    kept_by_id = {doc_id: row.pop("kept") for doc_id, row in result.items()}
    assert result == {doc_id: compute_expected_metrics(text) for doc_id, text in docs}
    assert kept_by_id == {
        doc_id: not row["base_failed"] for doc_id, row in result.items()
    }
    assert [kept_by_id[doc_id] for doc_id in range(1000, 1004)] == [
        False,
        True,
        True,
        False,
    ]


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    # Deliberately corrupted and abusive texts, made up for the test.
    clean = generate_text(1, 120)
    text_by_rule = {
        None: clean,
        "too_short": generate_text(1, 10),
        "repeated_phrases": "again " * 80,
        "repeated_lines": clean + "\nmenu" * 6,
        "odd_word_length": " ".join(word * 9 for word in clean.split()),
        "many_symbols": clean.replace(" ", "### "),
        "mostly_capitals": clean.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1080))),
        "abusive": f"{clean} you stupid Idiots",
    }
    docs = create_docs_df(spark, list(enumerate(text_by_rule.values())))
    for rules in (RULES, RULES[::-1]):
        assert values(apply_cascade(docs, rules), "rejected_by", by="doc_id") == list(
            text_by_rule
        )


def test_cascade_short_circuits_after_rejection(spark):
    def raise_if_short(doc):
        return F.when(
            doc["n_words"] < 50, F.raise_error("not short-circuited").cast("boolean")
        )

    docs = create_docs_df(spark, [(1, "short"), (2, generate_text(1, 60))])
    result = apply_cascade(docs, [TOO_SHORT, QualityRule("fragile", raise_if_short)])
    assert values(result, "kept", by="doc_id") == [False, True]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rules = [
        QualityRule(
            "costly", lambda doc: F.sha2(F.repeat(doc["text"], 10_000), 512) != ""
        ),
        QualityRule("idle", lambda doc: doc["n_repeat_words"] < 0),
        TOO_SHORT,
    ]
    docs = create_docs_df(
        spark, [(n, generate_text(n, 20 + n % 2 * 60)) for n in range(200)]
    ).repartition(2)
    profiles = profile_rules(docs, rules, sample_rows=100)
    assert profiles[0].rule is TOO_SHORT
    rejection_rates = {
        profile.rule.name: round(2 * profile.selectivity) / 2 for profile in profiles
    }
    assert rejection_rates == {"too_short": 0.5, "costly": 1, "idle": 0}


def test_filter_results_match_labels(spark, medium_dir):
    result = by_id(quality_verdicts(spark, medium_dir))
    kept_by_label = {(0, 0): [], (0, 1): [], (1, 0): [], (1, 1): []}
    for label in read_table_rows(medium_dir, "labels"):
        if not result[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"], label["toxic"]].append(
                result[label["doc_id"]]["kept"]
            )
    assert sum(kept_by_label[1, 0]) >= 0.98 * len(kept_by_label[1, 0])
    assert sum(kept_by_label[0, 0]) <= 0.1 * len(kept_by_label[0, 0])
    assert sum(kept_by_label[1, 1]) <= 0.5 * len(kept_by_label[1, 1])


def test_cascade_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        judge(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
