"""Tests that learned terms detect unseen flagged documents without rejecting clean ones.

The abusive words here are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpora import create_docs_df, make_edge_case_corpus, generate_text
from waybill.llm.lexicon import learn_terms
from waybill.llm.quality import TOO_SHORT, apply_cascade, make_term_rule
from waybill.llm.queries import read_documents
from waybill.sources.tables import get_table_path

CLEAN_DOCS = [(n, f"the {generate_text(n, 500)}") for n in range(1000, 1040)]
TOXIC_DOCS = [
    (n, f"the GRÖBNIK, {generate_text(n, 30, 'de')} zorp! Gröbnik")
    for n in range(2000, 2006)
]


def create_labels_df(spark, clean, flagged, extra_rows=()):
    rows = [
        (doc_id, label)
        for label, docs in enumerate([clean, flagged])
        for doc_id, _ in docs
    ]
    return spark.createDataFrame([*rows, *extra_rows], "doc_id long, toxic int")


def test_edge_cases_and_duplicates_do_not_affect_learned_terms(spark):
    duplicates = [(n, "the one text that was posted again") for n in range(3000, 3020)]
    docs = create_docs_df(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *TOXIC_DOCS,
            *duplicates,
            *make_edge_case_corpus(),
            (None, "zorp"),
        ],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("is_flagged", "term", "toxic")}
    )
    labels = create_labels_df(
        spark,
        CLEAN_DOCS + make_edge_case_corpus() + TOXIC_DOCS,
        TOXIC_DOCS + duplicates,
        [(None, 1), (1000, None)],
    )
    assert learn_terms(docs, labels, "toxic") == ["gröbnik", "zorp"]


def test_learned_terms_respect_max_clean_rate(spark):
    docs = create_docs_df(spark, CLEAN_DOCS + TOXIC_DOCS)
    labels = create_labels_df(spark, CLEAN_DOCS, TOXIC_DOCS)
    assert learn_terms(docs, labels, "toxic", max_clean_rate=1 / 30_000) == ["gröbnik"]


@pytest.mark.parametrize(
    "clean, flagged", [([], []), (CLEAN_DOCS, []), ([], TOXIC_DOCS)]
)
def test_learns_no_terms_without_both_classes(spark, clean, flagged):
    assert (
        learn_terms(
            create_docs_df(spark, CLEAN_DOCS + TOXIC_DOCS),
            create_labels_df(spark, clean, flagged),
            "toxic",
        )
        == []
    )


def test_term_rule_rejects_only_high_term_density(spark):
    two_terms = "Zorp: GRÖBNIK"
    texts = [
        None,
        "zorp zorps",
        f"{two_terms} {generate_text(1, 197)}",
        f"{two_terms} {generate_text(1, 198)}",
    ]
    rules = [make_term_rule("none", []), make_term_rule("rude", ["gröbnik", "zorp"])]
    result = apply_cascade(create_docs_df(spark, list(enumerate(texts))), rules)
    assert values(result, "rejected_by", by="doc_id") == [None, None, "rude", None]


def test_detects_held_out_toxic_documents_in_every_language(spark, large_dir):
    docs = read_documents(spark, large_dir)
    labels = spark.read.parquet(get_table_path(large_dir, "labels"))
    is_held_out = F.col("doc_id") % 4 == 0
    rule = make_term_rule(
        "toxic", learn_terms(docs, labels.filter(~is_held_out), "toxic")
    )
    result = apply_cascade(
        docs.join(labels.filter(is_held_out), "doc_id"), [TOO_SHORT, rule]
    )
    retention_rates = (
        result.filter("quality = 1 AND rejected_by IS DISTINCT FROM 'too_short'")
        .groupBy("toxic", "lang")
        .agg(F.avg(F.col("kept").cast("int")).alias("kept"))
        .collect()
    )
    assert len(retention_rates) == 8
    assert all(
        row.kept <= 0.3 if row.toxic else row.kept >= 0.99 for row in retention_rates
    ), retention_rates
