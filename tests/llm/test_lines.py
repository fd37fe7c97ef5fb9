"""Tests for line deduplication against hand-computed results."""

from tests.comparing import values
from tests.llm.corpora import create_docs_df
from waybill.llm.lines import dedup_lines

FOOTER = "All rights reserved"


def test_keeps_duplicate_line_only_in_first_document(spark):
    docs = [
        (7, f"own line of seven\n\t{FOOTER.upper()} \r\nshort one\n"),
        (3, f"{FOOTER}\nshort one\n{FOOTER}"),
        (9, FOOTER),
        (4, "ÉCOLE ÉCOLE\nexactly 10"),
        (5, "école école\nÉcole École\nEXACTLY 10"),
    ]
    assert values(
        dedup_lines(create_docs_df(spark, docs)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    ) == [
        (3, f"{FOOTER}\nshort one\n{FOOTER}", 3, 0),
        (4, "ÉCOLE ÉCOLE\nexactly 10", 2, 0),
        (5, "école école", 3, 2),
        (7, "own line of seven\nshort one\n", 4, 1),
        (9, "", 1, 1),
    ]


def test_threshold_counts_distinct_documents_not_rows_or_lines(spark):
    docs = [
        (1, f"{FOOTER}\n{FOOTER}"),
        (2, FOOTER),
        (2, FOOTER),
        (2, f"more\n{FOOTER}"),
    ]
    assert (
        values(dedup_lines(create_docs_df(spark, docs), min_documents=3), "n_dropped")
        == [0] * 4
    )
    result = dedup_lines(
        create_docs_df(spark, [*docs, (None, FOOTER), (None, None)]), min_documents=3
    )
    assert values(result, "doc_id", "text") == [
        (None, None),
        (None, ""),
        docs[0],
        (2, ""),
        (2, ""),
        (2, "more"),
    ]


def test_handles_high_frequency_lines_and_long_documents(spark):
    long_text = "\n".join(f"line number {i}" for i in range(50_000))
    docs = [(n, f"{FOOTER}\nthe body of {n}") for n in range(3000)] + [
        (-1, long_text),
        (-2, long_text),
    ]
    dropped_counts = values(
        dedup_lines(create_docs_df(spark, docs)), "n_dropped", by="doc_id"
    )
    assert dropped_counts == [0, 50_000, 0] + [1] * 2999
