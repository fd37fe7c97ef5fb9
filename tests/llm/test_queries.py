"""Test corpus queries against reference SQL, and all operators on edge-case and empty tables."""

import re

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, records
from tests.llm.corpora import (
    create_docs_df,
    write_corpus,
    make_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from waybill.llm import queries
from waybill.llm.decontamination import find_contamination
from waybill.llm.lines import dedup_lines
from waybill.llm.pseudonyms import pseudonymise
from waybill.llm.quality import judge
from waybill.llm.secret_scans import scan_secrets
from waybill.llm.simhash import near_duplicates
from waybill.llm.suffix_tree import score_documents, train_suffix_tree
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.tokens import get_tokenizer_path
from waybill.session import new_run_path
from waybill.sources.tables import get_table_path


def through_token_files(docs):
    path = new_run_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(docs.sparkSession, path)


def against_itself(docs):
    benchmark_df = docs.select(F.col("doc_id").alias("item_id"), "text")
    return find_contamination(
        docs, benchmark_df.where("text IS NULL OR length(text) < 999")
    )


OPERATORS = {
    "quality": judge,
    "simhash": near_duplicates,
    "lines": dedup_lines,
    "token_files": through_token_files,
    "language": queries.with_languages,
    "packing": lambda docs: queries.packed_pieces(docs).where("start = 0"),
    "pseudonyms": lambda docs: pseudonymise(docs, bytes(16)),
    "secrets": lambda docs: scan_secrets(
        docs, new_run_path(docs.sparkSession, "ledger")
    ),
    "decontamination": against_itself,
    "suffix_tree": lambda docs: score_documents(docs, train_suffix_tree(docs)),
}
INTERNAL_COLUMN_NAMES = (
    "Words record salt surplus rewrite hits row part rest count node holder".split()
)
OUTPUT_COLUMN_NAMES = (
    "score spans n_words kept fingerprint n_lines start ids pii blob_id".split()
)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_extra_columns(spark, side_by_side, name):
    def check(name):
        docs = [
            *make_edge_case_corpus(),
            (None, None),
            (None, "no id"),
            *[(500, generate_text(1, 70))] * 2,
            (500, ""),
        ]
        languages = [None, *["en"] * (len(docs) - 1)]
        extra_columns = {
            column: F.lit("mine")
            for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        }
        result_df = OPERATORS[name](
            create_docs_df(spark, docs, lang=languages).withColumns(extra_columns)
        )
        rows = records(result_df)
        assert len(set(result_df.columns)) == len(result_df.columns)
        assert sorted(str(row["doc_id"]) for row in rows) == sorted(
            str(n) for n, _ in docs
        )
        assert {
            row.get(column, "mine") for row in rows for column in INTERNAL_COLUMN_NAMES
        } == {"mine"}

    side_by_side(check)


@pytest.mark.parametrize(
    "name", ["simhash", "lines", "token_files", "packing", "secrets"]
)
def test_task_retries_do_not_change_results(spark, side_by_side, name):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")

    def check(name):
        docs = create_docs_df(
            spark,
            [
                (n, f"{generate_text(n % 7, 30)}\n{generate_text(n % 5, 9)}")
                for n in range(60)
            ],
        )
        flaky_docs = docs.mapInArrow(fail_once, docs.schema)
        actual, expected = (records(OPERATORS[name](df)) for df in (flaky_docs, docs))
        assert sorted(actual, key=str) == sorted(expected, key=str)

    side_by_side(check)


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["empty", "only_null"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_and_null_only_input(spark, side_by_side, name, docs):
    def check(name, docs):
        unlabelled_df = create_docs_df(spark, docs).withColumn(
            "lang", F.lit(None).cast("string")
        )
        assert len(OPERATORS[name](unlabelled_df).collect()) == len(docs)

    side_by_side(check)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.benchmark_overlaps, queries.BENCHMARK_OVERLAPS_SQL),
    ],
    ids=["lines", "overlaps"],
)
def test_query_matches_reference_sql(spark, tmp_path, small_dir, query, sql):
    docs = [(row["doc_id"] + 1000, row["text"]) for row in read_table_rows(small_dir)]
    docs += make_edge_case_corpus() + [
        (doc_id + 500, text) for doc_id, text in make_edge_case_corpus()
    ]
    items = [row["text"] for row in read_table_rows(small_dir, "benchmark")]
    items += [
        None,
        "",
        "?!",
        "ONE",
        "a, a",
        "école İstanbul",
        generate_text(3, 12),
        generate_text(3, 12),
    ]
    data_dir = write_corpus(tmp_path, docs, items)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
            )
        assert_same_rows(query(spark, data_dir), conn.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.deduplicated_lines, queries.secret_findings],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.findall("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
