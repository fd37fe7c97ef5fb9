"""Tests for each pipeline stage's output and for resuming an interrupted run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpora import (
    create_docs_df,
    write_corpus,
    make_edge_case_corpus,
    generate_text,
)

FOOTER = generate_text(50, 8)
QUESTION = generate_text(51, 14)


def test_pipeline_applies_each_stage_and_resumes_after_failure(
    spark, tmp_path, output, monkeypatch
):
    body = generate_text(1, 3000)
    docs = [
        (1, f"{body}\n{FOOTER}"),
        (2, f"{generate_text(2, 80)}\n{FOOTER}"),
        (3, f"{body} more"),
        (4, f"{generate_text(4, 80)} {QUESTION.upper()}"),
        (5, "12 34"),
        (6, None),
        (7, generate_text(7, 80, "ru")),
    ]
    data_dir = write_corpus(
        tmp_path, docs, [QUESTION], lang=["en"] * 6 + [None], score=list(range(7))
    )

    def fail_stage(spark, docs, sf_dir):
        raise RuntimeError("this stage is out of order")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="out of order"):
        corpus_pipeline.run(spark, data_dir, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    pieces = corpus_pipeline.run(spark, data_dir, output)

    stage_outputs = [spark.read.parquet(f"{output}/{name}") for name, _ in stages[:-1]]
    assert all(
        df.columns == ["doc_id", "text", "lang", "score"] for df in stage_outputs
    )
    doc_ids_by_stage = [values(df, "doc_id") for df in stage_outputs]
    assert doc_ids_by_stage == [[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 4], [1, 2]]
    assert values(stage_outputs[-1], "score", "text") == [
        (0, docs[0][1]),
        (1, generate_text(2, 80)),
    ]
    assert set(values(pieces, "doc_id")) == {1, 2}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, small_dir, side_by_side, name
):
    def check(name):
        base_df = create_docs_df(
            spark,
            [*make_edge_case_corpus(), *make_edge_case_corpus()[:5], (None, "no id")],
        )
        extra_columns = [
            "lang",
            "row",
            "rest",
            "rank",
            "n_lines",
            "contaminated",
            "spans",
            "dotted.name",
        ]
        docs = base_df.withColumns(
            {column: F.lit(None).cast("string") for column in extra_columns}
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
        assert result.toArrow().num_rows >= 20
        assert name == "packing" or result.dtypes == docs.dtypes

    side_by_side(check)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
