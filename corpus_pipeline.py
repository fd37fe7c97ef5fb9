"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and writes Parquet, so losing an executor
recomputes at most part of one stage. Every stage but the last preserves its input columns, apart
from duplicate lines removed from ``text``. Empty input produces empty output at every stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import find_contamination
from waybill.llm.language import UNDETERMINED
from waybill.llm.lines import dedup_lines
from waybill.llm.queries import (
    packed_pieces,
    read_benchmark,
    read_documents,
    with_languages,
)
from waybill.llm.simhash import drop_near_duplicates
from waybill.session import build_session, new_run_path
from waybill.sinks.folders import Folder

# Low enough to keep a text that mixes three languages evenly.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language labelled in ``lang``.

    Without training labels, every text with a letter is kept. Duplicate rows are scored separately.
    """
    predictions = with_languages(_pack_row_with_inputs(docs, "doc_id", "text", "lang"))
    is_untrained = (F.col("lang_pred") == UNDETERMINED) & (F.col("n_letters") > 0)
    return predictions.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) | is_untrained
    ).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document. Drops no rows."""
    other_columns = [name for name in docs.columns if name != "text"]
    passthrough = F.struct(*(F.col(f"`{name}`") for name in other_columns))
    deduplicated = dedup_lines(docs.select("doc_id", "text", passthrough.alias("rest")))
    return deduplicated.select("rest.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an n-gram from a benchmark item. Null and empty texts never match."""
    matches = find_contamination(
        _pack_row_with_inputs(docs, "text"), read_benchmark(spark, sf_dir)
    )
    return matches.filter(~F.col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences. A null text yields only the end-of-text token."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's table is written atomically under ``output``. Rerunning with the same ``output``
    resumes an interrupted run after its last completed stage.
    """
    output_dir = Folder(spark, output or new_run_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            with stage_dir.drafted() as temp_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    temp_dir.path, compression="zstd"
                )
        docs = spark.read.parquet(stage_dir.path)
    return docs


def _pack_row_with_inputs(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select ``input_columns`` and nest all columns in ``row`` to avoid output name collisions."""
    return docs.select(*input_columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
