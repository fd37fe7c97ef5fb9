"""Line-level deduplication across documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import (
    let,
    deterministic_salt,
    text_or_empty,
    unique_column_name,
)
from waybill.session import checkpoint_dataframe


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate the lines of ``text`` across documents, and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lower-casing A-Z. A line of at least
    ``min_length`` code points that occurs in ``min_documents`` or more documents is kept only in
    the document with the smallest id, which retains every occurrence. Other lines are unchanged.

    Every row is returned, even if no lines remain. A null text counts as one empty line and stays
    null. Rows that share a ``doc_id`` count as one document; rows with a null id count as one
    document that sorts last. Empty input gives empty output.

    Counting shuffles only 128-bit hashes and positions. The texts are shuffled once, without a
    sort, to join them with the positions to drop.
    """
    duplicates = _find_duplicate_lines(
        checkpoint_dataframe(_hash_lines(docs, min_length)), min_documents
    )
    temp_col = unique_column_name(docs, "surplus")
    to_drop = F.col(temp_col)
    joined = docs.join(
        duplicates.select(F.struct("*").alias(temp_col)).hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(to_drop["doc_id"])
        & (F.xxhash64("text") == to_drop["text_hash"]),
        "left",
    )
    deduped_text = let(
        _split_lines(), lambda lines: _remove_lines(lines, to_drop["positions"])
    )
    return joined.withColumns(
        {
            "text": F.when(to_drop.isNull(), F.col("text")).otherwise(deduped_text),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce(F.array_size(to_drop["positions"]), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(temp_col)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length``. ``text_hash`` distinguishes rows sharing an id."""
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _split_lines().alias("lines")
    )
    lines = texts.select("*", F.posexplode_outer("lines").alias("position", "raw"))
    trimmed = F.btrim("raw", F.lit(whitespace))
    # lower() is much faster than translate(), but also changes non-ASCII letters.
    normalised = F.when(
        F.length("raw") == F.octet_length("raw"), F.lower(trimmed)
    ).otherwise(F.translate(trimmed, ascii_uppercase, ascii_lowercase))
    return lines.filter(F.length(trimmed) >= min_length).select(
        "doc_id", "text_hash", "position", F.unhex(F.md5(normalised)).alias("line")
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the line positions to drop from each text.

    To avoid skew, documents are counted per line and salt, and the line's owner (its smallest
    ``doc_id``) is joined back on both. A line found in every document is spread over many tasks.
    """
    lines = lines.withColumn("salt", deterministic_salt("doc_id"))
    partial_counts = lines.groupBy("line", "salt").agg(
        F.count_distinct(F.struct("doc_id")).alias("documents"),
        F.min("doc_id").alias("owner"),
    )
    duplicate_lines = (
        partial_counts.groupBy("line")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("owner").alias("owner"),
            F.collect_list("salt").alias("salts"),
        )
        .filter(F.col("documents") >= min_documents)
        .select("line", "owner", F.explode("salts").alias("salt"))
    )
    return (
        lines.join(duplicate_lines, ["line", "salt"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.concat_ws(
        "\n", F.transform(remaining_positions, lambda position: lines[position])
    )
