"""Queries that run each operator on a data directory's full ``documents`` table.

The queries use production settings, return per-document results, and replace large outputs with
hashes.
"""

import warnings
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import find_contamination
from waybill.llm.frames import text_or_empty
from waybill.llm.language import identify_languages, train_language_model
from waybill.llm.lexicon import learn_terms
from waybill.llm.lines import dedup_lines
from waybill.llm.packing import pack_documents
from waybill.llm.pseudonyms import pseudonymise
from waybill.llm.quality import (
    REPEATED_PHRASES,
    RULES,
    TOO_SHORT,
    QualityRule,
    judge,
    make_term_rule,
)
from waybill.llm.secret_scans import BASE_RULES, scan_secrets
from waybill.llm.simhash import near_duplicates
from waybill.llm.suffix_tree import score_documents, train_suffix_tree
from waybill.llm.token_files import read_token_files, write_token_files
from waybill.llm.tokens import get_tokenizer_path
from waybill.session import new_run_path
from waybill.sinks.folders import Folder
from waybill.sources.tables import get_table_path

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_SETTING = "spark.waybill.pseudonym.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang`` and any additional columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
    return spark.read.parquet(get_table_path(data_dir, "benchmark"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``num_folds`` hash-based folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def with_languages(docs: DataFrame) -> DataFrame:
    """Identify the languages of all ``docs`` with a model trained on three quarters of them."""
    return identify_languages(docs, train_language_model(docs.filter(~is_held_out(4))))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into windows of 2048 byte-level tokens and checksum each piece's token ids."""
    pieces = pack_documents(
        docs,
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=1,
        window=2048,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> tuple[QualityRule, ...]:
    """Return the standard rules, plus a toxic-terms rule if a ``labels`` table exists."""
    labels_path = get_table_path(data_dir, "labels")
    if not Folder(spark, labels_path).exists():
        return RULES
    terms = learn_terms(
        read_documents(spark, data_dir), spark.read.parquet(labels_path), "toxic"
    )
    return (*RULES, make_term_rule("toxic_terms", terms))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rule cascade."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = judge(
        read_documents(spark, data_dir), quality_rules(spark, data_dir), metrics
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's position and checksum."""
    output_dir = output_dir or new_run_path(spark, "token-files")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and its number of single-language spans."""
    return with_languages(read_documents(spark, data_dir)).select(
        "doc_id",
        is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with the PII spans.

    The key is derived from ``secret`` or the ``spark.waybill.pseudonym.secret`` setting. If neither
    is set, a public trial key is used and a warning is emitted.
    """
    secret = secret or spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    key = sha256((secret or "trial").encode()).digest()
    return pseudonymise(read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_pii"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. Reuse a ``ledger`` to scan only new texts."""
    scanned = scan_secrets(
        read_documents(spark, data_dir), ledger or new_run_path(spark, "ledger")
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    overlaps = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
items AS (SELECT *, least(len(words), 10) AS width FROM texts WHERE doc_id IS NULL AND width > 0),
windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE doc_id IS NOT NULL),
phrases AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM words, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase, width))
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    held_out = is_held_out(7).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text")
    tree = train_suffix_tree(docs.filter(~F.col("held_out")))
    return score_documents(docs, tree).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
