"""Incremental secret scanning backed by a ledger of blobs, using only built-in Spark functions.

A blob is a text, content-addressed by its SHA-256. The ledger records the rule versions each blob
has been scanned with and the match offsets; it never stores the secrets themselves. A text is
scanned once however many paths and revisions contain it, and changing a rule reruns only that rule.
"""

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.frames import salted_lookup, staged, text_or_empty
from waybill.session import checkpoint_dataframe
from waybill.sinks.folders import Folder

LEDGER_SCHEMA = (
    "blob_id binary, rules array<string>, "
    "findings array<struct<rule: string, start: long, end: long>>"
)


class SecretRule(NamedTuple):
    """A detection rule whose Java regex must not match the empty string.

    Matches whose capture ``group`` is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    SecretRule(
        "service_token", r"(?:gh[opsur]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"
    ),
)


def scan_secrets(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find secrets in the ``text`` column of ``docs``, skipping scans already in the ledger.

    ``keys`` identify a document version, such as a path and a revision. Each output row has its
    keys, ``blob_id`` and ``findings``. Findings have a ``kind`` and ``start`` and ``end`` code
    point offsets, and are sorted by start and then in the order of ``rules``. Each rule's matches
    are leftmost and non-overlapping.

    Null text is treated as the empty blob. Rows with duplicate or null keys are all returned, and
    empty input gives empty output. Ledger rows are self-contained and duplicates are harmless, so
    interrupted or concurrent runs leave the ledger consistent.
    """
    blob_id = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")
    blob_refs = checkpoint_dataframe(docs.select(*keys, blob_id))
    spark = docs.sparkSession
    Folder(spark, ledger_path).create()

    def read_ledger() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)

    # Pick one representative key hash per blob. Adding it to the join key avoids the skew of
    # shuffling every copy of a blob to the same task.
    key_hash = F.xxhash64(*keys)
    blobs = blob_refs.groupBy("blob_id").agg(F.min(key_hash).alias("holder"))
    unscanned = staged(
        _find_unscanned_blobs(blobs, read_ledger(), rules), "unseen-blobs"
    )
    if not unscanned.isEmpty():
        texts = docs.select(
            blob_id, key_hash.alias("holder"), text_or_empty().alias("text")
        )
        pending = texts.join(unscanned, ["blob_id", "holder"]).dropDuplicates(
            ["blob_id", "holder"]
        )
        _scan(pending, rules).write.parquet(
            ledger_path, mode="append", compression="zstd"
        )

    joined = salted_lookup(
        blob_refs, _get_current_findings(read_ledger(), rules), "blob_id", keys
    )
    return joined.select(
        *keys, "blob_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that need scanning, with their missing rule versions in ``rules``."""
    scanned = ledger.groupBy("blob_id").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    missing_rules = F.array_except(_rule_versions(rules), F.coalesce("seen", F.array()))
    joined = (
        blobs.join(scanned, "blob_id", "left")
        .withColumn("rules", missing_rules)
        .drop("seen")
    )
    return joined.filter(F.size("rules") > 0)


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's length and gap since the previous match, if the rule is pending."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("passes"),
        ),
    )
    should_extract = F.array_contains("rules", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return F.when(should_extract, matches).otherwise(F.array())


def _scan(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the pending blobs and return one ledger row per blob.

    Spark does not return match offsets, so they are computed as a running sum of gaps and lengths.
    """
    matches = pending.select(
        "blob_id",
        "rules",
        F.posexplode_outer(F.concat(*map(_match_rule, rules))).alias("number", "match"),
    )
    match_window = Window.partitionBy("blob_id", "match.rule").orderBy("number")
    with_offsets = matches.repartition("blob_id").withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(match_window)
    )
    finding = F.struct(
        "match.rule", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    return with_offsets.groupBy("blob_id", "rules").agg(
        F.collect_list(F.when(F.col("match.passes"), finding)).alias("findings")
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the current rule versions, omitting blobs with none."""
    rank = F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
    exploded = ledger.select("blob_id", F.inline("findings")).withColumn("rank", rank)
    kinds = F.lit([rule.kind for rule in rules])
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda finding: F.struct(
            F.element_at(kinds, finding["rank"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        exploded.filter("rank > 0").groupBy("blob_id").agg(findings.alias("findings"))
    )
