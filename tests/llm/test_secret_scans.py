"""Test secret findings against a Python reference, and incremental scanning with the ledger.

All credentials in this file are fake.
"""

import re
import shutil
from hashlib import sha256
from pathlib import Path

from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpora import by_id, write_corpus, make_edge_case_corpus
from waybill.llm.queries import secret_findings
from waybill.llm.secret_scans import BASE_RULES, SecretRule, scan_secrets

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def compute_expected_base_findings(text: str) -> dict:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        ((m, kind) for kind in matches_by_kind for m in matches_by_kind[kind]),
        key=lambda span: span[0].start(),
    )
    joined = ",".join(f"{kind}:{match.start()}:{match.end()}" for match, kind in spans)
    counts = {f"n_{kind}": len(matches) for kind, matches in matches_by_kind.items()}
    return {
        **counts,
        "base_sha256": sha256(joined.encode()).hexdigest(),
        "spans": joined,
    }


def test_findings_match_python_reference(spark, tmp_path):
    texts = [
        f'😀é TOKEN = "{HEX_SECRET}" and {AWS_ACCESS_KEY}',
        f"{HEX_SECRET[:23]} {HEX_SECRET[:24]} {AWS_ACCESS_KEY[:19]} AKIA{AWS_ACCESS_KEY}",
        "token: token : abcdefg, secret=12345, ApiKey':'123456 toKen=abcdefg",
        HEX_SECRET,
        HEX_SECRET,
        f"passwd={AWS_ACCESS_KEY} " * 3000,
    ]
    docs = make_edge_case_corpus() + list(enumerate(texts, 1000))
    actual = by_id(secret_findings(spark, write_corpus(tmp_path, docs)))
    assert actual == {
        doc_id: compute_expected_base_findings(text or "") for doc_id, text in docs
    }


def test_extended_rules_detect_additional_secret_kinds(spark, output):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n",
        "web_token": "eyJtYWRlIjoxfQ.eyJ1cCI6MjJ9.bWFkZS11cA",
        "url_password": "postgres://nobody:made-up@db.example/x",
        "bearer": "Authorization: Bearer " + "madeup" * 4,
        "service_token": "ghp_" + "MadeUp" * 6,
    }
    versions_df = spark.createDataFrame(texts.items(), ["path", "text"])
    findings_df = scan_secrets(versions_df, output, keys=["path"])
    assert values(findings_df, "path", "findings.kind", by="path") == [
        (k, [k]) for k in sorted(texts)
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, output):
    def run_scan(versions, rules):
        versions_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        findings_df = scan_secrets(versions_df, output, rules, ["path", "revision"])
        scan_count = spark.read.parquet(output).agg(F.sum(F.size("rules"))).first()[0]
        return values(findings_df, "findings.kind", by=["path", "revision"]), scan_count

    history = [
        ("a", 1, HEX_SECRET),
        ("a", 2, "cleaned"),
        ("b", 1, HEX_SECRET),
        ("b", 1, HEX_SECRET),
        (None, None, None),
    ]
    expected_kinds = [[], ["hex"], [], ["hex"], ["hex"]]
    assert run_scan(history, BASE_RULES) == (expected_kinds, 9)
    assert run_scan(history, BASE_RULES) == (expected_kinds, 9)

    history += [("c", 1, HEX_SECRET), ("d", 1, AWS_ACCESS_KEY)]
    assert run_scan(history, BASE_RULES) == ([*expected_kinds, ["hex"], ["access"]], 12)

    # Simulate a concurrent run writing duplicate ledger entries.
    for file in list(Path(output).glob("*.parquet")):
        shutil.copy(file, file.with_name(f"again-{file.name}"))
    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{40,}")]
    assert run_scan(history, stricter_rules) == ([[]] * 6 + [["access"]], 2 * 12 + 4)
