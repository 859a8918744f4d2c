"""Tests for secret scanning and the scan ledger. All credentials are fake and grant no access."""

import random
import re

import pytest
from pyspark.sql import functions as F

from papertone.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact_secrets,
    scan_secrets,
)
from papertone.storage import sizes
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_documents,
    make_edge_case_documents,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
FRAGMENTS = [
    "Password",
    "token",
    "API_key",
    "secret",
    ": ",
    "AKIA",
    "EXAMPLE0",
    "abcdef01" * 2,
    "é😀",
    *'=" \nſ',
]


def plain_findings(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def get_finding_spans(row):
    return tuple((finding.kind, finding.start, finding.end) for finding in row.findings)


def test_base_rule_findings_match_reference_regexes(spark, folder):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        "token=secret: madeupvalue",
        "AKIA" + "X" * 11,
        "AKIA" + "X" * 12,
        "0" * 31,
        "é token=madeup00" * 5000,
    ]
    rows = (
        make_edge_case_documents()
        + make_documents(texts + ["0" * 32] * 200)
        + [(None, "passwd=madeup00", None, None)] * 2
    )
    results = scan_secrets(documents(spark, rows), folder("ledger")).collect()
    assert to_multiset(
        (row.doc_id, get_finding_spans(row)) for row in results
    ) == to_multiset((row[0], plain_findings(row[1])) for row in rows)


def test_detects_known_secret_formats(spark, folder):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADE+UP/KEY==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_live_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "X" * 20,
        "url_password": "madeup",
    }
    templates = {
        "bearer": "Authorization: Bearer {} end",
        "url_password": "at https://user:{}@example.org",
    }
    texts = [
        templates.get(kind, "é {} end").format(secret)
        for kind, secret in secrets.items()
    ]
    findings_df = scan_secrets(
        documents(spark, make_documents(texts)), folder("ledger"), ["text"]
    )
    findings_df = findings_df.select("text", F.inline("findings"))
    assert to_multiset(
        (row.kind, row.text[row.secret_start : row.end])
        for row in findings_df.collect()
    ) == to_multiset(secrets.items())


def test_scans_only_new_blob_and_rule_version_pairs(spark, folder):
    secret_text = "password=madeup00 pin 1234"
    clean_text = "nothing here"

    def run_scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "path string, commit int, content string"
        )
        results = scan_secrets(
            versions_df, folder("ledger"), ["path", "commit"], "content", rules
        ).collect()
        n_pairs = (
            read_ledger(spark, folder("ledger"))
            .select(F.explode("rule_versions"))
            .count()
        )
        return {
            (row.path, row.commit): get_finding_spans(row) for row in results
        }, n_pairs

    history = [("a", 1, secret_text), ("a", 2, clean_text), ("copy", 2, secret_text)]
    assign_span = ("assign", 0, 17)
    expected_initial = {
        ("a", 1): (assign_span,),
        ("a", 2): (),
        ("copy", 2): (assign_span,),
    }
    assert (
        run_scan(history, BASE_RULES)
        == run_scan(history, BASE_RULES)
        == (expected_initial, 2 * 3)
    )

    new_versions = [("revert", 3, secret_text), ("new", 3, "pin 99")]
    assert run_scan(new_versions, BASE_RULES) == (
        {("revert", 3): (assign_span,), ("new", 3): ()},
        3 * 3,
    )
    expected_with_new_rule = {
        ("revert", 3): (assign_span, ("pin", 22, 26)),
        ("new", 3): (),
    }
    assert run_scan(new_versions, [*BASE_RULES, SecretRule("pin", r"\d{4}")]) == (
        expected_with_new_rule,
        3 * 3 + 2,
    )
    expected_with_changed_rule = {("revert", 3): (), ("new", 3): (("pin", 4, 6),)}
    assert run_scan(new_versions, [SecretRule("pin", "99")]) == (
        expected_with_changed_rule,
        3 * 3 + 4,
    )


@pytest.mark.parametrize("broadcast_bytes", [sizes.MAX_BROADCAST_BYTES, 0])
def test_incremental_scan_processes_each_new_blob_once(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_documents([f"{'é' * (i // 2)} token=madeup00" for i in range(600)])
    scan_secrets(documents(spark, rows[:501]), folder("ledger"), rules=BASE_RULES)
    results = scan_secrets(
        documents(spark, rows), folder("ledger"), rules=BASE_RULES
    ).collect()
    assert to_multiset(
        (row.doc_id, get_finding_spans(row)) for row in results
    ) == to_multiset((row[0], plain_findings(row[1])) for row in rows)
    assert read_ledger(spark, folder("ledger")).count() == 300


def test_redacts_all_secrets_and_preserves_other_text(spark, folder):
    redactions = {
        f'é token = "{"ab" * 20}", AKIA{"X" * 16}.': 'é token = "[REDACTED]", [REDACTED].',
        f"secret=x{'0' * 40}x!": "secret=[REDACTED]!",
        "0" * 32: "[REDACTED]",
        f"AKIA{'X' * 16}{'a' * 32}": "[REDACTED][REDACTED]",
        f"\ufeff😀{'0' * 32}\ufeff😀": "\ufeff😀[REDACTED]\ufeff😀",
    }
    docs = documents(spark, make_edge_case_documents() + make_documents(redactions))
    redacted_df = redact_secrets(docs, folder("ledger"))
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select(docs.columns[:4])) == to_multiset(
        make_edge_case_documents() + make_documents(redactions.values())
    )
    assert not any(map(plain_findings, redactions.values()))


def test_redacts_every_entry_in_long_checksum_list(spark, folder):
    n_lines = 100_000
    listing = "".join(f"{i:040x} é{i}\n" for i in range(n_lines))
    (redacted_text,) = (
        redact_secrets(documents(spark, make_documents([listing])), folder("ledger"))
        .select("text")
        .first()
    )
    assert redacted_text.splitlines() == [f"[REDACTED] é{i}" for i in range(n_lines)]


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, folder):
    # Deliberately invalid UTF-8: the leading byte is missing its three continuation bytes.
    docs = spark.createDataFrame(
        [(1, b"\xf0 a " + b"0" * 32 + b" end")], "doc_id long, text binary"
    )
    redacted_df = redact_secrets(
        docs.withColumn("text", F.col("text").cast("string")), folder("ledger")
    )
    assert to_multiset(redacted_df) == to_multiset([(1, "\ufffd a [REDACTED] end")])


def test_empty_input_returns_no_rows(spark, folder):
    assert scan_secrets(documents(spark, []), folder("ledger")).count() == 0
