"""Tests for secret scanning against a Python regex reference, and for ledger updates as texts and rules change."""

import hashlib
import random
import re
from dataclasses import replace

import pandas as pd
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwatch.llm import lookups
from tillwatch.llm.queries import secret_findings
from tillwatch.llm.secrets import (
    BASE_RULES,
    DEFAULT_RULES,
    find_secrets,
    read_ledger,
    redact_secrets,
    update_ledger,
)

# All credentials in this file are fake test values and grant no access.
HEX = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = (
    "password",
    "PassWD",
    "Api_Key",
    "apikey",
    "token",
    "to\u212aen",
    '"',
    "'",
    " ",
    "=",
    ":",
    " = ",
    "abc",
    "s3cr3t+/",
    "\n",
    "é",
    "😀",
    HEX,
    HEX[:23],
    FAKE_AWS_ACCESS_KEY,
    FAKE_AWS_ACCESS_KEY[:19],
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "ftp://me:pass@host",
    "eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
)


def find_expected_spans(text: str | None, rules=DEFAULT_RULES) -> list[tuple]:
    reference_patterns = {"access": (r"AKIA[A-Z0-9]+", 20), "hex": (r"[0-9a-f]+", 24)}
    spans = []
    for rule_index, rule in enumerate(rules):
        pattern, min_chars = reference_patterns.get(
            rule.kind, (rule.pattern, rule.min_chars)
        )
        matches = (
            match
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= min_chars
        )
        spans += [
            (match.start(), rule_index, match.end(), rule.kind) for match in matches
        ]
    return sorted(spans)


def redacted(text: str | None) -> str | None:
    secret_offsets = {
        i for start, _, end, _ in find_expected_spans(text) for i in range(start, end)
    }
    replacements = {i: "" if i - 1 in secret_offsets else "#" for i in secret_offsets}
    return text and "".join(replacements.get(i, char) for i, char in enumerate(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    fuzzed_texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in range(1, 120)]
    many_secrets_text = f"é {HEX} " * 20_000
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *fuzzed_texts[:9],
        many_secrets_text,
        "token: token: abcdefg",
        f"\ufeff {HEX}\ufeff",
        generate_text(50, 1),
    ]


@pytest.mark.parametrize("broadcast_limit", [lookups.MAX_BROADCAST_ENTRIES, 0])
def test_findings_and_redaction_match_reference_implementation(
    spark, texts, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", broadcast_limit)
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(find_secrets(docs, str(tmp_path)), "doc_id", "secrets")
    assert actual == [
        (doc_id, find_expected_spans(text)) for doc_id, text in enumerate(texts)
    ]
    assert {span.kind for _, spans in actual for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    redacted_df = redact_secrets(docs, str(tmp_path), marker="#")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(map(redacted, texts))
    )
    assert redacted_df.columns == docs.columns and preserves_conflicting_columns(
        redacted_df
    )


def test_ledger_update_scans_only_new_text_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path)
    secret_text = "secret=hunter22"
    initial_rows = [
        (1, secret_text),
        (1, "mended"),
        (2, secret_text),
        (None, secret_text),
        (3, None),
        (4, ""),
    ]
    assert (
        update_ledger(documents(spark, initial_rows), ledger_path, BASE_RULES) == 3 * 3
    )
    assert update_ledger(documents(spark, initial_rows), ledger_path, BASE_RULES) == 0
    updated_df = documents(spark, [*initial_rows, (2, HEX)])
    assert update_ledger(updated_df, ledger_path, BASE_RULES) == 3
    stricter_rules = (replace(BASE_RULES[0], min_chars=9), *BASE_RULES[1:])
    assert update_ledger(updated_df, ledger_path, stricter_rules) == 4

    assert collect_sorted_rows(
        find_secrets(updated_df, ledger_path, stricter_rules).where(
            "size(secrets) > 0"
        ),
        "doc_id",
        "text",
    ) == [(2, HEX)]
    assert (
        find_secrets(updated_df, ledger_path, BASE_RULES)
        .where("size(secrets) > 0")
        .count()
        == 4
    )
    ledger_df = read_ledger(spark, ledger_path)
    assert ledger_df.count() == 16
    assert collect_sorted_rows(ledger_df.where("end = 15"), "blob_id", "start") == [
        (hashlib.sha256(secret_text.encode()).digest(), 0)
    ]


def test_empty_input_has_no_findings(spark):
    assert redact_secrets(documents(spark, [])).count() == 0


def test_query_reports_counts_and_hash_of_base_rule_findings(spark, small_tables):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_expected_spans(text, BASE_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    expected = sorted(map(build_expected_row, docs.doc_id, docs.text))
    assert collect_sorted_rows(
        secret_findings(spark, small_tables)
    ) == expected and any(row[1] for row in expected)
