"""Test secret patterns against a reference regex search, and credential linking against hand-labelled cases.

All credentials in this file are fake and grant no access.
"""

import re
from hashlib import sha256

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    format_spans,
    generate_text,
    read_document_rows,
)
from wattmill.llm import queries
from wattmill.llm.secret_scan import redact_secrets

KEY_ID = "AKIA" + "EXAMPLE0" * 2
KEY = "Made/Up+0" * 4 + "Key1"

KEY_PROXIMITY_CASES = {
    f"{KEY_ID} {KEY}": ["access", "aws_secret"],
    f"{KEY}{' ' * 300}{KEY_ID}": ["aws_secret", "access"],
    f"{KEY}{' ' * 301}{KEY_ID}": ["aws_secret", "access"],
    f"user=alice{' ' * 300}pwd=hunter2": ["user_name", "short_password"],
    f"user=alice{' ' * 301}pwd=hunter2": [],
    f"user=alice{' ' * 300}{KEY}": ["user_name", "aws_secret"],
    f"user=alice{' ' * 301}{KEY}": [],
    f"{KEY_ID}\n \n{KEY}": ["access"],
    f"[one]\n{KEY_ID}\n[two]\n{KEY}": ["access"],
    f"checksum {KEY}": [],
    f"AccountName=storage {KEY}": [],
    f"{KEY} for files.s3.amazonaws.com": ["aws_secret", "aws_endpoint"],
    "host=db.example.org\nuser=alice\npwd=hunter2": [
        "host",
        "user_name",
        "short_password",
    ],
    "host=db.example.org\nuser=alice": [],
    "pwd=hunter2 pass=swordfish": [],
    "user=alice pwd=hunter2 " * 2_000: ["user_name", "short_password"] * 2_000,
}
EDGE_CASE_TEXTS = [
    "😀 PassWord\"  = 'abcdefgh' token=token: abcdefghij apikey==1234567 secret=short",
    f"TOKEN=abcdefghi {KEY_ID[:15]} {KEY_ID[:16]} {'a' * 31} x{'b' * 32}X api_key:{'0f' * 20}",
    f"{generate_text(50_000, 1)} passwd={KEY_ID}",
]


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secrets_report_matches_reference(spark, documents, typical, tmp_path):
    typical_rows = read_document_rows(typical)
    rows = [
        *EDGE_CASE_ROWS,
        *typical_rows,
        *enumerate([*KEY_PROXIMITY_CASES, *EDGE_CASE_TEXTS], 10**6),
    ]
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, sha256(format_spans(spans).encode()).hexdigest())
        )
    results = collect_rows(
        queries.secrets(spark, write_documents(documents(rows), tmp_path))
    )
    assert_same_rows([row[:5] for row in results], expected)

    spans = {row[0]: row[5] for row in results}
    assert [
        re.findall("[a-z_]+", spans[doc_id])
        for doc_id, _ in enumerate(KEY_PROXIMITY_CASES, 10**6)
    ] == list(KEY_PROXIMITY_CASES.values())
    assert all(
        spans[doc_id] == format_spans(find_reference_spans(text))
        for doc_id, text in typical_rows
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_all_rows(documents):
    row_with_secrets = (7, f"{KEY_ID} é token = {'ab' * 20}, and the rest")
    docs = documents([*EDGE_CASE_ROWS, row_with_secrets, row_with_secrets])
    redacted = redact_secrets(docs, "#")
    assert redacted.dtypes == docs.dtypes
    expected = [*EDGE_CASE_ROWS, *[(7, "# é #, and the rest")] * 2]
    expected_with_lengths = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected
    ]
    assert_same_rows(
        redacted.select("doc_id", "text", "n_chars", "spans"), expected_with_lengths
    )


def test_links_same_provider_credentials_at_any_distance_within_scope(documents):
    token = "MadeUp" * 100
    filler = " and so on " * 1_000
    azure_key = f"{'MadeUp0' * 12}00=="
    profile = f"[default]\naws_access_key_id = {KEY_ID}\naws_session_token = {token}\naws_secret_access_key = {KEY}"
    linked = [profile, f"{azure_key}{filler}AccountName=storage"]
    unlinked = [
        f"{azure_key}{filler}\n\nAccountName=storage",
        f"{KEY}{filler}AccountName=storage",
        f"{KEY}{filler}{KEY}",
    ]
    texts = dict(
        redact_secrets(documents(enumerate([*linked, *unlinked])), "#")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        texts[0].endswith("\naws_session_#\naws_secret_access_key = #")
        and KEY_ID not in texts[0]
    )
    assert [texts[n] for n in range(1, 5)] == [f"#{filler}#", *unlinked]
