"""Tests for secret scanning and redaction. All keys, passwords and hosts here are fake."""

import hashlib
import random
import re

from shelfcast.llm import queries
from shelfcast.llm.credentials import (
    CERTAIN,
    ROLES,
    SECRET,
    CredentialPart,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
FAKE_RANDOM_TOKEN = "Zq7" + "MadeUpForTheTest" * 2

EXPECTED_KINDS = {
    f"see {FAKE_RANDOM_TOKEN} here": [],
    f"{FAKE_ACCESS_KEY} {FAKE_RANDOM_TOKEN}": ["access", "random_word"],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_RANDOM_TOKEN}": ["access"],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_RANDOM_TOKEN}": ["access"],
    FAKE_ACCESS_KEY + " " * 300 + FAKE_RANDOM_TOKEN: ["access", "random_word"],
    FAKE_ACCESS_KEY + " " * 301 + FAKE_RANDOM_TOKEN: ["access"],
    "pwd=tiny1": [],
    "user=ann host=db.invalid": [],
    "pwd=tiny1 https://x.invalid": [],
    "DB_USER=ann\nDB_PASS=tiny1\nhost: db.invalid": [
        "account",
        "weak_password",
        "host",
    ],
    f"https://x.invalid client_id=shop {FAKE_RANDOM_TOKEN}": [
        "url",
        "account",
        "random_word",
    ],
    f"client_id=shop {FAKE_RANDOM_TOKEN}": [],
    "postgres://ann:tiny1@db.invalid/shop": ["url", "url_login"],
    "user=ann password=long-enough-alone": ["account", "assign"],
    "ghp_" + "MadeUp" * 6: ["service_token"],
    "-----BEGIN RSA PRIVATE KEY-----\nMadeUp\n-----END RSA PRIVATE KEY-----": [
        "private_key"
    ],
}

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_BASE_RULES = [
    ("assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def expected_base_spans(text) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(_BASE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_weak_matches_are_reported_only_with_supporting_matches(spark):
    rows = scan_secrets(documents(spark, enumerate(EXPECTED_KINDS))).collect()
    kinds_by_id = {row.doc_id: [span.kind for span in row.spans] for row in rows}
    assert kinds_by_id == dict(enumerate(EXPECTED_KINDS.values()))


def test_each_secret_is_linked_to_its_nearest_parts(spark):
    text = "user=ann pwd=first host=aaa and then user=bob pwd=second user=cat"
    [row] = scan_secrets(documents(spark, [(1, text)])).collect()
    linked_parts = [
        [text[part.start : part.end] for part in credential]
        for credential in row.credentials
    ]
    assert linked_parts == [
        ["pwd=first", "user=ann", "host=aaa"],
        ["pwd=second", "user=bob", "host=aaa"],
    ]


def test_prefers_stronger_match_over_nearer_and_redacts_all_supporting_matches(spark):
    # Fake credentials.
    redactions = {
        f"aws_access_key_id = {FAKE_ACCESS_KEY}\naws_secret_access_key = {FAKE_RANDOM_TOKEN}": "aws_#\naws_secret_#",
        f"{FAKE_ACCESS_KEY} user=ann {FAKE_RANDOM_TOKEN}": "# # #",
        "pwd=tiny1 https://x.invalid host=db.invalid": "# # #",
        "user=ann user=bob pwd=tiny1\n\nuser=cat": "# # #\n\nuser=cat",
    }
    docs = documents(spark, enumerate(redactions))
    redacted_rows = redact_secrets(docs, "#").select("doc_id", "text").collect()
    assert dict(redacted_rows) == dict(enumerate(redactions.values()))
    [credential] = scan_secrets(docs.filter("doc_id = 0")).first().credentials
    assert (credential.secret.kind, credential.identifier.kind) == (
        "random_word",
        "access",
    )


def test_credential_links_match_brute_force(spark):
    evidence_levels = [(role, evidence) for role in ROLES for evidence in (1, 2, 2, 3)]
    parts = [
        CredentialPart(letter, role, evidence, f"{letter}(?:[^{letter}]{{0,20}}!)?")
        for letter, (role, evidence) in zip("abcdefghijkl", evidence_levels)
    ]
    rng = random.Random(2)
    fragments = [*"abcdefghijkl!", *["..."] * 12, ".\n\n."]
    max_distance = 4
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]

    for row in scan_secrets(
        documents(spark, enumerate(texts)), parts, max_distance
    ).collect():
        text, expected_spans, expected_evidence = texts[row.doc_id], set(), {}
        parts_by_span = {
            (p.kind, *m.span()): p for p in parts for m in re.finditer(p.pattern, text)
        }
        for secret in (
            span for span, part in parts_by_span.items() if part.role == SECRET
        ):
            nearby_spans = [
                span
                for span, part in parts_by_span.items()
                if part.role != SECRET
                and max(span[1] - secret[2], secret[1] - span[2]) <= max_distance
                and text.count("\n\n", 0, span[1]) == text.count("\n\n", 0, secret[1])
            ]
            supporting_evidence = [
                max(
                    (
                        parts_by_span[span].evidence
                        for span in nearby_spans
                        if parts_by_span[span].role == role
                    ),
                    default=0,
                )
                for role in ROLES[1:]
            ]
            if parts_by_span[secret].evidence + sum(supporting_evidence) >= CERTAIN:
                expected_spans |= {secret, *nearby_spans}
                expected_evidence[secret] = supporting_evidence
        assert sorted(map(tuple, row.spans)) == sorted(expected_spans)
        assert expected_evidence == {
            tuple(secret): [
                parts_by_span[tuple(span)].evidence if span else 0
                for span in supporting_spans
            ]
            for secret, *supporting_spans in row.credentials
        }


def test_secret_report_matches_reference_regexes(spark, corpus, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        "AKIA",
        "0123abcd",
        "ABCDEFG",
    ]
    rng, fragments = random.Random(1), [*fragments, "😀", " ", "\n", "user"]
    fuzzed_rows = [
        (2000 + n, "".join(rng.choices(fragments, k=80))) for n in range(300)
    ]
    many_secrets_row = (
        3000,
        f"é😀 user=ann {FAKE_ACCESS_KEY} token={'a1' * 8} " * 3000,
    )
    rows = [*corpus.texts.items(), *EDGE_CASE_ROWS, *fuzzed_rows, many_secrets_row]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.secret_report(spark, str(tmp_path)).collect()

    expected = []
    for doc_id, text in rows:
        spans = expected_base_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in _BASE_RULES
        ]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, spans))
    actual = [
        (
            *row[:5],
            [
                s
                for s in row.spans.split(",")
                if s.split(":")[0] in queries.BASE_SECRETS
            ],
        )
        for row in report
    ]
    assert_same_rows(actual, expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    filler = "é😀\n" * 1500
    rows = [
        (1, f"{FAKE_ACCESS_KEY} a token={'ab12' * 5} b"),
        (2, f"{filler}{'f' * 16}{filler}" * 3),
    ]
    redacted_df = redact_secrets(documents(spark, rows + EDGE_CASE_ROWS), "#")
    expected = [(1, "# a # b"), (2, f"{filler}#{filler}" * 3), *EDGE_CASE_ROWS]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert redacted_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("extra",) * len(CONFLICTING_COLUMNS)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
