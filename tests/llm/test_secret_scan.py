"""Test the secret-scanning automaton against Python regexes. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cuadre.llm import queries
from cuadre.llm.automaton import compile_patterns
from cuadre.llm.secret_scan import (
    SecretRule,
    compile_rules,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}

# Fake test credentials: each matches a real format but grants no access.
EXAMPLES = {
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 20,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_test_" + "X" * 24,
    "jwt": "eyJ" + "X" * 12 + ".eyJ" + "X" * 12 + ".XXXX",
    "private_key": "-----BEGIN PRIVATE KEY-----\nProc-Type: 4\nXX\n-----END PRIVATE KEY-----",
}
FRAGMENTS = [
    *"token TOKEN Passwd password api_key apiKey secret ſecret toKen".split(),
    *"AKIA = = : \" ' é 😀 x - .".split(),
    *(" ", "  ", "\n", "abc123", "0123456789ab", "QRSTUVWX", "token=", "AKIAQRSTUVWX"),
]


def find_secrets_by_regex(text):
    spans = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_generic_rules_match_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 300))) for _ in range(1500)
    ]
    texts += [
        "token=token: abcdefgh",
        "f" * 23,
        "f" * 24,
        "é" + "0" * 100_000,
        "token=",
        "abcdefgh",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text, *_ in rows:
        spans = find_secrets_by_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    assert collect_sorted(queries.secret_findings(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_assignment_span_starts_at_key_name(spark):
    # Both values are fake test credentials.
    rows = [(1, f'é Token = "{"ab" * 12}"'), (2, "password=short")]
    assert dict(
        collect_sorted(find_secrets(documents(spark, rows)), "doc_id", "secrets")
    ) == {
        1: [("assign", 2, 35), ("hex", 11, 35)],
        2: [],
    }


def test_detects_known_credential_formats(spark):
    cases = [(kind, "é ", secret, " end") for kind, secret in EXAMPLES.items()]
    cases += [
        ("bearer", "Bearer ", "X" * 30, ""),
        ("url_login", "db://", "me:madeup@", "host/x"),
    ]
    rows = [(i, "".join(parts)) for i, (_, *parts) in enumerate(cases)]
    actual = dict(
        collect_sorted(find_secrets(documents(spark, rows)), "doc_id", "secrets")
    )
    for i, (kind, prefix, secret, _) in enumerate(cases):
        assert actual[i] == [(kind, len(prefix), len(prefix + secret))]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    rows = [
        (1, f'é token = "{"ab" * 20}" and {EXAMPLES["github"]}'),
        (2, "f" * 30),
        (3, "see https://example.org:80/a@b, the secret is out"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df)
    expected_redacted = [(1, 'é token = "[SECRET]" and [SECRET]'), (2, "[SECRET]")]
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(
        r[:2] for r in [*expected_redacted, *rows[2:]]
    )
    assert collect_sorted(redacted_df.drop("text")) == collect_sorted(
        docs_df.drop("text")
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_automaton_is_minimal():
    """The first pattern needs four states to track the last two characters, plus a dead state."""
    assert len(compile_patterns(["(a|b)*a(a|b)"]).transitions) == 5
    assert len(compile_patterns(["a(b|c)*|a[bc]+|ab"]).transitions) == 3


@pytest.mark.parametrize(
    "pattern", ["c(aa)+", "c[ab]*c", "(ab|b){2,3}c?", r"(?i)A[^a]\w", "(a*b)*c"]
)
def test_vectorized_scan_matches_regex_at_every_offset(pattern):
    rng = random.Random(pattern)
    text = "".join(rng.choices("abc", k=900)) + "c" + "a" * 1700 + "c"
    automaton = compile_patterns([pattern], anywhere=True, backwards=True)
    is_match_start = automaton.scan(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    assert is_match_start.tolist() == [
        bool(re.compile(pattern).match(text, i)) for i in range(len(text))
    ]


def test_rejects_invalid_rules():
    with pytest.raises(re.error):
        compile_rules([SecretRule("ahead", "a(?=b)")])
    with pytest.raises(ValueError, match="empty"):
        compile_rules([SecretRule("anything", "a*")])
