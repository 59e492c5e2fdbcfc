"""Detect and redact credentials using one deterministic finite automaton (DFA) for all rules.

A single reverse scan over the bytes marks every offset where a match starts, at a cost independent
of the number of rules. Match ends are then resolved only for those few offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuadre.llm.automaton import SEPARATOR_BYTE, Automaton, compile_patterns
from cuadre.llm.words import as_struct, concat_texts, apply_text_udf


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches a ``value`` of at least ``min_bytes`` immediately after a ``context``.

    Both patterns are greedy, and the context must not be able to consume part of the value. A
    rule's matches are leftmost and non-overlapping; a match that is too short is discarded, and
    the search resumes after it. The reported span is the value, or the full match if
    ``report_context`` is set. Redaction only ever replaces the value.
    """

    kind: str
    value: str
    min_bytes: int = 1
    context: str = ""
    report_context: bool = False


# Generic patterns: an assignment to a sensitive name, a cloud access key id, a long hex string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        report_context=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published token formats, and credentials in authorization headers and URLs.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", 30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.~=-]+", 20, context=r"Bearer\x20+"),
    SecretRule("url_login", r"[^\s/:@]+:[^\s/@]+@", context=r"[a-z]://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----"
        r"((-?[^-])*-----END [A-Z ]+-----|(\r?\n[A-Za-z0-9+/=]+)*)",
    ),
)

# No rule matches the placeholder, alone or together with the context before it.
PLACEHOLDER = "[SECRET]"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Scanner:
    """Compiled rules: one DFA for all match starts, plus a context DFA and a value DFA per rule."""

    rules: Sequence[SecretRule]
    beginnings: Automaton
    contexts: Sequence[Automaton]
    values: Sequence[Automaton]

    def spans(self, data: np.ndarray, values_only: bool = False) -> np.ndarray:
        """Return matches as sorted rows of (start byte offset, rule index, end byte offset)."""
        start_masks = self.beginnings.scan(data[::-1])[::-1]
        offsets = np.flatnonzero(start_masks)
        view = memoryview(data)
        matches = []
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            include_context = rule.report_context and not values_only
            for offset in offsets[start_masks[offsets] >> rule_idx & 1 == 1].tolist():
                if offset >= end:
                    start = self.contexts[rule_idx].longest_match(view, offset)
                    end = self.values[rule_idx].longest_match(view, start)
                    if end - start >= rule.min_bytes:
                        matches.append(
                            (offset if include_context else start, rule_idx, end)
                        )
        return np.array(sorted(matches), np.int64).reshape(-1, 3)


def compile_rules(rules: Sequence[SecretRule]) -> Scanner:
    """Compile ``rules`` into a scanner. The built-in rules need about 1,400 DFA states."""
    full_patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
    start_dfa = compile_patterns(full_patterns, anywhere=True, backwards=True)
    if start_dfa.accepts[0]:
        raise ValueError("A rule must not match the empty text")
    context_dfas = [compile_patterns([rule.context]) for rule in rules]
    return Scanner(
        rules,
        start_dfa,
        context_dfas,
        [compile_patterns([rule.value]) for rule in rules],
    )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add or replace ``secrets``, an array of the spans matched in each document.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by
    start, then by rule order, and those of different kinds may overlap. A null or empty text has
    no spans. Each row is scanned independently.
    """
    scanner = compile_rules(rules)
    kinds = pa.array([rule.kind for rule in rules], pa.string())

    def find_spans(texts: pa.Array) -> pa.Array:
        data, bounds = concat_texts(texts, SEPARATOR_BYTE)
        byte_starts, rule_indices, byte_ends = scanner.spans(data).T
        doc_offsets = bounds[np.searchsorted(bounds, byte_starts, side="right") - 1]
        byte_offsets = np.stack([doc_offsets, byte_starts, byte_ends])
        continuation_bytes = np.flatnonzero(data & np.uint8(0xC0) == 0x80)
        doc_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        spans = as_struct(
            kind=kinds.take(rule_indices), start=start - doc_start, end=end - doc_start
        )
        return pa.ListArray.from_arrays(np.searchsorted(byte_starts, bounds), spans)

    return docs.withColumn("secrets", apply_text_udf(find_spans, _SPANS_SCHEMA, "text"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping matches.

    All rows are preserved. Other columns and null texts are unchanged.
    """
    scanner = compile_rules(rules)

    def redact(texts: pa.Array) -> pa.Array:
        data, bounds = concat_texts(texts, SEPARATOR_BYTE)
        spans = scanner.spans(data, values_only=True)
        span_bounds = np.searchsorted(spans[:, 0], bounds)
        has_secrets = np.diff(span_bounds) > 0
        redacted = []
        for doc_idx in np.flatnonzero(has_secrets):
            parts, cursor = [], bounds[doc_idx]
            for start, _, end in spans[
                span_bounds[doc_idx] : span_bounds[doc_idx + 1]
            ].tolist():
                if start >= cursor:
                    parts.append(data[cursor:start])
                cursor = max(cursor, end)
            redacted.append(
                placeholder.encode().join(
                    [*parts, data[cursor : bounds[doc_idx + 1] - 1]]
                )
            )
        replacements = (
            pa.array(redacted, pa.binary()).view(pa.string()).cast(texts.type)
        )
        return pc.replace_with_mask(texts, pa.array(has_secrets), replacements)

    return docs.withColumn("text", apply_text_udf(redact, "string", "text"))
