"""Test substring deduplication against a brute-force count of every word window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cuadre.llm.substrings import anchor_lengths, remove_repeated_passages
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    collect_sorted,
    split_words,
)


def brute_force_substring_dedup(rows, length):
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    hashes_by_doc = [
        [hash(tuple(w[i : i + length])) for i in range(len(w) - length + 1)]
        for _, w in tokenized_docs
    ]
    hash_counts = Counter(h for doc_hashes in hashes_by_doc for h in doc_hashes)
    for (doc_id, words), doc_hashes in zip(tokenized_docs, hashes_by_doc, strict=True):
        removed_positions = {
            i + k
            for i, h in enumerate(doc_hashes)
            if hash_counts[h] > 1
            for k in range(length)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


def make_overlapping_texts(length):
    """Build texts with shared passages just below, at and above the window length."""
    rng = random.Random(length)
    source_words = split_words(make_text("source", 12 * length + 200))

    def sample_passage():
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + length + rng.choice([-1, 0, 1, length])]
        )

    passage = make_text("passage", length + 3)
    texts = [
        f"{make_text(i, i % 3 * 20)} {sample_passage()}\n{make_text(-i, i % 2 * 9)}"
        for i in range(25)
    ]
    texts += [
        f"{make_text((i, 1), 10)} {passage} {make_text((i, 2), 10)}" for i in range(40)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(5)]
    texts += ["la " * length, "lo " * (length + 1), make_text("hot", 90).upper()]
    return [*texts, *[make_text("hot", 90)] * 80, f"before {make_text('hot', 90)}"]


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(35, 30_000), (50, 10**7), (13, 9000), (1, 10**5)]
)
def test_removed_words_match_brute_force(spark, length, block_bytes):
    rows = [*enumerate(make_overlapping_texts(length)), *EDGE_CASE_ROWS]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [i for span in row.removed for i in range(*span)],
            split_words(row.text),
        )
        for row in remove_repeated_passages(
            documents(spark, rows), length, block_bytes
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, length))


def test_preserves_whitespace_and_respects_document_boundaries(spark):
    texts = [" x\n\na b c  y\t", "a  b\nc", "p q", "r s", "p q", "r s", None]
    deduplicated_df = remove_repeated_passages(documents(spark, enumerate(texts)), 3)
    assert collect_sorted(deduplicated_df, "doc_id", "text") == list(
        enumerate([" x\n\ny\t", "", *texts[2:6], ""])
    )


def test_handles_heavy_duplication_without_relying_on_row_order(spark):
    long_text = make_text("flood", 40)
    short_text = make_text("brief", 34)
    rows = [(1, long_text), (None, long_text), (2, short_text), (3, None)] * 150
    rows += [
        (4, f"{make_text('own', 5)} {long_text}"),
        (5, f"{short_text} end"),
        (6, make_text("clean", 40)),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), 35, block_bytes=9000
    )
    assert "monotonically_increasing_id" not in get_physical_plan(deduplicated_df)
    expected = sort_rows(row[:3] for row in brute_force_substring_dedup(rows, 35))
    assert collect_sorted(deduplicated_df, "doc_id", "n_words", "n_removed") == expected


def test_anchor_lengths_double_up_to_window_length():
    assert [anchor_lengths(length) for length in (3, 35, 50)] == [
        [3],
        [9, 18, 35],
        [7, 14, 28, 50],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
