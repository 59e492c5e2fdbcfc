"""Test quality signals against a Python reference, and per-group adaptive thresholds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cuadre.llm import quality_rules, quantile_sketch, queries
from cuadre.llm.quality_rules import SIGNALS, filter_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    table,
    collect_sorted,
    split_words,
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_signals_and_base_rules_match_reference(spark):
    repeated_text = make_text("half", 15)
    texts = [
        "a a a a",
        "x y\n\nx y\n \nx y \n \nx y\r\nx y",
        "#1 <b>50%</b> & a|b *$",
        make_text(49, 49),
        make_text(50, 50),
        f"{repeated_text} {make_text('rest', 30)} {repeated_text}",
        f"{repeated_text} {make_text('rest', 29)} {repeated_text}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = sort_rows((row[0], *reference_signals(row[1])) for row in rows)
    assert collect_sorted(quality_df, "doc_id", *SIGNALS[:5], "base_failed") == expected
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark, spread_out):
    def make_markup_text(seed):
        return (
            make_text(seed, 100)
            .replace("a ", "a# ")
            .replace("e ", "e* ")
            .replace("o ", "o| ")
        )

    def make_long_word_text(seed):
        return " ".join(word * 2 for word in split_words(make_text(seed, 100)))

    rows = [(i, make_text(i, 100), "en", "news") for i in range(500)]
    rows += [(1000 + i, make_markup_text(i), "en", None) for i in range(110)]
    rows += [
        (2000 + i, make_long_word_text(i), "de", f"site{i % 11}") for i in range(110)
    ]
    rows += [
        (3000, make_markup_text(0), "en", "news"),
        (3001, make_long_word_text(0), "en", "news"),
        (3002, make_text(0, 100), "de", "site1"),
        (3003, make_text(0, 100).upper(), None, "unknown"),
    ]
    rejected_df = evaluate_quality(documents(spark, rows)).filter("NOT kept")
    assert dict(collect_sorted(rejected_df, "doc_id", "failed_rules")) == {
        3000: ["symbols"],
        3001: ["word_length"],
        3002: ["word_length"],
        3003: ["capitals"],
    }


def test_filter_preserves_full_rows_when_groups_exceed_broadcast_limit(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(quality_rules, "_MAX_BROADCAST_GROUPS", 0)
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = filter_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == sort_rows(
        [(906,), (908,), (908,), (None,), (-(2**63),)]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 2001)
    df = table(
        spark,
        ((0, i % 7, float(v)) for i, v in enumerate(values)),
        "g int, p int, v double",
    )
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["g", "p"], "v"), ["g"]
    )
    actual = quantile_sketch.estimate_quantiles(
        merged_df, ["g"], {"low": 0.1, "high": 0.9}
    ).first()
    assert actual["count"] == len(values)
    assert [actual.low, actual.high] == pytest.approx(
        np.quantile(values, [0.1, 0.9]), rel=0.011
    )


def test_quality_results_agree_with_sample_labels(spark, sample):
    labels_df = queries.read_table(spark, sample, "labels")
    labeled_results_df = (
        queries.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted(labeled_results_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
