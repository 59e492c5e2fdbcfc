"""Tests that mix targets match an iterative reference and that output word counts meet them."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest

from cuadre.llm.mixing import MixConfig, mix_documents, build_mix_plan
from cuadre.llm.queries import MIX_CONFIG
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    collect_sorted,
    split_words,
)

SOURCES = {"B": 3, "a": 90, "b": 200, "é": 25, "😀": 60, "￿": 120, None: 40}
ROWS = [
    *(
        (1000 * source_index + i, make_text((source, i), 1 + 7 * i % 90), "en", source)
        for source_index, (source, count) in enumerate(SOURCES.items(), start=1)
        for i in range(count)
    ),
    *[(5, make_text("hot", 37), "en", "copies")] * 300,
    (6, None, "en", "blank"),
    *(row for row in EDGE_CASE_ROWS if row[0] != 906),
]


def reference_mix_targets(rows, config):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(config.weights)))
    targets = {}
    while weights:
        words_per_weight = (
            config.volume * word_counts.total() - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            s
            for s, weight in weights.items()
            if weight * words_per_weight > config.max_epochs * word_counts[s]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = config.max_epochs * word_counts[source]
            del weights[source]
    return targets


@pytest.mark.parametrize(
    "recipe", [MIX_CONFIG, MixConfig((1, 3), 0.4, seed=2), MixConfig((1,), 9, 2)]
)
def test_each_source_meets_target_word_count(spark, spread_out, recipe):
    docs_df = documents(spark, ROWS)
    targets = reference_mix_targets(ROWS, recipe)
    plan = build_mix_plan(docs_df, recipe).collect()
    assert sort_rows((r.doc_id, r.size) for r in plan) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(0 <= row.taken <= recipe.max_epochs * row.size for row in plan)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert sum(0 < row.extra < row.size for row in source_rows) <= 1

    mixed_df = mix_documents(docs_df, recipe)
    actual_counts = Counter()
    planned_counts = Counter()
    assert mixed_df.columns == docs_df.columns
    original_texts = {row[0]: row[1] for row in ROWS if row[1]}
    for row in mixed_df.collect():
        assert split_words(row.text) and original_texts[row.doc_id].startswith(row.text)
        actual_counts[row.doc_id] += len(split_words(row.text))
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts


def test_plan_is_independent_of_row_order_and_partitioning(spark):
    reordered_df = documents(spark, ROWS[::-1]).repartition(5)
    assert collect_sorted(
        build_mix_plan(documents(spark, ROWS), MIX_CONFIG)
    ) == collect_sorted(build_mix_plan(reordered_df, MIX_CONFIG))


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (i, make_text(i, 10), "en", source)
        for i, source in enumerate(["a", "b", None] * 4)
    ]
    plan_df = build_mix_plan(documents(spark, rows), MixConfig({"a": 3, None: 1}))
    assert dict(collect_sorted(plan_df.groupBy("source").sum("taken"))) == {
        "a": 90,
        "b": 0,
        None: 30,
    }


def test_handles_empty_input_and_null_text(spark):
    assert build_mix_plan(documents(spark, []), MIX_CONFIG).count() == 0
    assert collect_sorted(
        build_mix_plan(documents(spark, [(1, None)]), MIX_CONFIG), "target", "taken"
    ) == [(0.0, 0)]
