"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol ratios vary by language and site, so each rule rejects outliers
relative to the quartiles of the document's own group. The quartiles are estimated from mergeable
sketches. A group with too few documents falls back to the merged sketch of its language, and then
to that of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    struct,
    when,
)

from cuadre.llm import quantile_sketch
from cuadre.llm.words import (
    as_struct,
    combine_hashes,
    concat_texts,
    count_between,
    window_coverage_mask,
    is_repeated,
    apply_text_udf,
    split_words,
    window_hashes,
    word_hashes,
)
from cuadre.operators.joins import join_skewed_groups
from cuadre.scratch import checkpoint

GROUP_KEYS = ("lang", "source")
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3

# Reject documents that are too short to evaluate or mostly repetition, regardless of group.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_NON_LETTERS = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalpha())
_MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects high outliers of a signal ratio, and low outliers too if ``two_sided``.

    The threshold lies ``reach`` interquartile ranges beyond the quartile, but at least ``margin``,
    so that a low-variance group doesn't reject minor deviations.
    """

    name: str
    ratio: str
    margin: float
    two_sided: bool = False
    reach: float = 3.0


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 2.0, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.15),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.25),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.25),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.5),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.4),
)


def text_signals(column: str) -> Column:
    """Return a struct of the counts used by the quality rules, all 0 for an empty text.

    ``word_chars`` counts code points in words. ``n_repeat_words`` counts words covered by a word
    trigram that occurs more than once. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier one. Capital and non-letter counts cover ASCII only.
    """
    return apply_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS), column
    )


def adaptive_thresholds(
    signals_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_documents: int = 100,
) -> DataFrame:
    """Compute each group's ``fences``, a map from rule name to ``low`` and ``high`` thresholds.

    All documents that pass the base rules are used. A null language or source is a valid group key.
    """
    ratios = create_map(*(col for r in rules for col in (lit(r.name), expr(r.ratio))))
    ratios_df = signals_df.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        *GROUP_KEYS, explode(ratios).alias("rule", "value")
    )
    sketches = checkpoint(
        quantile_sketch.build_sketches(ratios_df, [*GROUP_KEYS, "rule"], "value")
    )

    scopes = expr("explode(array(array(lang, source), array(lang), array()))")
    merged_df = quantile_sketch.merge_sketches(
        sketches.withColumn("scope", scopes), ["scope", "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged_df, ["scope", "rule"], {"q1": 0.25, "q3": 0.75}
    )
    bounds = coalesce(
        *(when(F.col("rule") == rule.name, _iqr_bounds(rule)) for rule in rules)
    )
    scope_thresholds = (
        quartiles.filter((F.col("count") >= min_documents) | (size("scope") == 0))
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("rule", bounds))).alias("fences"))
    )
    return (
        sketches.select(*GROUP_KEYS)
        .distinct()
        .withColumn("scope", scopes)
        .join(scope_thresholds, "scope")
        .groupBy(*GROUP_KEYS)
        .agg(max_by("fences", size("scope")).alias("fences"))
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the id, signals, ``base_failed``, ``kept`` and ``failed_rules`` for each input row.

    Empty texts fail the base rules. A value equal to a threshold passes. Duplicate rows are counted
    separately and get the same result. The id may be null and does not affect the result.
    """
    signals_df = checkpoint(_with_signals(docs, F.col("doc_id")))
    evaluated_df = _apply_rules(
        signals_df, signals_df, adaptive_thresholds(signals_df, rules), rules
    )
    return evaluated_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "failed_rules"
    )


def filter_quality(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``. Texts are read twice and never persisted."""
    thresholds = adaptive_thresholds(_with_signals(docs), rules)
    signals_df = _with_signals(docs, struct("*").alias("row"))
    return (
        _apply_rules(signals_df, docs.select(_group()), thresholds, rules)
        .filter("kept")
        .select("row.*")
    )


def _group() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in GROUP_KEYS]


def _with_signals(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    df = docs.select(
        *passthrough_cols, *_group(), text_signals("text").alias("signals")
    )
    return df.select("*", "signals.*").drop("signals")


def _iqr_bounds(rule: QualityRule) -> Column:
    distance = greatest(rule.reach * (F.col("q3") - F.col("q1")), lit(rule.margin))
    low = F.col("q1") - distance if rule.two_sided else lit(0.0)
    return struct(low.alias("low"), (F.col("q3") + distance).alias("high"))


def _apply_rules(
    signals_df: DataFrame,
    groups: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule],
) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        return when(~expr(rule.ratio).between(bounds.low, bounds.high), rule.name)

    return (
        join_skewed_groups(
            signals_df,
            checkpoint(thresholds),
            GROUP_KEYS,
            groups,
            _MAX_BROADCAST_GROUPS,
        )
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
        .withColumn("failed_rules", array_compact(array(*map(flag_violation, rules))))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    text_buffer = data, bounds = concat_texts(texts)
    words = split_words(text_buffer)

    def count_bytes(byte_values: Sequence[int]) -> np.ndarray:
        return count_between(np.isin(np.arange(256), list(byte_values))[data], bounds)

    cumulative_bytes = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_hashes = window_hashes(word_hashes(data, words), REPEAT_NGRAM_SIZE)[starts]
    repeat_starts = starts[
        is_repeated(combine_hashes(ngram_hashes, words.owners()[starts]))
    ]
    lines_per_doc = [
        [line for line in data[start:end].tobytes().split(b"\n") if line.strip()]
        for start, end in pairwise(bounds.tolist())
    ]
    return as_struct(
        n_words=words.counts(),
        word_chars=np.diff(cumulative_bytes[words.bounds])
        - count_bytes(range(0x80, 0xC0)),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_doc],
        n_repeat_words=count_between(
            window_coverage_mask(repeat_starts, REPEAT_NGRAM_SIZE, words.bounds[-1]),
            words.bounds,
        ),
        n_lines=[len(lines) for lines in lines_per_doc],
        n_capitals=count_bytes(range(ord("A"), ord("Z") + 1)),
        n_non_letters=count_bytes(_NON_LETTERS),
    )
