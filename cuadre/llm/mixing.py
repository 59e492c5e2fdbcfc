"""Mix data sources to target weights with exact word counts.

Each source has a word budget and is repeated for as many full epochs as fit. To fill the remainder,
its documents are range-sorted by a seeded hash, and a distributed prefix sum of their word counts
locates the cutoff. The document at the cutoff is truncated to the remaining budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cuadre.llm.words import WHITE_SPACE, word_count
from cuadre.operators.joins import join_skewed_groups
from cuadre.operators.ordered import add_running_totals
from cuadre.scratch import checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting ``volume`` times the total word count across sources by weight.

    ``weights`` is either a mapping by source, with 0 for unlisted sources, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. Each source is capped at
    ``max_epochs`` times its word count, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Uses water-filling: a target is the lesser of the source's cap and its weight times a common
    level. Sources reach their caps in order of cap over weight, and each possible number of capped
    sources gives a level that is either correct or too low. The maximum is therefore the true
    level, and no iteration is needed.
    """
    totals = checkpoint(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = checkpoint(_with_weights(totals, config.weights))
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    running_totals = add_running_totals(
        sources.withColumn("full_at", try_divide(cap, weight)),
        [],
        [desc("full_at"), col("source")],
        running={"open_weight": weight, "open_ceiling": cap},
        overall={
            "words": col("source_size"),
            "ceilings": when(weight > 0, cap).otherwise(0),
        },
    )
    remaining_budget = config.volume * col("words") - (
        col("ceilings") - col("open_ceiling")
    )
    (level,) = (
        running_totals.filter(weight > 0)
        .agg(F.max(remaining_budget / col("open_weight")))
        .first()
    )
    target = least(cap.cast("double"), weight * (level or 0.0))
    return sources.select("source", "source_size", target.alias("target"))


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row with the number of words ``taken`` from it, including repeats.

    Each row also has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size``,
    ``target`` and full ``epochs``, the sort ``key``, and the ``extra`` words beyond those epochs.
    Each source contributes its rounded target. A null source is its own group, and empty texts
    contribute nothing. Ids may be null or duplicated; every row counts, and identical rows are
    allocated budget sequentially.
    """
    sizes = checkpoint(
        docs.select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            _sampling_key(config).alias("key"),
            monotonically_increasing_id().alias("tie"),
        )
    )
    running_totals = add_running_totals(
        sizes, ["source"], ["key", "tie"], {"through": col("size")}
    )
    return (
        join_skewed_groups(
            running_totals,
            compute_source_targets(sizes, config),
            ["source"],
            keys=sizes,
        )
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("extra", _allocate_budget(expr("budget - epochs * source_size")))
        .withColumn("taken", expr("epochs * size + extra"))
        .drop("tie", "through", "budget")
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply the plan from ``build_mix_plan``, emitting each row once per time it is sampled.

    Copies keep their id, and at most one row per source is truncated. Texts are not shuffled,
    since a document's key and its source's cutoff determine its number of copies.
    """
    cutoffs = checkpoint(
        build_mix_plan(docs, config)
        .groupBy("source", "epochs", expr("if(extra > 0, key, NULL) AS key"))
        .agg(F.sum("extra").alias("words"))
        .groupBy("source", "epochs")
        .agg(F.max("key").alias("last_key"), max_by("words", "key").alias("last_words"))
    )
    non_blank = docs.filter(col("text").rlike(f"[^{WHITE_SPACE}]"))
    keyed = non_blank.select(
        "source", _sampling_key(config).alias("key"), struct("*").alias("row")
    )
    joined = join_skewed_groups(keyed, cutoffs, ["source"], keys=docs)
    n_copies = expr("CAST(epochs + if(key < last_key, 1, 0) AS int)")
    full_docs = joined.select("row", explode(array_repeat(lit(0), n_copies))).select(
        "row.*"
    )

    cutoff_rows = checkpoint(
        joined.filter("key = last_key").withColumns(
            {"size": word_count("row.text"), "tie": monotonically_increasing_id()}
        )
    )
    running_totals = add_running_totals(
        cutoff_rows, ["source"], ["tie"], {"through": col("size")}
    )
    n_words = _allocate_budget(col("last_words"))
    text = col("row.text")
    truncated = when(n_words < col("size"), _truncate_words(text, n_words)).otherwise(
        text
    )
    cutoff_docs = running_totals.filter(n_words > 0).select(
        col("row").withField("text", truncated).alias("row")
    )
    return full_docs.union(cutoff_docs.select("row.*"))


def _sampling_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = add_running_totals(
        sources, [], [asc_nulls_last("source")], {"rank": lit(1)}
    )
    index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn("weight", lit([float(w) for w in weights])[index]).drop(
        "rank"
    )


def _allocate_budget(budget: Column) -> Column:
    """Return a row's share of ``budget``, allocated in order of the running total ``through``."""
    return greatest(least(budget - col("through"), lit(0)) + col("size"), lit(0))


def _truncate_words(text: Column, n_words: Column) -> Column:
    tokens = split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    return array_join(F.slice(tokens, 1, n_words.cast("int")), "")
