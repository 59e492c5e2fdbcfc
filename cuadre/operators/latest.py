"""Deduplication that keeps the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def recency_rank_sql(key: str, order_by: Sequence[str]) -> str:
    """Return SQL for the row number within ``key``, by ``order_by`` descending with nulls last."""
    order_clause = ", ".join(f"{expression} DESC NULLS LAST" for expression in order_by)
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {order_clause})"


def dedupe_latest(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the latest row per ``key``, ranked by the SQL expressions in ``order_by``, descending.

    Spark plans a rank-1 filter as a group limit on both sides of the shuffle, so every map task
    emits at most one row per key, however many duplicates it has. Null keys count as one key.
    """
    ranked = df.selectExpr("*", f"{recency_rank_sql(key, order_by)} AS _recency")
    return ranked.filter("_recency = 1").drop("_recency")
