"""Change data capture between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when


def compare_by_key(
    before: DataFrame,
    after: DataFrame,
    key: str,
    columns: Sequence[str],
    added: str = "insert",
    removed: str = "delete",
    changed: str = "update",
) -> DataFrame:
    """Diff two snapshots by key, returning ``before`` and ``after`` structs and a ``change`` label.

    Each struct holds ``columns`` and is null if the key is missing from that side. ``change`` is
    one of the three labels, or null if the row is unchanged. Column comparison is null-safe.
    """
    old = before.select(key, struct(*columns).alias("before"))
    new = after.select(key, struct(*columns).alias("after"))
    change_type = (
        when(isnull("before"), added)
        .when(isnull("after"), removed)
        .when(col("before") != col("after"), changed)
    )
    return old.join(new, key, "full").withColumn("change", change_type)


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the upserts and deletes from ``compare_by_key`` to ``target``. This is idempotent."""
    retained = target.join(changes.select(key), key, "left_anti")
    return retained.unionByName(
        changes.filter("after IS NOT NULL").select(key, "after.*")
    )
