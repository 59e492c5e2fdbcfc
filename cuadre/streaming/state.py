"""Stateful operators for deduplication, change tracking and running totals.

State is held in streaming aggregations, which must run in update mode. They look up only the keys
in each batch and use map-side partial aggregation, so heavily duplicated rows do not cause skew.
A row's batch is identified by the batch timestamp, which is stable across retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    expr,
    lit,
    max_by,
    struct,
    unix_millis,
)

from cuadre.models.silver import DOCUMENT_ID, VERSION_ORDER
from cuadre.operators.joins import BROADCAST_MAX_ROWS, join_null_safe
from cuadre.scratch import checkpoint
from cuadre.sources.partitioned import BUCKET, PartitionedFolder
from cuadre.streaming.feed import BATCH_COLUMN


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*df.columns)
        .agg(expr("min(_batch) = max(_batch) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def track_current_versions(
    versions: DataFrame, tracked_columns: Mapping[str, Column]
) -> DataFrame:
    """Emit documents whose current version changed in a batch, for ``compute_weighted_changes``.

    State holds two entries per document regardless of its number of versions: the current version
    and the first one emitted. Duplicates and stale versions produce no output.
    """
    content = struct(*(column.alias(name) for name, column in tracked_columns.items()))
    # Rank earlier batches higher so that a duplicate doesn't replace the original.
    batch_rank = -unix_millis(current_timestamp())
    return (
        versions.withColumns({"content": content, "batch": batch_rank})
        .groupBy(DOCUMENT_ID)
        .agg(
            F.max(struct(*VERSION_ORDER, "content", "batch")).alias("current"),
            F.max(struct("batch", *VERSION_ORDER, "content")).alias("first"),
        )
        .filter(col("current.batch") == batch_rank)
        .selectExpr(
            DOCUMENT_ID,
            "current.content AS now",
            "if(first.batch = current.batch, NULL, first.content) AS original",
            "-first.batch div 86400000 AS first_day",
        )
    )


def compute_weighted_changes(
    current_df: DataFrame, folder: str, batch_id: int
) -> DataFrame:
    """Convert ``track_current_versions`` output to additions (``weight`` 1) and retractions (-1).

    A document's first correction retracts the values held in state. For later ones, corrections are
    logged under ``folder``, partitioned by the day the document first arrived, and only the
    affected partitions are read.
    """
    current_df = checkpoint(current_df)
    corrections = current_df.filter("original IS NOT NULL")
    log_entries = corrections.selectExpr(
        DOCUMENT_ID, "now", "first_day", f"{batch_id}L AS {BATCH_COLUMN}"
    )
    log_store = PartitionedFolder(
        current_df.sparkSession, folder, log_entries.schema, ("first_day", BATCH_COLUMN)
    )
    additions = current_df.selectExpr("now.*", "1 AS weight")
    counts_by_day = dict(corrections.groupBy("first_day").count().collect())
    if not counts_by_day:
        return additions

    previous_df = corrections.selectExpr(
        DOCUMENT_ID, "original AS now", "first_day", f"-1L AS {BATCH_COLUMN}"
    )
    log_df = log_store.read([f"first_day={day}" for day in counts_by_day])
    if log_df.inputFiles():
        ids = corrections.select(DOCUMENT_ID)
        ids = (
            broadcast(ids) if sum(counts_by_day.values()) <= BROADCAST_MAX_ROWS else ids
        )
        prior_corrections = join_null_safe(
            log_df.filter(col(BATCH_COLUMN) < batch_id), ids, [DOCUMENT_ID], "inner"
        )
        versions_by_document = previous_df.unionByName(prior_corrections).groupBy(
            DOCUMENT_ID
        )
        previous_df = versions_by_document.agg(max_by("now", BATCH_COLUMN).alias("now"))
    log_store.overwrite(log_entries)
    return additions.union(previous_df.selectExpr("now.*", "-1 AS weight"))


def add_to_totals(
    deltas: DataFrame, keys: Sequence[str], folder: str, batch_id: int
) -> DataFrame:
    """Add a batch's deltas to running totals per key, and return the stored totals.

    All non-key columns are summed, and a key is dropped when its ``documents`` count reaches 0.
    Batches alternate between two subfolders, so a retry reads the same starting totals.
    """
    value_columns = [name for name in deltas.columns if name not in keys]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    reader = deltas.sparkSession.read.schema(sum_by_key(deltas).schema)
    if batch_id > 0:
        deltas = deltas.unionByName(reader.parquet(f"{folder}/{(batch_id - 1) % 2}"))
    sum_by_key(deltas).filter("documents <> 0").write.parquet(
        f"{folder}/{batch_id % 2}", "overwrite"
    )
    return reader.parquet(f"{folder}/{batch_id % 2}")


class BucketedCounts:
    """Running counts for high-cardinality keys. A batch reads and rewrites only affected buckets.

    Rows have key columns, a ``bucket`` and a ``count``. Each bucket alternates between two slots,
    so a batch retried with the same ``slots`` reads the same starting counts.
    """

    def __init__(
        self, folder: str, template_df: DataFrame, slots: Iterable[Sequence[int]]
    ) -> None:
        schema = template_df.withColumn("slot", lit(0)).schema
        self.folder = PartitionedFolder(
            template_df.sparkSession, folder, schema, (BUCKET, "slot")
        )
        self.slots = dict(slots)

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows with a nonzero count from the given buckets."""
        active_partitions = [
            f"{BUCKET}={b}/slot={self.slots[b]}" for b in buckets if b in self.slots
        ]
        return self.folder.read(active_partitions).filter("count <> 0").drop("slot")

    def add(self, deltas: DataFrame) -> list[int]:
        """Apply checkpointed deltas and return the affected buckets."""
        affected_buckets = [
            bucket for (bucket,) in deltas.select(BUCKET).distinct().collect()
        ]
        slot_one_buckets = [
            bucket for bucket in affected_buckets if self.slots.get(bucket) == 0
        ]
        self.folder.overwrite(
            deltas.unionByName(self.read(affected_buckets))
            .groupBy(*deltas.drop("count").columns)
            .agg(F.sum("count").alias("count"))
            .withColumn("slot", col(BUCKET).isin(slot_one_buckets).cast("int"))
        )
        self.slots |= dict.fromkeys(affected_buckets, 0) | dict.fromkeys(
            slot_one_buckets, 1
        )
        return affected_buckets
