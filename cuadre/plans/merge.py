"""Upserts into stored tables, for cases where overwriting whole months or tables would lose data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when

from cuadre import files
from cuadre.models import silver
from cuadre.models.silver import DOCUMENT_ID, VERSION_ORDER
from cuadre.operators.changes import apply_changes, compare_by_key
from cuadre.operators.joins import join_null_safe
from cuadre.operators.key_filter import KeyFilter
from cuadre.plans.progress import Run
from cuadre.scratch import Store, checkpoint, snapshots
from cuadre.sources.catalog import open_table, replace_table
from cuadre.sources.partitioned import PartitionedFolder, hash_buckets

INSERTED = "inserted"
UPDATED = "updated"
STALE = "stale"
UNTOUCHED = "untouched"

# Counterparty attributes tracked by downstream systems.
_FEED_ATTRIBUTES = ("nombre", "ultimo_mes_compra", "estado_cliente")


def open_document_store(
    spark: SparkSession, path: str, buckets: int = 1
) -> PartitionedFolder:
    """Open the table of current documents, which has the silver schema and monthly partitions.

    A new table can hash each month into ``buckets`` by document id, so a small batch reads and
    rewrites only the affected buckets. An existing table keeps the layout recorded in its folder.
    """
    monthly_store = PartitionedFolder(spark, path, silver.SCHEMA, ("periodo",))
    if buckets > 1 and not monthly_store.has_files():
        files.write_if_absent(spark, f"{path}/_buckets", str(buckets))
    if stored_buckets := files.read_text(spark, f"{path}/_buckets"):
        bucket_cols = hash_buckets(DOCUMENT_ID, int(stored_buckets))
        return replace(
            monthly_store, partition_by=("periodo", *bucket_cols), derived=bucket_cols
        )
    return monthly_store


def merge_documents(store: PartitionedFolder, incoming: DataFrame) -> DataFrame:
    """Upsert silver documents by id and return each incoming id with its ``merge_action``.

    An incoming document fully replaces the stored one, even across months, unless it is an older
    version. Documents absent from the batch are retained, so an incomplete export loses no data.
    Only partitions with a replaced document are rewritten; elsewhere, new documents are appended.
    The merge is idempotent, including when retried after an interruption.
    """
    store.recover()
    if not store.has_files():
        store.overwrite(incoming)
        return incoming.select(DOCUMENT_ID, lit(INSERTED).alias("merge_action"))

    with snapshots("merge", files.DOCUMENT_CODEC) as materialize:
        incoming = materialize(incoming)
        matching_buckets = store.read(
            store.partitions_of(incoming, any_value=["periodo"])
        )
        stored_versions = matching_buckets.select(
            DOCUMENT_ID, "periodo", *VERSION_ORDER
        )
        candidates = materialize(
            KeyFilter.of(incoming, DOCUMENT_ID).possible(stored_versions)
        )

        # Shuffle only the documents whose id may exist on both sides.
        key_filter = KeyFilter.of(candidates, DOCUMENT_ID)
        compared = materialize(
            _repartition_by_month(
                _compare_versions(key_filter.possible(incoming), candidates)
            )
        )
        unmatched = key_filter.ruled_out(incoming).withColumn(
            "merge_action", lit(INSERTED)
        )
        actions = compared.unionByName(unmatched, allowMissingColumns=True)
        _apply_merge_actions(store, actions, key_filter, materialize)
        return checkpoint(actions.select(DOCUMENT_ID, "merge_action"))


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance a small join result by month, so the rewrite avoids a full shuffle."""
    return df.hint("rebalance", "periodo")


def _compare_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``merge_action``, ``stored_month`` and ``resent`` (same version as the stored one)."""
    version = struct(*VERSION_ORDER)
    existing = stored.select(
        DOCUMENT_ID, col("periodo").alias("stored_month"), version.alias("held")
    )
    action = when(isnull("held"), INSERTED).when(version >= col("held"), UPDATED)
    return (
        join_null_safe(incoming, existing, [DOCUMENT_ID], "left")
        .withColumns(
            {"merge_action": action.otherwise(STALE), "resent": version == col("held")}
        )
        .drop("held")
    )


def _apply_merge_actions(
    store: PartitionedFolder,
    actions: DataFrame,
    key_filter: KeyFilter,
    materialize: Store,
) -> None:
    """Write the inserted and updated documents. ``key_filter`` must cover every updated id."""
    inserts, updates = (
        actions.filter(col("merge_action") == a) for a in (INSERTED, UPDATED)
    )

    # Compare content only when versions were resent, as those are nearly always unchanged.
    if resent_partitions := store.partitions_of(updates.filter("resent")):
        existing = key_filter.possible(store.read(resent_partitions))
        updates = materialize(
            _repartition_by_month(
                join_null_safe(updates, existing, silver.COLUMNS, "left_anti")
            )
        )

    affected_months = explode(array("periodo", "stored_month")).alias("periodo")
    if changed_partitions := store.partitions_of(
        updates.select(DOCUMENT_ID, affected_months)
    ):
        stored = store.read(changed_partitions)
        updated_ids = updates.select(DOCUMENT_ID)
        unmatched = join_null_safe(
            key_filter.possible(stored), updated_ids, [DOCUMENT_ID], "left_anti"
        )
        unchanged = key_filter.ruled_out(stored).union(_repartition_by_month(unmatched))
        upserts = updates.union(inserts.filter(store.holds(changed_partitions)))
        store.rewrite(
            unchanged.union(upserts.select(*unchanged.columns)), changed_partitions
        )
    store.append(inserts.filter(~store.holds(changed_partitions)))


def add_merge_actions(documents: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``merge_action`` to stored documents, marking those not in the batch as untouched."""
    batch_filter = KeyFilter.of(actions, DOCUMENT_ID)
    return (
        batch_filter.possible(documents)
        .join(actions, DOCUMENT_ID, "left")
        .unionByName(batch_filter.ruled_out(documents), allowMissingColumns=True)
        .fillna({"merge_action": UNTOUCHED})
    )


def build_counterparty_change_feed(changes: DataFrame) -> DataFrame:
    """Return inserts, deletes and updates to tracked attributes, with before and after values."""
    unchanged_sql = " AND ".join(
        f"before.{name} <=> after.{name}" for name in _FEED_ATTRIBUTES
    )
    return changes.filter(f"change <> 'update' OR NOT ({unchanged_sql})").selectExpr(
        "nit",
        "change",
        *(
            f"{side}.{n} AS {n}_{side}"
            for n in _FEED_ATTRIBUTES
            for side in ("before", "after")
        ),
    )


def merge_counterparty_changes(
    rebuilt_dim: DataFrame, table: str, run_folder: str
) -> DataFrame:
    """Sync the stored counterparty dimension with a rebuilt one and return the change feed.

    The feed is written to ``<run_folder>/feed`` before the table is modified, so a resumed run
    emits the same feed and applies it only once.
    """
    spark = rebuilt_dim.sparkSession
    run = Run(spark, run_folder)
    attributes = [name for name in rebuilt_dim.columns if name != "nit"]

    def compute_changes() -> DataFrame:
        compared = compare_by_key(
            open_table(spark, table), rebuilt_dim, "nit", attributes
        )
        return compared.dropna(subset="change")

    changes = run.keep("changes", compute_changes)
    feed = run.keep("feed", lambda: build_counterparty_change_feed(changes))
    merged = run.keep(
        "merged", lambda: apply_changes(open_table(spark, table), changes, "nit")
    )
    run.once("publish", lambda: replace_table(merged, table))
    return feed
