"""Streaming jobs that incrementally maintain the monthly balance and customer status.

A correction must retract the previous version's contribution. Spark's state store holds a few
values per document, so each batch is converted to additions and retractions through key lookups,
without rescanning the history.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from cuadre import schemas
from cuadre.functions.documents import balance_amount, customer_id, in_category
from cuadre.models.balance import LINE_BY_CATEGORY, sum_balance_lines, with_net_result
from cuadre.models.counterparties import (
    aggregate_customer_activity,
    add_customer_recency,
)
from cuadre.models.silver import build_silver_classified, type_documents
from cuadre.scratch import checkpoint
from cuadre.sources.catalog import replace_folder
from cuadre.sources.partitioned import BUCKET, PartitionedFolder, hash_buckets
from cuadre.streaming.feed import Feed
from cuadre.streaming.state import (
    BucketedCounts,
    add_to_totals,
    track_current_versions,
    compute_weighted_changes,
)

_STATUS_SCHEMA = StructType(
    schemas.fields(
        nit=StringType(),
        invoices=LongType(),
        primer_mes_compra=DateType(),
        ultimo_mes_compra=DateType(),
        meses_con_compras=LongType(),
        meses_sin_comprar=IntegerType(),
        estado_cliente=StringType(),
    )
)


def _read_classified_versions(feed: Feed, rules: DataFrame) -> DataFrame:
    return build_silver_classified(type_documents(feed.rows(schemas.BRONZE)), rules)


def stream_monthly_balance(feed: Feed, rules: DataFrame, table: str) -> StreamingQuery:
    """Maintain the monthly balance in ``table``, matching the batch model over all rows so far."""
    tracked_columns = {
        "periodo": col("periodo"),
        "categoria": col("categoria"),
        "amount": balance_amount(),
    }

    def update_balance(batch_df: DataFrame, batch_id: int) -> None:
        changes = compute_weighted_changes(
            batch_df, f"{feed.checkpoint}/corrections", batch_id
        )
        deltas = changes.filter(in_category(*LINE_BY_CATEGORY)).selectExpr(
            "periodo",
            "categoria",
            "weight AS documents",
            "if(weight > 0, amount, -amount) AS amount",
        )
        totals = add_to_totals(
            deltas, ["periodo", "categoria"], f"{feed.checkpoint}/totals", batch_id
        )
        balance_lines = totals.groupBy("periodo").agg(
            F.sum("documents").alias("documents"), *sum_balance_lines("amount")
        )
        replace_folder(with_net_result(balance_lines), table)

    version_updates = track_current_versions(
        _read_classified_versions(feed, rules), tracked_columns
    )
    return feed.for_each_batch(version_updates, update_balance, mode="update")


def customer_status_store(
    spark: SparkSession, path: str, buckets: int = 1
) -> PartitionedFolder:
    """Return the ``stream_customer_status`` table. ``buckets`` is only needed for writes."""
    return PartitionedFolder(
        spark, path, _STATUS_SCHEMA, (BUCKET,), derived=hash_buckets("nit", buckets)
    )


def stream_customer_status(feed: Feed, rules: DataFrame, table: str) -> StreamingQuery:
    """Maintain each customer's purchase activity and status in ``table``.

    Documents other than sales invoices are tracked too, because they can change the latest month
    and therefore the status of customers with no new activity. The whole table is rewritten only
    when that month changes. Otherwise a batch overwrites just its customers' bucket partitions.
    """
    tracked_columns = {"nit": customer_id(), "periodo": col("periodo")}
    num_buckets = feed.bucket_count()

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        previous_state = feed.note_before("customers", batch_id)
        changes = compute_weighted_changes(
            batch_df, f"{feed.checkpoint}/corrections", batch_id
        )
        status_store = customer_status_store(spark, table, num_buckets)
        deltas = checkpoint(
            changes.groupBy(
                *tracked_columns, expr(status_store.derived[BUCKET]).alias(BUCKET)
            )
            .agg(F.sum("weight").alias("count"))
            .filter("count <> 0")
        )
        counts_by_month = Counter(previous_state.get("documents"))
        counts_by_month += dict(
            deltas.groupBy(expr("string(periodo)")).sum("count").collect()
        )
        latest_month = max(counts_by_month, default=None)
        invoice_counts = BucketedCounts(
            f"{feed.checkpoint}/totals", deltas, previous_state.get("slots", ())
        )
        affected_buckets = invoice_counts.add(deltas.dropna(subset="nit"))

        stale_buckets = (
            affected_buckets
            if latest_month == previous_state.get("latest")
            else list(invoice_counts.slots)
        )
        activity = aggregate_customer_activity(
            invoice_counts.read(stale_buckets).withColumnRenamed("count", "invoices")
        )
        latest_month_df = spark.range(1, numPartitions=1).select(
            lit(latest_month).cast("date").alias("periodo")
        )
        customers = checkpoint(add_customer_recency(activity, latest_month_df))
        status_store.overwrite(
            customers, [f"{BUCKET}={bucket}" for bucket in stale_buckets]
        )
        state = {
            "documents": counts_by_month,
            "latest": latest_month,
            "slots": list(invoice_counts.slots.items()),
        }
        feed.note_after("customers", batch_id, state)

    version_updates = track_current_versions(
        _read_classified_versions(feed, rules), tracked_columns
    )
    return feed.for_each_batch(version_updates, update_status, mode="update")
