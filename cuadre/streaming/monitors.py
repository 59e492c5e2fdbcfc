"""Streaming monitors for hourly document volume, outliers and unacknowledged invoices."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cuadre import files, schemas
from cuadre.functions.dates import truncate_to_month, parse_reception_time, utc_date
from cuadre.functions.documents import is_invoice
from cuadre.functions.money import DOCUMENT_AMOUNT_SQL_TYPE, to_money
from cuadre.models.silver import DOCUMENT_ID, build_silver_documents
from cuadre.operators.asof import next_event_within
from cuadre.operators.joins import broadcast_if_few
from cuadre.plans.progress import Run
from cuadre.quality.profile import compute_invoice_fence
from cuadre.scratch import checkpoint
from cuadre.sources.catalog import replace_folder
from cuadre.sources.partitioned import BUCKET, PartitionedFolder, hash_buckets
from cuadre.streaming.feed import BATCH_COLUMN, Feed, write_batch
from cuadre.streaming.state import add_to_totals, deduplicate_stream
from cuadre.vocabulary import ACKNOWLEDGEMENT, CREDIT_CODE, ISSUED, RECEIVED

# How long a customer has to acknowledge an invoice on credit.
ACKNOWLEDGEMENT_WINDOW = timedelta(hours=72)

SPAN = "span"

_YEAR = timedelta(days=365)
_PARTY_COLUMNS = ("nit_emisor", "nit_receptor")
_ACKNOWLEDGEMENT_SCHEMA = StructType(
    schemas.fields(
        cufe_cude=StringType(),
        nit_emisor=StringType(),
        nit_receptor=StringType(),
        received_at=TimestampType(),
        acknowledged=BooleanType(),
        acknowledged_at=TimestampType(),
        span=LongType(),
    )
)


def stream_reception_windows(
    feed: Feed, table: str, quarantine_path: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count documents per reception hour and direction, deduplicating repeated exports.

    ``late_documents`` counts those issued in an earlier month. A second query writes rows without a
    reception time to ``quarantine_path``.
    """
    rows = feed.rows(schemas.BRONZE)
    is_late = col("periodo") < truncate_to_month(utc_date("received_at"))
    # Emit late rows twice: once for the overall count and once for the late count.
    late_flags = when(is_late, lit([False, True])).otherwise(lit([False]))
    deduplicated_df = deduplicate_stream(
        rows.withColumn("received_at", parse_reception_time())
        .withColumn("hour", window("received_at", "1 hour"))
        .select("hour", "grupo", DOCUMENT_ID, explode(late_flags).alias("late"))
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(
            "hour.start AS window_start",
            "hour.end AS window_end",
            "grupo",
            "int(NOT late) AS documents",
            "int(late) AS late_documents",
        )
        keys = ["window_start", "window_end", "grupo"]
        replace_folder(
            add_to_totals(deltas, keys, f"{feed.checkpoint}/totals", batch_id), table
        )

    quarantine_df = rows.filter(parse_reception_time().isNull())
    return (
        feed.for_each_batch(deduplicated_df, update_counts, mode="update"),
        feed.start(
            quarantine_df.writeStream.format("parquet").option("path", quarantine_path),
            "quarantine",
        ),
    )


def stream_outlier_alerts(feed: Feed, bronze: DataFrame, table: str) -> StreamingQuery:
    """Append one alert per distinct (document, total) pair above the outlier fence of ``bronze``.

    The fence is computed on the first run and persisted next to the checkpoint, so restarts use the
    same threshold. Historical totals are persisted too, bucketed by document ID, so bronze is never
    read again. Alerts include the historical total, if any, but no names or tax IDs.
    """
    spark = feed.spark
    fence_path = f"{feed.checkpoint}/fence"
    total = col("total").cast(DOCUMENT_AMOUNT_SQL_TYPE)
    num_buckets = feed.bucket_count()
    baseline_df = build_silver_documents(bronze).select(
        DOCUMENT_ID, "tipo_de_documento", "total"
    )
    history = PartitionedFolder(
        spark,
        f"{feed.checkpoint}/history",
        baseline_df.schema,
        (BUCKET,),
        derived=hash_buckets(DOCUMENT_ID, num_buckets),
    )

    def initialize_fence() -> None:
        history.overwrite(baseline_df)
        fence_value = compute_invoice_fence(history.read(), total)
        files.write_text(
            spark, fence_path, "" if fence_value is None else str(fence_value)
        )

    Run(spark, feed.checkpoint).once("fence", initialize_fence)
    stored_fence = files.read_text(spark, fence_path)
    fence = lit(Decimal(stored_fence) if stored_fence else None)

    def append_alerts(outliers: DataFrame, batch_id: int) -> None:
        outliers = checkpoint(outliers)
        previous_totals = (
            history.read(history.partitions_of(outliers))
            .join(
                broadcast_if_few(outliers.select(DOCUMENT_ID)), DOCUMENT_ID, "left_semi"
            )
            .select(DOCUMENT_ID, struct("total").alias("loaded"))
        )
        alerts = outliers.join(previous_totals, DOCUMENT_ID, "left").select(
            DOCUMENT_ID,
            "total",
            fence.cast("double").alias("fence"),
            isnotnull("loaded").alias("known"),
            col("loaded.total").alias("previous_total"),
        )
        write_batch(alerts, table, batch_id)

    amounts = feed.rows(schemas.LANDING).select(
        DOCUMENT_ID, to_money("total").alias("total")
    )
    return feed.for_each_batch(
        deduplicate_stream(amounts.filter(total > fence)), append_alerts, mode="update"
    )


def acknowledgement_store(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return the ``stream_invoice_acknowledgements`` table, partitioned by reception time span."""
    return PartitionedFolder(spark, path, _ACKNOWLEDGEMENT_SCHEMA, (SPAN,))


def _select_invoices_and_events(rows: DataFrame) -> DataFrame:
    """Select invoices issued on credit and customer events, swapping the parties on events."""
    is_invoice_on_credit = (
        (col("grupo") == ISSUED) & is_invoice() & (col("forma_de_pago") == CREDIT_CODE)
    )
    is_acknowledgement = (col("grupo") == RECEIVED) & (
        col("tipo_de_documento") == ACKNOWLEDGEMENT
    )
    return (
        rows.filter(is_invoice_on_credit | is_acknowledgement)
        .withColumns(
            {"is_answer": is_acknowledgement, "received_at": parse_reception_time()}
        )
        .dropna(subset="received_at")
        .selectExpr(
            "is_answer",
            "if(is_answer, NULL, cufe_cude) AS cufe_cude",
            "if(is_answer, nit_receptor, nit_emisor) AS nit_emisor",
            "if(is_answer, nit_emisor, nit_receptor) AS nit_receptor",
            "received_at",
        )
    )


def stream_invoice_acknowledgements(feed: Feed, table: str) -> StreamingQuery:
    """Match each invoice on credit to the customer's first event within 72 hours, if any.

    Events carry no invoice ID and can arrive before the invoice or months later. A stream-stream
    join would need a watermark to emit unmatched invoices, and would pair every invoice of a
    high-volume customer with each of its events. Instead, both are written to a log partitioned by
    reception time span, and a batch recomputes only the spans within 72 hours of its rows. A span
    is a year divided by the feed's bucket count, with a minimum of 72 hours.
    """
    span_seconds = max(
        _YEAR // feed.bucket_count(), ACKNOWLEDGEMENT_WINDOW
    ).total_seconds()

    def to_span(timestamp: Column) -> Column:
        return floor(unix_seconds(timestamp) / span_seconds)

    def update_acknowledgements(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        received_at = col("received_at")
        batch_df = checkpoint(
            batch_df.distinct().withColumns(
                {SPAN: to_span(received_at), BATCH_COLUMN: lit(batch_id)}
            )
        )
        log_store = PartitionedFolder(
            spark, f"{feed.checkpoint}/log", batch_df.schema, (SPAN, BATCH_COLUMN)
        )
        log_store.overwrite(batch_df)

        # An event near the start of a span can acknowledge invoices in the previous span.
        affected_spans = array(
            SPAN, when(col("is_answer"), to_span(received_at - ACKNOWLEDGEMENT_WINDOW))
        )
        spans = [
            span
            for (span,) in batch_df.select(explode(affected_spans))
            .dropna()
            .distinct()
            .collect()
        ]
        log_df = log_store.read(
            {f"{SPAN}={span + offset}" for span in spans for offset in (0, 1)}
        )
        acknowledgements = next_event_within(
            log_df.filter(~col("is_answer") & col(SPAN).isin(spans))
            .drop(BATCH_COLUMN)
            .distinct(),
            log_df.filter("is_answer"),
            _PARTY_COLUMNS,
            "received_at",
            ACKNOWLEDGEMENT_WINDOW,
            "acknowledged_at",
        ).withColumn("acknowledged", isnotnull("acknowledged_at"))
        acknowledgement_store(spark, table).overwrite(acknowledgements)

    return feed.for_each_batch(
        _select_invoices_and_events(feed.rows(schemas.BRONZE)), update_acknowledgements
    )
