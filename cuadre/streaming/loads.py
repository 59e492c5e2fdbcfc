"""Streaming jobs that load the landing, bronze and silver layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    map_from_arrays,
    try_element_at,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cuadre import files, schemas
from cuadre.functions.dates import truncate_to_month, try_parse_issue_date
from cuadre.functions.money import to_money, sum_or_zero
from cuadre.functions.privacy import require_salt
from cuadre.models.silver import VERSION_ORDER, build_silver_documents_prefiltered
from cuadre.models.staging import add_lineage, to_bronze
from cuadre.operators.joins import broadcast_if_small
from cuadre.plans.merge import open_document_store, merge_documents
from cuadre.quality.deliveries import ACCEPTED, validate_workbooks
from cuadre.scratch import snapshot
from cuadre.session import run_concurrently
from cuadre.sources.bronze import CLUSTER_BY
from cuadre.sources.landing import (
    landing_folder,
    month_partition_values,
    with_month_partitions,
)
from cuadre.sources.partitioned import PartitionedFolder
from cuadre.sources.workbooks import filter_data_rows, decode_workbooks
from cuadre.streaming.feed import BATCH_COLUMN, Feed, write_batch

_FILE_KEY_COLUMNS = list(schemas.FILE_KEY)


def stream_ingest_workbooks(
    feed: Feed, landing: str, ledger_path: str
) -> StreamingQuery:
    """Ingest incoming workbooks, keeping only the latest load in each month partition.

    Files from the same load accumulate across batches, and a late-arriving older load overwrites
    nothing. Every file is recorded at ``ledger_path`` with its status and months. The query tracks
    each month's current load in its state, so it must be the only writer to the landing folder.
    """

    def ingest_batch(deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        ledger_partition = f"{ledger_path}/{BATCH_COLUMN}={batch_id}"
        is_retry = files.exists(spark, ledger_partition)
        stored_loads = feed.note_before("loads", batch_id)
        with snapshot(decode_workbooks(deliveries), "decoded") as decoded_df:
            validation_df = validate_workbooks(
                decoded_df,
                months=collect_set(truncate_to_month(try_parse_issue_date())),
            )
            write_batch(validation_df, ledger_path, batch_id)
            ledger_df = spark.read.schema(validation_df.schema).parquet(
                ledger_partition
            )
            accepted_df = add_lineage(ledger_df.filter(col("status") == ACCEPTED))
            if latest_loads := _get_latest_loads_by_month(accepted_df, stored_loads):
                batch_files = broadcast_if_small(accepted_df)
                rows = _filter_rows_by_load(
                    filter_data_rows(decoded_df).join(
                        batch_files, _FILE_KEY_COLUMNS, "left_semi"
                    ),
                    latest_loads,
                )
                append_months = {
                    month for month, _ in latest_loads.items() & stored_loads.items()
                }
                _write_landing_batch(
                    rows,
                    landing_folder(spark, landing),
                    append_months,
                    batch_files if is_retry else None,
                )
        feed.note_after("loads", batch_id, stored_loads | latest_loads)

    return feed.for_each_workbook_batch(ingest_batch)


def _month_partition_path(day: Column | str) -> Column:
    return format_string("anio=%s/mes=%s", *month_partition_values(day).values())


def _get_latest_loads_by_month(
    accepted_df: DataFrame, stored_loads: Mapping[str, int]
) -> dict[str, int]:
    """Return the batch's latest load timestamp per month, unless a newer load is already stored."""
    latest_df = (
        accepted_df.withColumn("month", explode("months"))
        .groupBy(_month_partition_path("month"))
        .agg(F.max(unix_micros("cargado_en")))
    )
    return {
        month: load_ts
        for month, load_ts in latest_df.collect()
        if load_ts >= stored_loads.get(month, load_ts)
    }


def _filter_rows_by_load(rows: DataFrame, loads: Mapping[str, int]) -> DataFrame:
    """Filter export rows to the given load for each month and convert them to landing rows."""
    load_ts_by_month = map_from_arrays(lit(list(loads)), lit(list(loads.values())))
    target_load_ts = try_element_at(
        load_ts_by_month, _month_partition_path(try_parse_issue_date())
    )
    return with_month_partitions(
        add_lineage(rows.filter(unix_micros("cargado_en") == target_load_ts))
    )


def _write_landing_batch(
    rows: DataFrame,
    folder: PartitionedFolder,
    append_months: set[str],
    retried_files: DataFrame | None,
) -> None:
    """Append to ``append_months``, which already hold the same load, and overwrite other months.

    A retry rewrites ``append_months`` instead, since rows from ``retried_files`` may already exist.
    """
    folder.recover()
    if append_months and retried_files is not None:
        existing_df = folder.read(append_months).join(
            retried_files, list(VERSION_ORDER), "left_anti"
        )
        folder.rewrite(existing_df.unionByName(rows), append_months)
        return
    folder.overwrite(rows.filter(~folder.holds(append_months)))
    if append_months:
        folder.append(rows.filter(folder.holds(append_months)))


def summarize_landed_files(landing_df: DataFrame) -> DataFrame:
    """Return the row count, document count and total amount per month and source file."""
    return landing_df.groupBy("anio", "mes", "_archivo_origen", "_fecha_carga").agg(
        count("*").alias("row_count"),
        count_distinct("cufe_cude").alias("documents"),
        sum_or_zero(to_money("total")).alias("total"),
    )


def bronze_append_store(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return an append-only bronze table partitioned by month and batch ID.

    Pass its rows to ``plans.load.write_bronze_months`` to compact closed months into a warehouse.
    """
    schema = StructType(
        schemas.BRONZE.fields + schemas.fields(**{BATCH_COLUMN: LongType()})
    )
    return PartitionedFolder(spark, path, schema, ("periodo", BATCH_COLUMN), CLUSTER_BY)


def stream_bronze_load(
    feed: Feed, table: str, ledger_path: str, salt: str
) -> StreamingQuery:
    """Append incoming landing rows to bronze exactly once, pseudonymizing personal data.

    Each batch's row count and total amount are written to ``ledger_path`` for reconciliation.
    """
    require_salt(salt)

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        bronze_df = to_bronze(rows, salt).withColumn(BATCH_COLUMN, lit(batch_id))
        control_totals = rows.agg(
            count("*").alias("row_count"), sum_or_zero(to_money("total")).alias("total")
        )
        run_concurrently(
            spark,
            lambda: bronze_append_store(spark, table).overwrite(bronze_df),
            lambda: write_batch(control_totals, ledger_path, batch_id),
        )

    return feed.for_each_batch(feed.rows(schemas.LANDING), append_batch)


def stream_silver_documents(feed: Feed, table: str) -> StreamingQuery:
    """Upsert incoming bronze rows into a table of current, typed documents.

    The target table serves as the state: incoming versions are compared with stored ones, so the
    result is independent of arrival order. A batch reads only the buckets for its document IDs, and
    rewrites a month's bucket only if it updates a document in it.
    """

    def upsert_batch(rows: DataFrame, _: int) -> None:
        store = open_document_store(rows.sparkSession, table, feed.buckets)
        merge_documents(store, build_silver_documents_prefiltered(rows))

    return feed.for_each_batch(feed.rows(schemas.BRONZE), upsert_batch)
