"""Jobs that rewrite bronze month partitions in place: compaction and masking of leaked PII.

The table may hold the only copy of its rows, so new rows are staged next to it, reconciled and
recorded in a manifest before they replace the old files. Every job that writes to the table first
commits any pending rewrite, so an interruption at any point neither loses nor duplicates rows.
"""

from __future__ import annotations

import json
import logging
import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, when
from pyspark.sql.types import LongType, StringType, StructType

from cuadre import files, schemas
from cuadre.functions.money import to_money, sum_or_zero
from cuadre.functions.privacy import Pseudonymizer
from cuadre.operators.joins import broadcast_if_small, salted_join
from cuadre.quality.audits import (
    PARTIES,
    cleartext_tax_id,
    extract_cleartext_ids,
    find_leaked_ids,
)
from cuadre.quality.reconcile import require_reconciled
from cuadre.scratch import snapshot
from cuadre.session import create_literal_table
from cuadre.sources.bronze import FileCounts, overwrite_months, read_bronze
from cuadre.sources.catalog import describe_table, get_table_location

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Merged files compress better than their inputs, so the first pass may write too many files.
_MAX_COMPACTION_PASSES = 3

_DATA_FILE_PATTERN = re.compile(r"/periodo=([0-9-]+)/[^_./][^/]*")
_FILE_STATS_COLUMNS = (
    "files_before",
    "files_after",
    "bytes_after",
    "largest_file_bytes",
)
_FILE_STATS_SCHEMA = StructType(
    schemas.fields(month=StringType(), **dict.fromkeys(_FILE_STATS_COLUMNS, LongType()))
)


def rewrite_months(
    spark: SparkSession,
    table: str,
    months: Collection[str],
    change: Callable[[DataFrame], DataFrame] | None = None,
    file_counts: FileCounts | None = None,
) -> None:
    """Rewrite the given months. The optional ``change`` must preserve row counts and totals."""
    existing = read_bronze(spark, table).filter(
        col("periodo").cast("string").isin(*months)
    )
    layer_folder = get_table_location(spark, table).rpartition("/")[0]
    with files.own_folder(spark, layer_folder, "_staged") as staging_path:
        (change(existing) if change else existing).write.parquet(f"{staging_path}/rows")
        require_reconciled(
            existing, spark.read.schema(existing.schema).parquet(f"{staging_path}/rows")
        )
        manifest = {"rows": f"{staging_path}/rows", "file_counts": file_counts}
        files.write_text(spark, _note_path(spark, table), json.dumps(manifest))
        commit_pending_rewrite(spark, table)


def commit_pending_rewrite(spark: SparkSession, table: str) -> None:
    """Commit the staged rows of a pending rewrite to the table, if there is one."""
    try:
        manifest = json.loads(files.read_text(spark, _note_path(spark, table)))
    except json.JSONDecodeError:
        # An empty or truncated manifest means that no partition has been modified.
        return
    staged = spark.read.schema(read_bronze(spark, table).schema).parquet(
        manifest["rows"]
    )
    overwrite_months(staged, table, manifest["file_counts"])
    files.write_text(spark, _note_path(spark, table), "")


def compact_bronze(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Merge small files, split oversized ones, and return monthly counts, totals and file stats.

    A month is rewritten, clustered by direction and type, if its file count exceeds one plus two
    per ``target_bytes`` of data, or if any file is larger than twice ``target_bytes``. All rows are
    preserved unchanged, including old versions.
    """
    read_bronze(spark, table)
    metadata = describe_table(spark, table)
    if metadata.get("num_buckets"):
        raise ValueError("The files of a bucketed table follow from its buckets")
    commit_pending_rewrite(spark, table)

    def plan_compaction(sizes_by_month: dict[str, list[int]]) -> FileCounts:
        return {
            month: math.ceil(sum(sizes) / target_bytes)
            for month, sizes in sizes_by_month.items()
            if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
            or max(sizes) > 2 * target_bytes
        }

    sizes_before = sizes_after = _get_file_sizes(spark, metadata["location"])
    for _ in range(_MAX_COMPACTION_PASSES):
        if file_counts := plan_compaction(sizes_after):
            rewrite_months(spark, table, file_counts, file_counts=file_counts)
            sizes_after = _get_file_sizes(spark, metadata["location"])
    if remaining := plan_compaction(sizes_after):
        log.warning(
            "Files of %d bytes can't be reached in %s", target_bytes, sorted(remaining)
        )

    file_stats = [
        (m, len(sizes_before[m]), len(sizes), sum(sizes), max(sizes))
        for m, sizes in sizes_after.items()
    ]
    return (
        read_bronze(spark, table)
        .groupBy("periodo")
        .agg(
            count("*").alias("row_count"),
            count_distinct("cufe_cude").alias("documents"),
            count_distinct("_fecha_carga").alias("loads"),
            sum_or_zero(to_money("total")).alias("total"),
        )
        .join(
            broadcast(create_literal_table(spark, file_stats, _FILE_STATS_SCHEMA)),
            expr("string(periodo) = month"),
        )
        .drop("month")
    )


def mask_leaked_persons(spark: SparkSession, table: str, salt: str) -> DataFrame:
    """Pseudonymize employees and contractors left in cleartext on other rows, and return the table.

    Tax IDs and names get the same pseudonyms as on person rows. Only months with a leak are
    rewritten. The job is idempotent: hashing a pseudonym again matches no known person.
    """
    pseudonymize = Pseudonymizer(spark, salt)
    commit_pending_rewrite(spark, table)
    bronze = read_bronze(spark, table)
    with snapshot(
        find_leaked_ids(bronze, salt).selectExpr("nit", "true AS leaks"), "leaked"
    ) as leaked_ids:

        def mask_leaks(df: DataFrame) -> DataFrame:
            for party in PARTIES:
                keyed = df.withColumn("nit", cleartext_tax_id(party))
                tax_ids = bronze.select(cleartext_tax_id(party).alias("nit"))
                flagged = salted_join(
                    keyed, leaked_ids, ["nit"], spread_by="cufe_cude", keys=tax_ids
                )
                masked_cols = {
                    name: when(col("leaks"), pseudonymize(name)).otherwise(col(name))
                    for name in (f"nit_{party}", f"nombre_{party}")
                }
                df = flagged.withColumns(masked_cols).select(*bronze.columns)
            return df

        cleartext_ids = (
            extract_cleartext_ids(bronze).select("nit", "periodo").distinct()
        )
        affected_periods = cleartext_ids.join(
            broadcast_if_small(leaked_ids), "nit"
        ).selectExpr("string(periodo)")
        if months := [month for (month,) in affected_periods.distinct().collect()]:
            rewrite_months(spark, table, months, mask_leaks)
    return read_bronze(spark, table)


def _note_path(spark: SparkSession, table: str) -> str:
    return f"{get_table_location(spark, table)}/_pending_rewrite"


def _get_file_sizes(spark: SparkSession, location: str) -> dict[str, list[int]]:
    """Return the size in bytes of each data file, grouped by month."""
    sizes_by_month = defaultdict(list)
    prefix_length = len(files.qualify_path(spark, location))
    for path, size in files.sizes(spark, location).items():
        if match := _DATA_FILE_PATTERN.fullmatch(path, prefix_length):
            sizes_by_month[match[1]].append(size)
    return sizes_by_month
