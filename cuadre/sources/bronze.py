"""The bronze table: all loaded rows, partitioned by issue month, with PII pseudonymized."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import LongType, StringType, StructType

from cuadre import files, schemas
from cuadre.models.silver import DOCUMENT_ID, FULL_ORDER, add_arrival_tiebreaker
from cuadre.session import in_own_session, create_literal_table
from cuadre.sources.catalog import (
    describe_table,
    quoted,
    sql_string_literal,
    get_table_location,
)
from cuadre.sources.partitioned import repartition_for_write, is_clustered_by_partition

# Sort order within each month, so Parquet statistics allow data skipping by group and type.
CLUSTER_BY = ("grupo", "tipo_de_documento")

FileCounts = Mapping[str, int]

_ALL_MONTHS = "all"
_FILE_ALLOCATION_SCHEMA = StructType(
    schemas.fields(_key=StringType(), _first=LongType(), _files=LongType())
)


def ensure_bronze_table(
    spark: SparkSession, table: str, buckets: int | None = None
) -> None:
    """Create the table if it does not exist, recovering any partitions already at its location.

    With ``buckets``, all versions of a document hash to the same bucket in every month, so silver
    can select the current version without a shuffle. The shuffle then runs once per load instead
    of once per query. Bucketing writes one file per bucket per month, so use it for large tables.
    An existing table keeps its layout, which is recorded in the ``_buckets`` file in its folder.
    """
    if spark.catalog.tableExists(quoted(table)):
        return
    location = get_table_location(spark, table)
    has_partitions = files.count_glob_matches(spark, f"{location}/periodo=*") > 0
    files.make_folder(spark, location)
    if buckets and not has_partitions:
        files.write_text(spark, f"{location}/_buckets", str(buckets))
    options = f"partitionOverwriteMode 'dynamic', compression '{files.DOCUMENT_CODEC}'"
    layout = f"OPTIONS ({options}) PARTITIONED BY (periodo)"
    if stored_buckets := files.read_text(spark, f"{location}/_buckets"):
        layout += (
            f" CLUSTERED BY ({DOCUMENT_ID}) SORTED BY ({', '.join(CLUSTER_BY)})"
            f" INTO {int(stored_buckets)} BUCKETS"
        )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({schemas.BRONZE.toDDL()}) "
        f"USING parquet {layout} LOCATION {sql_string_literal(location)}"
    )
    if has_partitions:
        spark.catalog.recoverPartitions(quoted(table))


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """Read a bronze table. Fails if it has never been loaded."""
    if not spark.catalog.tableExists(quoted(table)):
        files.require_exists(spark, get_table_location(spark, table), f"table {table}")
        ensure_bronze_table(spark, table)
    return spark.table(quoted(table))


def overwrite_months(
    df: DataFrame, table: str, file_counts: FileCounts | None = None
) -> None:
    """Overwrite the month partitions present in ``df``, leaving the others untouched.

    ``file_counts`` optionally sets the number of output files for each month.
    """
    spark = df.sparkSession
    metadata = describe_table(df.sparkSession, table)
    # insertInto resolves columns by position.
    df = df.selectExpr(*spark.table(quoted(table)).columns)
    if buckets := metadata.get("num_buckets"):
        df = df.repartition(buckets, DOCUMENT_ID)
    elif file_counts:
        df = _repartition_by_file_counts(df, "string(periodo)", file_counts)
    else:
        is_clustered = is_clustered_by_partition(df, col("periodo"))
        df = repartition_for_write(df, ("periodo",), *CLUSTER_BY, grouped=is_clustered)

    if (
        metadata.get("storage_properties", {}).get("partitionOverwriteMode")
        == "dynamic"
    ):
        df.write.insertInto(quoted(table), overwrite=True)
        return
    # A table created elsewhere uses the session's overwrite mode; the default would truncate it.
    with in_own_session(
        df, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ) as isolated_df:
        isolated_df.write.insertInto(quoted(table), overwrite=True)
    spark.catalog.refreshTable(quoted(table))


def append_loads(df: DataFrame, table: str, rows_per_file: int = 1_000_000) -> None:
    """Append bronze rows, writing each load to separate files as if appended individually."""
    ensure_bronze_table(df.sparkSession, table)
    load_key = "concat_ws(' ', periodo, _fecha_carga)"
    row_counts = df.groupBy(expr(load_key)).count().collect()
    if file_counts := {
        key: math.ceil(row_count / rows_per_file) for key, row_count in row_counts
    }:
        _repartition_by_file_counts(
            df.select(*schemas.BRONZE.names), load_key, file_counts
        ).write.insertInto(quoted(table))


def record_reload(
    spark: SparkSession, table: str, months: Iterable[date] | None = None
) -> None:
    """Write marker files recording ``months`` (all by default) as the most recently loaded."""
    sequence = 1 + max(_read_reload_sequence(spark, table).values(), default=0)
    for month in [_ALL_MONTHS] if months is None else months:
        files.write_text(
            spark, f"{get_table_location(spark, table)}/_reloads/{sequence}_{month}", ""
        )


def get_version_order(spark: SparkSession, table: str) -> tuple[str, ...]:
    """Return the version sort order, breaking ties on load and file by the latest reload."""
    sequences = _read_reload_sequence(spark, table)
    last_full_seq = sequences.pop(_ALL_MONTHS, 0)
    cases = [
        f"WHEN DATE'{month}' THEN {n}"
        for month, n in sequences.items()
        if n > last_full_seq
    ]
    return (
        add_arrival_tiebreaker(f"CASE periodo {' '.join(cases)} END")
        if cases
        else FULL_ORDER
    )


def _read_reload_sequence(spark: SparkSession, table: str) -> dict[str, int]:
    marker_paths = files.glob_paths(
        spark, f"{get_table_location(spark, table)}/_reloads/[0-9]*"
    )
    markers = (path.rpartition("/")[2].split("_") for path in marker_paths)
    return dict(sorted((month, int(sequence)) for sequence, month in markers))


def _repartition_by_file_counts(
    df: DataFrame, key_expr: str, file_counts: FileCounts
) -> DataFrame:
    """Distribute each key's rows round-robin across its output files, with one task per file."""
    offsets = accumulate(file_counts.values(), initial=0)
    allocation_df = create_literal_table(
        df.sparkSession,
        list(zip(file_counts, offsets, file_counts.values())),
        _FILE_ALLOCATION_SCHEMA,
    )
    joined_df = df.join(broadcast(allocation_df), expr(f"{key_expr} = _key"), "left")
    file_id = expr(
        "int(_first + pmod(monotonically_increasing_id() + spark_partition_id(), _files))"
    )
    repartitioned_df = joined_df.withColumn("_file", file_id).repartitionById(
        sum(file_counts.values()), "_file"
    )
    return repartitioned_df.select(*df.columns).sortWithinPartitions(
        "periodo", *CLUSTER_BY
    )
