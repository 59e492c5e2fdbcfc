"""Manage tables and views in the session's catalog, with one database per layer.

Tables are external and stored under their layer's folder, so a session without a metastore can
register files written by an earlier session. Each table alternates between two *slot* subfolders
(blue-green). A new version is written to the inactive slot and published only once complete, so a
failed write does not affect readers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cuadre import files, scratch
from cuadre.sources.partitioned import repartition_for_write

# Matches the output of a completed or interrupted Parquet write.
_WRITE_OUTPUT_GLOB = "{part-*.parquet,_SUCCESS,_temporary,.*.crc}"


def quoted(name: str) -> str:
    """Backtick-quote each part of a dotted SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in name.split("."))


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def ensure_layer(spark: SparkSession, layer: str, location: str | None = None) -> None:
    """Create a layer's database if it does not exist, by default in Spark's warehouse directory."""
    location_clause = f" LOCATION {sql_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(layer)}{location_clause}")


def create_scratch_layer(spark: SparkSession, label: str) -> str:
    """Create a uniquely named layer in shared storage to isolate a run from production layers."""
    layer = files.unique_name(label)
    ensure_layer(spark, layer, f"{scratch.get_shared_folder(spark)}/{layer}")
    return layer


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location, creating its layer if it does not exist."""
    layer, _, name = table.rpartition(".")
    layer = layer or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(quoted(layer)):
        ensure_layer(spark, layer)
    return f"{spark.catalog.getDatabase(quoted(layer)).locationUri}/{name}"


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata."""
    (metadata_json,) = spark.sql(f"DESCRIBE EXTENDED {quoted(table)} AS JSON").first()
    return json.loads(metadata_json)


def replace_table(
    rows: DataFrame, table: str, month: Column | None = None, grouped: bool = False
) -> DataFrame:
    """Overwrite a table with ``rows`` and return the table.

    With ``month``, the files are partitioned by month. If ``rows`` has it as ``periodo``, that
    becomes the table's partition column. Set ``grouped`` to skip the shuffle when the rows are
    already clustered by month.
    """
    spark = rows.sparkSession
    location = get_table_location(rows.sparkSession, table)
    # Publish first: an interrupted run may have left the catalog pointing at the target slot.
    version = _publish_latest_version(spark, table, location) + 1
    slot = f"{location}/slot{version % 2}"
    schema = rows.schema.toNullable()
    writer = rows.write
    if month is not None:
        partitioned_df = repartition_for_write(
            rows.withColumn("periodo", month), ("periodo",), grouped=grouped
        )
        writer = partitioned_df.write.partitionBy("periodo").option(
            "compression", files.DOCUMENT_CODEC
        )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(slot)
    manifest = {"schema": schema.jsonValue(), "by_month": month is not None}
    files.write_if_absent(spark, f"{slot}/_version{version}", json.dumps(manifest))
    _publish_latest_version(spark, table, location)
    return spark.table(quoted(table)).select(*map(quoted, schema.names))


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, re-registering it if it is missing from the catalog."""
    if not spark.catalog.tableExists(quoted(table)):
        location = get_table_location(spark, table)
        if not _publish_latest_version(spark, table, location):
            raise FileNotFoundError(f"The table {table} does not exist: {location}")
    return spark.table(quoted(table))


def _publish_latest_version(spark: SparkSession, table: str, location: str) -> int:
    """Point the catalog at the latest committed version and return its number, or 0 if none."""
    path_parts = (
        path.rpartition("/_version")
        for path in files.glob_paths(spark, f"{location}/*/_version*")
    )
    version, slot = max(
        ((int(version), slot) for slot, _, version in path_parts), default=(0, "")
    )
    metadata = (
        describe_table(spark, table) if spark.catalog.tableExists(quoted(table)) else {}
    )
    if metadata.get("type") == "MANAGED":
        raise FileExistsError(
            f"Refusing to replace {table}, whose files the catalog owns"
        )
    if not version or metadata.get("location") == slot:
        return version

    manifest = json.loads(files.read_text(spark, f"{slot}/_version{version}"))
    schema = StructType.fromJson(manifest["schema"])
    partitioned = manifest["by_month"] and "periodo" in schema.names
    if metadata and not partitioned and spark.table(quoted(table)).schema == schema:
        spark.sql(
            f"ALTER TABLE {quoted(table)} SET LOCATION {sql_string_literal(slot)}"
        )
        return version
    layout = (
        "PARTITIONED BY (periodo)"
        if partitioned
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    spark.sql(
        f"CREATE TABLE {quoted(table)} ({schema.toDDL()}) "
        f"USING parquet {layout} LOCATION {sql_string_literal(slot)}"
    )
    if partitioned:
        spark.catalog.recoverPartitions(quoted(table))
    return version


def replace_view(spark: SparkSession, view: str, query: str) -> DataFrame:
    """Create or replace a permanent view from a SELECT statement and return the view."""
    ensure_layer(spark, view.rpartition(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(view)} AS {query}")
    return spark.table(quoted(view))


def replace_folder(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with ``rows`` and return a DataFrame that reads from it.

    Fails if the path contains anything other than Parquet write output, so a mistyped path cannot
    delete unrelated data. Existing output is removed only after the new rows are materialized.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        output_count = files.count_glob_matches(spark, f"{path}/{_WRITE_OUTPUT_GLOB}")
        if (
            files.is_file(spark, path)
            or files.count_glob_matches(spark, f"{path}/*") > output_count
        ):
            raise FileExistsError(
                f"Refusing to replace {path}, which holds other files"
            )
        rows = scratch.checkpoint(rows)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
