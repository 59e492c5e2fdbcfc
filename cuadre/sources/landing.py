"""The landing folder: ingested rows under ``anio=YYYY/mes=MM``, with PII in cleartext."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lpad, month, year
from pyspark.sql.types import StringType, StructType

from cuadre import files, schemas
from cuadre.functions.dates import parse_issue_date
from cuadre.models.staging import conform_types, union_batches
from cuadre.session import run_concurrently
from cuadre.sources.partitioned import PartitionedFolder

# Year and month are strings to preserve leading zeros in partition paths.
_STORED_SCHEMA = StructType(
    schemas.LANDING.fields + schemas.fields(anio=StringType(), mes=StringType())
)


def landing_folder(spark: SparkSession, root: str) -> PartitionedFolder:
    """Return the landing folder at ``root``, for jobs that manage its partitions directly."""
    return PartitionedFolder(spark, root, _STORED_SCHEMA, ("anio", "mes"))


def month_partition_values(date_col: Column | str) -> dict[str, Column]:
    """Return the ``anio`` and ``mes`` partition expressions for a date column."""
    return {"anio": lpad(year(date_col), 4, "0"), "mes": lpad(month(date_col), 2, "0")}


def with_month_partitions(df: DataFrame) -> DataFrame:
    """Conform to the stored schema: amounts as doubles, plus ``anio`` and ``mes`` as strings."""
    return conform_types(df, schemas.LANDING).withColumns(
        month_partition_values(parse_issue_date())
    )


def write_landing(df: DataFrame, root: str) -> None:
    """Overwrite the issue month partitions present in ``df``, leaving the others untouched."""
    landing_folder(df.sparkSession, root).overwrite(with_month_partitions(df))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read all landing rows, resolving columns by name. Fails if the folder has no files."""
    return _require_landing_folder(spark, root).read().drop("anio", "mes")


def read_landing_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing rows, if any, with the year and month partition columns cast to int."""
    partition_cols = {name: col(name).cast("int") for name in ("anio", "mes")}
    return landing_folder(spark, root).read().withColumns(partition_cols)


def read_inherited_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing folder written with per-month schema inference. Fails if it has no files.

    A single Parquet scan cannot read a column that is an integer in some files and a double in
    others. Each month's schema is read from one footer, and months with equal schemas share a scan.
    """

    def read_schema(path: str) -> StructType | None:
        if not files.count_glob_matches(spark, f"{path}/*.parquet"):
            return None
        return StructType(
            sorted(spark.read.parquet(path).schema, key=lambda field: field.name)
        )

    month_paths = _require_landing_folder(spark, root).partition_folders()
    month_schemas = run_concurrently(
        spark, *(partial(read_schema, path) for path in month_paths)
    )
    paths_by_schema = defaultdict(list)
    for path, schema in zip(month_paths, month_schemas, strict=True):
        if schema is not None:
            paths_by_schema[schema].append(path)
    scans = (
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    )
    return union_batches(*scans)


def _require_landing_folder(spark: SparkSession, root: str) -> PartitionedFolder:
    folder = landing_folder(spark, root)
    if not folder.has_files():
        raise FileNotFoundError(
            f"No landed months under {root}; ingest workbooks first"
        )
    return folder
