"""A partitioned Parquet folder that supports overwriting individual partitions."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    format_string,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from cuadre import files
from cuadre.session import estimate_size_bytes, create_literal_table

BUCKET = "bucket"

# Below this size, file creation dominates write time, so repartition across all cores.
# A rebalance would coalesce the write into a single task.
_SMALL_WRITE_BYTES = 8 * 1024 * 1024

# File budget for skipping the shuffle: a few files per partition, plus extra based on row count.
_FILES_PER_PARTITION = 8
_ROWS_PER_EXTRA_FILE = 50_000


def hash_buckets(key: str, num_buckets: int) -> dict[str, str]:
    """Return a derived partition column that hashes ``key`` into ``num_buckets`` buckets."""
    return {BUCKET: f"pmod(xxhash64({key}), {num_buckets})"}


def is_clustered_by_partition(rows: DataFrame, partition: Column) -> bool:
    """Check whether a large write would stay within the file budget without a shuffle.

    This scans the partition column once, so pass a DataFrame read directly from files.
    """
    if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
        return False
    task_df = rows.select(partition.alias("part")).withColumn(
        "task", spark_partition_id()
    )
    max_files = count_distinct("part") * _FILES_PER_PARTITION
    max_files += F.sum("count") / _ROWS_PER_EXTRA_FILE
    return bool(
        task_df.groupBy("part", "task").count().agg(count("*") <= max_files).first()[0]
    )


def repartition_for_write(
    rows: DataFrame, partition_by: tuple[str, ...], *sort_by: str, grouped: bool = False
) -> DataFrame:
    """Repartition and sort rows to write few files per partition, splitting large partitions.

    Set ``grouped`` to skip the shuffle when the rows are already clustered by partition.
    """
    if grouped:
        return rows.sortWithinPartitions(*partition_by, *sort_by)
    if estimate_size_bytes(rows) <= _SMALL_WRITE_BYTES:
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    else:
        rows = rows.hint("rebalance", *partition_by)
    return rows.sortWithinPartitions(*partition_by, *sort_by)


@dataclass(frozen=True)
class PartitionedFolder:
    """A single-writer Parquet folder with an explicit schema that includes its partition columns.

    A partition is named by its subfolder, such as ``periodo=2026-04-01`` or ``anio=2026/mes=04``.
    Partitions are time periods or a fixed number of buckets, so partition lists stay small.
    ``derived`` maps computed partition columns, stored only in paths, to their SQL expressions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    def has_files(self) -> bool:
        """Check whether any partition contains Parquet files."""
        return (
            files.count_glob_matches(self.spark, f"{self._partition_glob}/*.parquet")
            > 0
        )

    def partition_folders(self) -> list[str]:
        """Return the full paths of the existing partitions."""
        return files.glob_paths(self.spark, self._partition_glob)

    def partitions_of(
        self, rows: DataFrame, any_value: Collection[str] = ()
    ) -> set[str]:
        """Return the partitions present in ``rows``, with ``*`` for columns in ``any_value``."""
        return {
            name for (name,) in rows.select(self._name(any_value)).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions, whose names may contain ``*`` wildcards.

        Other partitions are pruned before file listing. A missing folder reads as empty.
        """
        if partitions is None:
            folders = [self.path] if files.exists(self.spark, self.path) else []
        else:
            folders = [
                f
                for p in partitions
                for f in files.glob_paths(self.spark, f"{self.path}/{p}")
            ]
        if not folders:
            return create_literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*sorted(folders)).selectExpr(*self.schema.names)

    def holds(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of the given partitions."""
        return self._name().isin(sorted(partitions))

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, leaving existing files untouched."""
        self._writer(rows).mode("append").parquet(self.path)

    def overwrite(
        self, rows: DataFrame, partitions: Collection[str] = (), grouped: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows``. Retry the call if it is interrupted.

        Any of ``partitions`` with no rows are truncated. This evaluates ``rows`` again, so pass
        materialized data. Set ``grouped`` to skip the shuffle if already clustered by partition.
        """
        writer = self._writer(rows, grouped).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        if partitions:
            empty_df = (
                rows.selectExpr(*self.schema.names).drop(*self.partition_by).limit(0)
            )
            for partition in set(partitions) - self.partitions_of(rows):
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def rewrite(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Replace ``partitions`` with rows derived from this folder; some may end up empty.

        Plain Parquet overwrites are not atomic across partitions, so an interruption could lose the
        only copy of some rows. The new rows are therefore staged and recorded in a manifest first.
        Call ``recover`` before reading the folder for the next rewrite.
        """
        with files.own_folder(self.spark, self.path, "_staged") as staging_dir:
            writer = rows.selectExpr(*self.schema.names).write
            writer.parquet(f"{staging_dir}/rows", compression=files.DOCUMENT_CODEC)
            manifest = {
                "rows": f"{staging_dir.rpartition('/')[2]}/rows",
                "partitions": sorted(partitions),
            }
            files.write_text(self.spark, self._note_path, json.dumps(manifest))
            self.recover()

    def recover(self) -> None:
        """Complete the pending rewrite recorded in the manifest, if any."""
        try:
            manifest = json.loads(files.read_text(self.spark, self._note_path))
        except json.JSONDecodeError:
            # An empty or truncated manifest means no partition has been modified.
            return
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{manifest['rows']}"
        )
        self.overwrite(
            staged_df,
            manifest["partitions"],
            is_clustered_by_partition(staged_df, self._name()),
        )
        files.write_text(self.spark, self._note_path, "")

    @property
    def _note_path(self) -> str:
        return f"{self.path}/_pending_rewrite"

    @property
    def _partition_glob(self) -> str:
        return "/".join([self.path, *(f"{column}=*" for column in self.partition_by)])

    def _name(self, any_value: Collection[str] = ()) -> Column:
        pattern = "/".join(f"{column}=%s" for column in self.partition_by)
        values = (
            "'*'" if c in any_value else self.derived.get(c, c)
            for c in self.partition_by
        )
        return format_string(pattern, *(F.expr(f"string({value})") for value in values))

    def _writer(self, rows: DataFrame, grouped: bool = False) -> DataFrameWriter:
        derived_exprs = (f"{expr} AS {name}" for name, expr in self.derived.items())
        rows = rows.selectExpr(*self.schema.names, *derived_exprs)
        output_df = repartition_for_write(
            rows, self.partition_by, *self.sort_by, grouped=grouped
        )
        writer = output_df.write.option("compression", files.DOCUMENT_CODEC)
        return writer.partitionBy(*self.partition_by)
