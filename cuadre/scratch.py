"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from cuadre import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="cuadre-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{get_shared_folder(spark)}/{files.unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, materializing the DataFrame and truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def snapshot(
    rows: DataFrame, label: str, codec: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet for the duration of a ``with`` block.

    Unlike a checkpoint, a snapshot supports column pruning on read.
    """
    spark = rows.sparkSession
    with files.own_folder(spark, get_shared_folder(spark), label) as folder:
        rows.write.parquet(f"{folder}/rows", compression=codec)
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def snapshots(label: str, codec: str | None = None) -> Iterator[Store]:
    """Yield a function that creates snapshots, all cleaned up when the ``with`` block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(snapshot(rows, label, codec))
