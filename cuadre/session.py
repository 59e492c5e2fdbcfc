"""SparkSession setup and helpers for running jobs on an externally managed session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre import files

# These settings only tune performance; results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("cuadre")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def in_own_session(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated copy of its session, so ``settings`` affect no other job."""
    spark = rows.sparkSession
    view = files.unique_name("handed_over")
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: on-disk size for a scan, far too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, as a local relation that needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
