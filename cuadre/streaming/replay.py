"""Replay stored tables as feeds to backfill or test a streaming job."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from cuadre import files
from cuadre.models.silver import DOCUMENT_ID, VERSION_ORDER
from cuadre.session import run_concurrently
from cuadre.sources.workbooks import write_drop_folder
from cuadre.streaming.feed import Feed

# With smaller buckets, file creation overhead would dominate the run time.
_BYTES_PER_BUCKET = 256 * 1024 * 1024


def replay_rows(df: DataFrame, folder: str, num_batches: int = 3) -> Feed:
    """Replay landing or bronze rows in about ``num_batches`` batches, with versions out of order."""
    batch_index = pmod(xxhash64(DOCUMENT_ID, *VERSION_ORDER), num_batches)

    def write_input_batch(index: int) -> None:
        writer = df.filter(batch_index == index).write
        writer.parquet(f"{folder}/arrivals/{index}", compression=files.DOCUMENT_CODEC)

    run_concurrently(
        df.sparkSession,
        *(partial(write_input_batch, index) for index in range(num_batches)),
    )
    return _create_feed(df.sparkSession, folder, "*/*.parquet", num_batches)


def replay_workbooks(deliveries: DataFrame, folder: str, num_batches: int = 3) -> Feed:
    """Replay archived workbooks in about ``num_batches`` batches, with loads in arbitrary order."""
    write_drop_folder(deliveries, f"{folder}/arrivals")
    return _create_feed(deliveries.sparkSession, folder, "*/*", num_batches)


def _create_feed(
    spark: SparkSession, folder: str, pattern: str, num_batches: int
) -> Feed:
    num_files = files.count_glob_matches(spark, f"{folder}/arrivals/{pattern}")
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    return Feed(
        spark,
        f"{folder}/arrivals",
        f"{folder}/checkpoint",
        files_per_batch=files_per_batch,
        # State partitions are never coalesced at run time, so scale their number with the input.
        state_partitions=max(files_per_batch, spark.sparkContext.defaultParallelism),
        buckets=math.ceil(sum(files.sizes(spark, folder).values()) / _BYTES_PER_BUCKET)
        or 1,
    )
