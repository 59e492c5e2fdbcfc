"""Helpers for measuring Spark shuffle and task result sizes during a block of code."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def make_long_id(seed: int) -> str:
    """Return a synthetic document ID with the same length as a real one."""
    return hashlib.sha384(str(seed).encode()).hexdigest()


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``shuffled`` and ``to_driver`` byte counts."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = spark_context.statusStore().stageList(
            empty_list, False, False, no_quantiles, empty_list
        )
        iterator = stages.iterator()
        while iterator.hasNext():
            yield iterator.next()

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(shuffled=stage.shuffleWriteBytes(), to_driver=stage.resultSize())
