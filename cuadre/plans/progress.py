"""Track the completed stages of a job so that a restart can skip them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cuadre import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A resumable job run. Reuse ``folder`` to resume it, or pass a new one to start a new run."""

    spark: SparkSession
    folder: str

    def once(self, stage: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless ``stage`` already completed. An interrupted action is rerun."""
        marker_path = f"{self.folder}/{stage}.done"
        if files.exists(self.spark, marker_path):
            log.info("Skipping stage %s, which has finished before", stage)
            return
        log.info("Starting stage %s", stage)
        action()
        files.write_text(self.spark, marker_path, "")

    def keep(self, stage: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Snapshot a stage's output once per run and return it, ignoring later input changes."""
        path = f"{self.folder}/{stage}"
        self.once(stage, lambda: build_df().write.mode("overwrite").parquet(path))
        return self.spark.read.parquet(path)
