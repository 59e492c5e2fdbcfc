"""File source configuration and helpers for running streaming queries."""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cuadre import files
from cuadre.session import session_settings
from cuadre.sources import workbooks

log = logging.getLogger(__name__)

# Partition column that holds the batch ID in tables appended to by micro-batch.
BATCH_COLUMN = "lote"

DEFAULT_BUCKETS = 128

_SECONDS_BETWEEN_LISTINGS = 30

# State has one entry per document, so default to on-disk RocksDB with changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source on ``folder``, read by one job that checkpoints to ``checkpoint``.

    Without a ``poll_interval`` (e.g. ``"1 minute"``), a query processes the available files and
    stops. ``state_partitions`` defaults to the session's number of shuffle partitions. ``buckets``
    sets how many buckets the job's tables have, so that a batch touches only the affected ones.
    Both are fixed on the first run. Workbooks whose path matches the ``in_progress`` regular
    expression are treated as incomplete uploads.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int = 1_000
    poll_interval: str | None = None
    state_partitions: int | None = None
    buckets: int = DEFAULT_BUCKETS
    in_progress: str | None = None

    def bucket_count(self) -> int:
        """Return the value of ``buckets`` persisted on the job's first run."""
        return files.read_or_init_number(
            self.spark, f"{self.checkpoint}/buckets", self.buckets
        )

    def note_before(self, name: str, batch_id: int) -> dict:
        """Read the state the previous batch saved as ``name``. A retry reads the same state."""
        state_path = f"{self.checkpoint}/{name}/{(batch_id - 1) % 2}.json"
        return json.loads(files.read_text(self.spark, state_path)) if batch_id else {}

    def note_after(self, name: str, batch_id: int, content: dict) -> None:
        """Save a small JSON state file for the next batch. Must be called in every batch."""
        state_path = f"{self.checkpoint}/{name}/{batch_id % 2}.json"
        files.write_text(self.spark, state_path, json.dumps(content))

    def rows(self, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return self._reader().schema(schema).parquet(self.folder)

    def for_each_workbook_batch(
        self, handler: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Start a query over incoming files, with the same columns as ``read_drop_folder``.

        Spark's file source skips empty and hidden files. For each of those, a *ticket* (a small
        marker file containing its path) is written next to the checkpoint. Tickets are read as a
        second source.
        """
        scan = self._reader().option("ignoreMissingFiles", bool(self.in_progress))
        scan = scan.load(self.folder, "binaryFile", workbooks.BINARY_FILE_SCHEMA)
        tickets = self.spark.readStream.text(
            self._issue_tickets(), wholetext=True
        ).toDF("path")
        scanned_files = workbooks.scanned_files(scan, self.folder, self.in_progress)
        deliveries = workbooks.to_deliveries(
            scanned_files.union(workbooks.fetch_files(tickets)), self.folder
        )
        query = self.for_each_batch(deliveries, handler)
        if self.poll_interval:
            Thread(
                target=self._keep_issuing_tickets, args=(query,), daemon=True
            ).start()
        return query

    def start(self, writer: DataStreamWriter, name: str = "main") -> StreamingQuery:
        """Start a streaming query. Each query in a job needs a unique ``name``."""
        if self.poll_interval:
            writer = writer.trigger(processingTime=self.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        settings = {
            k: self.spark.conf.get(k, None) or v for k, v in _STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.checkpoint}/{name}")

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``handler`` may receive a batch again after a restart."""
        return self.start(stream_df.writeStream.outputMode(mode).foreachBatch(handler))

    def _issue_tickets(self) -> str:
        tickets_dir = f"{self.checkpoint}/tickets"
        files.make_folder(self.spark, tickets_dir)
        for path in workbooks.list_skipped_files(
            self.spark, self.folder, self.in_progress
        ):
            path_hash = hashlib.sha256(path.encode()).hexdigest()
            files.write_if_absent(self.spark, f"{tickets_dir}/{path_hash}", path)
        return tickets_dir

    def _keep_issuing_tickets(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self._issue_tickets()
            except Exception:
                log.exception("Listing %s failed and will be tried again", self.folder)
            time.sleep(_SECONDS_BETWEEN_LISTINGS)

    def _reader(self) -> DataStreamReader:
        files.require_exists(self.spark, self.folder, "watched folder")
        return self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            # Moved files keep their modification time, and by default Spark skips files more than
            # a week older than the newest one.
            maxFileAge="36500d",
        )


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch to its own partition of ``table``, so that retries are idempotent."""
    rows.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
