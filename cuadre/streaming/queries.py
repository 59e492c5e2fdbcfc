"""Run each streaming job in scratch space against a replay of the dataset in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.dataset import SAMPLE_SALT, Dataset
from cuadre.plans.merge import open_document_store
from cuadre.scratch import new_folder
from cuadre.sources.landing import read_landing_by_month
from cuadre.streaming import loads, monitors, summaries
from cuadre.streaming.feed import BATCH_COLUMN, Feed, await_streams
from cuadre.streaming.replay import replay_rows, replay_workbooks


def _create_replay_feed(df: DataFrame) -> Feed:
    return replay_rows(df, new_folder(df.sparkSession, "feed"))


def stream_ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the workbooks into landing and return a summary per month and source file."""
    feed = replay_workbooks(
        Dataset(spark, folder).workbooks(), new_folder(spark, "feed")
    )
    landing = new_folder(spark, "landing")
    await_streams(
        loads.stream_ingest_workbooks(feed, landing, new_folder(spark, "ledger"))
    )
    return loads.summarize_landed_files(read_landing_by_month(spark, landing))


def stream_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the landing rows to an empty bronze table and return the table."""
    feed = _create_replay_feed(Dataset(spark, folder).landing())
    table = new_folder(spark, "bronze")
    await_streams(
        loads.stream_bronze_load(feed, table, new_folder(spark, "ledger"), SAMPLE_SALT)
    )
    return loads.bronze_append_store(spark, table).read().drop(BATCH_COLUMN)


def stream_silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bronze rows in micro-batches and return the table of current documents."""
    feed = _create_replay_feed(Dataset(spark, folder).bronze())
    table = new_folder(spark, "documents")
    await_streams(loads.stream_silver_documents(feed, table))
    return open_document_store(spark, table).read()


def stream_monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Update the monthly balance incrementally from a bronze replay and return the final table."""
    dataset = Dataset(spark, folder)
    table = new_folder(spark, "balance")
    await_streams(
        summaries.stream_monthly_balance(
            _create_replay_feed(dataset.bronze()), dataset.rules(), table
        )
    )
    return spark.read.parquet(table)


def stream_customer_status(spark: SparkSession, folder: str) -> DataFrame:
    """Update customer status incrementally from a bronze replay and return the final table."""
    dataset = Dataset(spark, folder)
    table = new_folder(spark, "customers")
    await_streams(
        summaries.stream_customer_status(
            _create_replay_feed(dataset.bronze()), dataset.rules(), table
        )
    )
    return summaries.customer_status_store(spark, table).read()


def stream_reception_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay bronze and return document counts per reception hour."""
    feed = _create_replay_feed(Dataset(spark, folder).bronze())
    table = new_folder(spark, "traffic")
    await_streams(
        *monitors.stream_reception_windows(feed, table, new_folder(spark, "quarantine"))
    )
    return spark.read.parquet(table)


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outliers in the landing rows against the bronze baseline and return all alerts."""
    dataset = Dataset(spark, folder)
    table = new_folder(spark, "alerts")
    await_streams(
        monitors.stream_outlier_alerts(
            _create_replay_feed(dataset.landing()), dataset.bronze(), table
        )
    )
    return spark.read.parquet(table).drop(BATCH_COLUMN)


def stream_invoice_acknowledgements(spark: SparkSession, folder: str) -> DataFrame:
    """Replay bronze and return every invoice on credit with its acknowledgement status."""
    feed = _create_replay_feed(Dataset(spark, folder).bronze())
    table = new_folder(spark, "answers")
    await_streams(monitors.stream_invoice_acknowledgements(feed, table))
    return monitors.acknowledgement_store(spark, table).read().drop(monitors.SPAN)
