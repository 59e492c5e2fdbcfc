"""Approximate queries that run on the dataset in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas
from cuadre.dataset import Dataset, save_scratch_table
from cuadre.estimates import counts, quantiles


def approx_outlier_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the raw export's outlier fence from approximate quartiles."""
    return quantiles.approx_outlier_fence(Dataset(spark, folder).exports())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate document amount quantiles by category and month."""
    return quantiles.approx_amount_quantiles(Dataset(spark, folder).classified())


def approx_active_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counterparties over rolling windows from stored monthly sketches."""
    sketches = counts.counterparty_sketches(Dataset(spark, folder).classified())
    sketch_table = save_scratch_table(counts.COUNTERPARTY_SKETCHES, sketches)
    return counts.rolling_active_counterparties(sketch_table)


def approx_heavy_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter tax ids in bronze."""
    return counts.approx_heavy_counterparties(Dataset(spark, folder).bronze())


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every column in the raw export."""
    exports_df = Dataset(spark, folder).exports().selectExpr(*schemas.EXPORT_COLUMNS)
    return counts.approx_column_cardinality(exports_df)
