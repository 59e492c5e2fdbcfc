"""Entry points that run the ML jobs on the dataset in ``folder`` and save models to scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.dataset import Dataset
from cuadre.learning import anomalies, documents, forecast, inactivity, segments
from cuadre.scratch import new_folder


def predict_customer_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's inactivity probability, backtested on the latest three months."""
    classified = Dataset(spark, folder).classified()
    return inactivity.predict_customer_inactivity(
        classified, new_folder(spark, "inactivity")
    )


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    classified = Dataset(spark, folder).classified()
    return segments.segment_customers(classified, new_folder(spark, "segments"))


def forecast_daily_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily sales and purchases for the latest eight weeks."""
    classified = Dataset(spark, folder).classified()
    return forecast.forecast_daily_amounts(classified, new_folder(spark, "forecast"))


def impute_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a document with missing payment terms was on credit."""
    classified = Dataset(spark, folder).classified()
    return documents.impute_payment_terms(
        classified, new_folder(spark, "payment_terms")
    )


def suggest_document_category(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a category for documents that match no classification rule."""
    classified = Dataset(spark, folder).classified()
    return documents.suggest_document_category(
        classified, new_folder(spark, "categories")
    )


def score_document_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank documents for audit by anomaly score, with the main reason for each score."""
    return anomalies.score_document_anomalies(Dataset(spark, folder).classified())
