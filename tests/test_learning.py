"""Tests for holdout accuracy and data leakage in the machine learning jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

from cuadre.dataset import Dataset
from cuadre.learning import anomalies, documents, forecast, inactivity, segments
from cuadre.scratch import checkpoint
from tests.builders import classified, make_document


@pytest.fixture(scope="module")
def history(spark, sample):
    return checkpoint(Dataset(spark, sample).classified())


def as_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def area_under_curve(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_inactivity_model_beats_baseline_without_data_leakage(spark, history, tmp_path):
    result = as_pandas(
        inactivity.predict_customer_inactivity(history, str(tmp_path)), "nit"
    )
    labels = result.went_inactive
    auc = area_under_curve(result.probability, labels)
    assert auc >= area_under_curve(result.idle_months, labels)
    assert ((result.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)
    assert spark.read.parquet(f"{tmp_path}/metrics").first().auc == pytest.approx(
        auc, abs=0.001
    )

    current = as_pandas(
        inactivity.predict_current_inactivity(history, str(tmp_path)), "nit"
    )
    assert set(current.index) > set(result.index)
    assert current.probability.corr(current.idle_months) > 0.5

    latest_month = history.where("categoria = 'venta'").agg(F.max("periodo")).first()[0]
    is_holdout = col("periodo") > add_months(lit(latest_month), -3)
    masked_df = history.withColumn(
        "nit_tercero", when(is_holdout, "x").otherwise(col("nit_tercero"))
    )
    retrained = as_pandas(
        inactivity.predict_customer_inactivity(masked_df, str(tmp_path)), "nit"
    )
    assert retrained.went_inactive.all()
    assert np.allclose(retrained.probability, result.probability, atol=1e-9)


@pytest.mark.parametrize(("months", "error_limit"), [(6, 0.95), (7, 0.9), (9, 0.85)])
def test_inactivity_model_beats_baseline_on_short_history(
    spark, tmp_path, months, error_limit
):
    """Customers look similar over a short history, which limits any model's gain over baseline."""
    full_df = Dataset(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).classified()
    latest_month = full_df.where("categoria = 'venta'").agg(F.max("periodo")).first()[0]
    recent_df = full_df.where(col("periodo") > add_months(lit(latest_month), -months))
    result = as_pandas(
        inactivity.predict_customer_inactivity(recent_df, str(tmp_path)), "nit"
    )
    labels = result.went_inactive
    assert area_under_curve(result.probability, labels) > area_under_curve(
        result.idle_months, labels
    )
    assert ((result.probability - labels) ** 2).mean() <= error_limit * labels.var(
        ddof=0
    )


def test_forecast_uses_history_older_than_two_years(spark):
    def fit_growth(oldest_amount):
        daily_df = spark.range(1, 3 * 364 + 1).selectExpr(
            "'venta' AS categoria",
            "id AS days_ago",
            "date_sub(DATE'2026-01-01', int(id)) AS fecha",
            f"if(id > 728, {oldest_amount}, 100D) AS amount",
        )
        return forecast.fit_daily_model(daily_df).first().growth

    assert fit_growth(100) == 1 < fit_growth(60)


def test_predicts_category_without_document_type(spark, history, tmp_path):
    untyped_df = history.drop("tipo_de_documento", "signo", "base_neta", "iva_neto")
    result = as_pandas(
        documents.suggest_document_category(untyped_df, str(tmp_path)), "cufe_cude"
    )
    test_split = result[result.split == "test"]
    assert (test_split.suggested == test_split.categoria).mean() >= 0.98
    assert (result.split == "unknown").sum() == history.where(
        "categoria IS NULL"
    ).count()
    assert result.confidence.between(0, 1).all()
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 5


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_sale(cufe, nit="801", received_at="2026-01-15T10:00:00", **overrides):
        return make_document(cufe, nit=nit, fecha_recepcion=received_at, **overrides)

    outliers = [
        make_sale("amount", total=119e6, iva=19e6),
        make_sale("taxes", iva=60),
        make_sale("timing", received_at="2025-10-01T02:00:00"),
        make_sale("counterparty", nit="stranger"),
    ]
    inliers = [make_sale(f"usual{i}", nit=str(800 + i % 3)) for i in range(300)]
    rows = [
        *outliers,
        make_sale("counterparty unknown", nit=None),
        *inliers,
        make_document("ignored", "event"),
    ]
    result = (
        anomalies.score_document_anomalies(classified(spark, rows))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in result] == list(range(1, 306))
    for row in result[:5]:
        assert row.cufe_cude.startswith(row.main_reason)
        assert row.score == row[f"{row.main_reason}_score"]
    assert {row.score for row in result[5:]} == {0}


@pytest.mark.parametrize(
    ("job", "rows_of_one_sale"),
    [
        (inactivity.predict_customer_inactivity, 0),
        (segments.segment_customers, 1),
        (forecast.forecast_daily_amounts, 56),
        (documents.impute_payment_terms, 1),
        (documents.suggest_document_category, 1),
    ],
)
def test_jobs_handle_insufficient_training_data(spark, tmp_path, job, rows_of_one_sale):
    rows = [
        make_document("A", day="2026-01-14", total=None),
        make_document("B", "unknown", grupo=None),
    ]
    result = job(classified(spark, rows), str(tmp_path)).collect()
    assert len(result) == rows_of_one_sale
    assert all(row[-1] is not None and np.isfinite(row[-1]) for row in result)
    assert job(classified(spark, []), str(tmp_path)).isEmpty()
