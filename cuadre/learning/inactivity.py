"""Predict customer inactivity (churn).

Blends two models. The purchase-rate model needs no labels, so it works from the first month. The
logistic regression is trained on every earlier month with a known outcome, and its weight grows
with the number of such months.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, least, lit, when

from cuadre import files
from cuadre.functions.dates import month_diff
from cuadre.functions.documents import is_sales_invoice
from cuadre.functions.money import sum_or_zero
from cuadre.learning.classifier import Classifier, binary_metrics
from cuadre.learning.purchase_rates import (
    fit_mixture_weights,
    with_no_purchase_probability,
)
from cuadre.models.counterparties import get_latest_month
from cuadre.scratch import checkpoint
from cuadre.sources.catalog import replace_folder
from cuadre.vocabulary import INACTIVE_AFTER_MONTHS

_HORIZON_MONTHS = INACTIVE_AFTER_MONTHS

# Cutoffs are in months before the latest month. All training labels are known by the test cutoff,
# so no later data leaks into the model.
_TEST_CUTOFF = _HORIZON_MONTHS
_LATEST_TRAINING_CUTOFF = 2 * _HORIZON_MONTHS

# Number of training cutoffs at which the two models are weighted equally.
_CUTOFFS_FOR_EQUAL_WEIGHT = 12

# ``pace`` is invoices per month while the customer was active. The higher it is, the more strongly
# idle months indicate churn.
_FEATURES = {
    "log_idle": "ln(1 + idle_months)",
    "log_pace": "ln(pace)",
    "log_missed_invoices": "ln(1 + pace * idle_months)",
    "quiet_by_chance": f"exp(-{_HORIZON_MONTHS} * last_year / least(12, tenure + 1))",
    "log_last_quarter": "ln(1 + last_quarter)",
    "log_last_year": "ln(1 + last_year)",
    "log_tenure": "ln(1 + tenure)",
}


def build_customer_snapshots(classified: DataFrame, *cutoffs: int) -> DataFrame:
    """Build point-in-time features and an inactivity label for each customer and cutoff.

    ``cutoffs`` defaults to every month in the history.
    """
    monthly_counts = checkpoint(
        classified.filter(is_sales_invoice())
        .groupBy(col("nit_tercero").alias("nit"), "periodo")
        .count()
    )
    if not cutoffs:
        (span_months,) = monthly_counts.agg(
            month_diff(F.min("periodo"), F.max("periodo"))
        ).first()
        cutoffs = range((span_months or 0) + 1)
    counts_by_cutoff = (
        monthly_counts.dropna(subset="nit")
        .withColumn("age", month_diff("periodo", get_latest_month(monthly_counts)))
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("age", col("age") - col("cutoff"))
    )
    age = col("age")
    observed_age = when(age >= 0, age)
    return (
        counts_by_cutoff.groupBy("nit", "cutoff")
        .agg(
            F.min(observed_age).alias("idle_months"),
            F.max(observed_age).alias("tenure"),
            sum_or_zero("count", age >= 0).alias("invoices"),
            sum_or_zero("count", age.between(0, 2)).alias("last_quarter"),
            sum_or_zero("count", age.between(0, 11)).alias("last_year"),
            bool_and(~age.between(-_HORIZON_MONTHS, -1)).alias("went_inactive"),
        )
        .filter("invoices > 0")
        .withColumn("pace", F.expr("invoices / (tenure - idle_months + 2)"))
        .withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
    )


def predict_customer_inactivity(classified: DataFrame, folder: str) -> DataFrame:
    """Score customers as of three months ago, returning predictions and actual outcomes.

    Saves the model and its test metrics under ``folder``, and scores with the saved model. The
    baseline in the metrics ranks customers by idle months alone.
    """
    spark = classified.sparkSession
    snapshots = checkpoint(build_customer_snapshots(classified))
    test_df = snapshots.filter(col("cutoff") == _TEST_CUTOFF)
    train_df = snapshots.filter(col("cutoff") >= _LATEST_TRAINING_CUTOFF)
    Classifier.fit(train_df, "went_inactive", list(_FEATURES), penalty=0.01).save(
        spark, folder
    )
    num_cutoffs = train_df.select("cutoff").distinct().count()
    blend_params = {
        "type_shares": fit_mixture_weights(test_df),
        "regression_weight": num_cutoffs / (num_cutoffs + _CUTOFFS_FOR_EQUAL_WEIGHT),
    }
    files.write_text(spark, f"{folder}/blend.json", json.dumps(blend_params))

    output_cols = ("nit", "idle_months", "went_inactive", "probability")
    scored = checkpoint(_score_customers(test_df, folder).select(*output_cols))
    metrics = binary_metrics(
        scored, "went_inactive", "probability", baseline="idle_months"
    )
    replace_folder(metrics, f"{folder}/metrics")
    return scored


def predict_current_inactivity(classified: DataFrame, folder: str) -> DataFrame:
    """Predict each current customer's inactivity probability with the model saved in ``folder``."""
    scored = _score_customers(build_customer_snapshots(classified, 0), folder)
    return scored.select("nit", "idle_months", "probability")


def _score_customers(customers: DataFrame, folder: str) -> DataFrame:
    spark = customers.sparkSession
    blend_params = json.loads(files.read_text(spark, f"{folder}/blend.json"))
    scored = with_no_purchase_probability(
        Classifier.load(spark, folder).score(customers),
        blend_params["type_shares"],
        _HORIZON_MONTHS,
    )
    weight = blend_params["regression_weight"]
    blended = weight * col("chances")[1] + (1 - weight) * col("silence_chance")
    return scored.withColumn("probability", least(blended, lit(1.0)))
