"""Estimate the probability that a customer makes no purchase in a period, without labels.

Each customer is assumed to buy at a constant rate until churning permanently at the end of a month.
Purchase rates and churn probabilities come from a grid of *latent classes*. The mixture weights are
fitted to all customers by expectation maximization (EM), and each customer's history then gives a
posterior over the classes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, count, lit, ln, zip_with

# (invoices per month, monthly churn probability) for each latent class.
_LATENT_CLASSES = [
    (r, q) for q in (0.01, 0.04, 0.15, 0.5) for r in np.geomspace(0.03, 30, 11).tolist()
]

# Pseudo-count for smoothing the mixture weights towards a uniform prior.
_PRIOR_CUSTOMERS = 10
_ITERATIONS = 100


def _per_class_sql(expr: str) -> str:
    structs = ", ".join(
        f"struct({rate!r}D AS rate, {churn!r}D AS quits)"
        for rate, churn in _LATENT_CLASSES
    )
    return f"transform(array({structs}), t -> {expr})"


def _no_purchase_probability_sql(months: str) -> str:
    """Return SQL for a class's probability of no purchase for ``months`` after an active month."""
    p_idle = "((1 - t.quits) * exp(-t.rate))"
    return f"(t.quits * (1 - pow({p_idle}, {months})) / (1 - {p_idle}) + pow({p_idle}, {months}))"


def _with_likelihoods(customers: DataFrame) -> DataFrame:
    """Add each class's relative likelihood given ``invoices``, ``tenure`` and ``idle_months``."""
    log_likelihoods_sql = _per_class_sql(
        "invoices * ln(t.rate) - ln(expm1(t.rate)) "
        f"+ (tenure - idle_months) * (ln(1 - t.quits) - t.rate) + ln{_no_purchase_probability_sql('idle_months')}"
    )
    return customers.withColumn("logs", F.expr(log_likelihoods_sql)).withColumn(
        "likelihoods", F.expr("transform(logs, log -> exp(log - array_max(logs)))")
    )


def fit_mixture_weights(customers: DataFrame) -> list[float]:
    """Fit the mixture weight of each latent class with EM.

    Customers are bucketed by tenure, idle months and invoice count (to within 10%).
    """
    buckets = customers.groupBy(
        "tenure", "idle_months", F.round(10 * ln("invoices"))
    ).agg(avg("invoices").alias("invoices"), count("*").alias("customers"))
    table = _with_likelihoods(buckets).select("customers", "likelihoods").toArrow()
    likelihoods = (
        pc.list_flatten(table["likelihoods"])
        .to_numpy()
        .reshape(-1, len(_LATENT_CLASSES))
    )
    weights = prior = np.full(len(_LATENT_CLASSES), 1 / len(_LATENT_CLASSES))
    for _ in range(_ITERATIONS):
        counts = weights * (
            table["customers"].to_numpy() / (likelihoods @ weights) @ likelihoods
        )
        weights = (counts + _PRIOR_CUSTOMERS * prior) / (
            counts.sum() + _PRIOR_CUSTOMERS
        )
    return weights.tolist()


def with_no_purchase_probability(
    customers: DataFrame, weights: Sequence[float], months: int
) -> DataFrame:
    """Add ``silence_chance``, the probability of no invoice in the next ``months``."""
    posterior_weights = zip_with("likelihoods", lit(list(weights)), lambda a, b: a * b)
    p_observed = _no_purchase_probability_sql("idle_months")
    p_extended = _no_purchase_probability_sql(f"idle_months + {months}")
    probs = F.expr(_per_class_sql(f"{p_extended} / {p_observed}"))
    weighted_sum, total_weight = (
        aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        for terms in (
            zip_with(posterior_weights, probs, lambda a, b: a * b),
            posterior_weights,
        )
    )
    probability = (weighted_sum / total_weight).alias("silence_chance")
    return _with_likelihoods(customers).select(*customers.columns, probability)
