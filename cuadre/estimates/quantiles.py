"""Single-pass approximate quantiles with bounded rank error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, count, lit

from cuadre.functions.documents import is_invoice
from cuadre.models.facts import filter_commercial_documents
from cuadre.operators.quantiles import QUARTILES, upper_fence

# The relative rank error is at most about 1 / ACCURACY.
ACCURACY = 5_000

_SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_outlier_fence(df: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Return one row: approximate invoice total quartiles, upper fence and exact outlier count."""
    quartiles = approx_percentile("total", list(QUARTILES.values()), accuracy)
    # The estimates depend on task completion order, so collect them once and reuse as literals.
    invoice_count, estimates = (
        df.filter(is_invoice()).agg(count("total"), quartiles).first()
    )
    q1, q3 = (lit(value).cast("double") for value in estimates or (None, None))
    return df.filter(col("total") > upper_fence(q1, q3)).agg(
        lit(invoice_count).cast("bigint").alias("invoices"),
        q1.alias("q1"),
        q3.alias("q3"),
        upper_fence(q1, q3).alias("fence"),
        count("*").alias("outliers"),
    )


def approx_amount_quantiles(
    classified: DataFrame, accuracy: int = ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 of pre-VAT amounts by category and month, excluding credit notes.

    The row with a null ``periodo`` covers all months of its category.
    """
    amounts = (
        filter_commercial_documents(classified)
        .filter("signo = 1 AND base_sin_iva IS NOT NULL")
        .selectExpr("categoria", "periodo", "double(base_sin_iva) AS size")
    )
    estimates = approx_percentile("size", list(_SIZE_QUANTILES.values()), accuracy)
    grouping_sets = [["categoria", "periodo"], ["categoria"]]
    return amounts.groupingSets(grouping_sets, "categoria", "periodo").agg(
        count("*").alias("documents"),
        *(estimates[index].alias(name) for index, name in enumerate(_SIZE_QUANTILES)),
    )
