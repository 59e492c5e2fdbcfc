"""Exact quantiles and the upper outlier fence, without buffering a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cuadre.operators.ordered import add_running_totals

QUARTILES = {"q1": 0.25, "q3": 0.75}

# An outlier lies more than this many interquartile ranges above the third quartile.
FENCE_FACTOR = 3


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` of non-null values and their linearly interpolated quantiles.

    Spark's ``percentile`` collects all distinct values of a group in one task. This counts rows per
    value first and ranks the distinct values across tasks. Decimals are interpolated exactly if
    their type has enough precision. With no ``keys``, the result is one row, even for empty input.
    """
    value_counts = (
        df.select(*keys, value.alias("_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .count()
    )
    ranked = add_running_totals(
        value_counts,
        keys,
        ["_value"],
        running={"_through": col("count")},
        overall={"_n": col("count")},
    )
    return ranked.groupBy(*keys).agg(
        expr("coalesce(max(_n), 0) AS n"),
        *(
            expr(_quantile_sql(quantile)).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def _quantile_sql(quantile: float) -> str:
    """Return a SQL aggregate that interpolates ranked values at position ``quantile * (n - 1)``."""
    decimal_quantile = Decimal(str(quantile))
    numerator, denominator = decimal_quantile.as_integer_ratio()
    rank = f"(_n - 1) * {numerator} div {denominator}"
    lower = f"min(_value) FILTER (WHERE _through > {rank})"
    upper = f"min(_value) FILTER (WHERE _through > {rank} + 1 OR _through = _n)"
    return f"{lower} + ({upper} - {lower}) * ((max(_n) - 1) * {decimal_quantile:f} % 1)"


def upper_fence(q1: Column, q3: Column, factor: int = FENCE_FACTOR) -> Column:
    """Return the threshold above which a value is an outlier. There is no lower fence."""
    return q3 + (q3 - q1) * factor
