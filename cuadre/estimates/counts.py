"""Distinct counts and heavy hitters from mergeable sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    month,
    year,
)

from cuadre.functions.documents import counterparty_sql
from cuadre.models.facts import filter_commercial_documents

COUNTERPARTY_SKETCHES = "agg_terceros_mes"

# A HyperLogLog sketch has 2^14 registers: 16 KB, with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# Start of each rolling window, in months relative to the current month.
_WINDOW_START_OFFSETS = {
    "in_month": 0,
    "in_3_months": -2,
    "in_12_months": -11,
    "so_far": Window.unboundedPreceding,
}


def _distinct_sketch_sql(column: str) -> str:
    """Build SQL for an HLL sketch, hashing first as it rejects doubles and skips empty strings."""
    hashed = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
    return f"hll_sketch_agg({hashed}, {_HLL_PRECISION_BITS})"


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one pass."""
    column_stats_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'non_null', count(`{name}`), "
        f"'estimate', hll_sketch_estimate({_distinct_sketch_sql(name)}))"
        for name in df.columns
    )
    return (
        df.agg(expr(f"array({column_stats_sql}) AS columns"))
        .select(inline("columns"))
        .selectExpr(
            "column_name", "non_null", "least(estimate, non_null) AS distinct_estimate"
        )
    )


def counterparty_sketches(classified: DataFrame) -> DataFrame:
    """Count documents and sketch counterparty ids by category and month, excluding credit notes."""
    return (
        filter_commercial_documents(classified)
        .filter("signo = 1 AND nit_tercero IS NOT NULL")
        .groupBy("categoria", "periodo")
        .agg(
            count("*").alias("documents"),
            expr(_distinct_sketch_sql("nit_tercero")).alias("ids"),
        )
    )


def rolling_active_counterparties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids over trailing monthly windows, using only ``counterparty_sketches``."""
    window = Window.partitionBy("categoria").orderBy(
        year("periodo") * 12 + month("periodo")
    )

    def estimate_distinct(start: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("ids").over(window.rangeBetween(start, 0))
        )

    estimates = (
        estimate_distinct(start).alias(name)
        for name, start in _WINDOW_START_OFFSETS.items()
    )
    return sketches.select("categoria", "periodo", "documents", *estimates)


def active_counterparties_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct ids per category in a month range, using only ``counterparty_sketches``."""
    return (
        sketches.filter(col("periodo").between(start, end))
        .groupBy("categoria")
        .agg(hll_sketch_estimate(hll_union_agg("ids")).alias("counterparties"))
    )


def approx_heavy_counterparties(
    bronze: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find tax ids that appear in at least ``min_share`` of bronze rows, such as walk-in buyers.

    A frequent-items sketch finds them in one pass without shuffling the ids. With k counters, the
    count error is below 3.5/k of all rows regardless of row order, and k is chosen to keep that
    under a tenth of ``min_share``. No heavy hitter is missed, and no id below 80% of ``min_share``
    is returned.
    """
    tolerance = min_share / 10
    num_counters = round(4 / tolerance)
    max_items = round(2 / min_share)
    ids = bronze.selectExpr(f"{counterparty_sql('nit')} AS nit").dropna()
    return (
        ids.selectExpr(
            "count(*) AS n", f"approx_top_k(nit, {max_items}, {num_counters}) AS top"
        )
        .selectExpr("inline(top) AS (nit_tercero, estimated_rows)", "n")
        .selectExpr(
            "nit_tercero",
            "estimated_rows",
            "estimated_rows / n AS estimated_share",
            "n",
        )
        .filter(col("estimated_share") >= min_share - tolerance)
    )
