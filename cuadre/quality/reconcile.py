"""Row count and amount reconciliation between layers. Sums are exact and so order-independent."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from cuadre.functions.dates import month_label
from cuadre.functions.documents import in_category
from cuadre.functions.money import MONEY_SQL_TYPE, subtract_money, to_money, sum_or_zero
from cuadre.models.silver import DOCUMENT_ID, VERSION_ORDER, classify_documents
from cuadre.models.staging import add_period
from cuadre.operators.latest import dedupe_latest
from cuadre.vocabulary import COMMERCIAL, PAYROLL

TOLERANCE = Decimal("0.01")

_WHOLE_TABLE_SCOPE = "all"


class ReconciliationError(RuntimeError):
    """Raised when loaded data doesn't match its source."""


def _aggregate_monthly_totals(df: DataFrame, *group_by: Column) -> DataFrame:
    return df.groupBy("periodo", *group_by).agg(
        count("*").alias("row_count"),
        count_if(isnull("total")).alias("null_totals"),
        sum_or_zero(to_money("total")).alias("total"),
    )


def reconcile_load(
    landing: DataFrame, bronze: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare landing rows with bronze rows, per issue month and overall (scope ``all``).

    A scope passes if the row counts are equal and the totals, rounded to cents, are within the
    tolerance. The ``all`` row is returned even if both inputs are empty.
    """
    layers = {"landing": add_period(landing), "bronze": bronze}
    scopes = explode(array(month_label("periodo"), lit(_WHOLE_TABLE_SCOPE)))
    totals = landing.sparkSession.range(1, numPartitions=1).select(
        lit(_WHOLE_TABLE_SCOPE).alias("scope")
    )
    for layer, df in layers.items():
        layer_totals = _aggregate_monthly_totals(df).withColumns(
            {"side": lit(layer), "scope": scopes}
        )
        totals = totals.unionByName(layer_totals, allowMissingColumns=True)

    def sum_for_layer(column: str, layer: str) -> Column:
        return sum_or_zero(column, col("side") == layer)

    comparison = totals.groupBy("scope").agg(
        *(
            sum_for_layer("row_count", layer).alias(f"{layer}_count")
            for layer in layers
        ),
        *(
            F.round(sum_for_layer("total", layer), 2)
            .cast(MONEY_SQL_TYPE)
            .alias(f"{layer}_total")
            for layer in layers
        ),
    )
    difference = subtract_money("bronze_total", "landing_total")
    passed = expr("landing_count = bronze_count") & (F.abs(difference) <= tolerance)
    return comparison.withColumns({"difference": difference, "passed": passed})


def require_reconciled(landing: DataFrame, bronze: DataFrame) -> None:
    """Raise ``ReconciliationError`` if landing and bronze differ, listing the affected months."""
    failures = sorted(reconcile_load(landing, bronze).filter("NOT passed").collect())
    if failures:
        details = "; ".join(
            f"{row.scope}: {row.landing_count} rows landed, {row.bronze_count} stored, "
            f"totals {row.difference:.2f} apart"
            for row in failures
        )
        raise ReconciliationError(
            f"Bronze does not match the landing folder. {details}"
        )


def reconcile_layers(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate bronze row counts and amounts by month and outcome (the ``fate`` column).

    Each row has one outcome: ``repeat``, ``superseded`` or, for current documents, ``commercial``,
    ``payroll``, ``unclassified`` or ``event``. The first two are computed as differences between
    deduplication stages (all rows, distinct versions, current documents), so no task has to hold a
    document's full history.
    """
    df = bronze.select(
        DOCUMENT_ID, *VERSION_ORDER, "periodo", "grupo", "tipo_de_documento", "total"
    )
    outcome = (
        when(isnull("categoria"), "unclassified")
        .when(in_category(*COMMERCIAL), "commercial")
        .when(in_category(PAYROLL), "payroll")
        .otherwise("event")
    )
    bronze_totals = _aggregate_monthly_totals(df)
    version_totals = _aggregate_monthly_totals(
        df.drop("grupo", "tipo_de_documento").distinct()
    )
    latest = classify_documents(dedupe_latest(df, DOCUMENT_ID, VERSION_ORDER), rules)
    latest_totals = _aggregate_monthly_totals(latest, outcome.alias("outcome"))

    metrics = ("row_count", "null_totals", "total")

    def explode_deltas(totals: DataFrame, map_entries: str) -> DataFrame:
        return totals.selectExpr(
            "periodo", *metrics, f"explode(map({map_entries})) AS (fate, adds)"
        )

    deltas = [
        explode_deltas(bronze_totals, "'repeat', true"),
        explode_deltas(version_totals, "'repeat', false, 'superseded', true"),
        explode_deltas(latest_totals, "'superseded', false, outcome, true"),
    ]
    return (
        reduce(DataFrame.union, deltas)
        .groupBy("periodo", "fate")
        .agg(*(expr(f"sum(if(adds, {name}, -{name})) AS {name}") for name in metrics))
        .filter("row_count > 0")
    )
