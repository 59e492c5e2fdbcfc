"""Rankings and statements of customers, suppliers and contractors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, lit, row_number, when

from cuadre.functions.documents import in_category
from cuadre.functions.money import (
    subtract_money,
    zero_if_null,
    ratio,
    apply_sign,
    sum_or_zero,
)
from cuadre.models.counterparties import (
    count_documents_by_counterparty,
    build_canonical_name_lookup,
)
from cuadre.models.facts import filter_commercial_documents
from cuadre.operators.ordered import add_running_totals
from cuadre.vocabulary import SALE, TRADE

# ABC class thresholds, applied to the cumulative share of all higher-ranked counterparties.
_CLASS_A_BELOW = Decimal("0.80")
_CLASS_B_BELOW = Decimal("0.95")


def top_counterparties(classified: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` counterparties per month and category, with their share of the total."""
    group_keys = ["periodo", "categoria"]
    counterparty_stats = count_documents_by_counterparty(
        filter_commercial_documents(classified),
        ["periodo"],
        [F.sum("base_neta").alias("base_neta")],
    )
    amounts = (
        counterparty_stats.dropna(subset="nit_tercero")
        .groupBy(*group_keys, "nit_tercero")
        .agg(
            F.sum("documents").alias("documents"),
            sum_or_zero("base_neta").alias("base_neta"),
        )
    )
    # Filtering on the rank lets each map task keep only its local top ``k`` per group.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("base_neta"), "nit_tercero"
    )
    top_k = amounts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
    group_totals = counterparty_stats.groupBy(*group_keys).agg(
        F.sum("base_neta").alias("market_total")
    )

    # Both tables are safe to broadcast: at most ``k`` rows per month and category.
    return (
        build_canonical_name_lookup(counterparty_stats)
        .join(broadcast(top_k), "nit_tercero")
        .join(broadcast(group_totals), group_keys)
        .withColumn("share", ratio("base_neta", "market_total"))
        .select(
            *group_keys,
            "place",
            "nit_tercero",
            "nombre",
            "documents",
            "base_neta",
            "share",
        )
    )


def counterparty_concentration(classified: DataFrame) -> DataFrame:
    """Rank all customers and suppliers with a positive net amount and assign ABC classes."""
    amounts = (
        classified.filter(in_category(*TRADE) & isnotnull("nit_tercero"))
        .groupBy("categoria", "nit_tercero")
        .agg(F.sum("base_neta").alias("base_neta"))
        .filter("base_neta > 0")
    )
    ranked = add_running_totals(
        amounts,
        ["categoria"],
        [desc("base_neta"), "nit_tercero"],
        running={"place": lit(1), "through_here": col("base_neta")},
        overall={"everyone": col("base_neta")},
    )

    def is_preceding_share_below(threshold: Decimal) -> Column:
        # Multiply instead of dividing to keep the comparison exact.
        preceding_total = subtract_money("through_here", "base_neta").cast(
            "decimal(34,9)"
        )
        return preceding_total < col("everyone").cast("decimal(34,9)") * threshold

    abc_class = (
        when(is_preceding_share_below(_CLASS_A_BELOW), "A")
        .when(is_preceding_share_below(_CLASS_B_BELOW), "B")
        .otherwise("C")
    )
    return ranked.select(
        "categoria",
        "nit_tercero",
        "place",
        "base_neta",
        ratio("base_neta", "everyone").alias("share"),
        ratio("through_here", "everyone").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def counterparty_statement(classified: DataFrame) -> DataFrame:
    """List each counterparty's documents, numbered by date, with a running net position.

    Sales increase the position and purchases decrease it. Exports contain no payments, so the
    position reflects billed amounts, not the outstanding balance.
    """
    signed_total = zero_if_null(apply_sign("total"))
    statement_lines = (
        filter_commercial_documents(classified)
        .dropna(subset="nit_tercero")
        .withColumn(
            "amount", when(in_category(SALE), signed_total).otherwise(-signed_total)
        )
        .select("cufe_cude", "nit_tercero", "fecha_emision", "categoria", "amount")
    )
    return add_running_totals(
        statement_lines,
        ["nit_tercero"],
        ["fecha_emision", "cufe_cude"],
        running={"line_no": lit(1), "running_position": col("amount")},
    ).select(
        "cufe_cude",
        "nit_tercero",
        "line_no",
        "fecha_emision",
        "categoria",
        "amount",
        "running_position",
    )
