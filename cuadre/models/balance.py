"""Monthly balance: billed income minus billed expenses. This is not accounting profit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cuadre.functions.dates import month_label, month_name, truncate_to_month
from cuadre.functions.documents import balance_amount, in_category
from cuadre.functions.money import subtract_money, add_money, sum_or_zero, sum_columns
from cuadre.vocabulary import COMMERCIAL, CONTRACTOR, PAYROLL, PURCHASE, SALE

BALANCE_TABLE = "rpt_balance_mensual"

# Line item column for each category included in the balance. Sales are the only income.
LINE_BY_CATEGORY = {
    SALE: "ingresos_ventas",
    PURCHASE: "compras",
    CONTRACTOR: "prestadores",
    PAYROLL: "nomina",
}
AMOUNT_COLUMNS = (*LINE_BY_CATEGORY.values(), "gastos_totales", "resultado")


def sum_balance_lines(
    amount: Column | str, categories: Iterable[str] = tuple(LINE_BY_CATEGORY)
) -> list[Column]:
    """Return aggregate expressions that sum ``amount`` into each category's balance line."""
    return [
        sum_or_zero(amount, in_category(category)).alias(LINE_BY_CATEGORY[category])
        for category in categories
    ]


def with_net_result(lines_df: DataFrame) -> DataFrame:
    """Add total expenses and net result columns, computed from the four balance lines."""
    income_column, *expense_columns = LINE_BY_CATEGORY.values()
    total_expenses = add_money(*expense_columns)
    return lines_df.withColumns(
        {
            "gastos_totales": total_expenses,
            "resultado": subtract_money(income_column, total_expenses),
        }
    )


def _format_balance(lines_df: DataFrame) -> DataFrame:
    return with_net_result(lines_df).select(
        "periodo",
        month_label("periodo").alias("anio_mes"),
        month_name("periodo").alias("nombre_mes"),
        *AMOUNT_COLUMNS,
    )


def get_balance_entries(classified_df: DataFrame) -> DataFrame:
    """Return the documents included in the balance, with the ``amount`` each adds to its line."""
    return classified_df.filter(in_category(*LINE_BY_CATEGORY)).withColumn(
        "amount", balance_amount()
    )


def build_monthly_balance(classified_df: DataFrame) -> DataFrame:
    """Build ``rpt_balance_mensual`` in one pass over silver. Months without entries are omitted."""
    return _format_balance(
        get_balance_entries(classified_df)
        .groupBy("periodo")
        .agg(*sum_balance_lines("amount"))
    )


def aggregate_monthly_category_totals(fact_df: DataFrame) -> DataFrame:
    """Sum net sales, purchases and contractor payments by month from the document fact table."""
    by_month = fact_df.groupBy(truncate_to_month("fecha_emision").alias("periodo"))
    return by_month.agg(*sum_balance_lines("base_neta", COMMERCIAL))


def join_monthly_payroll(totals_df: DataFrame, payroll_df: DataFrame) -> DataFrame:
    """Combine payroll and commercial totals by month, using 0 where either side is missing."""
    payroll_totals_df = payroll_df.select(
        "periodo", col("total_nomina").alias(LINE_BY_CATEGORY[PAYROLL])
    )
    combined_df = totals_df.unionByName(payroll_totals_df, allowMissingColumns=True)
    return combined_df.groupBy("periodo").agg(*sum_columns(*LINE_BY_CATEGORY.values()))


def build_balance_from_facts(fact_df: DataFrame, payroll_df: DataFrame) -> DataFrame:
    """Build ``rpt_balance_mensual`` from the stored fact tables so that it reconciles with them."""
    return _format_balance(
        join_monthly_payroll(aggregate_monthly_category_totals(fact_df), payroll_df)
    )
