"""Income and expense reports: trends, daily series, dashboard cube, status and currency exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
    year,
)

from cuadre.functions.dates import is_weekend, truncate_to_month
from cuadre.functions.documents import own_tax_id
from cuadre.functions.money import subtract_money, ratio, sum_or_zero, sum_columns
from cuadre.models.balance import (
    get_balance_entries,
    sum_balance_lines,
    with_net_result,
)
from cuadre.models.facts import filter_commercial_documents, add_invoice_size_band
from cuadre.models.report import MEASURES, concept_measures, decode_payment_terms
from cuadre.scratch import checkpoint

CUBE = "rpt_cubo"

_CUBE_DIMENSIONS = ("periodo", "categoria", "forma_pago", "rango_factura")


def company_monthly_balance(classified: DataFrame) -> DataFrame:
    """Compute each group company's monthly balance. A month's rows sum to the group's balance."""
    by_company_month = get_balance_entries(classified).groupBy(
        own_tax_id().alias("nit_empresa"), "periodo"
    )
    return with_net_result(by_company_month.agg(*sum_balance_lines("amount")))


def balance_trend(balance: DataFrame) -> DataFrame:
    """Return the monthly balance with year-to-date and trailing 12-month sums, margin and growth.

    Months can be missing, so comparisons use calendar offsets rather than row offsets: each row is
    exploded to its own month and the next twelve, with the offset stored in ``age``.
    """
    lagged = balance.select(
        "ingresos_ventas",
        "resultado",
        col("periodo").alias("source"),
        explode(sequence(lit(0), lit(12))).alias("age"),
    ).withColumn("periodo", add_months("source", "age"))
    is_same_year = year("source") == year("periodo")

    def lagged_value(months: int, column: str = "ingresos_ventas") -> Column:
        return F.max(when(col("age") == months, col(column)))

    sales = lagged_value(0)
    net_result = lagged_value(0, "resultado")

    def sales_growth(months: int) -> Column:
        return ratio(
            subtract_money(sales, lagged_value(months)), F.abs(lagged_value(months))
        )

    return (
        lagged.groupBy("periodo")
        .agg(
            sales.alias("ingresos_ventas"),
            net_result.alias("resultado"),
            sum_or_zero("ingresos_ventas", is_same_year).alias("ventas_ytd"),
            sum_or_zero("resultado", is_same_year).alias("resultado_ytd"),
            sum_or_zero("resultado", col("age") < 12).alias("resultado_12m"),
            ratio(net_result, sales).alias("margin"),
            sales_growth(1).alias("growth_month"),
            sales_growth(12).alias("growth_year"),
        )
        .dropna(subset="resultado")
    )


def aggregate_daily_amounts(classified: DataFrame) -> DataFrame:
    """Aggregate ``documents`` and ``base_neta`` per category and issue date (``fecha``).

    The result is checkpointed.
    """
    by_category_day = classified.groupBy(
        "categoria", col("fecha_emision").alias("fecha")
    )
    return checkpoint(
        by_category_day.agg(
            count("*").alias("documents"), sum_or_zero("base_neta").alias("base_neta")
        )
    )


def fill_missing_days(
    daily_totals: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Zero-fill the output of ``aggregate_daily_amounts`` per category over a date range."""
    categories = (
        daily_totals.select("categoria")
        .distinct()
        .withColumn("days", sequence(start_date, end_date))
    )
    date_spine = categories.select("categoria", explode("days").alias("fecha"))
    return (
        daily_totals.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("categoria", "fecha")
        .agg(*sum_columns("documents", "base_neta"))
    )


def daily_category_series(classified: DataFrame) -> DataFrame:
    """Compute gap-filled daily net amounts per commercial category, with rolling and MTD sums."""
    daily_totals = aggregate_daily_amounts(filter_commercial_documents(classified))
    start_date, end_date = (
        daily_totals.agg(agg_fn("fecha")).scalar() for agg_fn in (F.min, F.max)
    )
    category_window = Window.partitionBy("categoria").orderBy("fecha")
    month_window = Window.partitionBy("categoria", truncate_to_month("fecha")).orderBy(
        "fecha"
    )
    net_total = F.sum("base_neta")
    return fill_missing_days(daily_totals, start_date, end_date).select(
        "categoria",
        "fecha",
        is_weekend("fecha").alias("es_fin_de_semana"),
        "documents",
        "base_neta",
        net_total.over(category_window.rowsBetween(-6, 0)).alias("sum_7d"),
        net_total.over(category_window.rowsBetween(-29, 0)).alias("sum_30d"),
        net_total.over(month_window).alias("month_to_date"),
    )


def dashboard_cube(classified: DataFrame, terms: DataFrame) -> DataFrame:
    """Build the cube of dashboard measures over month, category, payment terms and invoice size.

    A null dimension means "all". Sums roll up from the finest grain. Distinct counterparty counts
    are not additive, so the cells (at most a few per counterparty and month) are repartitioned by
    counterparty and rolled up within each partition. This avoids shuffling the 16x row expansion.
    """
    documents = decode_payment_terms(
        add_invoice_size_band(filter_commercial_documents(classified)), terms
    )
    amount_columns = ("base_neta", "iva_neto")
    counterparty_cells = checkpoint(
        documents.groupBy(*_CUBE_DIMENSIONS, "nit_tercero").agg(
            count("*").alias("documents"), *sum_columns(*amount_columns)
        )
    )
    cells = counterparty_cells.groupBy(*_CUBE_DIMENSIONS).agg(
        *sum_columns("documents", *amount_columns)
    )
    totals = (
        concept_measures(cells)
        .cube(*_CUBE_DIMENSIONS)
        .agg(*sum_columns("documents", *MEASURES))
    )

    cell_keys = (
        counterparty_cells.drop("documents", *amount_columns)
        .dropna()
        .repartition("nit_tercero")
    )
    for dimension in _CUBE_DIMENSIONS:
        cell_keys = cell_keys.withColumn(
            dimension, expr(f"explode(array({dimension}, NULL))")
        )
    counterparty_counts = (
        cell_keys.distinct()
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(count("*").alias("counterparties"))
    )

    combined = totals.unionByName(
        counterparty_counts, allowMissingColumns=True
    ).groupBy(*_CUBE_DIMENSIONS)
    return combined.agg(*sum_columns("documents", "counterparties", *MEASURES))


def status_currency_exposure(classified: DataFrame) -> DataFrame:
    """Break down each balance line by status and currency.

    The models count amounts at face value regardless of either.
    """
    line_keys = ("periodo", "categoria")
    breakdown = (
        get_balance_entries(classified)
        .groupBy(*line_keys, "estado", "divisa")
        .agg(
            count("*").alias("documents"),
            count_if(isnull("amount")).alias("null_amounts"),
            sum_or_zero("amount").alias("amount"),
        )
    )
    line_total = F.sum("amount").over(Window.partitionBy(*line_keys))
    return breakdown.withColumn("share", ratio("amount", line_total))
