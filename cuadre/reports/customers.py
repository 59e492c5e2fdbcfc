"""Customer acquisition, retention and churn reports.

Documents are aggregated per customer and month (or day) before any window partitioned by customer.
Each partition therefore has one row per period, even for a hot key such as the walk-in customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    median,
    trunc,
    when,
)

from cuadre.functions.dates import month_range, month_diff
from cuadre.functions.documents import customer_id, in_category, is_sales_invoice
from cuadre.functions.money import subtract_money, ratio, sum_or_zero, sum_columns
from cuadre.models.counterparties import (
    add_customer_recency,
    get_latest_month,
    count_documents_by_counterparty,
    build_canonical_name_lookup,
)
from cuadre.scratch import checkpoint
from cuadre.vocabulary import INACTIVE, INACTIVE_AFTER_MONTHS, NEW, RECURRING, SALE


def new_vs_recurring_sales(classified: DataFrame) -> DataFrame:
    """Split monthly net sales between customers in their first invoiced month and all others."""
    customer_months = (
        classified.filter(in_category(SALE))
        .groupBy("nit_tercero", "periodo")
        .agg(
            count("*").alias("documents"),
            F.sum("base_neta").alias("base_neta"),
            bool_or(is_sales_invoice() & isnotnull("nit_tercero")).alias("invoiced"),
        )
    )
    invoiced_month = when(col("invoiced"), col("periodo"))
    first_month = F.min(invoiced_month).over(Window.partitionBy("nit_tercero"))
    customer_type = when(col("periodo") == first_month, NEW).otherwise(RECURRING)
    monthly_total = F.sum("ventas_netas").over(Window.partitionBy("periodo"))
    return (
        customer_months.withColumn("tipo_cliente_mes", customer_type)
        .groupBy("periodo", "tipo_cliente_mes")
        .agg(
            count("nit_tercero").alias("customers"),
            F.sum("documents").alias("documents"),
            sum_or_zero("base_neta").alias("ventas_netas"),
        )
        .withColumn("share", ratio("ventas_netas", monthly_total))
    )


def inactive_customers(classified: DataFrame) -> DataFrame:
    """List inactive customers to win back, with their past sales and purchase frequency.

    ``ventas_last_year`` covers the twelve months that end with the customer's last invoice.
    """
    sale_day = when(in_category(SALE), col("fecha_emision")).alias("day")
    document_counts = count_documents_by_counterparty(
        classified,
        by=["tipo_de_documento", "periodo", sale_day],
        measures=[F.sum("base_neta").alias("base_neta")],
    )
    daily_sales = (
        document_counts.filter(in_category(SALE) & isnotnull("nit_tercero"))
        .groupBy("nit_tercero", "periodo", "day")
        .agg(
            sum_or_zero("documents", is_sales_invoice()).alias("invoices"),
            F.sum("base_neta").alias("base_neta"),
        )
        .withColumn("invoice_day", when(col("invoices") > 0, col("day")))
    )
    customer_window = Window.partitionBy("nit_tercero").orderBy("day")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sales_history = daily_sales.withColumns(
        {
            "ultimo_mes_compra": trunc(F.max("invoice_day").over(full_window), "month"),
            "gap": datediff("invoice_day", F.max("invoice_day").over(preceding_window)),
        }
    ).dropna(subset="ultimo_mes_compra")
    in_last_year = month_diff("periodo", "ultimo_mes_compra").between(0, 11)
    customers = sales_history.groupBy("nit_tercero", "ultimo_mes_compra").agg(
        F.sum("invoices").alias("invoices"),
        sum_or_zero("base_neta").alias("ventas_netas"),
        sum_or_zero("base_neta", in_last_year).alias("ventas_last_year"),
        median("gap").alias("median_gap_days"),
    )
    return (
        add_customer_recency(customers, document_counts)
        .filter(col("estado_cliente") == INACTIVE)
        .join(build_canonical_name_lookup(document_counts), "nit_tercero")
        .selectExpr(
            "nit_tercero AS nit",
            "nombre",
            "ultimo_mes_compra",
            "meses_sin_comprar",
            "invoices",
            "ventas_netas",
            "ventas_last_year",
            "median_gap_days",
        )
    )


def customer_status_by_month(
    classified: DataFrame, inactive_after: int = INACTIVE_AFTER_MONTHS
) -> DataFrame:
    """Count buying, active, inactive, new, reactivated and lapsed customers for every past month.

    Only status transitions are derived per customer; the active and inactive counts are their
    running sums. This avoids materializing a row for every customer and month.
    """
    # Other documents get a null customer id and are only used to determine the latest month.
    customer_months = checkpoint(
        classified.select(customer_id().alias("nit"), "periodo").distinct()
    )
    customer_window = Window.partitionBy("nit").orderBy("periodo")
    purchase_gaps = customer_months.dropna(subset="nit").select(
        "periodo",
        month_diff(lag("periodo").over(customer_window), "periodo").alias("since"),
        month_diff("periodo", lead("periodo").over(customer_window)).alias("until"),
    )
    purchase = (
        when(isnull("since"), "new_customers")
        .when(col("since") > inactive_after, "reactivated")
        .otherwise("kept")
    )
    lapse = when(col("until") <= inactive_after, None).otherwise("lapsed")
    events = create_map(
        "periodo", purchase, add_months("periodo", inactive_after), lapse
    )
    monthly_events = (
        purchase_gaps.select(explode(events).alias("month", "move"))
        .groupBy("month", "move")
        .count()
        .withColumn("latest", get_latest_month(customer_months))
        .filter("move IS NOT NULL AND month <= latest")
    )

    def count_to_date(*event_types: str) -> Column:
        return sum_or_zero("count", col("move").isin(*event_types))

    def count_in_month(*event_types: str) -> Column:
        return sum_or_zero(
            "count", col("move").isin(*event_types) & expr("month = periodo")
        )

    return (
        monthly_events.withColumn("periodo", explode(month_range("month", "latest")))
        .groupBy("periodo")
        .agg(
            count_in_month("new_customers", "reactivated", "kept").alias("buying"),
            (
                count_to_date("new_customers", "reactivated") - count_to_date("lapsed")
            ).alias("active"),
            (count_to_date("lapsed") - count_to_date("reactivated")).alias("inactive"),
            *(
                count_in_month(event).alias(event)
                for event in ("new_customers", "reactivated", "lapsed")
            ),
        )
    )


def cohort_retention(classified: DataFrame) -> DataFrame:
    """Compute monthly retention and invoiced amounts for each monthly cohort of new customers."""
    customer_months = (
        classified.filter(is_sales_invoice() & isnotnull("nit_tercero"))
        .groupBy("nit_tercero", "periodo")
        .agg(F.sum("base_neta").alias("invoiced"))
        .withColumn("cohort", F.min("periodo").over(Window.partitionBy("nit_tercero")))
    )
    cohort_totals = checkpoint(
        customer_months.groupBy("cohort", "periodo").agg(
            count("*").alias("buyers"), F.sum("invoiced").alias("invoiced")
        )
    )
    month_spine = (
        cohort_totals.filter("cohort = periodo")
        .withColumn("latest", get_latest_month(cohort_totals))
        .select("cohort", explode(month_range("cohort", "latest")).alias("periodo"))
    )
    gap_filled = (
        cohort_totals.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("cohort", month_diff("cohort", "periodo").alias("months_since"))
        .agg(*sum_columns("buyers", "invoiced"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("buyers").over(cohort_window)
    return gap_filled.select(
        "cohort",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        ratio("buyers", cohort_size).alias("retention"),
        "invoiced",
        F.sum("invoiced").over(cohort_window).alias("invoiced_to_date"),
    )


def sales_bridge(classified: DataFrame) -> DataFrame:
    """Split each month's year-over-year sales change by customers gained, lost, grown and shrunk.

    Only months with sales in both years are included. All null ids count as one customer.
    """
    side_by_month = create_map(
        "periodo", lit("now"), add_months("periodo", 12), lit("before")
    )
    sales = classified.filter(in_category(SALE)).select(
        "nit_tercero",
        coalesce("base_neta", lit(0)).alias("amount"),
        explode(side_by_month).alias("periodo", "side"),
    )
    yoy_sales = sales.groupBy("periodo", "nit_tercero").agg(
        *(
            expr(f"sum(amount) FILTER (WHERE side = '{s}') AS {s}")
            for s in ("before", "now")
        )
    )
    movement = (
        when(isnull("before"), "gained")
        .when(isnull("now"), "lost")
        .when(col("now") > col("before"), "grown")
        .when(col("now") < col("before"), "shrunk")
        .otherwise("flat")
    )
    bridge = yoy_sales.groupBy("periodo", movement.alias("movement")).agg(
        count("*").alias("counterparties"),
        sum_or_zero("before").alias("ventas_before"),
        sum_or_zero("now").alias("ventas_now"),
    )

    def has_movement_other_than(movement_type: str) -> Column:
        return bool_or(col("movement") != movement_type).over(
            Window.partitionBy("periodo")
        )

    return (
        bridge.withColumn(
            "comparable",
            has_movement_other_than("gained") & has_movement_other_than("lost"),
        )
        .filter("comparable")
        .select(
            *bridge.columns,
            subtract_money("ventas_now", "ventas_before").alias("delta"),
        )
    )
