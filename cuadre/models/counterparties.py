"""The counterparty dimension: canonical names, roles and purchase activity.

The dimension combines several aggregates. To deduplicate and shuffle the documents only once, all
of them read pre-aggregated document counts per counterparty, name, category, type and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from cuadre.functions.dates import month_diff
from cuadre.functions.documents import in_category, is_sales_invoice
from cuadre.models.facts import filter_commercial_documents
from cuadre.scratch import checkpoint
from cuadre.vocabulary import (
    ACTIVE,
    CONTRACTOR,
    INACTIVE,
    INACTIVE_AFTER_MONTHS,
    PURCHASE,
    SALE,
)

COUNTERPARTIES = "dim_tercero"

# Maps each role flag to the document category that sets it.
_ROLES = {"es_cliente": SALE, "es_proveedor": PURCHASE, "es_prestador": CONTRACTOR}


def count_documents_by_counterparty(
    classified: DataFrame,
    by: Sequence[Column | str] = ("tipo_de_documento", "periodo"),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count documents per counterparty, name, category and ``by``, and checkpoint the result."""
    grouped = classified.groupBy("nit_tercero", "nombre_tercero", "categoria", *by)
    return checkpoint(grouped.agg(count("*").alias("documents"), *measures))


def _filter_identified_counterparties(document_counts: DataFrame) -> DataFrame:
    """Keep commercial rows with a tax id, renaming the id and name to ``nit`` and ``nombre``."""
    identified = filter_commercial_documents(document_counts).filter(
        "nit_tercero IS NOT NULL"
    )
    return identified.withColumnsRenamed(
        {"nit_tercero": "nit", "nombre_tercero": "nombre"}
    )


def count_name_variants(document_counts: DataFrame, *measures: Column) -> DataFrame:
    """Sum ``documents`` per ``nit`` and ``nombre``. Null counts as a distinct name."""
    grouped = _filter_identified_counterparties(document_counts).groupBy(
        "nit", "nombre"
    )
    return grouped.agg(F.sum("documents").alias("documents"), *measures)


def select_canonical_names(document_counts: DataFrame) -> DataFrame:
    """Return the canonical name and the number of name variants for each ``nit``.

    The canonical name is the most frequent one, with ties broken by name ascending, nulls first.
    One id can have millions of names, so this uses an aggregate, which also combines map-side.
    """
    canonical_name = F.min(struct(-col("documents"), "nombre"))["nombre"]
    return (
        count_name_variants(document_counts)
        .groupBy("nit")
        .agg(canonical_name.alias("nombre"), count("*").alias("variantes_nombre"))
    )


def build_canonical_name_lookup(document_counts: DataFrame) -> DataFrame:
    """Build a lookup from ``nit_tercero`` to its canonical ``nombre`` for joining to documents."""
    return select_canonical_names(document_counts).selectExpr(
        "nit AS nit_tercero", "nombre"
    )


def derive_counterparty_roles(document_counts: DataFrame) -> DataFrame:
    """Flag whether each ``nit`` has ever been a customer, a supplier or a contractor."""
    flags = (
        bool_or(in_category(category)).alias(role) for role, category in _ROLES.items()
    )
    return _filter_identified_counterparties(document_counts).groupBy("nit").agg(*flags)


def count_monthly_customer_invoices(document_counts: DataFrame) -> DataFrame:
    """Count sales invoices per customer (``nit``) and month, as ``invoices``."""
    invoice_counts = _filter_identified_counterparties(document_counts).filter(
        is_sales_invoice()
    )
    return invoice_counts.groupBy("nit", "periodo").agg(
        F.sum("documents").alias("invoices")
    )


def aggregate_customer_activity(monthly_invoices: DataFrame) -> DataFrame:
    """Return each customer's invoice count, first and last purchase month and active month count.

    Expects the output of ``count_monthly_customer_invoices``.
    """
    return monthly_invoices.groupBy("nit").agg(
        F.sum("invoices").alias("invoices"),
        F.min("periodo").alias("primer_mes_compra"),
        F.max("periodo").alias("ultimo_mes_compra"),
        count("*").alias("meses_con_compras"),
    )


def get_latest_month(documents: DataFrame) -> Column:
    """Return the latest month in ``documents`` as a scalar subquery, used as the as-of date."""
    return documents.agg(F.max("periodo")).scalar()


def add_customer_recency(
    activity: DataFrame,
    documents: DataFrame,
    inactive_after: int = INACTIVE_AFTER_MONTHS,
) -> DataFrame:
    """Add months since the last purchase and status, as of the latest month in ``documents``.

    All document types count towards that month. The system clock is not used, so the status is
    deterministic for a given input.
    """
    recency_months = month_diff("ultimo_mes_compra", get_latest_month(documents))
    status = when(col("meses_sin_comprar") < inactive_after, ACTIVE).otherwise(INACTIVE)
    return activity.withColumn("meses_sin_comprar", recency_months).withColumn(
        "estado_cliente", status
    )


def build_counterparty_dimension(classified: DataFrame) -> DataFrame:
    """Build ``dim_tercero``, with one row per tax id.

    Activity and status are null for counterparties with no sales invoices.
    """
    document_counts = count_documents_by_counterparty(classified)
    customers = add_customer_recency(
        aggregate_customer_activity(count_monthly_customer_invoices(document_counts)),
        document_counts,
    ).drop("invoices")
    counterparties = select_canonical_names(document_counts).join(
        derive_counterparty_roles(document_counts), "nit"
    )
    return counterparties.join(customers, "nit", "left")
