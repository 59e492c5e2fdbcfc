"""The category dimension and the denormalized report table that dashboards only filter and sum."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cuadre import schemas
from cuadre.functions.dates import month_label, month_name, truncate_to_month
from cuadre.functions.documents import in_category
from cuadre.operators.joins import broadcast_if_small, grouped_join, salted_join
from cuadre.vocabulary import (
    CONTRACTOR,
    NEW,
    NO_DATA,
    NOT_APPLICABLE,
    PURCHASE,
    RECURRING,
    SALE,
)

CATEGORY_DIMENSION = "dim_categoria"
DOCUMENT_REPORT = "rpt_documentos"

# Maps each dashboard measure to its category and source amount column.
MEASURES = {
    "ventas_netas": (SALE, "base_neta"),
    "compras_netas": (PURCHASE, "base_neta"),
    "pagos_prestadores": (CONTRACTOR, "base_neta"),
    "iva_generado": (SALE, "iva_neto"),
    "iva_descontable": (PURCHASE, "iva_neto"),
}

# The columns of ``rpt_documentos``, in order.
COLUMNS = (
    "cufe_cude",
    "fecha_emision",
    "periodo",
    "anio_mes",
    "nombre_mes",
    "categoria",
    "categoria_nombre",
    "tipo_flujo",
    "categoria_orden",
    "nit_tercero",
    "tercero",
    "tipo_de_documento",
    "prefijo",
    "folio",
    "base_neta",
    "iva_neto",
    "total_neto",
    *MEASURES,
    "tipo_cliente_mes",
    "ultimo_mes_compra",
    "meses_sin_comprar",
    "estado_cliente",
    "forma_pago",
    "rango_factura",
)


def build_category_dimension(labels: DataFrame) -> DataFrame:
    """Build ``dim_categoria``: each commercial category's label, flow type and display order."""
    return labels.select(*schemas.LABELS.names)


def join_dimensions(
    fact: DataFrame,
    categories: DataFrame,
    counterparties: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Add month, category and counterparty attributes, keeping one row per document.

    Month attributes are derived from the date, so the calendar isn't joined. The counterparty join
    is salted because the dimension grows with the data and its key is heavily skewed; pass a
    materialized ``fact``. With ``by_month``, the same shuffle also partitions the rows by month.
    """
    category_dim = categories.withColumnsRenamed(
        {"etiqueta": "categoria_nombre", "orden": "categoria_orden"}
    )
    counterparty_dim = counterparties.withColumnsRenamed(
        {"nit": "nit_tercero", "nombre": "tercero"}
    )
    month_columns = {
        "periodo": truncate_to_month("fecha_emision"),
        "anio_mes": month_label("fecha_emision"),
        "nombre_mes": month_name("fecha_emision"),
    }
    join_fn = (
        partial(grouped_join, group=month_columns["periodo"])
        if by_month
        else salted_join
    )
    return (
        join_fn(fact, counterparty_dim, ["nit_tercero"], spread_by="cufe_cude")
        .join(broadcast_if_small(category_dim), "categoria", "left")
        .withColumns(month_columns)
    )


def decode_payment_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``forma_pago``, the label of the payment code, or ``Sin dato`` for an unknown code."""
    labels = broadcast_if_small(terms.withColumnRenamed("codigo", "forma_de_pago"))
    return documents.join(labels, "forma_de_pago", "left").fillna(
        {"forma_pago": NO_DATA}
    )


def concept_measures(documents: DataFrame) -> DataFrame:
    """Add the dashboard measures. Each is 0 outside its category, so charts can sum it directly."""
    return documents.withColumns(
        {
            name: when(in_category(category), col(amount_column)).otherwise(0)
            for name, (category, amount_column) in MEASURES.items()
        }
    )


def customer_lifecycle(enriched: DataFrame) -> DataFrame:
    """Label sales as new or recurring, and clear the customer columns on all other documents.

    A sale is new if it falls in the month of the customer's first invoice.
    """
    is_sale = in_category(SALE)
    customer_type = when(col("periodo") == col("primer_mes_compra"), NEW).otherwise(
        RECURRING
    )
    labels = {
        "tipo_cliente_mes": customer_type,
        "estado_cliente": col("estado_cliente"),
    }
    return enriched.withColumns(
        {
            name: when(is_sale, label).otherwise(NOT_APPLICABLE)
            for name, label in labels.items()
        }
        | {
            name: when(is_sale, col(name))
            for name in ("ultimo_mes_compra", "meses_sin_comprar")
        }
    )


def build_document_report(
    fact: DataFrame,
    categories: DataFrame,
    counterparties: DataFrame,
    terms: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Build ``rpt_documentos``: one row per commercial document, with all dimension attributes."""
    return (
        join_dimensions(fact, categories, counterparties, by_month)
        .transform(decode_payment_terms, terms)
        .transform(concept_measures)
        .transform(customer_lifecycle)
        .selectExpr(*COLUMNS)
    )
