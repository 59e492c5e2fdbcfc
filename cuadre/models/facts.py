"""The fact tables: commercial documents and monthly payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from cuadre.functions.documents import in_category, is_sales_invoice
from cuadre.functions.money import apply_sign
from cuadre.vocabulary import (
    COMMERCIAL,
    LARGE_INVOICE_ABOVE,
    NOT_APPLICABLE,
    PAYROLL,
    SIZE_BANDS,
    SMALL_INVOICE_BELOW,
)

DOCUMENT_FACT = "fct_documentos"
PAYROLL_FACT = "fct_nomina_mensual"

# The columns of ``fct_documentos``, in order.
_FACT_COLUMNS = (
    "cufe_cude",
    "fecha_emision",
    "nit_tercero",
    "categoria",
    "tipo_de_documento",
    "prefijo",
    "folio",
    "signo",
    "base_sin_iva",
    "base_neta",
    "iva_neto",
    "total_neto",
    "forma_de_pago",
    "rango_factura",
)


def filter_commercial_documents(classified: DataFrame) -> DataFrame:
    """Keep sales, purchases and contractor payments; drop payroll, events and unclassified rows."""
    return classified.filter(in_category(*COMMERCIAL))


def add_invoice_size_band(
    classified: DataFrame,
    lower_bound: int = SMALL_INVOICE_BELOW,
    upper_bound: int = LARGE_INVOICE_ABOVE,
) -> DataFrame:
    """Add ``rango_factura``, the size band of a sales invoice by its amount before VAT.

    The middle band includes both bounds. An invoice with a null amount falls into the top band.
    """
    small, medium, large = SIZE_BANDS
    base_amount = col("base_sin_iva")
    band = (
        when(base_amount < lower_bound, small)
        .when(base_amount <= upper_bound, medium)
        .otherwise(large)
    )
    return classified.withColumn(
        "rango_factura", when(is_sales_invoice(), band).otherwise(NOT_APPLICABLE)
    )


def build_document_fact(classified: DataFrame) -> DataFrame:
    """Build ``fct_documentos``: one row per commercial document, with signed amounts and size band."""
    with_size_band = add_invoice_size_band(filter_commercial_documents(classified))
    return with_size_band.withColumn("total_neto", apply_sign("total")).selectExpr(
        *_FACT_COLUMNS
    )


def build_monthly_payroll(classified: DataFrame) -> DataFrame:
    """Build ``fct_nomina_mensual``: payslip count, employee count and cost per month.

    No employee-level data is included. The cost is null for a month in which no payslip has a
    total, so that a data quality check can detect it.
    """
    return (
        classified.filter(in_category(PAYROLL))
        .groupBy("periodo")
        .agg(
            count("*").alias("documentos"),
            count_distinct("nit_receptor").alias("empleados"),
            F.sum("total").alias("total_nomina"),
        )
    )
