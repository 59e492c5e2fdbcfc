"""Reports for VAT returns and annual third-party tax filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    lag,
    lit,
    when,
    year,
)

from cuadre.functions.documents import in_category, own_tax_id
from cuadre.functions.money import (
    DOCUMENT_AMOUNT_SQL_TYPE,
    subtract_money,
    zero_if_null,
    add_money,
    apply_sign,
    sum_or_zero,
    sum_columns,
)
from cuadre.models.counterparties import (
    count_documents_by_counterparty,
    build_canonical_name_lookup,
)
from cuadre.models.facts import filter_commercial_documents
from cuadre.sources.partitioned import PartitionedFolder
from cuadre.vocabulary import PURCHASE, SALE, TRADE

_OTHER_TAXES = ("inc", "ic", "inc_bolsas", "ica")
_WITHHOLDINGS = ("rete_iva", "rete_renta", "rete_ica")


def annual_counterparty_taxes(classified: DataFrame) -> DataFrame:
    """Sum tax base, VAT, other taxes and withholdings per year, company, category and counterparty.

    Credit notes are subtracted from all amounts. A null amount does not propagate to the
    document's other amounts.
    """
    amounts = {
        "base_neta": col("base_neta"),
        "iva_neto": col("iva_neto"),
        "other_taxes": add_money(
            *(zero_if_null(apply_sign(tax)) for tax in _OTHER_TAXES)
        ),
        **{name: apply_sign(name) for name in _WITHHOLDINGS},
    }
    document_counts = count_documents_by_counterparty(
        filter_commercial_documents(classified),
        by=[year("periodo").alias("anio"), own_tax_id().alias("nit_empresa")],
        measures=[F.sum(amount).alias(name) for name, amount in amounts.items()],
    )
    grain = ("anio", "nit_empresa", "categoria", "nit_tercero")
    measure_columns = ("documents", *amounts)
    totals = document_counts.groupBy(*grain).agg(*sum_columns(*measure_columns))
    return totals.join(
        build_canonical_name_lookup(document_counts), "nit_tercero", "left"
    ).select(*grain, "nombre", *measure_columns)


def write_year_partitions(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by year (``anio=YYYY``) and read back all data under ``path``."""
    folder = PartitionedFolder(df.sparkSession, path, df.schema, ("anio",))
    folder.overwrite(df)
    return folder.read()


def vat_rate_breakdown(classified: DataFrame) -> DataFrame:
    """Aggregate monthly sales and purchases by implied VAT rate, rounded to a whole percent.

    The rate is null when the base is null or zero, or the ratio is outside 0 to 100 percent.
    """
    vat, base = (
        col(name).cast(DOCUMENT_AMOUNT_SQL_TYPE) for name in ("iva", "base_sin_iva")
    )
    is_valid_rate = (base != 0) & (vat.between(0, base) | vat.between(base, 0))
    # Integer division rounds 100 * vat / base half up without an inexact intermediate quotient.
    percent = call_function("div", vat * 200 + base, base * 2)
    rate = when(is_valid_rate, percent.cast("int"))
    return (
        classified.filter(in_category(*TRADE))
        .groupBy("periodo", "categoria", rate.alias("rate_percent"))
        .agg(count("*").alias("documents"), *sum_columns("base_neta", "iva_neto"))
    )


def vat_credit_carryforward(classified: DataFrame) -> DataFrame:
    """Compute each group company's monthly VAT payable, with unused credit carried forward.

    The monthly recurrence has a closed form: total VAT paid is the running maximum of cumulative
    net VAT (floored at zero), and the credit is that maximum minus the current cumulative net VAT.
    """
    monthly_vat = (
        classified.filter(in_category(*TRADE))
        .groupBy(own_tax_id().alias("nit_empresa"), "periodo")
        .agg(
            sum_or_zero("iva_neto", in_category(SALE)).alias("iva_generado"),
            sum_or_zero("iva_neto", in_category(PURCHASE)).alias("iva_descontable"),
        )
    )
    company_window = Window.partitionBy("nit_empresa").orderBy("periodo")
    cumulative_vat = (
        monthly_vat.withColumn(
            "net",
            F.sum(subtract_money("iva_generado", "iva_descontable")).over(
                company_window
            ),
        )
        .withColumn("paid", greatest(F.max("net").over(company_window), lit(0)))
        .withColumn("credit_out", subtract_money("paid", "net"))
    )
    return cumulative_vat.select(
        *monthly_vat.columns,
        zero_if_null(lag("credit_out").over(company_window)).alias("credit_in"),
        subtract_money("paid", zero_if_null(lag("paid").over(company_window))).alias(
            "payable"
        ),
        "credit_out",
    )
