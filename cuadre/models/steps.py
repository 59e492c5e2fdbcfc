"""Run individual model steps on the dataset in ``folder`` to trace how a value was derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas
from cuadre.dataset import SAMPLE_SALT, Dataset
from cuadre.models import (
    balance,
    calendar,
    counterparties,
    facts,
    report,
    silver,
    staging,
)
from cuadre.operators import latest
from cuadre.scratch import checkpoint


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return export rows with their source file and load time."""
    return staging.add_lineage(Dataset(spark, folder).exports()).selectExpr(
        *schemas.LANDING.names
    )


def add_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing rows with their year and month partition columns."""
    return staging.add_year_month(Dataset(spark, folder).landing())


def pseudonymize_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing rows with employees and contractors pseudonymized."""
    return staging.pseudonymize_persons(Dataset(spark, folder).landing(), SAMPLE_SALT)


def add_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing rows with the month column that partitions bronze."""
    return staging.add_period(Dataset(spark, folder).landing())


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bronze row for each document, before casting."""
    return latest.dedupe_latest(
        Dataset(spark, folder).bronze(), "cufe_cude", silver.FULL_ORDER
    )


def type_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bronze rows cast to silver types, including duplicates and older versions."""
    return silver.type_documents(Dataset(spark, folder).bronze())


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current document's direction and type, with the matching category and sign."""
    dataset = Dataset(spark, folder)
    classified = silver.classify_documents(dataset.documents(), dataset.rules())
    return classified.select("cufe_cude", *schemas.RULES.names)


def signed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current document's total, VAT and sign, with the derived net amounts."""
    dataset = Dataset(spark, folder)
    classified = silver.classify_documents(dataset.documents(), dataset.rules())
    return silver.add_signed_amounts(
        classified.select("cufe_cude", "total", "iva", "signo")
    )


def resolve_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current document's direction and the counterparty resolved from it."""
    resolved = silver.resolve_counterparty(Dataset(spark, folder).documents())
    return resolved.select("cufe_cude", "grupo", "nit_tercero", "nombre_tercero")


def commercial_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver rows that feed the document fact table."""
    return facts.filter_commercial_documents(Dataset(spark, folder).classified())


def invoice_size_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commercial document's amount before VAT and its size band."""
    with_size_band = facts.add_invoice_size_band(commercial_documents(spark, folder))
    return with_size_band.select("cufe_cude", "base_sin_iva", "rango_factura")


def decode_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commercial document's payment code and its label."""
    payment_codes = commercial_documents(spark, folder).select(
        "forma_de_pago", "cufe_cude"
    )
    return report.decode_payment_terms(payment_codes, Dataset(spark, folder).terms())


def concept_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commercial document's contribution to the dashboard measures."""
    with_measures = report.concept_measures(commercial_documents(spark, folder))
    return with_measures.select("cufe_cude", "categoria", *report.MEASURES)


def enrich_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document fact keys with all dimension attributes, before any are cleared."""
    dataset = Dataset(spark, folder)
    keys = ("cufe_cude", "fecha_emision", "nit_tercero", "categoria")
    classified = checkpoint(
        dataset.classified().select(
            *keys, "nombre_tercero", "tipo_de_documento", "periodo"
        )
    )
    return report.join_dimensions(
        facts.filter_commercial_documents(classified).select(*keys),
        dataset.labels(),
        counterparties.build_counterparty_dimension(classified),
    )


def customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commercial document's new or recurring sale label and customer status."""
    return report.customer_lifecycle(enrich_star(spark, folder)).select(
        "cufe_cude",
        "tipo_cliente_mes",
        "ultimo_mes_compra",
        "meses_sin_comprar",
        "estado_cliente",
    )


def _tally(spark: SparkSession, folder: str) -> DataFrame:
    return counterparties.count_documents_by_counterparty(
        Dataset(spark, folder).classified()
    )


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document count per counterparty and name variant."""
    return counterparties.count_name_variants(_tally(spark, folder))


def canonical_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counterparty's canonical name and number of name variants."""
    return counterparties.select_canonical_names(_tally(spark, folder))


def counterparty_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counterparty's customer, supplier and contractor flags."""
    return counterparties.derive_counterparty_roles(_tally(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's invoice count, first and last purchase month and active month count."""
    return counterparties.aggregate_customer_activity(
        counterparties.count_monthly_customer_invoices(_tally(spark, folder))
    )


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's activity, months since the last purchase and status."""
    document_counts = _tally(spark, folder)
    activity = counterparties.aggregate_customer_activity(
        counterparties.count_monthly_customer_invoices(document_counts)
    )
    return counterparties.add_customer_recency(activity, document_counts)


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last day of the calendar."""
    return calendar.get_calendar_bounds(Dataset(spark, folder).documents())


def monthly_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly balance totals for the three commercial categories."""
    return balance.aggregate_monthly_category_totals(
        facts.build_document_fact(Dataset(spark, folder).classified())
    )


def align_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly category totals joined to payroll, for every month present in either."""
    payroll = facts.build_monthly_payroll(Dataset(spark, folder).classified())
    return balance.join_monthly_payroll(monthly_category_totals(spark, folder), payroll)
