"""Build each published model independently from the dataset in ``folder`` and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre import scratch
from cuadre.dataset import BRONZE, Dataset, save_scratch_table
from cuadre.models import balance, calendar, counterparties, facts, report, silver
from cuadre.sources import lookups
from cuadre.sources.catalog import replace_view, create_scratch_layer


def _create_documents_view(dataset: Dataset, layer: str) -> DataFrame:
    dataset.register(BRONZE, f"{layer}.{BRONZE}")
    view_sql = silver.documents_view_sql(f"{layer}.{BRONZE}")
    return replace_view(dataset.spark, f"{layer}.{silver.DOCUMENTS}", view_sql)


def silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Create the ``slv_documentos`` view: the latest version of each document, with typed columns."""
    return _create_documents_view(
        Dataset(spark, folder), create_scratch_layer(spark, "silver")
    )


def silver_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Create the ``slv_documentos_clasificados`` view with category, net amounts and counterparty."""
    dataset = Dataset(spark, folder)
    layer = create_scratch_layer(spark, "silver")
    _create_documents_view(dataset, layer)
    rules_table = f"{layer}.{lookups.RULES}"
    dataset.register(lookups.RULES, rules_table)
    view_sql = silver.classified_view_sql(f"{layer}.{silver.DOCUMENTS}", rules_table)
    return replace_view(spark, f"{layer}.{silver.CLASSIFIED}", view_sql)


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``dim_fecha`` table: one row per day of the years that the documents span."""
    calendar_dim = calendar.build_calendar_dimension(Dataset(spark, folder).documents())
    return save_scratch_table(calendar.CALENDAR, calendar_dim)


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``dim_categoria`` table, loading the labels from the CSV format users maintain."""
    csv_folder = scratch.new_folder(spark, "lookups")
    lookups.export_lookup(Dataset(spark, folder).labels(), csv_folder, lookups.LABELS)
    labels = lookups.load_lookup(spark, csv_folder, lookups.LABELS)
    return save_scratch_table(
        report.CATEGORY_DIMENSION, report.build_category_dimension(labels)
    )


def counterparty_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``dim_tercero`` table: canonical name, roles, activity and status per counterparty."""
    counterparty_dim = counterparties.build_counterparty_dimension(
        Dataset(spark, folder).classified()
    )
    return save_scratch_table(counterparties.COUNTERPARTIES, counterparty_dim)


def document_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``fct_documentos`` table: sales, purchases and contractor payments."""
    fact = facts.build_document_fact(Dataset(spark, folder).classified())
    return save_scratch_table(facts.DOCUMENT_FACT, fact)


def monthly_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``fct_nomina_mensual`` table: payslip count, employee count and cost per month."""
    payroll = facts.build_monthly_payroll(Dataset(spark, folder).classified())
    return save_scratch_table(facts.PAYROLL_FACT, payroll)


def document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``rpt_documentos`` table: commercial documents with all dimension attributes."""
    dataset = Dataset(spark, folder)
    with scratch.snapshot(
        silver.select_gold_input_columns(dataset.classified()), "classified"
    ) as classified:
        report_df = report.build_document_report(
            facts.build_document_fact(classified),
            report.build_category_dimension(dataset.labels()),
            counterparties.build_counterparty_dimension(classified),
            dataset.terms(),
        )
        return save_scratch_table(report.DOCUMENT_REPORT, report_df)


def monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ``rpt_balance_mensual`` table: income, expenses and net result per month."""
    balance_df = balance.build_monthly_balance(Dataset(spark, folder).classified())
    return save_scratch_table(balance.BALANCE_TABLE, balance_df)
