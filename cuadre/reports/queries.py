"""Entry points that run each report on the dataset in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.dataset import SAMPLE_SALT, Dataset, save_scratch_table
from cuadre.models.balance import build_monthly_balance
from cuadre.reports import (
    counterparties,
    credit_notes,
    customers,
    history,
    master_data,
    payroll,
    results,
    taxes,
)
from cuadre.scratch import new_folder


def company_monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly income, expenses and net result for each of the group's companies."""
    return results.company_monthly_balance(Dataset(spark, folder).classified())


def balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly balance with year-to-date totals, margin and growth."""
    return results.balance_trend(
        build_monthly_balance(Dataset(spark, folder).classified())
    )


def daily_category_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales, purchases and contractor payments with rolling sums."""
    return results.daily_category_series(Dataset(spark, folder).classified())


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the cube of dashboard measures with all subtotals."""
    dataset = Dataset(spark, folder)
    return save_scratch_table(
        results.CUBE, results.dashboard_cube(dataset.classified(), dataset.terms())
    )


def status_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balance's exposure to rejected, unconfirmed or foreign-currency documents."""
    return results.status_currency_exposure(Dataset(spark, folder).classified())


def new_vs_recurring_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales split between new and recurring customers."""
    return customers.new_vs_recurring_sales(Dataset(spark, folder).classified())


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return inactive customers as win-back candidates."""
    return customers.inactive_customers(Dataset(spark, folder).classified())


def customer_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of active, inactive, new, reactivated and lapsed customers."""
    return customers.customer_status_by_month(Dataset(spark, folder).classified())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and invoiced amounts for each monthly cohort of new customers."""
    return customers.cohort_retention(Dataset(spark, folder).classified())


def sales_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly year-over-year sales changes by customers gained, lost, grown and shrunk."""
    return customers.sales_bridge(Dataset(spark, folder).classified())


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers, suppliers and contractors of each month."""
    return counterparties.top_counterparties(Dataset(spark, folder).classified())


def counterparty_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers and suppliers, with cumulative shares and ABC classes."""
    return counterparties.counterparty_concentration(
        Dataset(spark, folder).classified()
    )


def counterparty_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counterparty's documents with a running net position."""
    return counterparties.counterparty_statement(Dataset(spark, folder).classified())


def credit_note_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return credit note rates for customers and suppliers with corrected invoices."""
    return credit_notes.credit_note_rates(Dataset(spark, folder).classified())


def match_credit_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each credit note to the invoice that it cancels in full."""
    return credit_notes.match_credit_notes(Dataset(spark, folder).classified())


def annual_counterparty_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return annual third-party tax totals, partitioned by year."""
    annual_totals = taxes.annual_counterparty_taxes(Dataset(spark, folder).classified())
    return taxes.write_year_partitions(annual_totals, new_folder(spark, "annual_taxes"))


def vat_rate_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales and purchases by implied VAT rate."""
    return taxes.vat_rate_breakdown(Dataset(spark, folder).classified())


def vat_credit_carryforward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's monthly VAT payable, with unused credit carried forward."""
    return taxes.vat_credit_carryforward(Dataset(spark, folder).classified())


def payroll_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly employee turnover and median pay."""
    return payroll.payroll_turnover(Dataset(spark, folder).classified(), SAMPLE_SALT)


def document_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the audit trail of every document."""
    audit_trail = history.document_version_history(Dataset(spark, folder).bronze())
    return save_scratch_table(history.VERSION_HISTORY, audit_trail)


def balance_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's net result after every load that changed it."""
    dataset = Dataset(spark, folder)
    return history.balance_restatements(dataset.bronze(), dataset.rules())


def reload_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that loading the ingested months would add, change or delete."""
    dataset = Dataset(spark, folder)
    return history.compute_reload_impact(
        dataset.documents(), dataset.reloaded_documents()
    )


def reception_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on the lag between document issue and reception."""
    return history.reception_lag(Dataset(spark, folder).documents())


def counterparty_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name variants of each counterparty that has more than one."""
    return master_data.counterparty_name_variants(Dataset(spark, folder).classified())


def mistyped_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return tax ids with padding, dots or a check digit, and their normalized form."""
    return master_data.mistyped_tax_ids(Dataset(spark, folder).classified())


def resolve_counterparty_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the mapping from tax ids to resolved business entities."""
    entity_map = master_data.resolve_counterparty_identities(
        Dataset(spark, folder).classified()
    )
    return save_scratch_table(master_data.ENTITY_MAP, entity_map)


def similar_counterparty_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of tax ids with similar names."""
    return master_data.similar_counterparty_names(Dataset(spark, folder).classified())
