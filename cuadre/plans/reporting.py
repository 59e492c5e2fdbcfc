"""Run any report, audit, estimate or machine learning job against a published warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cuadre.estimates import counts, quantiles
from cuadre.learning import anomalies, documents, forecast, inactivity, segments
from cuadre.models import silver
from cuadre.models.balance import BALANCE_TABLE
from cuadre.plans.warehouse import Warehouse
from cuadre.quality import audits, reconcile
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
from cuadre.sources import lookups
from cuadre.sources.bronze import read_bronze
from cuadre.sources.catalog import get_table_location

# Each report's input tables are injected by parameter name; see ``publish_report``.
_REPORTS: tuple[Callable[..., DataFrame], ...] = (
    results.company_monthly_balance,
    results.balance_trend,
    results.daily_category_series,
    results.dashboard_cube,
    results.status_currency_exposure,
    customers.new_vs_recurring_sales,
    customers.inactive_customers,
    customers.customer_status_by_month,
    customers.cohort_retention,
    customers.sales_bridge,
    counterparties.top_counterparties,
    counterparties.counterparty_concentration,
    counterparties.counterparty_statement,
    credit_notes.credit_note_rates,
    credit_notes.match_credit_notes,
    taxes.annual_counterparty_taxes,
    taxes.vat_rate_breakdown,
    taxes.vat_credit_carryforward,
    payroll.payroll_turnover,
    history.document_version_history,
    history.balance_restatements,
    history.reception_lag,
    master_data.counterparty_name_variants,
    master_data.mistyped_tax_ids,
    master_data.resolve_counterparty_identities,
    master_data.similar_counterparty_names,
    reconcile.reconcile_layers,
    audits.unclassified_documents,
    audits.person_leak_audit,
    audits.reused_document_numbers,
    audits.folio_gaps,
    audits.duplicate_purchase_suspects,
    audits.counterparty_outliers,
    quantiles.approx_amount_quantiles,
    counts.counterparty_sketches,
    counts.approx_heavy_counterparties,
    inactivity.predict_customer_inactivity,
    segments.segment_customers,
    forecast.forecast_daily_amounts,
    documents.impute_payment_terms,
    documents.suggest_document_category,
    anomalies.score_document_anomalies,
)
REPORTS = {report.__name__: report for report in _REPORTS}


def publish_report(warehouse: Warehouse, name: str, salt: str = "") -> DataFrame:
    """Run one of ``REPORTS`` and store its result in the gold layer under the same name.

    Only reports on personal data need ``salt``. A fitted model is saved next to its result table.
    """
    spark = warehouse.spark
    loaders = {
        "bronze": lambda: read_bronze(spark, warehouse.bronze_table),
        "documents": lambda: warehouse.table(silver.DOCUMENTS),
        "classified": lambda: warehouse.table(silver.CLASSIFIED),
        "balance": lambda: warehouse.table(BALANCE_TABLE),
        "rules": lambda: warehouse.table(lookups.RULES),
        "terms": lambda: warehouse.table(lookups.TERMS),
        "folder": lambda: get_table_location(
            spark, warehouse.full_name(f"{name}_model")
        ),
        "salt": lambda: salt,
    }
    report_fn = REPORTS[name]
    input_params = loaders.keys() & inspect.signature(report_fn).parameters.keys()
    return warehouse.store(
        name, report_fn(**{param: loaders[param]() for param in input_params})
    )
