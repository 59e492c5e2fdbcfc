"""Entry points that run profiles, checks and audits on the dataset in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas, scratch
from cuadre.dataset import SAMPLE_SALT, Dataset, save_scratch_table
from cuadre.models import counterparties, facts, report, silver
from cuadre.quality import audits, checks, declared, deliveries, profile, reconcile
from cuadre.sources import workbooks
from cuadre.vocabulary import ISSUED, RECEIVED


def _read_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).exports().selectExpr(*schemas.EXPORT_COLUMNS)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data rows from the fully readable delivered workbooks, without validation."""
    return workbooks.filter_data_rows(
        workbooks.decode_workbooks(Dataset(spark, folder).workbooks())
    )


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which delivered workbooks ingestion would reject, and why."""
    decoded = workbooks.decode_workbooks(
        Dataset(spark, folder).workbooks(), ["fecha_emision"]
    )
    return deliveries.validate_workbooks(decoded).drop("cargado_en")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List each workbook header with its normalized column name, to detect schema drift."""
    decoded = workbooks.decode_workbooks(Dataset(spark, folder).workbooks(), columns=[])
    return deliveries.detect_header_drift(decoded)


def profile_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each delivered workbook in the drop folder."""
    files = workbooks.read_drop_folder(spark, Dataset(spark, folder).as_drop_folder())
    decoded = workbooks.decode_workbooks(files, deliveries.PROFILED_COLUMNS)
    return deliveries.profile_workbooks(decoded)


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and columns in the raw export."""
    return profile.profile_shape(_read_raw_exports(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate document IDs and numbers in the raw export."""
    return profile.profile_duplicates(_read_raw_exports(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per column in the raw export."""
    return profile.profile_nulls(_read_raw_exports(spark, folder))


def profile_nulls_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values per document type and column in the raw export."""
    return profile.profile_nulls_by_type(_read_raw_exports(spark, folder))


def profile_document_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw export's row count and total amount per document type."""
    return profile.profile_document_types(_read_raw_exports(spark, folder))


def profile_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows per direction."""
    return profile.profile_directions(_read_raw_exports(spark, folder))


def profile_null_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows with a null series prefix per document type."""
    return profile.profile_null_breakdown(_read_raw_exports(spark, folder))


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw export's issue date range and invalid date count."""
    return profile.profile_dates(_read_raw_exports(spark, folder))


def profile_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows per issue month."""
    return profile.profile_monthly_counts(_read_raw_exports(spark, folder))


def profile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw export's outlier fence and the number of rows above it."""
    return profile.profile_outliers(_read_raw_exports(spark, folder))


def top_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest raw rows above the outlier fence."""
    return profile.get_top_outliers(Dataset(spark, folder).exports())


def profile_zero_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows with a total of 0, excluding events."""
    return profile.profile_zero_totals(_read_raw_exports(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate document IDs in the raw export."""
    return checks.check_unique(_read_raw_exports(spark, folder), "cufe_cude")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw rows with a null total, including their source file and sheet row."""
    return checks.check_not_null(Dataset(spark, folder).exports(), "total")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find directions in bronze that are neither issued nor received."""
    bronze = Dataset(spark, folder).bronze()
    return checks.check_accepted_values(bronze, "grupo", [ISSUED, RECEIVED])


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Find payment codes in bronze that are missing from the lookup table."""
    dataset = Dataset(spark, folder)
    return checks.check_relationship(
        dataset.bronze(), "forma_de_pago", dataset.terms(), "codigo"
    )


def check_landing_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Find check violations in the landing rows before they are loaded."""
    dataset = Dataset(spark, folder)
    return declared.check_landing_batch(
        dataset.landing(), dataset.rules(), dataset.terms()
    )


def check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the audit table of model rows that fail a not-null check, without saving the models."""
    dataset = Dataset(spark, folder)
    gold_input = silver.select_gold_input_columns(
        dataset.classified(), "_archivo_origen"
    )
    with scratch.snapshot(gold_input, "classified") as classified:
        fact = facts.build_document_fact(classified)
        counterparty_dim = scratch.checkpoint(
            counterparties.build_counterparty_dimension(classified)
        )
        models = {
            silver.DOCUMENTS: classified,
            silver.CLASSIFIED: classified,
            counterparties.COUNTERPARTIES: counterparty_dim,
            facts.DOCUMENT_FACT: fact,
            facts.PAYROLL_FACT: facts.build_monthly_payroll(classified),
            report.DOCUMENT_REPORT: report.build_document_report(
                fact, dataset.labels(), counterparty_dim, dataset.terms()
            ),
        }
        return save_scratch_table(
            declared.CHECK_FAILURES, declared.find_not_null_failures(models)
        )


def reconcile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and amounts between landing and bronze, per month and overall."""
    dataset = Dataset(spark, folder)
    return reconcile.reconcile_load(dataset.landing(), dataset.bronze())


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Break down row counts and amounts by their outcome between bronze and gold."""
    dataset = Dataset(spark, folder)
    return reconcile.reconcile_layers(dataset.bronze(), dataset.rules())


def unclassified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find direction and document type combinations that match no classification rule."""
    dataset = Dataset(spark, folder)
    return audits.unclassified_documents(dataset.classified(), dataset.rules())


def person_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find where bronze still exposes the tax IDs of pseudonymized persons."""
    return audits.person_leak_audit(Dataset(spark, folder).bronze(), SAMPLE_SALT)


def reused_document_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find series numbers that an issuer used more than once."""
    return audits.reused_document_numbers(Dataset(spark, folder).documents())


def folio_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find numbering gaps in the company's own document series."""
    return audits.folio_gaps(Dataset(spark, folder).documents())


def duplicate_purchase_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchases that may have been billed twice."""
    return audits.duplicate_purchase_suspects(Dataset(spark, folder).classified())


def counterparty_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices that are unusually large for their counterparty."""
    return audits.counterparty_outliers(Dataset(spark, folder).classified())
