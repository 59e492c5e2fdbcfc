"""Batch job entry points. Each runs in scratch space against the dataset in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.dataset import EXPORTS, SAMPLE_SALT, Dataset
from cuadre.functions.dates import ISO_TIME_FORMAT
from cuadre.models.counterparties import COUNTERPARTIES, build_counterparty_dimension
from cuadre.models.silver import build_silver_classified, build_silver_documents
from cuadre.plans import backfill, close, ingest, load, maintenance, merge, warehouse
from cuadre.plans.warehouse import Warehouse
from cuadre.scratch import new_folder
from cuadre.session import run_concurrently
from cuadre.sources.bronze import append_loads
from cuadre.sources.catalog import replace_table, create_scratch_layer
from cuadre.sources.landing import read_landing_by_month
from cuadre.sources.lookups import RULES

# Reception timestamp formats found in exports, with the default first.
RECEPTION_FORMATS = (
    ISO_TIME_FORMAT,
    "dd-MM-yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    f"{ISO_TIME_FORMAT}XXX",
)


def _new_bronze_table(spark: SparkSession) -> str:
    return f"{create_scratch_layer(spark, 'bronze')}.documentos"


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw export rows and return the saved report."""
    exports_path = Dataset(spark, folder).path(EXPORTS)
    return ingest.profile_exports(
        spark, exports_path, new_folder(spark, "quality_report")
    )


def publish_quality_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source workbook in a drop folder and return the saved reports."""
    drop_folder = Dataset(spark, folder).as_drop_folder()
    reports = ingest.publish_quality_reports(
        spark, drop_folder, new_folder(spark, "reports")
    )
    return reports.drop("cargado_en")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the source workbook files and return the rows in the landing folder."""
    drop_folder = Dataset(spark, folder).as_drop_folder()
    landing = new_folder(spark, "landing")
    ingest.ingest_workbooks(spark, drop_folder, landing, new_folder(spark, "rejected"))
    return read_landing_by_month(spark, landing)


def land_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decoded export rows to a landing folder and return each file's status."""
    landing = new_folder(spark, "landing")
    quarantine = new_folder(spark, "quarantine")
    return ingest.land_export_rows(
        Dataset(spark, folder).exports(), landing, quarantine
    )


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ingested rows from a landing folder into a new bronze table and return the table."""
    landing = Dataset(spark, folder).as_landing_folder()
    return load.load_bronze(spark, landing, _new_bronze_table(spark), SAMPLE_SALT)


def reload_bronze_months(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the ingested months into a copy of the bronze history and return that table."""
    dataset = Dataset(spark, folder)
    table = _new_bronze_table(spark)
    load.write_bronze_months(dataset.bronze(), table)
    return load.reload_months(dataset.landing(), table, SAMPLE_SALT)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver and gold from the bronze history and return the manifest."""
    dataset = Dataset(spark, folder)
    return warehouse.build_warehouse(
        Warehouse.over_dataset(dataset), dataset.as_lookup_folder()
    )


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run the declared checks on it and return their stored results."""
    dataset = Dataset(spark, folder)
    target = Warehouse.over_dataset(dataset)
    warehouse.publish_layers(target, dataset.as_lookup_folder())
    return warehouse.check_warehouse(target).results


def workbooks_to_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline on the source workbooks and return the monthly balance."""
    dataset = Dataset(spark, folder)
    drop_folder, lookup_folder = run_concurrently(
        spark, dataset.as_drop_folder, dataset.as_lookup_folder
    )
    return close.run_workbook_pipeline(
        Warehouse.in_scratch(spark),
        drop_folder,
        new_folder(spark, "landing"),
        new_folder(spark, "run"),
        SAMPLE_SALT,
        lookup_folder,
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse from history, refresh it with the ingested rows and return the changes."""
    dataset = Dataset(spark, folder)
    target = Warehouse.in_scratch(spark)
    lookup_folder, _ = run_concurrently(
        spark,
        dataset.as_lookup_folder,
        lambda: load.write_bronze_months(dataset.bronze(), target.bronze_table),
    )
    warehouse.publish_layers(target, lookup_folder)
    return close.refresh_warehouse(
        target, dataset.landing(), new_folder(spark, "run"), SAMPLE_SALT
    )


def merge_silver_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ingested rows into the document store and return its rows with merge actions."""
    dataset = Dataset(spark, folder)
    store = merge.open_document_store(spark, new_folder(spark, "documents"))
    store.overwrite(dataset.documents())
    actions = merge.merge_documents(store, build_silver_documents(dataset.incoming()))
    return merge.add_merge_actions(store.read(), actions)


def merge_counterparty_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Update the counterparty dimension from the reloaded months and return the change feed."""
    dataset = Dataset(spark, folder)
    table = f"{create_scratch_layer(spark, 'gold')}.{COUNTERPARTIES}"
    _, rebuilt_dim = run_concurrently(
        spark,
        lambda: replace_table(
            build_counterparty_dimension(dataset.classified()), table
        ),
        lambda: build_counterparty_dimension(
            build_silver_classified(dataset.reloaded_documents(), dataset.rules())
        ),
    )
    return merge.merge_counterparty_changes(
        rebuilt_dim, table, new_folder(spark, "run")
    )


def compact_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Append the history load by load, compact the small files and return per-month statistics."""
    table = _new_bronze_table(spark)
    append_loads(Dataset(spark, folder).bronze(), table)
    return maintenance.compact_bronze(spark, table)


def mask_leaked_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize leaked personal data in a copy of the bronze history and return that table."""
    table = _new_bronze_table(spark)
    load.write_bronze_months(Dataset(spark, folder).bronze(), table)
    return maintenance.mask_leaked_persons(spark, table, SAMPLE_SALT)


def recover_reception_times(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver with all known time formats and return the non-standard reception times."""
    dataset = Dataset(spark, folder)
    target = Warehouse.over_dataset(dataset)
    target.store(RULES, dataset.rules())
    return backfill.recover_reception_times(target, RECEPTION_FORMATS)
