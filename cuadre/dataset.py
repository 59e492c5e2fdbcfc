"""Access to a dataset: a folder with every input as a Parquet table named ``<table>.parquet``.

The ``queries`` module of each package runs that package's jobs and reports on a dataset. Their
output is written to fresh scratch space, so they never touch a real warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadre import files, schemas, scratch
from cuadre.models import silver
from cuadre.models.staging import to_bronze
from cuadre.session import run_concurrently
from cuadre.sources import lookups
from cuadre.sources.catalog import quoted, replace_table, create_scratch_layer
from cuadre.sources.landing import write_landing
from cuadre.sources.workbooks import write_drop_folder

# Pseudonymization salt for the sample datasets. Not a secret; jobs take their salt as an argument.
SAMPLE_SALT = "test-salt"

WORKBOOKS = "export_workbooks"
EXPORTS = "export_rows"
LANDING = "landing_rows"
BRONZE = "bronze_rows"

SCHEMAS = {
    WORKBOOKS: schemas.WORKBOOKS,
    EXPORTS: schemas.EXPORT_ROWS,
    LANDING: schemas.LANDING,
    BRONZE: schemas.BRONZE,
    **lookups.SCHEMAS,
}


def save_scratch_table(name: str, df: DataFrame) -> DataFrame:
    """Save a DataFrame as a table in a new scratch gold layer, and return the table."""
    return replace_table(df, f"{create_scratch_layer(df.sparkSession, 'gold')}.{name}")


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``. Each source file holds at most one version of a document."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a dataset table."""
        return f"{self.folder}/{table}.parquet"

    def register(self, table: str, name: str) -> None:
        """Register a dataset table in the catalog as an external table, without copying it."""
        files.require_exists(self.spark, self.path(table), f"table {table}")
        location = files.qualify_path(self.spark, self.path(table))
        self.spark.catalog.createTable(
            quoted(name), location, "parquet", SCHEMAS[table]
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def workbooks(self) -> DataFrame:
        """Read the raw workbooks, one row of binary content per file."""
        return self._read(WORKBOOKS)

    def exports(self) -> DataFrame:
        """Read the decoded, unvalidated export rows."""
        return self._read(EXPORTS)

    def landing(self) -> DataFrame:
        """Read the landing rows, which are ingested but not yet loaded."""
        return self._read(LANDING)

    def bronze(self) -> DataFrame:
        """Read the history loaded into bronze."""
        return self._read(BRONZE)

    def incoming(self) -> DataFrame:
        """Return the landing rows converted to the bronze format."""
        return to_bronze(self.landing(), SAMPLE_SALT)

    def rules(self) -> DataFrame:
        """Read the classification rules."""
        return self._read(lookups.RULES)

    def labels(self) -> DataFrame:
        """Read the category labels."""
        return self._read(lookups.LABELS)

    def terms(self) -> DataFrame:
        """Read the payment terms."""
        return self._read(lookups.TERMS)

    def documents(self) -> DataFrame:
        """Return the current version of each document in bronze."""
        return silver.build_silver_documents(self.bronze(), silver.VERSION_ORDER)

    def reloaded_documents(self) -> DataFrame:
        """Return the current documents as they would be after loading the months in landing."""
        return silver.reloaded_documents(self.bronze(), self.incoming())

    def classified(self) -> DataFrame:
        """Return the current documents with their category, net amounts and counterparty."""
        return silver.build_silver_classified(self.documents(), self.rules())

    def as_drop_folder(self) -> str:
        """Write the workbooks as files to a scratch folder, and return its path."""
        folder = scratch.new_folder(self.spark, "drop")
        write_drop_folder(self.workbooks(), folder)
        return folder

    def as_landing_folder(self) -> str:
        """Write the landing rows to a scratch folder, partitioned by month, and return its path."""
        folder = scratch.new_folder(self.spark, "landing")
        write_landing(self.landing(), folder)
        return folder

    def as_lookup_folder(self) -> str:
        """Export the lookup tables as CSV files to a scratch folder, and return its path."""
        folder = scratch.new_folder(self.spark, "lookups")
        tables = lookups.Lookups(self.rules(), self.labels(), self.terms()).by_name()
        tasks = (
            partial(lookups.export_lookup, df, folder, name)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *tasks)
        return folder
