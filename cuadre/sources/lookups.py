"""The three lookup tables that users maintain as CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cuadre import files, schemas
from cuadre.session import create_literal_table
from cuadre.vocabulary import PAYMENT_TERMS

RULES = "categoria_documento"
LABELS = "categoria_etiqueta"
TERMS = "forma_pago"

SCHEMAS = {RULES: schemas.RULES, LABELS: schemas.LABELS, TERMS: schemas.TERMS}

# Seed data for a new installation: the category and sign of each direction and document type,
# the label, flow and display order of each commercial category, and the payment terms.
DEFAULT_ROWS = {
    RULES: [
        ("Emitido", "Factura electrónica", "venta", 1),
        ("Emitido", "Nota de crédito electrónica", "venta", -1),
        ("Emitido", "Documento soporte con no obligados", "pago_prestadores", 1),
        ("Emitido", "Nomina Individual", "nomina", 1),
        ("Recibido", "Factura electrónica", "compra", 1),
        ("Recibido", "Factura electrónica de contingencia", "compra", 1),
        ("Recibido", "Documento equivalente POS", "compra", 1),
        (
            "Recibido",
            "Documento equivalente - Transporte aéreo de pasajeros",
            "compra",
            1,
        ),
        ("Recibido", "Nota de crédito electrónica", "compra", -1),
        ("Recibido", "Application response", "evento_dian", 0),
    ],
    LABELS: [
        ("venta", "Ventas", "ingreso", 1),
        ("compra", "Compras a proveedores", "egreso", 2),
        ("pago_prestadores", "Pagos a prestadores de servicios", "egreso", 3),
    ],
    TERMS: list(PAYMENT_TERMS.items()),
}

# Spreadsheet CSV dialect: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Lookups(NamedTuple):
    """Classification rules, category labels and payment terms."""

    rules: DataFrame
    labels: DataFrame
    terms: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the lookups keyed by table name."""
        return dict(zip(SCHEMAS, self, strict=True))


def default_lookups(spark: SparkSession) -> Lookups:
    """Return the built-in lookup tables."""
    return Lookups(
        *(
            create_literal_table(spark, DEFAULT_ROWS[name], SCHEMAS[name])
            for name in SCHEMAS
        )
    )


def load_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.csv``."""
    return read_lookup_file(spark, f"{folder}/{name}.csv", name)


def read_lookup_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV file with the named lookup's schema, failing on a bad header or malformed row.

    An empty field is read as null, while ``""`` is read as an empty string.
    """
    files.require_exists(spark, path, "lookup")
    return spark.read.csv(
        path,
        SCHEMAS[name],
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
        **_CSV_OPTIONS,
    )


def load_lookups(spark: SparkSession, folder: str | None) -> Lookups:
    """Load the lookups from a folder of CSV files, or use the defaults if ``folder`` is None."""
    if folder is None:
        return default_lookups(spark)
    return Lookups(*(load_lookup(spark, folder, name) for name in SCHEMAS))


def export_lookup(lookup: DataFrame, folder: str, name: str) -> None:
    """Write a lookup as a single CSV part file for manual editing. Fails if it already exists."""
    lookup.coalesce(1).write.csv(f"{folder}/{name}.csv", **_CSV_OPTIONS)
