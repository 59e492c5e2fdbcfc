"""Data quality check definitions for landing batches and warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from cuadre import vocabulary as words
from cuadre.models.balance import BALANCE_TABLE
from cuadre.models.calendar import CALENDAR
from cuadre.models.counterparties import COUNTERPARTIES
from cuadre.models.facts import DOCUMENT_FACT, PAYROLL_FACT
from cuadre.models.report import CATEGORY_DIMENSION, DOCUMENT_REPORT
from cuadre.models.silver import CLASSIFIED, DOCUMENT_ID, DOCUMENTS
from cuadre.models.staging import conform_types
from cuadre.quality.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    find_violations,
)
from cuadre.sources.catalog import sql_string_literal
from cuadre.sources.lookups import LABELS, RULES, TERMS

CHECK_RESULTS = "aud_pruebas"
CHECK_FAILURES = "aud_fallos"

# Primary key of each table: must be unique and non-null.
KEYS = {
    LABELS: "categoria",
    TERMS: "codigo",
    DOCUMENTS: DOCUMENT_ID,
    CLASSIFIED: DOCUMENT_ID,
    CALENDAR: "fecha",
    COUNTERPARTIES: "nit",
    CATEGORY_DIMENSION: "categoria",
    DOCUMENT_FACT: DOCUMENT_ID,
    PAYROLL_FACT: "periodo",
    DOCUMENT_REPORT: DOCUMENT_ID,
    BALANCE_TABLE: "periodo",
}

# Other non-null columns. A null ``categoria`` in silver means no rule matched the document type.
_REQUIRED_COLUMNS = {
    RULES: ("categoria", "signo"),
    DOCUMENTS: ("fecha_emision", "total"),
    CLASSIFIED: ("categoria",),
    COUNTERPARTIES: ("nombre",),
    DOCUMENT_FACT: (
        "fecha_emision",
        "nit_tercero",
        "categoria",
        "base_neta",
        "rango_factura",
    ),
    PAYROLL_FACT: ("total_nomina",),
    DOCUMENT_REPORT: ("tercero", "tipo_cliente_mes", "estado_cliente", "forma_pago"),
}

# Columns restricted to a fixed set of values.
_ACCEPTED_VALUES_BY_COLUMN = {
    (RULES, "categoria"): words.CATEGORIES,
    (RULES, "signo"): (-1, 0, 1),
    (LABELS, "tipo_flujo"): ("ingreso", "egreso"),
    (DOCUMENT_FACT, "rango_factura"): (*words.SIZE_BANDS, words.NOT_APPLICABLE),
    (DOCUMENT_REPORT, "tipo_cliente_mes"): (
        words.NEW,
        words.RECURRING,
        words.NOT_APPLICABLE,
    ),
    (DOCUMENT_REPORT, "estado_cliente"): (
        words.ACTIVE,
        words.INACTIVE,
        words.NOT_APPLICABLE,
    ),
    (DOCUMENT_REPORT, "forma_pago"): (*words.PAYMENT_TERMS.values(), words.NO_DATA),
}

# Maps each foreign key (table, column) to the parent (table, column) it references.
_FOREIGN_KEYS = {
    (LABELS, "categoria"): (RULES, "categoria"),
    (DOCUMENT_FACT, "fecha_emision"): (CALENDAR, "fecha"),
    (DOCUMENT_FACT, "nit_tercero"): (COUNTERPARTIES, "nit"),
    (DOCUMENT_FACT, "categoria"): (CATEGORY_DIMENSION, "categoria"),
    (PAYROLL_FACT, "periodo"): (CALENDAR, "fecha"),
}

WAREHOUSE_CHECKS = (
    *(
        Check(table, key, kind)
        for table, key in KEYS.items()
        for kind in (UNIQUE, NOT_NULL)
    ),
    *(
        Check(table, name, NOT_NULL)
        for table, names in _REQUIRED_COLUMNS.items()
        for name in names
    ),
    *(
        Check(*column, ACCEPTED_VALUES, values=values)
        for column, values in _ACCEPTED_VALUES_BY_COLUMN.items()
    ),
    *(
        Check(*column, RELATIONSHIPS, parent=parent)
        for column, parent in _FOREIGN_KEYS.items()
    ),
)

_LANDING_TABLE = "landing"
_REQUIRED_LANDING_COLUMNS = (
    "total",
    "iva",
    "tipo_de_documento",
    "grupo",
    "nit_emisor",
    "nit_receptor",
)

LANDING_CHECKS = (
    Check(_LANDING_TABLE, DOCUMENT_ID, UNIQUE),
    *(Check(_LANDING_TABLE, name, NOT_NULL) for name in _REQUIRED_LANDING_COLUMNS),
    Check(
        _LANDING_TABLE, "grupo", ACCEPTED_VALUES, values=(words.ISSUED, words.RECEIVED)
    ),
    Check(_LANDING_TABLE, "forma_de_pago", RELATIONSHIPS, parent=(TERMS, "codigo")),
    Check(
        _LANDING_TABLE,
        "tipo_de_documento",
        RELATIONSHIPS,
        parent=(RULES, "tipo_de_documento"),
    ),
)

_FAILURE_COLUMNS = ("table_name", "column_name", "row_key", "_archivo_origen")
_FAILURE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _FAILURE_COLUMNS]
)


def parse_checks(text: str) -> list[Check]:
    """Parse checks from a JSON array of objects with the fields of ``Check``."""
    return [Check(**fields) for fields in json.loads(text)]


def check_landing_batch(
    batch: DataFrame, rules: DataFrame, terms: DataFrame
) -> DataFrame:
    """Validate a landing batch before loading and return its violations (empty if it passes)."""
    violations = find_violations(
        {_LANDING_TABLE: batch, RULES: rules, TERMS: terms}, LANDING_CHECKS
    )
    return violations.select("check_name", "column_name", "value", "row_count")


def find_not_null_failures(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return the primary key of each row in ``tables`` that fails a not-null check.

    To help with corrections, documents are joined to ``slv_documentos`` to get the source file of
    their current version.
    """
    document_failures, failures = [], []
    for table in sorted(KEYS.keys() & tables.keys()):
        check_exprs = [
            f"struct({sql_string_literal(check.column)} AS column_name, {check.suspect_sql()} AS failed)"
            for check in checks
            if check.table == table and check.kind == NOT_NULL and check.can_run(tables)
        ]
        if check_exprs:
            results = tables[table].selectExpr(
                f"{sql_string_literal(table)} AS table_name",
                f"inline(array({', '.join(check_exprs)}))",
                f"CAST({KEYS[table]} AS STRING) AS row_key",
            )
            (document_failures if KEYS[table] == DOCUMENT_ID else failures).append(
                results.filter("failed")
            )

    if document_failures:
        source_files = tables[DOCUMENTS].select(
            col(DOCUMENT_ID).alias("row_key"), "_archivo_origen"
        )
        failures.append(
            reduce(DataFrame.union, document_failures).join(
                source_files, "row_key", "left"
            )
        )
    return reduce(
        DataFrame.union, (conform_types(df, _FAILURE_SCHEMA) for df in failures)
    )
