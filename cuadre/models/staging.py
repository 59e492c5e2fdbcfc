"""Row-level transformations from raw exports to landing, and from landing to bronze."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, when, year
from pyspark.sql.types import StructType

from cuadre import schemas
from cuadre.functions.dates import parse_issue_date, format_load_time, truncate_to_month
from cuadre.functions.privacy import Pseudonymizer
from cuadre.vocabulary import PERSON_TYPES


def add_lineage(
    df: DataFrame,
    source: Column | str = "archivo",
    loaded_at: Column | str = "cargado_en",
) -> DataFrame:
    """Add ``_archivo_origen`` and ``_fecha_carga``, which order a document's versions."""
    file_name = col(source) if isinstance(source, str) else source
    return df.withColumns(
        {"_archivo_origen": file_name, "_fecha_carga": format_load_time(loaded_at)}
    )


def add_year_month(df: DataFrame, date_column: str = "fecha_emision") -> DataFrame:
    """Add ``anio`` and ``mes`` from the issue date; an invalid date fails the job."""
    issue_date = parse_issue_date(date_column)
    return df.withColumns({"anio": year(issue_date), "mes": month(issue_date)})


def add_period(df: DataFrame) -> DataFrame:
    """Add ``periodo``, the first day of the issue month; an invalid date fails the job."""
    return df.withColumn("periodo", truncate_to_month(parse_issue_date()))


def pseudonymize_persons(
    df: DataFrame,
    salt: str,
    document_types: Sequence[str] = PERSON_TYPES,
    columns: Sequence[str] = ("nit_receptor", "nombre_receptor"),
) -> DataFrame:
    """Pseudonymize the recipient's id and name on documents addressed to a natural person.

    Not idempotent: a pseudonym would be hashed again. Apply exactly once, from landing to bronze.
    """
    pseudonymizer = Pseudonymizer(df.sparkSession, salt)
    is_person = col("tipo_de_documento").isin(*document_types)
    return df.withColumns(
        {
            name: when(is_person, pseudonymizer(name)).otherwise(col(name))
            for name in columns
        }
    )


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types; missing columns are null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Conform batches to the landing column order and types, and union them, keeping duplicates."""
    return reduce(
        DataFrame.union, (conform_types(batch, schemas.LANDING) for batch in batches)
    )


def to_bronze(landing: DataFrame, salt: str) -> DataFrame:
    """Convert landing rows to bronze by pseudonymizing natural persons and adding ``periodo``."""
    return add_period(pseudonymize_persons(landing, salt))
