"""Audits for issues the models don't catch: unknown types, PII leaks and numbering errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from cuadre.functions.documents import in_category, is_invoice
from cuadre.functions.money import DOCUMENT_AMOUNT_SQL_TYPE, sum_or_zero
from cuadre.functions.privacy import Pseudonymizer
from cuadre.operators.joins import broadcast_if_few, broadcast_if_small, salted_join
from cuadre.operators.ordered import add_previous_row
from cuadre.operators.quantiles import QUARTILES, compute_exact_quantiles, upper_fence
from cuadre.scratch import checkpoint
from cuadre.vocabulary import ISSUED, PERSON_TYPES, PURCHASE, TRADE

PARTIES = ("emisor", "receptor")

_SERIES = ("nit_emisor", "tipo_de_documento", "prefijo")

# Matches a folio that contains only digits and fits in a bigint.
_NUMERIC_FOLIO = r"\A[0-9]{1,18}\z"


def unclassified_documents(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarize direction and type pairs with no rule, and the amounts excluded from reports.

    ``type_known`` flags a document type that has a rule for another direction.
    """
    known_types = broadcast_if_small(
        rules.groupBy("tipo_de_documento").agg(lit(True).alias("type_known"))
    )
    summary = (
        classified.filter("categoria IS NULL")
        .groupBy("grupo", "tipo_de_documento")
        .agg(
            count("*").alias("documents"),
            sum_or_zero("total").alias("total"),
            F.min("fecha_emision").alias("first_date"),
            F.max("fecha_emision").alias("last_date"),
            F.min("cufe_cude").alias("example_id"),
        )
    )
    flagged = summary.join(known_types, "tipo_de_documento", "left")
    return flagged.select(*summary.columns, isnotnull("type_known").alias("type_known"))


def cleartext_tax_id(party: str) -> Column:
    """Return the tax id of ``emisor`` or ``receptor``, or null if it was pseudonymized on load."""
    is_hashed = col("tipo_de_documento").isin(*PERSON_TYPES) & lit(party == "receptor")
    return when(is_hashed, None).otherwise(col(f"nit_{party}"))


def extract_cleartext_ids(bronze: DataFrame) -> DataFrame:
    """Unpivot cleartext tax ids into ``nit``, with one row per bronze row and ``column_name``."""
    tax_ids = {f"nit_{party}": cleartext_tax_id(party) for party in PARTIES}
    document_cols = ["cufe_cude", "tipo_de_documento", "grupo", "periodo"]
    return (
        bronze.withColumns(tax_ids)
        .unpivot(document_cols, [*tax_ids], "column_name", "nit")
        .dropna(subset="nit")
    )


def find_leaked_ids(bronze: DataFrame, salt: str) -> DataFrame:
    """Return each cleartext ``nit`` whose pseudonym is the recipient of a person-type document."""
    is_person = col("tipo_de_documento").isin(*PERSON_TYPES)
    persons = (
        bronze.filter(is_person)
        .select(col("nit_receptor").alias("pseudonym"))
        .distinct()
    )
    pseudonymize = Pseudonymizer(bronze.sparkSession, salt)
    hashed_ids = (
        extract_cleartext_ids(bronze)
        .select("nit")
        .distinct()
        .withColumn("pseudonym", pseudonymize("nit"))
    )
    return hashed_ids.join(persons, "pseudonym").select("nit")


def person_leak_audit(bronze: DataFrame, salt: str) -> DataFrame:
    """Report where pseudonymized persons' tax ids still appear in cleartext, without exposing them.

    This happens, for example, when a contractor also issues invoices. All stored rows are audited,
    including old versions. Each distinct id is hashed once, and only rows with leaked ids are
    shuffled.
    """
    leaked_ids = checkpoint(find_leaked_ids(bronze, salt))
    return (
        extract_cleartext_ids(bronze)
        .join(broadcast_if_few(leaked_ids), "nit", "left_semi")
        .groupBy("tipo_de_documento", "grupo", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("cufe_cude").alias("documents"),
            count_distinct("nit").alias("persons"),
        )
    )


def reused_document_numbers(documents: DataFrame) -> DataFrame:
    """Find series numbers that an issuer assigned to more than one document.

    One distinct total suggests a document sent twice; several suggest a numbering error. Nearly all
    numbers are unique, so the documents are first filtered to those with a duplicate key hash.
    """
    key_cols = (*_SERIES, "folio")
    numbered = checkpoint(
        documents.dropna(subset=["nit_emisor", "folio"]).select(
            *key_cols,
            "cufe_cude",
            "fecha_emision",
            "total",
            xxhash64(*key_cols).alias("hash"),
        )
    )
    duplicate_hashes = checkpoint(numbered.groupBy("hash").count().filter("count > 1"))
    return (
        numbered.join(broadcast_if_few(duplicate_hashes), "hash", "left_semi")
        .groupBy(*key_cols)
        .agg(
            count("*").alias("documents"),
            F.min("cufe_cude").alias("first_id"),
            F.max("cufe_cude").alias("last_id"),
            F.min("fecha_emision").alias("first_date"),
            F.max("fecha_emision").alias("last_date"),
            count_distinct("total").alias("different_totals"),
        )
        .filter("documents > 1")
    )


def folio_gaps(documents: DataFrame) -> DataFrame:
    """Find numbering gaps in issued series, which suggest documents that were never exported."""
    is_issued_numeric = (col("grupo") == ISSUED) & col("folio").rlike(_NUMERIC_FOLIO)
    used_numbers = (
        documents.filter(is_issued_numeric & isnotnull("nit_emisor"))
        .select(*_SERIES, col("folio").cast("bigint").alias("number"))
        .distinct()
    )
    return (
        add_previous_row(used_numbers, _SERIES, ["number"])
        .filter("number > previous.number + 1")
        .selectExpr(
            *_SERIES,
            "previous.number + 1 AS gap_from",
            "number - 1 AS gap_to",
            "number - previous.number - 1 AS missing",
        )
    )


def duplicate_purchase_suspects(
    classified: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find purchases that repeat a prior supplier, buyer and amount within ``within_days`` days."""
    key_cols = ("nit_emisor", "nit_receptor", "total")
    purchases = (
        classified.filter(in_category(PURCHASE) & expr("signo = 1 AND total > 0"))
        .dropna(subset=key_cols)
        .select(*key_cols, "fecha_emision", "cufe_cude", "prefijo", "folio")
    )
    return (
        add_previous_row(purchases, key_cols, ["fecha_emision", "cufe_cude"])
        .selectExpr(
            "cufe_cude",
            "nit_emisor",
            "fecha_emision",
            "total",
            "previous.cufe_cude AS previous_id",
            "datediff(fecha_emision, previous.fecha_emision) AS days_apart",
            "prefijo <=> previous.prefijo AND folio <=> previous.folio AS same_number",
        )
        .filter(col("days_apart") <= within_days)
    )


def counterparty_outliers(classified: DataFrame, min_invoices: int = 8) -> DataFrame:
    """Find invoices above the upper outlier fence for their customer or supplier.

    Counterparties with fewer than ``min_invoices`` are skipped, as they lack a reliable baseline.
    """
    key_cols = ["categoria", "nit_tercero"]
    invoices = checkpoint(
        classified.filter(in_category(*TRADE) & is_invoice())
        .dropna(subset=["nit_tercero", "total"])
        .select("cufe_cude", *key_cols, "fecha_emision", "total")
    )
    total = col("total").cast(DOCUMENT_AMOUNT_SQL_TYPE)
    quantiles = compute_exact_quantiles(
        invoices, key_cols, total, {**QUARTILES, "median": 0.5}
    )
    fences = quantiles.filter(col("n") >= min_invoices).select(
        *key_cols, "n", "median", upper_fence(col("q1"), col("q3")).alias("fence")
    )
    return (
        salted_join(invoices, fences, key_cols, spread_by="cufe_cude", how="inner")
        .filter(total > col("fence"))
        .selectExpr(
            *invoices.columns,
            "n AS invoices",
            "double(median) AS median_total",
            "double(fence) AS fence",
        )
    )
