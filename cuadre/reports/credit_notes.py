"""Credit note rates per counterparty and matching of credit notes to invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
)

from cuadre.functions.documents import in_category
from cuadre.functions.money import ratio, sum_or_zero
from cuadre.operators.joins import salted_join
from cuadre.operators.ordered import add_running_totals, add_previous_row
from cuadre.scratch import checkpoint
from cuadre.vocabulary import TRADE

# Join keys between an invoice and the credit note that cancels it in full.
_INVOICE_MATCH_KEYS = ("categoria", "nit_emisor", "nit_receptor", "total")


def credit_note_rates(classified: DataFrame) -> DataFrame:
    """Compute the credited-to-invoiced ratio for each customer or supplier with credit notes."""
    is_charge = col("signo") == 1
    is_credit = col("signo") == -1

    def min_issue_date(condition: Column) -> Column:
        return F.min(when(condition, col("fecha_emision")))

    invoiced = sum_or_zero("base_sin_iva", is_charge)
    credited = sum_or_zero("base_sin_iva", is_credit)
    credited_first = coalesce(
        min_issue_date(is_credit) < min_issue_date(is_charge), lit(True)
    )
    return (
        classified.filter(in_category(*TRADE) & isnotnull("nit_tercero"))
        .groupBy("categoria", "nit_tercero")
        .agg(
            count_if(is_charge).alias("invoices"),
            count_if(is_credit).alias("credit_notes"),
            invoiced.alias("invoiced"),
            credited.alias("credited"),
            ratio(credited, invoiced).alias("credit_rate"),
            credited_first.alias("credited_first"),
        )
        .filter("credit_notes > 0")
    )


def match_credit_notes(classified: DataFrame, within_days: int = 90) -> DataFrame:
    """Match each credit note one-to-one with the invoice it cancels in full, if any.

    In date order, each note matches the latest unmatched invoice with the same parties and total.
    This is equivalent to bracket matching (invoices open, notes close), so no sequential pass is
    needed: a running sum gives each document its nesting level, and a note's invoice is the
    previous document at that level. The ``within_days`` limit can be applied last, because an
    invoice that is too old for one note is too old for all later ones.
    """
    documents = checkpoint(
        classified.filter(in_category(*TRADE) & col("signo").isin(1, -1)).select(
            "cufe_cude",
            "nit_tercero",
            "fecha_emision",
            *_INVOICE_MATCH_KEYS,
            (col("signo") == -1).alias("is_note"),
        )
    )
    notes = documents.filter("is_note")
    has_match_keys = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _INVOICE_MATCH_KEYS)
    )
    note_keys = notes.filter(has_match_keys).select(*_INVOICE_MATCH_KEYS).distinct()
    candidates = salted_join(
        documents, note_keys, _INVOICE_MATCH_KEYS, "cufe_cude", how="inner"
    )

    # Invoices sort before credit notes issued on the same day.
    order_by = ["fecha_emision", "is_note", "cufe_cude"]
    with_open_count = add_running_totals(
        candidates, _INVOICE_MATCH_KEYS, order_by, {"open": expr("if(is_note, -1, 1)")}
    )
    with_level = with_open_count.withColumn("level", expr("open + int(is_note)")).drop(
        "open"
    )
    age_days = datediff("fecha_emision", "previous.fecha_emision")
    is_match = ~col("previous.is_note") & (age_days <= within_days)

    note_columns = ("cufe_cude", "categoria", "nit_tercero", "fecha_emision", "total")
    return (
        add_previous_row(with_level, [*_INVOICE_MATCH_KEYS, "level"], order_by)
        .filter("is_note")
        .select(
            *note_columns,
            when(is_match, col("previous.cufe_cude")).alias("invoice_id"),
            when(is_match, age_days).alias("days_after"),
        )
        .unionByName(
            notes.filter(~has_match_keys).select(*note_columns),
            allowMissingColumns=True,
        )
    )
