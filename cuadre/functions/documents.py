"""Document-level business rules shared by models and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cuadre.vocabulary import INVOICE, ISSUED, PAYROLL, SALE


def counterparty_sql(attribute: str) -> str:
    """Build SQL for the counterparty's ``nit`` or ``nombre``.

    The counterparty is the recipient on documents we issued, and the issuer otherwise.
    """
    return f"CASE WHEN grupo = '{ISSUED}' THEN {attribute}_receptor ELSE {attribute}_emisor END"


def own_tax_id() -> Column:
    """Return the tax id of the group's own company on a document."""
    is_issued = col("grupo") == ISSUED
    return when(is_issued, col("nit_emisor")).otherwise(col("nit_receptor"))


def in_category(*categories: str) -> Column:
    """Return whether a classified document is in one of the given categories."""
    return col("categoria").isin(*categories)


def is_invoice() -> Column:
    """Return whether a row is a regular electronic invoice, issued or received."""
    return col("tipo_de_documento") == INVOICE


def is_sales_invoice() -> Column:
    """Return whether a classified document is a sales invoice. Credit notes are excluded."""
    return in_category(SALE) & is_invoice()


def customer_id() -> Column:
    """Return the counterparty's tax id for sales invoices, and null for other documents."""
    return when(is_sales_invoice(), col("nit_tercero"))


def balance_amount() -> Column:
    """Return a document's balance contribution: the total for payroll, otherwise the net base."""
    return when(in_category(PAYROLL), col("total")).otherwise(col("base_neta"))
