"""The silver layer: deduplicated, typed documents and their business classification.

Silver is also published as catalog views, which need SQL text. Each column is therefore defined
once as a SQL expression shared by the DataFrame functions and the views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cuadre.functions.dates import ISO_TIME_FORMAT, issue_date_sql, reception_time_sql
from cuadre.functions.documents import counterparty_sql
from cuadre.functions.money import (
    MONEY_TYPE,
    subtract_money_sql,
    to_money_sql,
    apply_sign_sql,
)
from cuadre.operators.joins import broadcast_if_small
from cuadre.operators.key_filter import KeyFilter, flag_possible_duplicates_sql
from cuadre.operators.latest import dedupe_latest, recency_rank_sql
from cuadre.schemas import EXPORT_COLUMNS

DOCUMENTS = "slv_documentos"
CLASSIFIED = "slv_documentos_clasificados"

DOCUMENT_ID = "cufe_cude"

# A document's versions are ordered by load time, then by source file.
VERSION_ORDER = ("_fecha_carga", "_archivo_origen")

# If one file has several versions of a document, ties are broken by content columns and finally by
# a hash of all export columns. Callers whose files have no such duplicates can pass
# ``VERSION_ORDER`` to avoid scanning these columns.
_CONTENT_HASH = (
    f"xxhash64({', '.join(f'{name}, isnull({name})' for name in EXPORT_COLUMNS)})"
)
_CONTENT_ORDER = (
    issue_date_sql(),
    "total",
    "tipo_de_documento",
    "grupo",
    "iva",
    _CONTENT_HASH,
)
FULL_ORDER = (*VERSION_ORDER, *_CONTENT_ORDER)

_AMOUNTS = (
    "total",
    "iva",
    "inc",
    "ic",
    "inc_bolsas",
    "ica",
    "rete_iva",
    "rete_renta",
    "rete_ica",
)

# The columns of ``slv_documentos``, in order.
COLUMNS = (
    DOCUMENT_ID,
    "tipo_de_documento",
    "grupo",
    "estado",
    "prefijo",
    "folio",
    "fecha_emision",
    "fecha_recepcion",
    "periodo",
    "divisa",
    "forma_de_pago",
    "medio_de_pago",
    "nit_emisor",
    "nombre_emisor",
    "nit_receptor",
    "nombre_receptor",
    *_AMOUNTS,
    "_archivo_origen",
    "_fecha_carga",
)

_TYPES = {
    "fecha_emision": DateType(),
    "fecha_recepcion": TimestampType(),
    "periodo": DateType(),
    **dict.fromkeys(_AMOUNTS, MONEY_TYPE),
}
SCHEMA = StructType(
    [StructField(name, _TYPES.get(name, StringType())) for name in COLUMNS]
)

# The columns of ``slv_documentos_clasificados`` that the gold models read.
_GOLD_INPUT_COLUMNS = (
    DOCUMENT_ID,
    "tipo_de_documento",
    "prefijo",
    "folio",
    "fecha_emision",
    "periodo",
    "forma_de_pago",
    "nit_receptor",
    "total",
    "categoria",
    "signo",
    "base_sin_iva",
    "base_neta",
    "iva_neto",
    "nit_tercero",
    "nombre_tercero",
)

_CONVERSIONS = {
    "fecha_emision": issue_date_sql(),
    **{amount: to_money_sql(amount) for amount in _AMOUNTS},
}
RULE_KEY = ("grupo", "tipo_de_documento")
_RULE_OUTPUT_COLUMNS = ("categoria", "signo")
_NET_AMOUNTS = {
    "base_sin_iva": subtract_money_sql("total", "iva"),
    "base_neta": apply_sign_sql(subtract_money_sql("total", "iva")),
    "iva_neto": apply_sign_sql("iva"),
}
_COUNTERPARTY = {
    "nit_tercero": counterparty_sql("nit"),
    "nombre_tercero": counterparty_sql("nombre"),
}


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _typed_columns(reception_formats: Sequence[str]) -> list[str]:
    conversions = {
        **_CONVERSIONS,
        "fecha_recepcion": reception_time_sql(formats=reception_formats),
    }
    return [
        f"{conversions[name]} AS {name}" if name in conversions else name
        for name in COLUMNS
    ]


def add_arrival_tiebreaker(
    arrival_sql: str, order: Sequence[str] = FULL_ORDER
) -> tuple[str, ...]:
    """Insert ``arrival_sql`` into ``order`` to break ties within the same load and source file."""
    return (*VERSION_ORDER, arrival_sql, *order[len(VERSION_ORDER) :])


def type_documents(
    bronze: DataFrame, reception_formats: Sequence[str] = (ISO_TIME_FORMAT,)
) -> DataFrame:
    """Select the silver columns, parsing dates and casting amounts to the money type.

    An invalid issue date fails the job, while a reception time that matches no format becomes null.
    """
    return bronze.selectExpr(*_typed_columns(reception_formats))


def build_silver_documents(
    bronze: DataFrame,
    order: Sequence[str] = FULL_ORDER,
    reception_formats: Sequence[str] = (ISO_TIME_FORMAT,),
) -> DataFrame:
    """Build ``slv_documentos``: the latest version of each document, with typed columns.

    Deduplication runs across all months, because a correction can change the issue date. Filter by
    month afterwards, never before. Only the latest versions are parsed.
    """
    return type_documents(dedupe_latest(bronze, DOCUMENT_ID, order), reception_formats)


def build_silver_documents_prefiltered(bronze: DataFrame) -> DataFrame:
    """Build the same rows as ``build_silver_documents``, shuffling only possible duplicates.

    Other rows stay in their partitions, and the deduplicated rows are rebalanced by month. The
    input is scanned three times, so pass a DataFrame read directly from files.
    """
    duplicate_filter = KeyFilter.of_repeated(bronze, DOCUMENT_ID)
    deduplicated = build_silver_documents(duplicate_filter.possible(bronze)).hint(
        "rebalance", "periodo"
    )
    return type_documents(duplicate_filter.ruled_out(bronze)).union(deduplicated)


def reloaded_documents(
    bronze: DataFrame, incoming: DataFrame, order: Sequence[str] = FULL_ORDER
) -> DataFrame:
    """Return the silver documents as if ``incoming`` overwrote its months; nothing is written.

    An incoming row takes precedence over an existing row with the same load time and source file.
    """
    incoming_months = broadcast(incoming.select("periodo").distinct())
    retained = bronze.join(incoming_months, "periodo", "left_anti").withColumn(
        "_incoming", lit(False)
    )
    combined = retained.unionByName(incoming.withColumn("_incoming", lit(True)))
    return build_silver_documents(combined, add_arrival_tiebreaker("_incoming", order))


def classify_documents(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``categoria`` and ``signo`` by exact match on direction and type; null if unmatched."""
    joined = documents.join(broadcast_if_small(rules), list(RULE_KEY), "left")
    return joined.selectExpr(*documents.columns, *_RULE_OUTPUT_COLUMNS)


def add_signed_amounts(classified: DataFrame) -> DataFrame:
    """Add the base amount (total minus VAT only) and the signed base and VAT amounts."""
    return classified.selectExpr("*", *_alias_expressions(_NET_AMOUNTS))


def resolve_counterparty(documents: DataFrame) -> DataFrame:
    """Add the counterparty's tax id (``nit_tercero``) and name (``nombre_tercero``)."""
    return documents.selectExpr("*", *_alias_expressions(_COUNTERPARTY))


def build_silver_classified(documents: DataFrame, rules: DataFrame) -> DataFrame:
    """Build ``slv_documentos_clasificados`` by adding category, net amounts and counterparty."""
    return resolve_counterparty(
        add_signed_amounts(classify_documents(documents, rules))
    )


def select_gold_input_columns(classified: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns the gold models read, plus ``extra_columns``, for a shared snapshot."""
    return classified.selectExpr(*_GOLD_INPUT_COLUMNS, *extra_columns)


def documents_view_sql(
    bronze_table: str,
    order: Sequence[str] = FULL_ORDER,
    reception_formats: Sequence[str] = (ISO_TIME_FORMAT,),
) -> str:
    """Return view SQL equivalent to ``build_silver_documents``, given a quoted table name."""
    ranked_sql = f"SELECT *, {recency_rank_sql(DOCUMENT_ID, order)} AS recency FROM {bronze_table}"
    columns = ", ".join(_typed_columns(reception_formats))
    return f"SELECT {columns} FROM ({ranked_sql}) WHERE recency = 1"


def sifted_documents_view_sql(
    bronze_table: str,
    order: Sequence[str] = FULL_ORDER,
    reception_formats: Sequence[str] = (ISO_TIME_FORMAT,),
) -> str:
    """Return view SQL equivalent to ``documents_view_sql`` that shuffles only possible duplicates.

    Other rows stay in their partitions, and the deduplicated rows are rebalanced by month, so the
    view can be written to a month-partitioned table without another shuffle.
    """
    flagged_sql = flag_possible_duplicates_sql(bronze_table, DOCUMENT_ID, "repeats")
    candidates_sql = f"(SELECT * FROM ({flagged_sql}) WHERE repeats)"
    deduplicated_sql = documents_view_sql(candidates_sql, order, reception_formats)
    # Block predicate pushdown on amounts: a filter at the scan could fail on a superseded value.
    guarded_columns = (
        f"if(repeats, NULL, {c}) AS {c}" if c in _AMOUNTS else c for c in COLUMNS
    )
    unique_sql = (
        f"SELECT {', '.join(guarded_columns)} FROM ({flagged_sql}) WHERE NOT repeats"
    )
    return (
        f"SELECT {', '.join(_typed_columns(reception_formats))} FROM ({unique_sql}) "
        f"UNION ALL SELECT /*+ REBALANCE(periodo) */ * FROM ({deduplicated_sql})"
    )


def classified_view_sql(documents_view: str, rules_table: str) -> str:
    """Return view SQL equivalent to ``build_silver_classified``, given quoted identifiers."""
    columns = [
        *COLUMNS,
        *_RULE_OUTPUT_COLUMNS,
        *_alias_expressions(_NET_AMOUNTS),
        *_alias_expressions(_COUNTERPARTY),
    ]
    return (
        f"SELECT {', '.join(columns)} "
        f"FROM {documents_view} LEFT JOIN {rules_table} USING ({', '.join(RULE_KEY)})"
    )
