"""Document history reports: versions, restatements, reload impact and reception lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lead,
    percentile,
    row_number,
    when,
)

from cuadre.functions.dates import truncate_to_month, utc_date
from cuadre.functions.documents import balance_amount, in_category
from cuadre.functions.money import sum_or_zero
from cuadre.models.balance import LINE_BY_CATEGORY
from cuadre.models.silver import (
    DOCUMENT_ID,
    VERSION_ORDER,
    build_silver_classified,
    type_documents,
)
from cuadre.operators.changes import compare_by_key
from cuadre.operators.latest import dedupe_latest
from cuadre.operators.ordered import find_hot_keys, add_adjacent_rows
from cuadre.vocabulary import SALE

VERSION_HISTORY = "hst_documentos"

# Columns tracked for changes in the audit trail, in output order.
_TRACKED_COLUMNS = (
    "tipo_de_documento",
    "fecha_emision",
    "nit_emisor",
    "nit_receptor",
    "forma_de_pago",
    "iva",
    "total",
    "estado",
)

# Columns compared to decide whether a reload changes a document.
_MATERIAL_COLUMNS = (
    "fecha_emision",
    "tipo_de_documento",
    "grupo",
    "estado",
    "total",
    "iva",
)


def document_version_history(bronze: DataFrame) -> DataFrame:
    """Build the audit trail of all document versions, with validity intervals and changed columns.

    Duplicates are removed map-side first. Hot keys (documents that appear in more files than a
    single task should sort) are numbered across multiple tasks.
    """
    versions = (
        type_documents(bronze)
        .select(DOCUMENT_ID, *VERSION_ORDER, *_TRACKED_COLUMNS)
        .distinct()
    )
    with_adjacent = add_adjacent_rows(
        versions, DOCUMENT_ID, VERSION_ORDER, find_hot_keys(bronze, DOCUMENT_ID)
    )
    changed_columns_sql = ", ".join(
        f"if(position = 1 OR {name} <=> previous.{name}, NULL, '{name}')"
        for name in _TRACKED_COLUMNS
    )
    return with_adjacent.selectExpr(
        DOCUMENT_ID,
        "int(position) AS version_no",
        "_archivo_origen",
        "CAST(_fecha_carga AS TIMESTAMP_LTZ) AS valid_from",
        "CAST(following._fecha_carga AS TIMESTAMP_LTZ) AS valid_to",
        "following IS NULL AS is_current",
        "fecha_emision",
        "estado",
        "total",
        f"array_compact(array({changed_columns_sql})) AS changed_columns",
    )


def balance_restatements(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each month's net result after every load that changed it.

    To avoid rebuilding the balance per load, each version books its amount at its own load and
    reverses it at the document's next load. The net result is the running sum of those entries.
    """
    latest_per_load = dedupe_latest(
        bronze, f"{DOCUMENT_ID}, _fecha_carga", ["_archivo_origen"]
    )
    signed_amount = when(in_category(SALE), balance_amount()).when(
        in_category(*LINE_BY_CATEGORY), -balance_amount()
    )
    document_window = Window.partitionBy(DOCUMENT_ID).orderBy("_fecha_carga")
    versions = build_silver_classified(type_documents(latest_per_load), rules).select(
        "periodo",
        signed_amount.alias("effect"),
        col("_fecha_carga").alias("booked"),
        lead("_fecha_carga").over(document_window).alias("withdrawn"),
    )
    deltas = (
        versions.selectExpr(
            "periodo",
            "stack(2, booked, effect, withdrawn, -effect) AS (_fecha_carga, delta)",
        )
        .dropna()
        .groupBy("periodo", "_fecha_carga")
        .agg(F.sum("delta").alias("delta"))
        .filter("delta <> 0")
    )
    month_window = Window.partitionBy("periodo").orderBy("_fecha_carga")
    return deltas.select(
        "periodo",
        "_fecha_carga",
        row_number().over(month_window).alias("revision"),
        F.sum("delta").over(month_window).alias("resultado"),
        "delta",
    )


def compute_reload_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff the current documents before and after a reload to find those added, changed or deleted.

    A different load time or source file alone does not count as a change.
    """
    diff = compare_by_key(
        before,
        after,
        DOCUMENT_ID,
        _MATERIAL_COLUMNS,
        added="added",
        removed="erased",
        changed="changed",
    )
    return diff.dropna(subset="change").selectExpr(
        DOCUMENT_ID,
        "change",
        "before.fecha_emision AS fecha_before",
        "after.fecha_emision AS fecha_after",
        "before.total AS total_before",
        "after.total AS total_after",
    )


def reception_lag(documents: DataFrame) -> DataFrame:
    """Summarize the days from issue to reception per month and direction.

    The lag indicates when a month is safe to close. Documents are pre-aggregated by whole days of
    lag, so the exact quantiles are computed over a small histogram.
    """
    reception_date = utc_date("fecha_recepcion")
    histogram = documents.groupBy(
        "periodo",
        "grupo",
        datediff(reception_date, "fecha_emision").alias("lag"),
        (truncate_to_month(reception_date) > col("periodo")).alias("after_month"),
    ).count()

    def lag_quantile(probability: float) -> Column:
        return percentile("lag", probability, col("count"))

    return histogram.groupBy("periodo", "grupo").agg(
        F.sum("count").alias("documents"),
        sum_or_zero("count", isnull("lag")).alias("no_reception"),
        sum_or_zero("count", col("lag") < 0).alias("before_issue"),
        sum_or_zero("count", col("after_month")).alias("after_month"),
        lag_quantile(0.5).alias("median_days"),
        lag_quantile(0.95).alias("p95_days"),
        F.max("lag").alias("max_days"),
    )
