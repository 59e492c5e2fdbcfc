"""Per-file validation and profiling of delivered workbooks, run before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from cuadre import schemas
from cuadre.functions.dates import try_parse_issue_date
from cuadre.functions.documents import is_invoice
from cuadre.functions.text import snake_case
from cuadre.operators.joins import broadcast_if_few
from cuadre.operators.quantiles import QUARTILES, upper_fence
from cuadre.quality.profile import is_unexplained_zero, compute_report_metrics
from cuadre.scratch import checkpoint

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
BAD_HEADERS = "bad_headers"
BAD_DATES = "bad_dates"

# The export columns that ``profile_workbooks`` reads.
PROFILED_COLUMNS = (
    "tipo_de_documento",
    "cufe_cude",
    "folio",
    "prefijo",
    "fecha_emision",
    "total",
)

# Columns reported for each of a file's top outliers.
_OUTLIER_DETAILS = (
    "tipo_de_documento",
    "grupo",
    "fecha_emision",
    "nombre_emisor",
    "nombre_receptor",
)


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each file's ``headers``, adding sorted ``missing_headers`` and ``extra_headers``.

    Each expected header must appear exactly once, in any order. Case and accents must match.
    """
    expected = lit(list(schemas.EXPORT_HEADERS))

    def is_extra(header: Column, index: Column) -> Column:
        is_duplicate = array_position("headers", header) <= index
        return is_duplicate | ~array_contains(expected, header)

    return files.withColumns(
        {
            "missing_headers": sort_array(array_except(expected, "headers")),
            "extra_headers": sort_array(F.filter("headers", is_extra)),
        }
    )


def validate_workbooks(decoded: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each decoded file's ``status``, with any header mismatches or its first invalid row.

    The first failing check sets the status: the file must be readable, have exactly the expected
    headers, and have a valid issue date in every row. A file without data rows is accepted.
    ``extra_aggs`` are additional per-file aggregates computed in the same pass.
    """
    per_file = decoded.groupBy(*schemas.FILE_KEY).agg(
        F.max("headers").alias("headers"),
        F.min(when(try_parse_issue_date().isNull(), col("fila"))).alias(
            "first_bad_row"
        ),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    status = (
        when(isnull("headers"), UNREADABLE)
        .when(size("missing_headers") + size("extra_headers") > 0, BAD_HEADERS)
        .when(isnotnull("first_bad_row"), BAD_DATES)
        .otherwise(ACCEPTED)
    )
    return validate_headers(per_file).select(
        *schemas.FILE_KEY,
        status.alias("status"),
        "missing_headers",
        "extra_headers",
        when(status == BAD_DATES, col("first_bad_row")).alias("first_bad_row"),
        *extra_aggs,
    )


def validate_exports(df: DataFrame) -> DataFrame:
    """Return the row count, invalid issue date count and first invalid row per export file."""
    is_invalid_date = try_parse_issue_date().isNull()
    return df.groupBy(*schemas.FILE_KEY).agg(
        count("*").alias("rows_read"),
        count_if(is_invalid_date).alias("bad_dates"),
        F.min(when(is_invalid_date, col("fila"))).alias("first_bad_row"),
    )


def detect_header_drift(decoded: DataFrame) -> DataFrame:
    """List each header in readable files with its column name and when it was first and last seen.

    A header that isn't ``expected`` but normalizes to a ``known_column`` is a spelling variant.
    """
    return (
        decoded.select("cargado_en", explode(array_distinct("headers")).alias("header"))
        .groupBy("header")
        .agg(
            count("*").alias("files"),
            F.min("cargado_en").alias("first_seen"),
            F.max("cargado_en").alias("last_seen"),
        )
        .withColumn("column_name", snake_case("header"))
        .select(
            "header",
            "column_name",
            col("header").isin(*schemas.EXPORT_HEADERS).alias("expected"),
            col("column_name").isin(*schemas.EXPORT_COLUMNS).alias("known_column"),
            "files",
            "first_seen",
            "last_seen",
        )
    )


def _invoice_quartiles() -> Column:
    """Return an aggregate for the exact quartiles of invoice totals.

    A sheet holds at most about a million rows, so one task can compute a file's quartiles.
    """
    return percentile(when(is_invoice(), col("total")), list(QUARTILES.values()))


def profile_workbooks(decoded: DataFrame) -> DataFrame:
    """Compute the main profile metrics per file. Metrics are null for unreadable files."""
    is_data_row = isnotnull("fila")
    enriched = decoded.withColumns(
        {
            "day": try_parse_issue_date(),
            "quartiles": _invoice_quartiles().over(
                Window.partitionBy(*schemas.FILE_KEY)
            ),
        }
    )
    threshold = upper_fence(col("quartiles")[0], col("quartiles")[1])

    def count_duplicates(*key_columns: str) -> Column:
        return count("fila") - count_distinct(when(is_data_row, struct(*key_columns)))

    metrics = {
        "row_count": count("fila"),
        "column_count": F.max(array_size("headers")),
        "duplicate_ids": count_duplicates("cufe_cude"),
        "duplicate_numbers": count_duplicates("prefijo", "folio"),
        "first_date": F.min("day"),
        "last_date": F.max("day"),
        "bad_dates": count("fila") - count("day"),
        "fence": F.max(threshold),
        "outliers": count_if(col("total") > threshold),
        "zero_totals": count_if(is_unexplained_zero()),
    }
    is_readable = count("headers") > 0
    return (
        enriched.groupBy(*schemas.FILE_KEY)
        .agg(
            is_readable.alias("readable"),
            *(
                when(is_readable, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
        .drop("cargado_en")
    )


def build_quality_reports_by_file(decoded: DataFrame, top: int = 5) -> DataFrame:
    """Compute the ``quality_report`` metrics per file from materialized workbook rows.

    Each file's ``top`` largest outliers are added as ``top_outlier`` metrics, with the rank as
    ``item``, the sheet row as ``n`` and unmasked names. An unreadable file gets a single
    ``unreadable`` row.
    """
    file_key = list(schemas.FILE_KEY)
    quartiles = _invoice_quartiles()
    file_stats = checkpoint(
        decoded.groupBy(*file_key).agg(
            F.max(array_size("headers")).alias("column_count"),
            upper_fence(quartiles[0], quartiles[1]).alias("fence"),
        )
    )
    data_rows = decoded.dropna(subset="fila").join(
        broadcast_if_few(file_stats), file_key
    )
    rank = row_number().over(
        Window.partitionBy(*file_key).orderBy(desc("total"), "fila")
    )
    top_outliers = (
        data_rows.filter("total > fence")
        .withColumn("place", rank)
        .filter(col("place") <= top)
    )
    outlier_exprs = (
        "'top_outlier' AS metric",
        "string(place) AS item",
        "fila AS n",
        "total AS value",
    )
    unreadable = file_stats.filter("column_count IS NULL")
    return (
        compute_report_metrics(
            data_rows, file_stats.dropna(subset="column_count"), file_key
        )
        .unionByName(
            top_outliers.selectExpr(*file_key, *outlier_exprs, *_OUTLIER_DETAILS), True
        )
        .unionByName(
            unreadable.selectExpr(*file_key, f"'{UNREADABLE}' AS metric", "'' AS item"),
            True,
        )
    )
