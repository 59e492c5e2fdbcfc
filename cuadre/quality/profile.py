"""Data profiling of raw export rows, without validation, deduplication or transformation.

Each profile is a separate aggregation over only the columns it needs. ``quality_report``
computes all of them in two shared passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StringType

from cuadre import schemas
from cuadre.functions.dates import month_label, truncate_to_month, try_parse_issue_date
from cuadre.functions.documents import is_invoice
from cuadre.functions.money import MONEY_SQL_TYPE, to_money, sum_or_zero
from cuadre.operators.quantiles import (
    FENCE_FACTOR,
    QUARTILES,
    compute_exact_quantiles,
    upper_fence,
)
from cuadre.vocabulary import ACKNOWLEDGEMENT

# Candidate keys that should be unique, indexed by their name in the report.
ROW_KEYS = {"cufe_cude": ("cufe_cude",), "prefijo_folio": ("prefijo", "folio")}

# Optional fields that a metric's partial aggregate can have in addition to its count.
_METRIC_FIELDS = (
    ("amount", MONEY_SQL_TYPE),
    ("out_of", "bigint"),
    ("fence", "double"),
    ("first_day", "date"),
    ("last_day", "date"),
)

_OUTLIER_COLUMNS = (
    "archivo",
    "fila",
    "cufe_cude",
    "tipo_de_documento",
    "grupo",
    "fecha_emision",
    "nombre_emisor",
    "nombre_receptor",
    "total",
)


def is_unexplained_zero() -> Column:
    """Return a predicate for rows with a total of 0, excluding events, which have no amount."""
    return (col("total") == 0) & ~col("tipo_de_documento").eqNullSafe(ACKNOWLEDGEMENT)


def profile_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_duplicates(
    df: DataFrame, keys: Mapping[str, Sequence[str]] = ROW_KEYS
) -> DataFrame:
    """Count duplicate rows per key, excluding first occurrences. Nulls compare as equal."""
    counts = (
        df.agg(
            lit(name).alias("key"),
            (count("*") - count_distinct(struct(*columns))).alias("duplicates"),
        )
        for name, columns in keys.items()
    )
    return reduce(DataFrame.union, counts)


def _count_missing_values(df: DataFrame, *group_by: str) -> DataFrame:
    """Count rows, nulls and blank strings per group and column."""
    column_exprs = []
    for field in df.schema:
        is_blank = (
            f"trim(`{field.name}`) = ''" if field.dataType == StringType() else "false"
        )
        column_exprs.append(
            f"named_struct('column_name', '{field.name}', "
            f"'nulls', count(*) - count(`{field.name}`), 'blanks', count_if({is_blank}))"
        )
    counts = df.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        expr(f"array({', '.join(column_exprs)})").alias("columns"),
    )
    return counts.select(*group_by, "row_count", inline("columns")).withColumn(
        "null_share", try_divide("nulls", "row_count")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and null rate of each column that contains nulls."""
    return (
        _count_missing_values(df)
        .filter("nulls > 0")
        .select("column_name", "nulls", "null_share")
    )


def profile_nulls_by_type(df: DataFrame) -> DataFrame:
    """Return the columns with null or blank values per document type.

    ``always_null`` marks columns that don't apply to that type.
    """
    return (
        _count_missing_values(df, "tipo_de_documento")
        .filter("nulls > 0 OR blanks > 0")
        .select(
            "tipo_de_documento",
            "column_name",
            "row_count",
            "nulls",
            "blanks",
            "null_share",
        )
        .withColumn("always_null", expr("nulls = row_count"))
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    counts = df.dropna(subset=column).groupBy(column).agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), column)


def profile_document_types(df: DataFrame) -> DataFrame:
    """Count and sum the non-null totals per document type, most frequent first."""
    return (
        df.dropna(subset="tipo_de_documento")
        .groupBy("tipo_de_documento")
        .agg(
            count("total").alias("row_count"),
            sum_or_zero(to_money("total")).alias("total"),
        )
        .orderBy(desc("row_count"), "tipo_de_documento")
    )


def profile_directions(df: DataFrame) -> DataFrame:
    """Count rows per direction, most frequent first."""
    return _value_counts(df, "grupo")


def profile_null_breakdown(
    df: DataFrame, column: str = "prefijo", group_by: str = "tipo_de_documento"
) -> DataFrame:
    """Count rows where ``column`` is null per value of ``group_by``, most frequent first."""
    return _value_counts(df.filter(isnull(column)), group_by)


def profile_dates(df: DataFrame, column: str = "fecha_emision") -> DataFrame:
    """Return a single row with the valid date range and the count of missing or invalid dates."""
    return df.select(try_parse_issue_date(column).alias("day")).selectExpr(
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count(*) - count(day) AS bad_dates",
    )


def profile_monthly_counts(df: DataFrame) -> DataFrame:
    """Count rows per issue month, oldest first, excluding invalid dates."""
    by_month = df.groupBy(month_label(try_parse_issue_date()).alias("anio_mes"))
    return by_month.agg(count("*").alias("row_count")).dropna().orderBy("anio_mes")


def compute_invoice_fence(
    df: DataFrame, amount: Column | None = None, factor: int = FENCE_FACTOR
) -> float | Decimal | None:
    """Compute the exact upper IQR fence of invoice totals, or ``None`` if there are no invoices.

    The result is collected as a scalar so that filters on it are pushed down to the Parquet scan.
    """
    amount = col("total") if amount is None else amount
    quartiles = compute_exact_quantiles(df.filter(is_invoice()), [], amount, QUARTILES)
    return quartiles.select(upper_fence(col("q1"), col("q3"), factor)).first()[0]


def profile_outliers(df: DataFrame, factor: int = FENCE_FACTOR) -> DataFrame:
    """Return a single row with the invoice fence and the count of rows of any type above it.

    Outliers are only reported, not removed.
    """
    threshold = lit(compute_invoice_fence(df, factor=factor)).cast("double")
    outliers = df.filter(col("total") > threshold)
    return outliers.agg(threshold.alias("fence"), count("*").alias("outliers"))


def get_top_outliers(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` largest export rows above the invoice fence. Names are not masked."""
    threshold = lit(compute_invoice_fence(df)).cast("double")
    sort_key = struct(-col("total"), "cufe_cude", "archivo", "fila")
    top_outliers = (
        df.filter(col("total") > threshold)
        .select(sort_key.alias("rank"), struct(*_OUTLIER_COLUMNS).alias("row"))
        .orderBy("rank")
        .limit(k)
    )
    sorted_outliers = top_outliers.agg(
        sort_array(collect_list(struct("rank", "row"))).alias("largest")
    )
    return sorted_outliers.select(posexplode("largest.row")).select(
        (col("pos") + 1).alias("place"), "col.*", threshold.alias("fence")
    )


def profile_zero_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the count of non-event rows whose total is 0."""
    return df.filter(is_unexplained_zero()).agg(count("*").alias("zero_totals"))


def quality_report(exports: DataFrame) -> DataFrame:
    """Return the full profile in long format: ``metric``, ``item``, count ``n`` and ``value``."""
    df = exports.selectExpr(*schemas.EXPORT_COLUMNS)
    threshold = lit(compute_invoice_fence(df)).cast("double").alias("fence")
    global_stats = exports.sparkSession.range(1, numPartitions=1).select(
        threshold, lit(len(df.columns)).alias("column_count")
    )
    return compute_report_metrics(df.select("*", threshold), global_stats, [])


def compute_report_metrics(
    df: DataFrame, group_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Compute the quality report metrics for each group.

    ``group_stats`` has one row per group, with its ``column_count`` and ``fence``. ``df`` must
    include the ``group_by`` columns and the group's ``fence``. One pass pre-aggregates by type,
    direction and month, and these partial aggregates are rolled up into the metrics. A second pass
    counts duplicates.
    """

    def metric_sql(
        metric: str, item: str = "''", n: str = "NULL", **extras: str
    ) -> str:
        extra_fields = (
            f"CAST({extras.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in _METRIC_FIELDS
        )
        fields = (
            f"'{metric}' AS metric",
            f"{item} AS item",
            f"bigint({n}) AS n",
            *extra_fields,
        )
        return f"struct({', '.join(fields)})"

    def explode_metrics(source: DataFrame, *metric_exprs: str) -> DataFrame:
        return source.selectExpr(*group_by, f"inline(array({', '.join(metric_exprs)}))")

    columns = schemas.EXPORT_COLUMNS
    partial_aggs = (
        df.withColumn("day", try_parse_issue_date())
        .groupBy(
            *group_by,
            "tipo_de_documento",
            "grupo",
            truncate_to_month("day").alias("month"),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum(to_money("total")).alias("amount"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            expr("count_if(total > fence) AS outliers"),
            count_if(is_unexplained_zero()).alias("zeros"),
            *(
                expr(f"count(*) - count({name}) AS no_{name}")
                for name in (*columns, "day")
            ),
        )
        .withColumn("month", month_label("month"))
    )
    partial_metrics = explode_metrics(
        partial_aggs,
        metric_sql("rows", n="row_count"),
        *(
            metric_sql("nulls", f"'{name}'", f"no_{name}", out_of="row_count")
            for name in columns
        ),
        metric_sql(
            "type",
            "tipo_de_documento",
            "row_count - no_total",
            amount="coalesce(amount, 0)",
        ),
        metric_sql("direction", "grupo", "row_count"),
        metric_sql("no_prefix", "tipo_de_documento", "no_prefijo"),
        metric_sql("month", "month", "row_count"),
        metric_sql("first_date", first_day="first_day"),
        metric_sql("last_date", last_day="last_day"),
        metric_sql("bad_dates", n="no_day"),
        metric_sql("outliers", n="outliers"),
        metric_sql("zero_totals", n="zeros"),
    )
    stack_args = ", ".join(
        f"'{name}', array({', '.join(key_columns)})"
        for name, key_columns in ROW_KEYS.items()
    )
    key_values = df.selectExpr(
        *group_by, f"stack({len(ROW_KEYS)}, {stack_args}) AS (key, parts)"
    )
    duplicates = key_values.groupBy(*key_values.columns).count().filter("count > 1")
    default_metrics = explode_metrics(
        group_stats,
        metric_sql("columns", n="column_count"),
        metric_sql("outliers", n="0", fence="fence"),
        *(metric_sql(metric, n="0") for metric in ("rows", "bad_dates", "zero_totals")),
        *(metric_sql("duplicates", f"'{name}'", "0") for name in ROW_KEYS),
    )
    return (
        partial_metrics.union(
            explode_metrics(duplicates, metric_sql("duplicates", "key", "count - 1"))
        )
        .union(default_metrics)
        .groupBy(*group_by, "metric", "item")
        .agg(
            expr("sum(n) AS n"),
            expr(
                "coalesce(double(sum(amount)), sum(n) / sum(out_of), max(fence)) AS value"
            ),
            expr("string(coalesce(min(first_day), max(last_day))) AS day"),
        )
        .selectExpr(
            *group_by, "metric", "if(n IS NULL, day, item) AS item", "n", "value"
        )
        .filter("item IS NOT NULL AND (metric NOT IN ('nulls', 'no_prefix') OR n > 0)")
    )
