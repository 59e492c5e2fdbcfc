"""Ingest source files into the landing folder.

Each file is accepted or rejected as a whole before anything is written. Accepted files with the
same load timestamp form one *load*, which fully overwrites every issue month it has rows for.
Applying loads in order would leave each month with its latest load, so only that load is written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, format_string, when

from cuadre import files, schemas
from cuadre.functions.dates import truncate_to_month, try_parse_issue_date
from cuadre.functions.money import to_money, zero_if_null
from cuadre.models.staging import add_lineage
from cuadre.operators.joins import broadcast_if_few, broadcast_if_small
from cuadre.quality.deliveries import (
    ACCEPTED,
    build_quality_reports_by_file,
    validate_exports,
    validate_workbooks,
)
from cuadre.quality.profile import quality_report, get_top_outliers
from cuadre.scratch import checkpoint, snapshot
from cuadre.sources.catalog import replace_folder
from cuadre.sources.landing import read_landing_by_month, write_landing
from cuadre.sources.workbooks import filter_data_rows, read_workbooks

_FILE_KEY = list(schemas.FILE_KEY)
_BAD_DATES_REASON = "%d bad issue dates, the first in row %d"


def filter_latest_loads(accepted: DataFrame) -> DataFrame:
    """Return the export rows from the latest load of each issue month."""
    with_period = accepted.withColumn(
        "periodo", truncate_to_month(try_parse_issue_date())
    )
    latest_loads = with_period.groupBy("periodo").agg(
        F.max("cargado_en").alias("cargado_en")
    )
    # Safe to broadcast: one row per month.
    return with_period.join(
        broadcast(latest_loads), ["periodo", "cargado_en"], "left_semi"
    )


def ingest_workbooks(
    spark: SparkSession,
    drop_folder: str,
    landing_path: str,
    rejected_path: str,
    loaded_at: datetime | None = None,
    in_progress: str | None = None,
) -> DataFrame:
    """Write a drop folder's accepted workbooks to landing. Fails if the drop folder is missing.

    Overwrites the table at ``rejected_path`` with the rejected files and their reasons, and returns
    it. Only files whose path matches ``in_progress`` are skipped (neither landed nor rejected).
    """
    with snapshot(
        read_workbooks(spark, drop_folder, loaded_at, in_progress), "decoded"
    ) as decoded:
        invalid_files = validate_workbooks(decoded).filter(col("status") != ACCEPTED)
        rejected = replace_folder(invalid_files, rejected_path)
        accepted = filter_data_rows(decoded).join(
            broadcast_if_small(rejected), _FILE_KEY, "left_anti"
        )
        write_landing(add_lineage(filter_latest_loads(accepted)), landing_path)
    return rejected


def land_export_rows(
    df: DataFrame, landing_path: str, quarantine_path: str
) -> DataFrame:
    """Write decoded export rows to landing, and return a row count reconciliation per file.

    Rows from files with an invalid issue date overwrite ``quarantine_path``, along with a reason.
    Landed counts are read back from the landing folder; an accepted file's remaining rows were
    superseded by a later load.
    """
    validation_results = checkpoint(validate_exports(df))
    reason = format_string(_BAD_DATES_REASON, "bad_dates", "first_bad_row").alias(
        "reason"
    )
    rejected = broadcast_if_few(
        validation_results.filter("bad_dates > 0").select(*_FILE_KEY, reason)
    )

    replace_folder(df.join(rejected, _FILE_KEY), quarantine_path)
    write_landing(
        add_lineage(filter_latest_loads(df.join(rejected, _FILE_KEY, "left_anti"))),
        landing_path,
    )

    lineage_cols = ["_archivo_origen", "_fecha_carga"]
    landing_totals = (
        read_landing_by_month(df.sparkSession, landing_path)
        .groupBy(*lineage_cols)
        .agg(
            count("*").alias("stored_rows"),
            F.sum(to_money("total")).alias("stored_total"),
        )
    )
    is_accepted = col("bad_dates") == 0
    landed_count = zero_if_null("stored_rows")
    return (
        add_lineage(validation_results)
        .join(landing_totals, lineage_cols, "left")
        .select(
            *_FILE_KEY,
            is_accepted.alias("accepted"),
            "rows_read",
            "bad_dates",
            landed_count.alias("rows_landed"),
            when(is_accepted, col("rows_read") - landed_count)
            .otherwise(0)
            .alias("rows_replaced"),
            zero_if_null("stored_total").alias("total_landed"),
        )
    )


def profile_exports(
    spark: SparkSession, exports: str, report: str, outliers: str | None = None
) -> DataFrame:
    """Profile a Parquet table of export rows and overwrite the table at ``report`` with the result.

    If an ``outliers`` folder is given, the five largest outliers are written there.
    """
    files.require_exists(spark, exports, "table of export rows")
    for output_path in filter(None, (report, outliers)):
        if files.qualify_path(spark, exports) == files.qualify_path(spark, output_path):
            raise ValueError(
                "The report can't be saved over the rows that it describes"
            )
    return _write_quality_report(
        spark.read.schema(schemas.EXPORT_ROWS).parquet(exports), report, outliers
    )


def profile_drop_folder(
    spark: SparkSession, drop_folder: str, report: str, outliers: str | None = None
) -> DataFrame:
    """Profile all readable workbooks in a folder, accepted or not. See ``profile_exports``."""
    with snapshot(
        filter_data_rows(read_workbooks(spark, drop_folder)), "decoded"
    ) as df:
        return _write_quality_report(df, report, outliers)


def publish_quality_reports(
    spark: SparkSession, drop_folder: str, reports_path: str
) -> DataFrame:
    """Profile each file in a folder separately and overwrite the table at ``reports_path``."""
    with snapshot(read_workbooks(spark, drop_folder), "decoded") as decoded:
        return replace_folder(build_quality_reports_by_file(decoded), reports_path)


def _write_quality_report(
    df: DataFrame, report: str, outliers: str | None
) -> DataFrame:
    if outliers:
        replace_folder(get_top_outliers(df), outliers)
    return replace_folder(quality_report(df), report)
