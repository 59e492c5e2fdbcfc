"""End-to-end jobs: the workbook-to-balance pipeline and the monthly close."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.models.balance import AMOUNT_COLUMNS, BALANCE_TABLE
from cuadre.operators.changes import compare_by_key
from cuadre.plans.ingest import ingest_workbooks
from cuadre.plans.load import load_bronze, reload_months
from cuadre.plans.progress import Run
from cuadre.plans.warehouse import (
    Warehouse,
    check_warehouse,
    publish_layers,
    publish_silver,
    rebuild_gold,
)
from cuadre.sources.bronze import ensure_bronze_table
from cuadre.sources.landing import landing_folder


def run_workbook_pipeline(
    warehouse: Warehouse,
    drop_folder: str,
    landing: str,
    run_folder: str,
    salt: str,
    lookup_folder: str | None = None,
    in_progress: str | None = None,
) -> DataFrame:
    """Run the ingest, load, build and check steps, and return the stored monthly balance.

    Rejected workbooks are reported in ``<run_folder>/rejected``. Check failures are recorded and
    don't fail the run. Rerunning with the same ``run_folder`` resumes an interrupted run.
    """
    spark = warehouse.spark

    def load() -> None:
        if landing_folder(spark, landing).has_files():
            load_bronze(spark, landing, warehouse.bronze_table, salt)
        else:
            ensure_bronze_table(spark, warehouse.bronze_table)

    run = Run(spark, run_folder)
    folders = (drop_folder, landing, f"{run_folder}/rejected")
    run.once(
        "ingest", lambda: ingest_workbooks(spark, *folders, in_progress=in_progress)
    )
    run.once("load", load)
    run.once("build", lambda: publish_layers(warehouse, lookup_folder))
    run.once("check", lambda: check_warehouse(warehouse))
    return warehouse.table(BALANCE_TABLE)


def compare_balances(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new amounts, previous net result and change type per month in either balance."""
    diff = compare_by_key(
        before,
        after,
        "periodo",
        AMOUNT_COLUMNS,
        added="added",
        removed="removed",
        changed="changed",
    )
    return diff.selectExpr(
        "periodo",
        "after.*",
        "before.resultado AS resultado_before",
        "coalesce(change, 'same') AS change",
    )


def refresh_warehouse(
    warehouse: Warehouse, landing_rows: DataFrame, run_folder: str, salt: str
) -> DataFrame:
    """Run the monthly close: reload the landed months, rebuild gold and return the balance diff.

    A month that wasn't reloaded can also change, if a document moves out of it or an older version
    in it becomes current again. The previous balance is saved in ``run_folder``, so a resumed close
    still compares against the original baseline.
    """
    run = Run(warehouse.spark, run_folder)
    old_balance = run.keep("balance_before", lambda: warehouse.table(BALANCE_TABLE))
    run.once(
        "reload", lambda: reload_months(landing_rows, warehouse.bronze_table, salt)
    )
    run.once("silver", lambda: publish_silver(warehouse))
    run.once("rebuild", lambda: rebuild_gold(warehouse))
    return compare_balances(old_balance, warehouse.table(BALANCE_TABLE))
