"""Load landing rows into the bronze table.

Personal data is pseudonymized before the write rather than in the table, and month partitions are
always overwritten in full. A load interrupted between months can therefore simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuadre.models.staging import add_period, to_bronze
from cuadre.plans.maintenance import commit_pending_rewrite
from cuadre.quality.reconcile import require_reconciled
from cuadre.sources.bronze import (
    ensure_bronze_table,
    record_reload,
    overwrite_months,
    read_bronze,
)
from cuadre.sources.landing import read_inherited_landing, read_landing


def write_bronze_months(bronze_rows: DataFrame, table: str) -> DataFrame:
    """Overwrite bronze months with already pseudonymized rows, and return the whole table."""
    ensure_bronze_table(bronze_rows.sparkSession, table)
    commit_pending_rewrite(bronze_rows.sparkSession, table)
    overwrite_months(bronze_rows, table)
    return read_bronze(bronze_rows.sparkSession, table)


def load_bronze(
    spark: SparkSession,
    landing_path: str,
    table: str,
    salt: str,
    mixed_types: bool = False,
) -> DataFrame:
    """Load every month in a landing folder and return the table, creating it if needed.

    Fails if the folder is empty, or if row counts or amounts don't reconcile after the load. Set
    ``mixed_types`` for an inherited folder whose numeric types differ between months.
    """
    landing_rows = (read_inherited_landing if mixed_types else read_landing)(
        spark, landing_path
    )
    bronze = write_bronze_months(to_bronze(landing_rows, salt), table)
    record_reload(spark, table)
    require_reconciled(landing_rows, bronze)
    return bronze


def reload_months(landing_rows: DataFrame, table: str, salt: str) -> DataFrame:
    """Overwrite and reconcile only the months in a landed batch, and return the whole table.

    The batch replaces existing data even if it is incomplete or older. Use
    ``compute_reload_impact`` to preview the effect.
    """
    bronze = write_bronze_months(to_bronze(landing_rows, salt), table)
    months = [
        month
        for (month,) in add_period(landing_rows).select("periodo").distinct().collect()
    ]
    record_reload(landing_rows.sparkSession, table, months)
    require_reconciled(landing_rows, bronze.filter(col("periodo").isin(months)))
    return bronze
