"""Build silver views and gold tables from the bronze table, and run data quality checks on them."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from cuadre import files
from cuadre.dataset import BRONZE, Dataset
from cuadre.functions.dates import ISO_TIME_FORMAT, truncate_to_month
from cuadre.functions.money import MONEY_SQL_TYPE, sum_or_zero
from cuadre.models import balance, calendar, counterparties, facts, report, silver
from cuadre.quality.checks import Check, run_check_suite
from cuadre.quality.declared import (
    CHECK_FAILURES,
    CHECK_RESULTS,
    WAREHOUSE_CHECKS,
    find_not_null_failures,
)
from cuadre.scratch import snapshot
from cuadre.session import run_concurrently
from cuadre.sources import lookups
from cuadre.sources.bronze import read_bronze, get_version_order
from cuadre.sources.catalog import (
    describe_table,
    open_table,
    quoted,
    replace_table,
    replace_view,
    create_scratch_layer,
    get_table_location,
)
from cuadre.sources.partitioned import is_clustered_by_partition

# Published models, each mapped to the column used for its control sum in the manifest.
SILVER_VIEWS = {silver.DOCUMENTS: "total", silver.CLASSIFIED: "base_neta"}
GOLD_TABLES = {
    calendar.CALENDAR: None,
    report.CATEGORY_DIMENSION: None,
    counterparties.COUNTERPARTIES: None,
    facts.DOCUMENT_FACT: "total_neto",
    facts.PAYROLL_FACT: "total_nomina",
    report.DOCUMENT_REPORT: "ventas_netas",
    balance.BALANCE_TABLE: "resultado",
}


@dataclass(frozen=True)
class Warehouse:
    """A handle to a warehouse's bronze table and its silver and gold databases."""

    spark: SparkSession
    bronze_table: str = "bronze.documentos"
    silver_layer: str = "silver"
    gold_layer: str = "gold"

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse with unique database names, for trial runs."""
        bronze_db, *layers = (
            create_scratch_layer(spark, layer) for layer in ("bronze", "silver", "gold")
        )
        return cls(spark, f"{bronze_db}.documentos", *layers)

    @classmethod
    def over_dataset(cls, dataset: Dataset) -> Warehouse:
        """Create a scratch warehouse reading a dataset's history in place. Do not load into it."""
        warehouse = cls.in_scratch(dataset.spark)
        dataset.register(BRONZE, warehouse.bronze_table)
        return warehouse

    def full_name(self, name: str) -> str:
        """Return the layer-qualified table name. Lookups are in silver, where they are read."""
        in_silver = name in SILVER_VIEWS or name in lookups.SCHEMAS
        return f"{self.silver_layer if in_silver else self.gold_layer}.{name}"

    def store(self, name: str, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Overwrite a table and return it.

        Document tables are partitioned by month, so a dashboard reads only the period it needs.
        Set ``grouped`` if the rows are already clustered by month.
        """
        is_partitioned = name in (facts.DOCUMENT_FACT, report.DOCUMENT_REPORT)
        partition_expr = truncate_to_month("fecha_emision") if is_partitioned else None
        return replace_table(df, self.full_name(name), partition_expr, grouped)

    def table(self, name: str) -> DataFrame:
        """Read a published table or view, even if it isn't registered in this session's catalog."""
        full_name = self.full_name(name)
        if name in SILVER_VIEWS and not self.spark.catalog.tableExists(
            quoted(full_name)
        ):
            publish_silver(self)
        df = open_table(self.spark, full_name)
        # Restore the column order, since the catalog lists partition columns last.
        return df.select(*report.COLUMNS) if name == report.DOCUMENT_REPORT else df

    def shared_scans(self) -> dict[str, str]:
        """Map views to wider views whose scan they can share, to avoid deduplicating bronze twice.

        As long as rule keys are unique, the classified view is the documents view plus columns.
        """
        rule_counts = self.table(lookups.RULES).groupBy(*silver.RULE_KEY).count()
        return (
            {silver.DOCUMENTS: silver.CLASSIFIED}
            if rule_counts.filter("count > 1").isEmpty()
            else {}
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the lookups, silver views and gold tables, keyed by name."""
        return {
            name: self.table(name)
            for name in (*lookups.SCHEMAS, *SILVER_VIEWS, *GOLD_TABLES)
        }


def publish_silver(
    warehouse: Warehouse, reception_formats: Sequence[str] | None = None
) -> None:
    """Define the two silver views over the bronze table and the stored classification rules.

    ``reception_formats`` are persisted and reused until overridden. The default is ISO only.
    """
    spark = warehouse.spark
    bronze_table = warehouse.bronze_table
    read_bronze(spark, bronze_table)
    warehouse.table(lookups.RULES)
    documents_view, classified_view, rules_table = map(
        warehouse.full_name, (*SILVER_VIEWS, lookups.RULES)
    )
    formats_path = f"{get_table_location(spark, documents_view)}_reception_formats.json"
    formats = (
        reception_formats
        or json.loads(files.read_text(spark, formats_path) or "[]")
        or [ISO_TIME_FORMAT]
    )
    num_buckets = describe_table(spark, bronze_table).get("num_buckets")
    build_sql = (
        silver.documents_view_sql if num_buckets else silver.sifted_documents_view_sql
    )
    documents_sql = build_sql(
        quoted(bronze_table), get_version_order(spark, bronze_table), formats
    )
    if reception_formats:
        files.write_text(spark, formats_path, json.dumps(list(reception_formats)))
    replace_view(spark, documents_view, documents_sql)
    replace_view(
        spark,
        classified_view,
        silver.classified_view_sql(quoted(documents_view), quoted(rules_table)),
    )


def rebuild_gold(warehouse: Warehouse) -> None:
    """Fully refresh all seven gold tables.

    Gold is never updated incrementally, because one new month can change the customer status on
    every existing report row. Bronze is deduplicated once, into a snapshot that feeds the
    dimensions and facts; the two reports are then built from those stored tables.
    """
    spark = warehouse.spark
    write_table = warehouse.store
    gold_input = silver.select_gold_input_columns(warehouse.table(silver.CLASSIFIED))
    labels = warehouse.table(lookups.LABELS)
    terms = warehouse.table(lookups.TERMS)

    def write_document_fact(df: DataFrame) -> DataFrame:
        return write_table(
            facts.DOCUMENT_FACT,
            df,
            is_clustered_by_partition(df, truncate_to_month("fecha_emision")),
        )

    with snapshot(gold_input, "classified", files.DOCUMENT_CODEC) as classified:
        document_fact, payroll_fact, counterparty_dim, category_dim, _ = (
            run_concurrently(
                spark,
                lambda: write_document_fact(facts.build_document_fact(classified)),
                lambda: write_table(
                    facts.PAYROLL_FACT, facts.build_monthly_payroll(classified)
                ),
                lambda: write_table(
                    counterparties.COUNTERPARTIES,
                    counterparties.build_counterparty_dimension(classified),
                ),
                lambda: write_table(
                    report.CATEGORY_DIMENSION, report.build_category_dimension(labels)
                ),
                lambda: write_table(
                    calendar.CALENDAR, calendar.build_calendar_dimension(classified)
                ),
            )
        )
    document_report = report.build_document_report(
        document_fact, category_dim, counterparty_dim, terms, by_month=True
    )
    run_concurrently(
        spark,
        lambda: write_table(report.DOCUMENT_REPORT, document_report, grouped=True),
        lambda: write_table(
            balance.BALANCE_TABLE,
            balance.build_balance_from_facts(document_fact, payroll_fact),
        ),
    )


def publish_layers(warehouse: Warehouse, lookup_folder: str | None = None) -> None:
    """Publish the lookups (from a CSV folder or the built-in defaults), then silver and gold."""
    lookup_tables = lookups.load_lookups(warehouse.spark, lookup_folder).by_name()
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.store, *item) for item in lookup_tables.items()),
    )
    publish_silver(warehouse)
    rebuild_gold(warehouse)


def build_manifest(warehouse: Warehouse) -> DataFrame:
    """Compute each model's row count and control sum from the published data."""
    layers = {("silver", "view"): SILVER_VIEWS, ("gold", "table"): GOLD_TABLES}
    shared_scans = warehouse.shared_scans()
    entries_by_table = defaultdict(list)
    for (layer, kind), models in layers.items():
        for name, column in models.items():
            entry = struct(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                lit(kind).alias("kind"),
                count("*").alias("row_count"),
                (sum_or_zero(column) if column else lit(None))
                .cast(MONEY_SQL_TYPE)
                .alias("control_sum"),
            )
            entries_by_table[shared_scans.get(name, name)].append(entry)
    table_stats = (
        warehouse.table(name)
        .agg(array(*entries).alias("lines"))
        .select(inline("lines"))
        for name, entries in entries_by_table.items()
    )
    return reduce(DataFrame.union, table_stats)


def build_warehouse(
    warehouse: Warehouse, lookup_folder: str | None = None
) -> DataFrame:
    """Publish every layer above bronze and return the manifest. Safe to rerun if interrupted."""
    publish_layers(warehouse, lookup_folder)
    return build_manifest(warehouse)


class CheckOutcome(NamedTuple):
    """The stored results of a check run, and whether every check passed."""

    results: DataFrame
    passed: bool


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> CheckOutcome:
    """Run the checks on the published tables and store the results in the gold layer."""
    suite_results = run_check_suite(
        warehouse.tables(), checks, warehouse.shared_scans()
    )
    stored_results = warehouse.store(CHECK_RESULTS, suite_results)
    return CheckOutcome(stored_results, stored_results.filter("NOT passed").isEmpty())


def audit_failures(
    warehouse: Warehouse, checks: Sequence[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Store the rows that fail not-null checks in the gold layer and return them."""
    return warehouse.store(
        CHECK_FAILURES, find_not_null_failures(warehouse.tables(), checks)
    )
