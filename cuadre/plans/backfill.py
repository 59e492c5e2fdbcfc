"""Backfills that apply new classification or parsing rules to all history. Bronze is unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, isnull, to_json, when

from cuadre.functions.dates import (
    ISO_TIME_FORMAT,
    truncate_to_month,
    parse_timestamp_sql,
)
from cuadre.functions.money import zero_if_null, sum_or_zero
from cuadre.models import silver
from cuadre.models.balance import BALANCE_TABLE
from cuadre.models.facts import DOCUMENT_FACT
from cuadre.models.silver import DOCUMENT_ID, RULE_KEY
from cuadre.operators.joins import broadcast_if_few, join_null_safe
from cuadre.operators.latest import dedupe_latest
from cuadre.plans.progress import Run
from cuadre.plans.warehouse import Warehouse, publish_silver, rebuild_gold
from cuadre.quality.checks import UNIQUE, Check, find_violations
from cuadre.quality.declared import WAREHOUSE_CHECKS
from cuadre.scratch import checkpoint
from cuadre.sources.bronze import read_bronze, get_version_order
from cuadre.sources.lookups import LABELS, RULES, read_lookup_file

_MAX_REPORTED_VIOLATIONS = 20


def require_valid_rules(rules: DataFrame, labels: DataFrame) -> None:
    """Raise ``ValueError`` if rules fail a declared check or duplicate a (direction, type) key."""
    checks = [
        c
        for c in WAREHOUSE_CHECKS
        if c.table == RULES or c.parent and c.parent[0] == RULES
    ]
    tables = {
        RULES: rules.withColumn("rule", to_json(array(*RULE_KEY))),
        LABELS: labels,
    }
    violations = find_violations(tables, [*checks, Check(RULES, "rule", UNIQUE)]).take(
        _MAX_REPORTED_VIOLATIONS
    )
    if violations:
        errors = sorted(
            f"{row.column_name} fails {row.check_name}: {row.value}"
            for row in violations
        )
        raise ValueError(f"The rules are refused. {'; '.join(errors)}")


def apply_rule_changes(
    warehouse: Warehouse, rule_file: str, run_folder: str
) -> DataFrame:
    """Reclassify all months with the rules in a CSV file, rebuild gold and return monthly impact.

    Invalid rules are rejected before anything is written. The previous rules and balance are saved
    in ``run_folder``, so a resumed run still compares against the original baseline.
    """
    spark = warehouse.spark
    rules = read_lookup_file(spark, rule_file, RULES)
    require_valid_rules(rules, warehouse.table(LABELS))

    run = Run(spark, run_folder)
    old_rules = run.keep("rules_before", lambda: warehouse.table(RULES))
    old_balance = run.keep("balance_before", lambda: warehouse.table(BALANCE_TABLE))
    run.once("rules", lambda: warehouse.store(RULES, rules))
    run.once("silver", lambda: publish_silver(warehouse))
    run.once("rebuild", lambda: rebuild_gold(warehouse))

    doc_counts = warehouse.table(silver.DOCUMENTS).groupBy("periodo", *RULE_KEY).count()
    baseline = silver.classify_documents(doc_counts, old_rules).toDF(
        *doc_counts.columns, "was", "sign_was"
    )
    is_unchanged = expr("categoria <=> was AND signo <=> sign_was")
    impact = (
        silver.classify_documents(baseline, warehouse.table(RULES))
        .groupBy("periodo")
        .agg(
            F.sum("count").alias("documents"),
            sum_or_zero("count", ~is_unchanged).alias("reclassified"),
            sum_or_zero("count", isnull("categoria")).alias("unclassified"),
        )
    )
    facts_by_month = warehouse.table(DOCUMENT_FACT).groupBy(
        truncate_to_month("fecha_emision").alias("periodo")
    )
    impact = impact.join(facts_by_month.count(), "periodo", "left").select(
        *impact.columns, zero_if_null("count").alias("fact_rows")
    )
    for suffix, balance in (
        ("before", old_balance),
        ("after", warehouse.table(BALANCE_TABLE)),
    ):
        net_results = balance.selectExpr("periodo", f"resultado AS resultado_{suffix}")
        impact = impact.join(net_results, "periodo", "left")
    return impact


def recover_reception_times(
    warehouse: Warehouse, formats: Sequence[str] = (ISO_TIME_FORMAT,)
) -> DataFrame:
    """Publish silver with the given reception timestamp formats.

    Returns the current documents that the first format can't parse, each with its raw text, the
    1-based index of the first matching format, the timestamp now shown in the views, and an
    ``outcome``: recovered, missing or unreadable.
    """
    spark = warehouse.spark
    table = warehouse.bronze_table
    publish_silver(warehouse, formats)
    matches = (
        expr(parse_timestamp_sql("fecha_recepcion", time_format)).isNotNull()
        for time_format in formats
    )
    first_match = coalesce(
        *(when(is_match, index) for index, is_match in enumerate(matches, start=1))
    )
    parse_failures = checkpoint(
        dedupe_latest(
            read_bronze(spark, table), DOCUMENT_ID, get_version_order(spark, table)
        )
        .select(DOCUMENT_ID, "fecha_recepcion", first_match)
        .toDF(DOCUMENT_ID, "reception_text", "format_no")
        .filter("NOT format_no <=> 1")
    )
    documents = warehouse.table(silver.DOCUMENTS)
    return join_null_safe(
        documents, broadcast_if_few(parse_failures), [DOCUMENT_ID], "inner"
    ).selectExpr(
        DOCUMENT_ID,
        "_archivo_origen",
        "periodo",
        "reception_text",
        "format_no",
        "fecha_recepcion",
        "nvl2(format_no, 'recovered', nvl2(reception_text, 'unreadable', 'missing')) AS outcome",
    )
