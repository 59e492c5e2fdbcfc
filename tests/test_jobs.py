"""Tests for the warehouse build, refresh and merge jobs, including recovery after interruption."""

from __future__ import annotations

import json
import re
import shutil
from datetime import date
from unittest.mock import create_autospec

import pytest

from cuadre import cli, files, schemas
from cuadre.models import facts, report, silver
from cuadre.models.counterparties import build_counterparty_dimension
from cuadre.plans import close, load, merge, warehouse
from cuadre.plans.reporting import REPORTS, publish_report
from cuadre.plans.warehouse import GOLD_TABLES, Warehouse
from cuadre.quality.checks import run_check_suite
from cuadre.quality.declared import WAREHOUSE_CHECKS
from cuadre.sources.catalog import replace_table, create_scratch_layer
from cuadre.sources.landing import write_landing
from tests.builders import (
    SALT,
    classified,
    make_document,
    write_drop_file,
    make_df,
    make_workbook,
)
from tests.compare import assert_same_rows, get_physical_plan, get_file_mtimes
from tests.faults import stopped_after
from tests.golden import GOLDEN_ROWS, LANDING_ROWS


def build_target(spark, rows):
    target = Warehouse.in_scratch(spark)
    load.write_bronze_months(make_df(spark, rows), target.bronze_table)
    warehouse.publish_layers(target)
    return target


def get_current_documents(spark, rows):
    return silver.build_silver_documents(make_df(spark, rows))


@pytest.fixture(scope="module")
def golden_warehouse(spark):
    return build_target(spark, GOLDEN_ROWS)


def test_views_match_dataframe_models(spark, golden_warehouse):
    assert (
        spark.catalog.getTable(golden_warehouse.full_name(silver.CLASSIFIED)).tableType
        == "VIEW"
    )
    view_df = golden_warehouse.table(silver.CLASSIFIED)
    model_df = classified(spark, GOLDEN_ROWS)
    assert view_df.dtypes == model_df.dtypes
    assert_same_rows(view_df, model_df)


def test_build_is_idempotent_and_passes_checks(golden_warehouse):
    manifest = sorted(warehouse.build_manifest(golden_warehouse).collect())
    assert sorted(warehouse.build_warehouse(golden_warehouse).collect()) == manifest
    assert {row.table_name: row.row_count for row in manifest}["rpt_documentos"] == 8
    assert warehouse.check_warehouse(golden_warehouse).passed
    assert warehouse.audit_failures(golden_warehouse).isEmpty()


def test_publish_report_restores_missing_catalog_entries(spark, golden_warehouse):
    for name in reversed(warehouse.SILVER_VIEWS):
        spark.sql(f"DROP VIEW {golden_warehouse.full_name(name)}")
    for name in ("categoria_documento", "rpt_balance_mensual"):
        spark.sql(f"DROP TABLE {golden_warehouse.full_name(name)}")
    assert publish_report(golden_warehouse, "balance_trend").count() == 4
    assert publish_report(golden_warehouse, "payroll_turnover", SALT).count() == 2


def test_inputs_resolve_for_all_registered_reports(golden_warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "store", lambda *_: None)
    for name, report_fn in REPORTS.items():
        monkeypatch.setitem(REPORTS, name, create_autospec(report_fn))
        publish_report(golden_warehouse, name)


def test_resumed_refresh_matches_full_rebuild_and_diffs_against_initial_state(
    spark, tmp_path
):
    history = [
        make_document("moved back", day="2026-01-05", load=1),
        make_document("moved back", day="2026-02-05", load=2),
        make_document("steady", day="2026-03-05", nit="802"),
    ]
    batch = [
        make_document("event", "event", "2026-02-01", load=3),
        make_document("late", day="2026-06-01", load=3),
    ]
    target = build_target(spark, history)
    landing_df = make_df(spark, batch, schemas.LANDING)

    with stopped_after(close, "rebuild_gold"):
        close.refresh_warehouse(target, landing_df, str(tmp_path), SALT)
    diff_df = close.refresh_warehouse(target, landing_df, str(tmp_path), SALT)

    assert set(
        diff_df.select("periodo", "resultado_before", "resultado", "change").collect()
    ) == {
        (date(2026, 1, 1), None, 100, "added"),
        (date(2026, 2, 1), 100, None, "removed"),
        (date(2026, 3, 1), 100, 100, "same"),
        (date(2026, 6, 1), None, 100, "added"),
    }
    rebuilt = build_target(spark, [history[0], history[2], *batch])
    for name in GOLD_TABLES:
        assert_same_rows(target.table(name), rebuilt.table(name))
    old_row = target.table("rpt_documentos").filter("cufe_cude = 'steady'").first()
    assert old_row.estado_cliente == "Inactivo"


def test_cli_runs_resumes_and_reports_failed_checks(spark, tmp_path, monkeypatch):
    target = Warehouse.in_scratch(spark)
    drop, landing, run, lookups = (
        str(tmp_path / n) for n in ("drop", "landing", "run", "lookups")
    )
    write_drop_file(tmp_path / "drop", "export.xlsx", make_workbook(LANDING_ROWS[1:]))

    def run_cli(*args):
        layer_args = [
            "--silver-layer",
            target.silver_layer,
            "--gold-layer",
            target.gold_layer,
        ]
        return cli.main(
            [
                "--bronze-table",
                target.bronze_table,
                "--lookups",
                lookups,
                *layer_args,
                *args,
            ]
        )

    monkeypatch.delenv(cli.SALT_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.SALT_ENV_VAR):
        run_cli("run", drop, landing, run)
    monkeypatch.setenv(cli.SALT_ENV_VAR, SALT)

    assert run_cli("init-lookups", lookups) == run_cli("validate", drop) == 0
    write_drop_file(
        tmp_path / "drop", "broken.xlsx", b"not a workbook, made up for the test"
    )
    assert run_cli("validate", drop) == 1

    with stopped_after(close, "load_bronze"):
        run_cli("run", drop, landing, run)
    landing_mtimes = get_file_mtimes(landing)
    assert run_cli("run", drop, landing, run) == 0
    assert get_file_mtimes(landing) == landing_mtimes
    assert spark.read.parquet(f"{run}/rejected").select("status").collect() == [
        ("unreadable",)
    ]
    assert target.table("rpt_balance_mensual").count() == 4
    assert target.table("aud_pruebas").filter("passed").count() == 50

    checks_path = tmp_path / "checks.json"
    check = {"table": "fct_documentos", "kind": "not_null"}
    checks_path.write_text(
        json.dumps([check | {"column": name} for name in ("folio", "misspelt")])
    )
    assert run_cli("check", "--more-checks", str(checks_path)) == 1
    assert (
        target.table("aud_fallos").select("_archivo_origen").collect()
        == [("export.xlsx",)] * 8
    )


def test_incomplete_export_previews_deletes_but_merge_preserves_rows(
    spark, golden_warehouse, tmp_path, monkeypatch
):
    landing, report, documents = (
        str(tmp_path / name) for name in ("landing", "report", "current")
    )
    write_landing(
        make_df(spark, [make_document("E02", day="2026-02-10", load=2)]), landing
    )
    monkeypatch.setenv(cli.SALT_ENV_VAR, SALT)

    cli.main(
        ["--bronze-table", golden_warehouse.bronze_table, "preview", landing, report]
    )
    changes_df = spark.read.parquet(report).select("cufe_cude", "change")
    assert dict(changes_df.collect()) == {
        "E02": "changed",
        "E03": "erased",
        "E08": "erased",
    }

    merge.open_document_store(spark, documents).overwrite(
        get_current_documents(spark, GOLDEN_ROWS)
    )
    cli.main(["merge", landing, documents])
    totals = dict(spark.read.parquet(documents).select("cufe_cude", "total").collect())
    assert (len(totals), totals["E02"]) == (12, 119)


STORED_ROWS = [
    make_document("untouched", day="2026-01-01", load=2),
    make_document("stale", day="2026-01-02", load=2),
    make_document("resent", day="2026-01-03", load=2),
    make_document("moves", day="2026-02-01", load=2),
    make_document("tie", day="2026-03-01", load=2),
    make_document("neighbour", day="2026-03-02", load=2),
]
BATCH_ROWS = [
    make_document("stale", day="2026-05-01", load=1),
    STORED_ROWS[2],
    make_document("moves", day="2026-04-01", load=3, name=None),
    make_document("tie", day="2026-03-01", load=2, total=1),
    make_document("new", day="2026-04-02", load=1),
]
MERGED_ROWS = [*STORED_ROWS[:3], STORED_ROWS[5], *BATCH_ROWS[2:]]


@pytest.fixture
def store(spark, tmp_path):
    table = merge.open_document_store(spark, str(tmp_path))
    table.overwrite(get_current_documents(spark, STORED_ROWS))
    return table


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, store):
    january_mtimes = get_file_mtimes(tmp_path / "periodo=2026-01-01")
    actions = merge.merge_documents(store, get_current_documents(spark, BATCH_ROWS))
    annotated_df = merge.add_merge_actions(store.read(), actions)
    assert dict(annotated_df.select("cufe_cude", "merge_action").collect()) == {
        **dict.fromkeys(["untouched", "neighbour"], "untouched"),
        **dict.fromkeys(["resent", "moves", "tie"], "updated"),
        "stale": "stale",
        "new": "inserted",
    }
    assert_same_rows(store.read(), get_current_documents(spark, MERGED_ROWS))
    assert get_file_mtimes(tmp_path / "periodo=2026-01-01") == january_mtimes

    merged_mtimes = get_file_mtimes(tmp_path)
    assert all(name.startswith("periodo=") for name in merged_mtimes)
    merge.merge_documents(store, get_current_documents(spark, BATCH_ROWS))
    assert get_file_mtimes(tmp_path) == merged_mtimes


def test_merge_recovers_from_interrupted_partition_swap(spark, tmp_path, store):
    with stopped_after(files, "write_text"):
        merge.merge_documents(store, get_current_documents(spark, BATCH_ROWS))
    # Simulate the worst-case crash: the old partition is deleted but not yet replaced.
    shutil.rmtree(tmp_path / "periodo=2026-03-01")
    merge.merge_documents(store, get_current_documents(spark, BATCH_ROWS))
    assert_same_rows(store.read(), get_current_documents(spark, MERGED_ROWS))


def test_read_prunes_unselected_partitions(store):
    march_df = store.read({"periodo=2026-03-01"})
    assert march_df.count() == 2
    assert all("/periodo=2026-03-01/" in path for path in march_df.inputFiles())


def test_counterparty_change_feed_is_emitted_and_applied_once(spark, tmp_path):
    table = f"{create_scratch_layer(spark, 'gold')}.dim_tercero"
    churning_customer = make_document("A", nit="lapses")
    supplier = make_document("B", "purchase", nit="respelt", name="A")
    before = [churning_customer, supplier, make_document("C", nit="goes")]
    after = [
        churning_customer,
        supplier,
        make_document("D", "purchase", nit="respelt", name="B"),
        make_document("E", day="2026-04-01", nit="comes"),
    ]
    replace_table(build_counterparty_dimension(classified(spark, before)), table)
    rebuilt_df = build_counterparty_dimension(classified(spark, after))

    with stopped_after(merge, "replace_table"):
        merge.merge_counterparty_changes(rebuilt_df, table, str(tmp_path / "first"))
    change_feed_df = merge.merge_counterparty_changes(
        rebuilt_df, table, str(tmp_path / "first")
    )
    changes = dict(change_feed_df.select("nit", "change").collect())
    assert changes == {"lapses": "update", "goes": "delete", "comes": "insert"}
    assert_same_rows(spark.table(table), rebuilt_df)
    assert merge.merge_counterparty_changes(
        rebuilt_df, table, str(tmp_path / "second")
    ).isEmpty()


def test_refresh_matches_preview_when_load_and_source_file_tie(spark, tmp_path):
    stored = make_document("A", day="2026-03-05")
    incoming = make_document("A", day="2026-02-05")
    target = build_target(spark, [stored])
    preview_df = silver.reloaded_documents(
        make_df(spark, [stored]), make_df(spark, [incoming])
    )
    diff_df = close.refresh_warehouse(
        target, make_df(spark, [incoming], schemas.LANDING), str(tmp_path), SALT
    )
    changes = dict(diff_df.select("periodo", "change").collect())
    assert changes == {date(2026, 2, 1): "added", date(2026, 3, 1): "removed"}
    warehouse.publish_silver(target)
    assert_same_rows(target.table(silver.DOCUMENTS), preview_df)


def test_manifest_and_checks_each_deduplicate_bronze_once(golden_warehouse):
    shared_scans = golden_warehouse.shared_scans()
    checks_df = run_check_suite(
        golden_warehouse.tables(), WAREHOUSE_CHECKS, shared_scans
    )
    for df in (warehouse.build_manifest(golden_warehouse), checks_df):
        assert get_physical_plan(df).count("hashpartitioning(cufe_cude") == 1


def test_gold_documents_are_partitioned_by_month_and_preserve_schema(
    spark, golden_warehouse
):
    fact_df, report_df = map(
        golden_warehouse.table, ("fct_documentos", "rpt_documentos")
    )
    feb_df = report_df.filter("periodo = DATE'2026-02-01'")
    assert re.search(
        r"PartitionFilters: .*periodo#\d+ = 2026-02-01", get_physical_plan(feb_df)
    )
    assert tuple(report_df.columns) == report.COLUMNS
    assert (
        fact_df.dtypes
        == facts.build_document_fact(classified(spark, GOLDEN_ROWS)).dtypes
    )
    assert fact_df.filter(
        "NOT contains(_metadata.file_path, trunc(fecha_emision, 'MM'))"
    ).isEmpty()
