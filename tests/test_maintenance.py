"""Tests for compaction, PII masking and backfills, including recovery after interruption."""

from __future__ import annotations

import hashlib
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from cuadre import cli, files, schemas
from cuadre.functions.dates import format_load_time
from cuadre.models import silver
from cuadre.plans import backfill, load, maintenance, warehouse
from cuadre.plans.queries import RECEPTION_FORMATS
from cuadre.plans.warehouse import GOLD_TABLES, Warehouse
from cuadre.quality.audits import person_leak_audit
from cuadre.quality.reconcile import ReconciliationError
from cuadre.sources import lookups
from cuadre.sources.bronze import append_loads, read_bronze
from cuadre.sources.catalog import get_table_location
from tests.builders import SALT, make_document, make_df, pseudonymize, with_pseudonyms
from tests.compare import assert_same_rows, get_file_mtimes
from tests.faults import stopped_after


@pytest.fixture
def target(spark):
    return Warehouse.in_scratch(spark)


@pytest.fixture
def location(spark, target):
    return Path(get_table_location(spark, target.bronze_table).removeprefix("file:"))


def test_compaction_merges_small_files_and_resumes_after_interruption(
    spark, target, location
):
    kinds = ["purchase", "sale", "event", "payslip"]
    rows = [
        make_document(kind, kind, total=load or None, load=load)
        for load in range(3)
        for kind in kinds
    ]
    rows += [rows[-1], make_document("alone", day="2026-02-01")]
    table = target.bronze_table
    append_loads(make_df(spark, rows), table)
    february_mtimes = get_file_mtimes(location / "periodo=2026-02-01")
    assert len(get_file_mtimes(location)) == 4

    with stopped_after(files, "write_text"):
        maintenance.compact_bronze(spark, table)
    # Simulate the worst-case crash: the old partition is deleted but not yet replaced.
    shutil.rmtree(location / "periodo=2026-01-01")
    stats = sorted(maintenance.compact_bronze(spark, table).collect())

    assert [(*row[1:5], row.files_after) for row in stats] == [
        (13, 4, 3, 14, 1),
        (1, 1, 1, 119, 1),
    ]
    assert_same_rows(read_bronze(spark, table), make_df(spark, rows))
    assert get_file_mtimes(location / "periodo=2026-02-01") == february_mtimes
    compacted_mtimes = get_file_mtimes(location)
    for name in compacted_mtimes:
        records = pq.read_table(
            location / name, columns=["grupo", "tipo_de_documento"]
        ).to_pylist()
        assert records == sorted(records, key=lambda record: tuple(record.values()))
    assert cli.main(["--bronze-table", table, "compact"]) == 0
    assert get_file_mtimes(location) == compacted_mtimes


def test_compaction_splits_oversized_file(spark, target):
    rows = [make_document(hashlib.sha512(bytes(i)).hexdigest()) for i in range(3_000)]
    append_loads(make_df(spark, rows), target.bronze_table)
    stats = maintenance.compact_bronze(
        spark, target.bronze_table, target_bytes=60_000
    ).first()
    assert (stats.row_count, stats.files_before) == (3_000, 1)
    assert 1 < stats.files_after <= 1 + 2 * stats.bytes_after / 60_000
    assert stats.largest_file_bytes <= 120_000


def test_rewrite_leaves_files_unchanged_when_reconciliation_fails(
    spark, target, location
):
    append_loads(
        make_df(spark, [make_document("A"), make_document("B")]), target.bronze_table
    )
    mtimes_before = get_file_mtimes(location)
    with pytest.raises(ReconciliationError):
        maintenance.rewrite_months(
            spark, target.bronze_table, ["2026-01-01"], lambda df: df.limit(1)
        )
    maintenance.commit_pending_rewrite(spark, target.bronze_table)
    assert get_file_mtimes(location) == mtimes_before


def test_masking_hashes_once_and_leaves_no_plaintext(
    spark, target, location, spread_out
):
    clean_rows = [
        with_pseudonyms(make_document("pay", "contractor", nit="77")),
        with_pseudonyms(make_document("nobody", "payslip", nit=None)),
        make_document("padded", "purchase", nit="77 "),
        make_document("no id", nit=None),
    ]
    purchase = make_document("sent", "purchase", "2026-02-01", nit="77", name=None)
    untyped = make_document(
        "untyped", day="2026-03-01", nit="77", name="Ana", tipo_de_documento=None
    )
    table = target.bronze_table
    load.write_bronze_months(
        make_df(spark, [*clean_rows, purchase, purchase, untyped]), table
    )
    january_mtimes = get_file_mtimes(location / "periodo=2026-01-01")

    with stopped_after(maintenance, "overwrite_months"):
        maintenance.mask_leaked_persons(spark, table, SALT)
    masked_df = maintenance.mask_leaked_persons(spark, table, SALT)

    purchase |= {"nit_emisor": pseudonymize("77"), "nombre_emisor": pseudonymize(None)}
    untyped |= {
        "nit_receptor": pseudonymize("77"),
        "nombre_receptor": pseudonymize("Ana"),
    }
    assert_same_rows(
        masked_df, make_df(spark, [*clean_rows, purchase, purchase, untyped])
    )
    assert person_leak_audit(masked_df, SALT).isEmpty()
    assert get_file_mtimes(location / "periodo=2026-01-01") == january_mtimes
    for path in location.parent.rglob("*.parquet"):
        assert not any(
            "77" in row.values() for row in pq.ParquetFile(path).read().to_pylist()
        )


def write_rules(path, rules):
    lines = [schemas.RULES.names, *rules]
    path.write_text(
        "".join(f"{','.join(map(str, line))}\n" for line in lines), encoding="utf-8"
    )
    return str(path)


def test_rule_backfill_updates_all_history_and_rejects_invalid_rules(
    spark, target, tmp_path
):
    kinds = {
        "2026-01-05": "unknown",
        "2026-02-05": "payslip",
        "2026-03-05": "sale credit",
    }
    rows = [make_document(kind, kind, day) for day, kind in kinds.items()]
    load.write_bronze_months(
        make_df(spark, [*rows, rows[0], make_document("S", day="2026-03-06")]),
        target.bronze_table,
    )
    warehouse.publish_layers(target)
    invoice, credit, contractor, _, *purchases = rules = lookups.DEFAULT_ROWS[
        lookups.RULES
    ]
    debit = ("Emitido", "Nota de débito electrónica")
    run_dir = tmp_path / "run"

    for invalid in (
        [*rules, invoice],
        [*rules, (*debit, "gift", 1)],
        [*rules, (*debit, "venta", "")],
    ):
        with pytest.raises(ValueError, match="refused"):
            backfill.apply_rule_changes(
                target, write_rules(tmp_path / "bad.csv", invalid), str(run_dir)
            )
    assert not run_dir.exists()

    updated_rules = [
        invoice,
        (*credit[:3], 1),
        contractor,
        *purchases,
        (*debit, "venta", 1),
    ]
    rule_file = write_rules(tmp_path / "edited.csv", updated_rules)
    with stopped_after(Warehouse, "store", calls=3):
        backfill.apply_rule_changes(target, rule_file, str(run_dir))
    assert all(target.table(name).count() >= 0 for name in GOLD_TABLES)
    assert sorted(
        backfill.apply_rule_changes(target, rule_file, str(run_dir)).collect()
    ) == [
        (date(2026, 1, 1), 1, 1, 0, 1, None, 100),
        (date(2026, 2, 1), 1, 1, 1, 0, -119, None),
        (date(2026, 3, 1), 2, 1, 0, 2, 0, 200),
    ]
    assert target.table("fct_nomina_mensual").isEmpty()


def test_reception_formats_apply_to_views_and_persist_after_republish(spark, target):
    parseable = {
        "31-01-2026 08:00:00": (2, "2026-01-31T08:00:00"),
        "2026-03-08 02:30:00": (3, "2026-03-08T02:30:00"),
        "2026-01-31T22:00:00-05:00": (4, "2026-02-01T03:00:00"),
        "2026-01-31T18:00:00+18:00": (4, "2026-01-31T00:00:00"),
    }
    unparseable = [
        "",
        "2026-01-31",
        "1-1-2026 08:00:00",
        "30-02-2026 08:00:00",
        "2026-01-31 24:00:00",
    ]
    unparseable += [
        f"2026-01-31T08:00:{suffix}"
        for suffix in ("00+18:01", "00+05:60", "00Z", "00\n", "60")
    ]
    texts = [*parseable, *unparseable, None, "2026-01-31T08:00:00"]
    rows = [make_document(repr(text), fecha_recepcion=text, load=2) for text in texts]
    load.write_bronze_months(
        make_df(spark, [*rows, make_document(repr(texts[-1]))]), target.bronze_table
    )
    target.store(lookups.RULES, lookups.default_lookups(spark).rules)

    formatted_ts = substring(format_load_time("fecha_recepcion"), 1, 19)
    result = backfill.recover_reception_times(target, RECEPTION_FORMATS)
    assert set(
        result.select("reception_text", "format_no", formatted_ts, "outcome").collect()
    ) == {
        *((text, *expected, "recovered") for text, expected in parseable.items()),
        *((text, None, None, "unreadable") for text in unparseable),
        (None, None, None, "missing"),
    }
    warehouse.publish_silver(target)
    assert target.table(silver.CLASSIFIED).dropna(subset="fecha_recepcion").count() == 5
