"""Streaming tests that stop each query between a batch's write and commit, then restart it."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, unix_seconds, xxhash64

from cuadre import schemas
from cuadre.functions.dates import format_load_time
from cuadre.models.silver import build_silver_documents
from cuadre.plans.merge import open_document_store
from cuadre.sources.landing import read_landing
from cuadre.sources.lookups import default_lookups
from cuadre.sources.partitioned import PartitionedFolder
from cuadre.streaming import loads, monitors, summaries
from cuadre.streaming.feed import BATCH_COLUMN, Feed, await_streams
from tests.builders import (
    SALT,
    make_arrow_table,
    make_document,
    write_drop_file,
    make_df,
    make_workbook,
)
from tests.compare import assert_same_rows, get_file_mtimes
from tests.faults import stopped_after
from tests.golden import GOLDEN_ROWS, LANDING_ROWS

# A correction changes the month and customer, followed by a stale version and a duplicate.
FIRST_BATCH = [
    make_document("A", day="2026-05-10", nit="wrong", load=1),
    make_document("B", nit="lapses"),
]
CORRECTION_BATCH = [
    make_document("A", day="2026-04-10", nit="right", total=219, load=2)
]
LATE_BATCH = [
    *FIRST_BATCH,
    *CORRECTION_BATCH,
    make_document("A", day="2026-09-01", load=0),
]


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    return Feed(
        spark,
        str(tmp_path / "arrivals"),
        str(tmp_path / "checkpoint"),
        files_per_batch=1,
    )


@pytest.fixture
def arrive(feed):
    """Return a function that writes one file per batch, ordered by mtimes set years apart."""
    batch_ids = count()

    def write_batches(*batches):
        for rows in batches:
            batch_id = next(batch_ids)
            path = f"{feed.folder}/{batch_id}.parquet"
            pq.write_table(make_arrow_table(rows, schemas.BRONZE), path)
            os.utime(path, (10**8 * (batch_id + 1),) * 2)

    return write_batches


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_same_load_workbooks_accumulate_and_older_load_does_not_overwrite(
    spark, tmp_path, feed, output
):
    def write_workbook(name, load_number, *days):
        rows = [make_document(name, day=day) if day else {"total": 1} for day in days]
        write_drop_file(
            tmp_path / "arrivals", f"{name}.xlsx", make_workbook(rows), load_number
        )

    def run_stream():
        await_streams(loads.stream_ingest_workbooks(feed, output, f"{output}_ledger"))
        return sorted(
            read_landing(spark, output).select("cufe_cude", "fecha_emision").collect()
        )

    write_workbook("first", 2, "2026-01-01", "2026-02-01")
    run_stream()
    write_workbook("second", 2, "2026-02-02")
    with stopped_after(PartitionedFolder, "append"):
        run_stream()
    write_workbook("older", 1, "2026-02-03", "2026-03-03")
    write_workbook("newer", 3, "2026-01-04")
    write_workbook("faulty", 4, "2026-02-05", None)
    assert run_stream() == [
        ("first", "01-02-2026"),
        ("newer", "04-01-2026"),
        ("older", "03-03-2026"),
        ("second", "02-02-2026"),
    ]
    rejected_df = spark.read.parquet(f"{output}_ledger").filter("status <> 'accepted'")
    assert rejected_df.select("archivo", "status").collect() == [
        ("faulty.xlsx", "bad_dates")
    ]


def test_bronze_load_is_exactly_once_with_ledger_entry_per_batch(
    spark, feed, arrive, output
):
    arrive(LANDING_ROWS[:10], LANDING_ROWS[10:], LANDING_ROWS[10:])

    def run_stream():
        await_streams(loads.stream_bronze_load(feed, output, f"{output}_ledger", SALT))

    with stopped_after(loads, "write_batch", calls=2):
        run_stream()
    run_stream()
    bronze_df = loads.bronze_append_store(spark, output).read().drop(BATCH_COLUMN)
    assert_same_rows(bronze_df, make_df(spark, GOLDEN_ROWS + GOLDEN_ROWS[10:]))
    ledger_df = (
        spark.read.parquet(f"{output}_ledger")
        .orderBy(BATCH_COLUMN)
        .select("row_count", "total")
    )
    assert ledger_df.collect() == [(10, 26_706_501), (3, 1_200_000), (3, 1_200_000)]


def test_silver_keeps_latest_version_regardless_of_arrival_order(
    spark, feed, arrive, output
):
    arrive(FIRST_BATCH, CORRECTION_BATCH, LATE_BATCH)
    with stopped_after(loads, "merge_documents", calls=2):
        await_streams(loads.stream_silver_documents(feed, output))
    await_streams(loads.stream_silver_documents(feed, output))
    assert_same_rows(
        open_document_store(spark, output).read(),
        build_silver_documents(make_df(spark, LATE_BATCH)),
    )


def test_balance_retracts_superseded_version_exactly_once(spark, feed, arrive, output):
    arrive(FIRST_BATCH, CORRECTION_BATCH, LATE_BATCH)
    rules_df = default_lookups(spark).rules
    with stopped_after(summaries, "add_to_totals", calls=2):
        await_streams(summaries.stream_monthly_balance(feed, rules_df, output))
    await_streams(summaries.stream_monthly_balance(feed, rules_df, output))
    balance_df = spark.read.parquet(output).select("periodo", "documents", "resultado")
    assert sorted(balance_df.collect()) == [
        (date(2026, 1, 1), 1, 100),
        (date(2026, 4, 1), 1, 200),
    ]


def test_corrected_invoice_is_retracted_from_previous_customer(
    spark, feed, arrive, output
):
    arrive(FIRST_BATCH, CORRECTION_BATCH, LATE_BATCH)
    rules_df = default_lookups(spark).rules
    with stopped_after(Feed, "note_after", calls=2):
        await_streams(summaries.stream_customer_status(feed, rules_df, output))
    await_streams(summaries.stream_customer_status(feed, rules_df, output))
    customers_df = spark.read.parquet(output).select(
        "nit", "invoices", "meses_sin_comprar", "estado_cliente"
    )
    assert sorted(customers_df.collect()) == [
        ("lapses", 1, 3, "Inactivo"),
        ("right", 1, 0, "Activo"),
    ]


def test_hourly_windows_deduplicate_documents_and_include_late_data(
    spark, feed, arrive, output
):
    original_row = make_document(
        "A", day="2026-02-01", fecha_recepcion="2026-02-01T00:59:59"
    )
    backdated_row = original_row | {"periodo": date(2026, 1, 1)}
    late_row = make_document(
        "B", day="2020-01-01", fecha_recepcion="2020-01-01T01:00:00"
    )
    arrive(
        [original_row, make_document("C", fecha_recepcion="pendiente")],
        [original_row, backdated_row],
        [late_row],
    )

    def run_streams():
        await_streams(
            *monitors.stream_reception_windows(feed, output, f"{output}_quarantine")
        )

    with stopped_after(monitors, "replace_folder", calls=2):
        run_streams()
    run_streams()
    windows_df = spark.read.parquet(output).select(
        format_load_time("window_end"), "documents", "late_documents"
    )
    assert sorted(windows_df.collect()) == [
        ("2020-01-01T02:00:00+00:00", 1, 0),
        ("2026-02-01T01:00:00+00:00", 1, 1),
    ]
    assert spark.read.parquet(f"{output}_quarantine").select("cufe_cude").collect() == [
        ("C",)
    ]


def test_outlier_alerts_are_deduplicated_and_use_initial_threshold(
    spark, feed, arrive, output
):
    history = [make_document(f"H{total}", total=total) for total in (1, 2, 3, 10, None)]
    outlier = make_document("H1", total=14)
    arrive(
        [outlier, make_document("at fence", total=13.75)],
        [outlier, make_document("HNone", total=20)],
    )
    with stopped_after(monitors, "write_batch", calls=2):
        await_streams(
            monitors.stream_outlier_alerts(feed, make_df(spark, history), output)
        )

    arrive(
        [outlier, outlier | {"total": 15}, make_document("new", "payslip", total=16)]
    )
    extended_history_df = make_df(
        spark, [*history, *(make_document(f"G{i}", total=1e6) for i in range(9))]
    )
    await_streams(monitors.stream_outlier_alerts(feed, extended_history_df, output))
    assert sorted(spark.read.parquet(output).drop(BATCH_COLUMN).collect()) == [
        ("H1", 14, 13.75, True, 1),
        ("H1", 15, 13.75, True, 1),
        ("HNone", 20, 13.75, True, None),
        ("new", 16, 13.75, False, None),
    ]


def test_event_acknowledges_invoice_regardless_of_arrival_order(
    spark, feed, arrive, output
):
    def make_invoice(nit, received_at):
        return make_document(
            str(nit), nit=nit, fecha_recepcion=received_at, forma_de_pago="2"
        )

    def make_event(nit, received_at):
        return make_document("event", "event", nit=nit, fecha_recepcion=received_at)

    invoice_time = "2026-01-31T10:00:00"
    arrive(
        [
            make_invoice("in time", invoice_time),
            make_invoice("too late", invoice_time),
            make_event("early", "2026-03-01T00:00:00"),
        ],
        [
            make_event("in time", "2026-02-03T10:00:00"),
            make_event("too late", "2026-02-03T10:00:01"),
        ],
        [
            make_invoice("early", "2026-02-28T23:00:00"),
            make_invoice(None, "2026-05-01T00:00:00"),
        ],
        [make_event(None, "2026-05-01T00:00:00")],
    )
    with stopped_after(PartitionedFolder, "overwrite", calls=4):
        await_streams(monitors.stream_invoice_acknowledgements(feed, output))
    await_streams(monitors.stream_invoice_acknowledgements(feed, output))
    delay_hours = (unix_seconds("acknowledged_at") - unix_seconds("received_at")) / 3600
    acknowledgements_df = monitors.acknowledgement_store(spark, output).read()
    assert sorted(
        acknowledgements_df.select("cufe_cude", "acknowledged", delay_hours).collect()
    ) == [
        ("None", False, None),
        ("early", True, 1),
        ("in time", True, 72),
        ("too late", False, None),
    ]


def test_hot_key_corrections_retract_previous_versions_with_bounded_state(
    spark, feed, arrive, output
):
    hot_key_rows = [
        make_document("hot", total=20 + n, _archivo_origen=f"{n:05}")
        for n in range(20_000)
    ]
    correction_batches = [
        [make_document("hot", day=f"2026-0{n}-01", total=19 + n, load=n)]
        for n in (2, 3, 4)
    ]
    arrive([*hot_key_rows, make_document("calm")], *correction_batches)
    rules_df = default_lookups(spark).rules
    with stopped_after(summaries, "add_to_totals", calls=3):
        await_streams(summaries.stream_monthly_balance(feed, rules_df, output))
    await_streams(summaries.stream_monthly_balance(feed, rules_df, output))
    balance_df = spark.read.parquet(output).select("periodo", "documents", "resultado")
    assert sorted(balance_df.collect()) == [
        (date(2026, 1, 1), 1, 100),
        (date(2026, 4, 1), 1, 4),
    ]
    changelog_sizes = [
        path.stat().st_size for path in Path(feed.checkpoint).rglob("*.changelog")
    ]
    assert 0 < max(changelog_sizes) < 1_000


def make_credit_invoices():
    """Build invoices with credit payment terms, one per customer, spread across a year."""
    days = (f"2026-{1 + n % 12:02}-10" for n in range(120))
    return [
        make_document(
            f"D{n}",
            day=day,
            nit=str(n),
            forma_de_pago="2",
            fecha_recepcion=f"{day}T08:00:00",
        )
        for n, day in enumerate(days)
    ]


@pytest.mark.parametrize("job", ["silver", "customers", "alerts", "answers"])
def test_single_row_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, feed, arrive, output, job
):
    feed, history = replace(feed, buckets=6), make_credit_invoices()
    start_stream = {
        "silver": lambda: loads.stream_silver_documents(feed, output),
        "customers": lambda: summaries.stream_customer_status(
            feed, default_lookups(spark).rules, output
        ),
        "alerts": lambda: monitors.stream_outlier_alerts(
            feed, make_df(spark, history), output
        ),
        "answers": lambda: monitors.stream_invoice_acknowledgements(feed, output),
    }[job]
    arrive(history)
    await_streams(start_stream())

    row = make_document("D0", day="2026-02-01", nit="0", total=1e6, load=2)
    row |= {"forma_de_pago": "2", "fecha_recepcion": "2020-01-01T00:00:00"}
    bucket_key = lit("0" if job == "customers" else "D0")
    target_bucket = (
        f"bucket={spark.range(1).select(pmod(xxhash64(bucket_key), 6)).first()[0]}/"
    )
    partition_files = [
        name
        for name in get_file_mtimes(tmp_path)
        if "bucket=" in name or "span=" in name
    ]
    unrelated_files = {
        tmp_path / n: (tmp_path / n).read_bytes()
        for n in partition_files
        if target_bucket not in n
    }
    assert len(unrelated_files) >= 5
    for path in unrelated_files:
        path.write_text("deliberately corrupted, so that reading it fails")
    arrive([row])
    await_streams(start_stream())
    for path, content in unrelated_files.items():
        assert path.read_text().startswith("deliberately")
        path.write_bytes(content)

    expected_row_filter = {
        "silver": "total = 1e6",
        "customers": "nit = '0' AND invoices = 1 AND month(primer_mes_compra) = 2",
        "alerts": "previous_total = 119",
        "answers": "year(received_at) < 2026",
    }[job]
    output_df = spark.read.parquet(output)
    assert output_df.filter(expected_row_filter).count() == 1
    assert output_df.count() == {"alerts": 1, "answers": 121}.get(job, 120)


def test_additional_file_from_same_load_is_appended(spark, tmp_path, feed, output):
    def ingest_workbook(name):
        write_drop_file(
            tmp_path / "arrivals", name, make_workbook([make_document(name)])
        )
        await_streams(loads.stream_ingest_workbooks(feed, output, f"{output}_ledger"))
        return get_file_mtimes(output).items()

    assert ingest_workbook("a.xlsx") < ingest_workbook("b.xlsx")
    assert read_landing(spark, output).count() == 2
