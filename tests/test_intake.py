"""Test that ingestion accounts for every delivered file and loads no rows from corrupt files."""

from __future__ import annotations

import os
import time

import pytest

from cuadre import schemas
from cuadre.crosscheck import duckdb_sql
from cuadre.plans import ingest
from cuadre.plans import queries as plans
from cuadre.quality import deliveries
from cuadre.quality import queries as quality
from cuadre.sources import workbooks
from cuadre.sources.landing import read_landing
from cuadre.streaming import feed as feeds
from cuadre.streaming.loads import stream_ingest_workbooks
from tests.builders import (
    make_document,
    make_xlsx_package,
    make_sheet_xml,
    make_workbook,
    write_dataset,
)
from tests.compare import assert_same_rows, run_duckdb

VALID_FILES = {"ok.xlsx", "_enero.xlsx", ".hidden/año 1.xlsx", "_a=b.xlsx"}
CORRUPT_FILES = {"empty.xlsx", "cut.xlsx"}
IN_PROGRESS_PATTERN = r"\.part$"


@pytest.fixture
def drop(tmp_path):
    drop_dir = tmp_path / "drop"
    (drop_dir / ".hidden").mkdir(parents=True)
    for name in VALID_FILES:
        (drop_dir / name).write_bytes(make_workbook([make_document(name)]))
    (drop_dir / "empty.xlsx").touch()
    # Deliberately truncate the sheet after several thousand valid rows.
    xml = make_sheet_xml([make_document("cut")] * 6_000)
    (drop_dir / "cut.xlsx").write_bytes(make_xlsx_package(xml[:-50]))
    return drop_dir


def names(df, column="archivo"):
    file_names = [name for (name,) in df.select(column).collect()]
    assert len(file_names) == len(set(file_names))
    return set(file_names)


def test_batch_ingests_or_rejects_every_file(spark, drop, tmp_path):
    (drop / "next.part").write_text("half")
    (drop / "_next.part").touch()
    landing_path = str(tmp_path / "landing")
    rejected_path = str(tmp_path / "rejected")
    rejected_df = ingest.ingest_workbooks(
        spark, str(drop), landing_path, rejected_path, in_progress=IN_PROGRESS_PATTERN
    )
    assert (
        names(rejected_df)
        == names(rejected_df.filter("status = 'unreadable'"))
        == CORRUPT_FILES
    )
    assert names(read_landing(spark, landing_path), "_archivo_origen") == VALID_FILES


def test_stream_ingests_or_rejects_every_file_exactly_once(spark, drop, tmp_path):
    feed = feeds.Feed(spark, str(drop), str(tmp_path / "checkpoint"))
    landing_path = str(tmp_path / "landing")
    ledger_path = str(tmp_path / "ledger")
    feeds.await_streams(stream_ingest_workbooks(feed, landing_path, ledger_path))
    (drop / "_later.xlsx").write_bytes(
        make_workbook([make_document("L", day="2026-02-01")])
    )
    feeds.await_streams(stream_ingest_workbooks(feed, landing_path, ledger_path))
    assert names(spark.read.parquet(ledger_path)) == {
        *VALID_FILES,
        *CORRUPT_FILES,
        "_later.xlsx",
    }
    assert names(read_landing(spark, landing_path), "_archivo_origen") == {
        *VALID_FILES,
        "_later.xlsx",
    }


def test_running_stream_detects_empty_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "_SECONDS_BETWEEN_LISTINGS", 0.2)
    drop_dir = tmp_path / "drop"
    ledger_path = str(tmp_path / "ledger")
    drop_dir.mkdir()
    feed = feeds.Feed(
        spark, str(drop_dir), str(tmp_path / "checkpoint"), poll_interval="0.2 seconds"
    )
    stream = stream_ingest_workbooks(feed, str(tmp_path / "landing"), ledger_path)
    (drop_dir / "empty.xlsx").touch()
    deadline = time.monotonic() + 120
    while (
        not os.path.exists(ledger_path)
        and stream.isActive
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    stream.processAllAvailable()
    stream.stop()
    assert names(spark.read.parquet(ledger_path)) == {"empty.xlsx"}


def test_profiles_cover_every_file_and_exclude_rows_from_corrupt_files(
    spark, drop, tmp_path
):
    decoded_df = workbooks.read_workbooks(spark, str(drop))
    assert names(workbooks.filter_data_rows(decoded_df)) == VALID_FILES
    readable_by_file = dict(
        deliveries.profile_workbooks(decoded_df).select("archivo", "readable").collect()
    )
    assert readable_by_file == {
        name: name in VALID_FILES for name in VALID_FILES | CORRUPT_FILES
    }
    reports_df = ingest.publish_quality_reports(
        spark, str(drop), str(tmp_path / "reports")
    )
    assert names(reports_df.filter("metric = 'rows' AND n = 1")) == VALID_FILES
    assert (
        names(reports_df.filter(reports_df.archivo.isin(*CORRUPT_FILES)))
        == CORRUPT_FILES
    )


def test_profile_persists_top_outliers_and_breaks_ties_by_row_number(spark, tmp_path):
    rows = [make_document(str(i), total=10) for i in range(8)]
    rows += [
        make_document("big", "payslip", total=total)
        for total in (10, 50, 70, 50, 11, 12, 13)
    ]
    drop_dir = tmp_path / "drop"
    reports_path = str(tmp_path / "reports")
    drop_dir.mkdir()
    (drop_dir / "a.xlsx").write_bytes(make_workbook(rows))
    (drop_dir / "bare.xlsx").write_bytes(make_workbook([], ["Total", "Other"]))
    reports_df = ingest.publish_quality_reports(spark, str(drop_dir), reports_path)
    top_outliers_df = reports_df.filter("metric = 'top_outlier'").select(
        "item", "n", "value"
    )
    assert sorted(top_outliers_df.collect()) == list(
        zip("12345", (12, 11, 13, 16, 15), (70, 50, 50, 13, 12))
    )
    header_only_metrics_df = (
        reports_df.filter("archivo = 'bare.xlsx'").groupBy("metric").sum("n")
    )
    zero_metrics = dict.fromkeys(
        ["rows", "duplicates", "bad_dates", "outliers", "zero_totals"], 0
    )
    assert dict(header_only_metrics_df.collect()) == {"columns": 2, **zero_metrics}

    ingest.profile_drop_folder(
        spark, str(drop_dir), reports_path, str(tmp_path / "outliers")
    )
    assert spark.read.parquet(str(tmp_path / "outliers")).count() == 5


def test_per_file_quality_reports_match_duckdb(spark, sample, tmp_path):
    reports_df = plans.publish_quality_reports(spark, sample).filter(
        "metric <> 'top_outlier'"
    )
    rows = quality.read_workbooks(spark, sample).toArrow().to_pylist()
    for name in sorted({row["archivo"] for row in rows})[::7]:
        dataset_dir = write_dataset(
            tmp_path, export_rows=[row for row in rows if row["archivo"] == name]
        )
        expected = run_duckdb(
            f"{duckdb_sql('quality_report')} WHERE metric <> 'columns'", dataset_dir
        )
        file_report_df = reports_df.filter(
            (reports_df.archivo == name) & (reports_df.metric != "columns")
        )
        assert_same_rows(file_report_df.select(*expected.column_names), expected)
    assert reports_df.filter(
        f"metric = 'columns' AND n = {len(schemas.EXPORT_COLUMNS)}"
    ).count()
