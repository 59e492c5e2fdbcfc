"""Tests for decoding, validating, profiling and ingesting workbooks."""

from __future__ import annotations

import io
import random
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date
from xml.dom import minidom

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre import schemas
from cuadre.functions.text import column_name
from cuadre.plans import ingest
from cuadre.plans import queries as plans
from cuadre.quality import deliveries
from cuadre.quality import queries as quality
from cuadre.sources import workbooks, xlsx
from cuadre.sources.landing import read_landing
from cuadre.streaming import queries as streaming
from cuadre.streaming.loads import summarize_landed_files
from tests.builders import (
    make_delivery,
    make_document,
    write_drop_file,
    make_df,
    load_time,
    make_xlsx_package,
    make_sheet_xml,
    make_workbook,
)
from tests.compare import assert_same_rows, get_file_mtimes

HEADERS = list(schemas.EXPORT_HEADERS)


def decoded(spark, *workbook_files):
    return workbooks.decode_workbooks(make_df(spark, workbook_files, schemas.WORKBOOKS))


def test_parses_all_cell_types():
    shared_strings = "<si><r><t>Al</t></r><r><t>fa </t></r><rPh><t>reading aid</t></rPh></si><si><t/></si>"
    cells = (
        '<c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="E3"><v>4.444444444E9</v></c>'
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c><c t="e"><v>#N/A</v></c>'
        '<c r="AB3" t="str"><f>A1</f><v>sum</v></c><c t="b"><v>1</v></c><c/>'
    )
    assert list(
        xlsx.iter_first_sheet_rows(
            make_xlsx_package(f'<row r="3">{cells}</row><row/>', shared_strings)
        )
    ) == [
        (3, {2: "Alfa ", 5: 4444444444.0, 6: "a\rb_x0041_", 28: "sum", 29: "TRUE"}),
        (4, {}),
    ]


def test_as_text_formats_numbers_in_plain_decimal_notation():
    numbers = [1, 1.0, 10.0, 4.444444444e9, 1e22, 1.05, -3.0, 12345678901234567891]
    expected = [
        "1",
        "1",
        "10",
        "4444444444",
        "1" + "0" * 22,
        "1.05",
        "-3",
        "12345678901234567891",
    ]
    assert [xlsx.as_text(number) for number in numbers] == expected


def test_rows_round_trip_through_workbook_regardless_of_column_order(spark):
    rows = [
        make_document("A", name="  <Ñandú> & Cía ", folio="007", total=0.1 + 0.2),
        {},
        make_document(None, name="x" * 5_000, forma_de_pago=1, total="n/a", iva=None),
    ]
    actual_df = workbooks.filter_data_rows(
        decoded(spark, make_delivery("a", make_workbook(rows, HEADERS[::-1])))
    )
    expected_values = [
        rows[0] | {"fila": 2},
        rows[2] | {"fila": 4, "forma_de_pago": "1", "total": None},
    ]
    expected_rows = [
        row | {"archivo": "a", "cargado_en": load_time(1)} for row in expected_values
    ]
    assert_same_rows(actual_df, make_df(spark, expected_rows, schemas.EXPORT_ROWS))


def test_validation_reports_first_error_per_file(spark):
    valid_row = make_document("A")
    bad_date_row = make_document("B", fecha_emision="31-02-2026")
    renamed_headers = ["total" if header == "Total" else header for header in HEADERS]
    # These files are intentionally corrupted for the test.
    validation_df = deliveries.validate_workbooks(
        decoded(
            spark,
            make_delivery("good", make_workbook([valid_row], [*HEADERS, None])),
            make_delivery("no rows", make_workbook([])),
            make_delivery("cut off", make_workbook([valid_row])[:-40]),
            make_delivery("no bytes", b""),
            make_delivery(
                "breaks midway",
                make_xlsx_package(make_sheet_xml([valid_row] * 200) + "<row>"),
            ),
            make_delivery("renamed", make_workbook([bad_date_row], renamed_headers)),
            make_delivery(
                "repeated", make_workbook([valid_row], [*HEADERS, "IVA", "IVA"])
            ),
            make_delivery("blank", make_xlsx_package("")),
            make_delivery(
                "dates", make_workbook([valid_row, bad_date_row, {"total": 5}])
            ),
        )
    )
    assert {row.archivo: tuple(row)[2:] for row in validation_df.collect()} == {
        "good": ("accepted", [], [], None),
        "no rows": ("accepted", [], [], None),
        "cut off": ("unreadable", None, None, None),
        "no bytes": ("unreadable", None, None, None),
        "breaks midway": ("unreadable", None, None, None),
        "renamed": ("bad_headers", ["Total"], ["total"], None),
        "repeated": ("bad_headers", [], ["IVA", "IVA"], None),
        "blank": ("bad_headers", sorted(HEADERS), [], None),
        "dates": ("bad_dates", [], [], 3),
    }


def test_corrupt_files_do_not_fail_scan(spark):
    rng = random.Random(6)
    xml = make_sheet_xml([make_document("A")]).replace("<row>", '<row r="1">', 1)
    valid_bytes = make_xlsx_package(xml)

    # Intentionally corrupt either the ZIP archive or the sheet XML for the test.
    def make_corrupt_workbook(index):
        if index % 2:
            offset = rng.randrange(len(valid_bytes))
            return valid_bytes[:offset] + rng.randbytes(2) + valid_bytes[offset + 2 :]
        offset = rng.choice([match.end() for match in re.finditer('[>"]', xml)])
        return make_xlsx_package(
            xml[:offset]
            + rng.choice(["9" * 400, "-", "nan", "&#0;", "<v/>"])
            + xml[offset:]
        )

    workbook_files = [
        make_delivery(str(index), make_corrupt_workbook(index))
        for index in range(2_000)
    ]
    validation_rows = deliveries.validate_workbooks(
        decoded(spark, *workbook_files)
    ).collect()
    assert len(validation_rows) == len(workbook_files)
    assert {row.status for row in validation_rows} >= {
        "accepted",
        "unreadable",
        "bad_headers",
    }


def test_drop_folder_round_trips_unusual_file_names(spark, tmp_path):
    names = [
        "libro (copia).xlsx",
        "_a.xlsx",
        ".b",
        "año+1 100%.xlsx",
        "a/b:c[1]#?.gz",
        "%41.xlsx",
    ]
    names += ["ñ" * 120, "c._COPYING_", "back\\slash\n"]
    workbooks_df = make_df(
        spark,
        [make_delivery(n, n.encode(), i) for i, n in enumerate(names)],
        schemas.WORKBOOKS,
    )
    drop_dir = str(tmp_path / "drop folder")
    workbooks.write_drop_folder(workbooks_df, drop_dir)
    assert_same_rows(workbooks.read_drop_folder(spark, drop_dir), workbooks_df)


def test_read_drop_folder_distinguishes_same_basenames_and_accepts_single_file(
    spark, tmp_path
):
    for name in ("north/export.xlsx", "south/export.xlsx"):
        write_drop_file(tmp_path, name, make_workbook([]))
    file_names_df = workbooks.read_drop_folder(spark, f"{tmp_path}/").select("archivo")
    assert sorted(file_names_df.collect()) == [
        ("north/export.xlsx",),
        ("south/export.xlsx",),
    ]
    single_file_df = workbooks.read_drop_folder(
        spark, str(next(tmp_path.rglob("*.xlsx")))
    )
    assert single_file_df.select("archivo").collect() == [("export.xlsx",)]


def test_ingest_overwrites_only_partitions_in_accepted_loads(spark, tmp_path):
    first_drop_dir = tmp_path / "first"
    second_drop_dir = tmp_path / "second"
    landing_dir = tmp_path / "landing"
    write_drop_file(
        first_drop_dir,
        "old.xlsx",
        make_workbook([make_document("A"), make_document("B", day="2026-02-01")]),
        1,
    )
    write_drop_file(
        first_drop_dir,
        "new.xlsx",
        make_workbook([make_document("C", day="2026-02-02")] * 2),
        2,
    )
    write_drop_file(
        first_drop_dir, "bad.xlsx", make_workbook([make_document("D"), {"total": 1}]), 3
    )

    def run_ingest(drop_dir):
        paths = map(str, (drop_dir, landing_dir, tmp_path / "rejected"))
        rejected_df = ingest.ingest_workbooks(spark, *paths, loaded_at=load_time(9))
        landing_df = read_landing(spark, str(landing_dir)).select(
            "cufe_cude", "_fecha_carga"
        )
        return [(r.archivo, r.status) for r in rejected_df.collect()], sorted(
            landing_df.collect()
        )

    row_a, row_c, row_e = [
        (cufe, load_time(n).isoformat()) for cufe, n in [("A", 1), ("C", 2), ("E", 9)]
    ]
    assert (
        run_ingest(first_drop_dir)
        == run_ingest(first_drop_dir)
        == ([("bad.xlsx", "bad_dates")], [row_a, row_c, row_c])
    )

    january_mtimes = get_file_mtimes(landing_dir / "anio=2026" / "mes=01")
    second_drop_dir.mkdir()
    (second_drop_dir / "loose.xlsx").write_bytes(
        make_workbook([make_document("E", day="2026-02-03")])
    )
    assert run_ingest(second_drop_dir) == ([], [row_a, row_e])
    assert get_file_mtimes(landing_dir / "anio=2026" / "mes=01") == january_mtimes
    (name,) = january_mtimes
    assert (
        pq.read_schema(landing_dir / "anio=2026" / "mes=01" / name).names
        == schemas.LANDING.names
    )


def test_ingest_fails_when_input_folder_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="workbook folder"):
        ingest.ingest_workbooks(spark, *(str(tmp_path / name) for name in "abc"))


class ReferenceSheet:
    """Simple, unoptimized parser for sample workbooks, independent of the library's reader."""

    def __init__(self, archivo, cargado_en, contenido):
        self.name = archivo
        self.loaded = cargado_en
        self.headers = None
        self.rows = []
        if not zipfile.is_zipfile(io.BytesIO(contenido)):
            return
        archive = zipfile.ZipFile(io.BytesIO(contenido))

        def read_elements(part, tag):
            return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

        def get_text(node, tag):
            return "".join(
                t.data for e in node.getElementsByTagName(tag) for t in e.childNodes
            )

        shared_strings = [
            get_text(e, "t")
            for p in archive.namelist()
            if "shared" in p
            for e in read_elements(p, "si")
        ]
        relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        cells_by_row = defaultdict(dict)
        for cell in read_elements(f"xl/{relationships[0].getAttribute('Target')}", "c"):
            column, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            raw = get_text(cell, "v")
            value = (
                shared_strings[int(raw)]
                if cell.getAttribute("t") == "s"
                else raw or get_text(cell, "t")
            )
            if value:
                cells_by_row[int(row_number)][column] = (
                    value if cell.hasAttribute("t") else float(value)
                )
        header_cells = cells_by_row.pop(1, {})
        self.headers = list(header_cells.values())
        for row_number, cells in cells_by_row.items():
            if cells.keys() & header_cells.keys():
                values = {
                    header: cells.get(column)
                    for column, header in reversed(header_cells.items())
                }
                row = {column_name(h): self.typed(h, values.get(h)) for h in HEADERS}
                self.rows.append(
                    row | {"fila": row_number, "day": self.day(row["fecha_emision"])}
                )

    @staticmethod
    def typed(header, value):
        if column_name(header) in schemas.AMOUNT_COLUMNS:
            return value if isinstance(value, float) else None
        return f"{value:.15g}" if isinstance(value, float) else value

    @staticmethod
    def day(text):
        match = re.fullmatch(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text or "")
        try:
            return match and date(*map(int, match.groups()[::-1]))
        except ValueError:
            return None

    @property
    def status(self):
        if self.headers is None:
            return "unreadable"
        if sorted(self.headers) != sorted(HEADERS):
            return "bad_headers"
        return "accepted" if all(row["day"] for row in self.rows) else "bad_dates"


@pytest.fixture(scope="module")
def sheets(sample):
    return [
        ReferenceSheet(**row)
        for row in pq.read_table(f"{sample}/export_workbooks.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def landed(sheets):
    """Return the expected landing rows after applying the sample loads in chronological order."""
    rows_by_month = {}
    for loaded_at in sorted({sheet.loaded for sheet in sheets}):
        load_rows_by_month = defaultdict(list)
        for sheet in sheets:
            if sheet.loaded == loaded_at and sheet.status == "accepted":
                metadata = {
                    "_archivo_origen": sheet.name,
                    "_fecha_carga": loaded_at.isoformat(),
                }
                for row in sheet.rows:
                    load_rows_by_month[row["day"].replace(day=1)].append(row | metadata)
        rows_by_month.update(load_rows_by_month)
    return [
        row | {"periodo": month, "anio": month.year, "mes": month.month}
        for month, rows in rows_by_month.items()
        for row in rows
    ]


def test_sample_rows_and_validation_statuses_match_reference(spark, sample, sheets):
    expected_rows = [
        r | {"archivo": s.name, "cargado_en": s.loaded} for s in sheets for r in s.rows
    ]
    assert_same_rows(
        quality.read_workbooks(spark, sample),
        make_df(spark, expected_rows, schemas.EXPORT_ROWS),
    )
    status_by_file = dict(
        quality.validate_workbooks(spark, sample).select("archivo", "status").collect()
    )
    assert status_by_file == {sheet.name: sheet.status for sheet in sheets}
    assert len(set(status_by_file.values())) == 4


def test_sample_headers_match_reference(spark, sample, sheets):
    load_times_by_header = defaultdict(list)
    for sheet in sheets:
        for header in set(sheet.headers or []):
            load_times_by_header[header].append(sheet.loaded)
    expected = [
        {
            "header": header,
            "column_name": column_name(header),
            "expected": header in HEADERS,
            "known_column": column_name(header) in schemas.EXPORT_COLUMNS,
            "files": len(load_times),
            "first_seen": min(load_times),
            "last_seen": max(load_times),
        }
        for header, load_times in load_times_by_header.items()
    ]
    assert_same_rows(
        quality.normalize_headers(spark, sample), pa.Table.from_pylist(expected)
    )


def test_sample_profiles_match_reference(spark, sample, sheets):
    profile_by_file = {
        row.archivo: tuple(row)[1:]
        for row in quality.profile_workbooks(spark, sample).collect()
    }
    assert len(profile_by_file) == len(sheets)
    for sheet in sheets:
        if sheet.headers is None:
            assert profile_by_file[sheet.name] == (False, *[None] * 10)
            continue
        rows = sheet.rows
        issue_dates = [row["day"] for row in rows if row["day"]]
        totals = [
            (row["tipo_de_documento"], row["total"])
            for row in rows
            if row["total"] is not None
        ]
        invoice_totals = [
            total for doc_type, total in totals if doc_type == "Factura electrónica"
        ]
        outlier_threshold = (
            np.quantile(invoice_totals, [0.25, 0.75]) @ [-3, 4]
            if invoice_totals
            else None
        )
        assert profile_by_file[sheet.name] == (
            True,
            len(rows),
            len(sheet.headers),
            len(rows) - len({row["cufe_cude"] for row in rows}),
            len(rows) - len({(row["prefijo"], row["folio"]) for row in rows}),
            min(issue_dates, default=None),
            max(issue_dates, default=None),
            len(rows) - len(issue_dates),
            pytest.approx(outlier_threshold),
            (
                sum(total > outlier_threshold + 1e-6 for _, total in totals)
                if invoice_totals
                else 0
            ),
            sum(
                total == 0 and doc_type != "Application response"
                for doc_type, total in totals
            ),
        )


def test_sample_batch_and_streaming_ingest_match_reference(spark, sample, landed):
    landing_df = plans.ingest_workbooks(spark, sample)
    assert_same_rows(landing_df, make_df(spark, landed, landing_df.schema))
    stream_summary_df = streaming.stream_ingest_workbooks(spark, sample)
    assert_same_rows(stream_summary_df, summarize_landed_files(landing_df))
    expected_counts = Counter(
        (row["anio"], row["mes"], row["_archivo_origen"]) for row in landed
    )
    assert {
        tuple(row)[:3]: row.row_count for row in stream_summary_df.collect()
    } == expected_counts
