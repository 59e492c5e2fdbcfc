"""Test data builders. All names, tax IDs and amounts are synthetic."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre import dataset, schemas
from cuadre.models import silver
from cuadre.sources import lookups
from cuadre.vocabulary import PERSON_TYPES

SALT = dataset.SAMPLE_SALT

KINDS = {
    "sale": ("Emitido", "Factura electrónica"),
    "sale credit": ("Emitido", "Nota de crédito electrónica"),
    "contractor": ("Emitido", "Documento soporte con no obligados"),
    "payslip": ("Emitido", "Nomina Individual"),
    "purchase": ("Recibido", "Factura electrónica"),
    "purchase credit": ("Recibido", "Nota de crédito electrónica"),
    "event": ("Recibido", "Application response"),
    "unknown": ("Emitido", "Nota de débito electrónica"),
}


def pseudonymize(value: str | None) -> str:
    return hashlib.sha256(
        f"{SALT}|{'nan' if value is None else value}".encode()
    ).hexdigest()[:16]


def load_time(load: int) -> datetime:
    return datetime(2026, 9, 1, 6, tzinfo=timezone.utc) + timedelta(days=load)


def make_document(
    cufe: str | None,
    kind: str = "sale",
    day: str = "2026-01-15",
    nit: str | None = "801",
    name: str | None = "Alfa SAS",
    total: float | None = 119.0,
    iva: float | None = 19.0,
    load: int = 1,
    **overrides: object,
) -> dict:
    """Build a row with all bronze columns. ``nit`` and ``name`` identify the counterparty."""
    direction, document_type = KINDS[kind]
    issue_date = date.fromisoformat(day)
    counterparty_role, company_role = (
        ("receptor", "emisor") if direction == "Emitido" else ("emisor", "receptor")
    )
    return {
        **dict.fromkeys(schemas.BRONZE.names),
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0),
        "cufe_cude": cufe,
        "grupo": direction,
        "tipo_de_documento": document_type,
        "fecha_emision": f"{issue_date:%d-%m-%Y}",
        "periodo": issue_date.replace(day=1),
        f"nit_{counterparty_role}": nit,
        f"nombre_{counterparty_role}": name,
        f"nit_{company_role}": "900",
        f"nombre_{company_role}": "Empresa Demo",
        "total": total,
        "iva": iva,
        "_archivo_origen": f"lote{load}.xlsx",
        "_fecha_carga": load_time(load).isoformat(),
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return make_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def classified(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Return the latest version of each bronze document, classified with the default rules."""
    documents_df = silver.build_silver_documents(make_df(spark, rows))
    return silver.build_silver_classified(
        documents_df, lookups.default_lookups(spark).rules
    )


def write_dataset(dataset_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset. Omitted lookups use the defaults; other omitted tables are empty."""
    for name, rows in lookups.DEFAULT_ROWS.items():
        columns = lookups.SCHEMAS[name].names
        tables.setdefault(name, [dict(zip(columns, row, strict=True)) for row in rows])
    for name, schema in dataset.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_xlsx_package(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an .xlsx file from raw sheet XML. The first tab is stored in ``sheet2.xml``."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for i, (kind, target) in enumerate(targets)
        )
        return f"<Relationships>{entries}</Relationships>"

    def render_part(root: str, content: str) -> str:
        return f'<{root} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</{root}>'

    sheets_xml = '<sheet name="Documentos" r:id="r1"/><sheet name="Notas" r:id="r0"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": render_part("workbook", f"<sheets>{sheets_xml}</sheets>"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_part("worksheet", "<sheetData/>"),
        "xl/worksheets/sheet2.xml": render_part(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
        "xl/sharedStrings.xml": render_part("sst", shared_strings_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_sheet_xml(
    rows: Iterable[dict], headers: Sequence[str] = tuple(schemas.EXPORT_HEADERS)
) -> str:
    """Render the headers and export rows as sheet XML. Unknown headers get empty cells."""

    def render_cell(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    header_to_column = dict(
        zip(schemas.EXPORT_HEADERS, schemas.EXPORT_COLUMNS, strict=True)
    )
    sheet_rows = [
        headers,
        *(
            [row.get(header_to_column.get(header)) for header in headers]
            for row in rows
        ),
    ]
    return "".join(
        f"<row>{''.join(map(render_cell, values))}</row>" for values in sheet_rows
    )


def make_workbook(
    rows: Iterable[dict], headers: Sequence[str] = tuple(schemas.EXPORT_HEADERS)
) -> bytes:
    return make_xlsx_package(make_sheet_xml(rows, headers))


def make_delivery(name: str, content: bytes, load: int = 1) -> dict:
    return {"archivo": name, "cargado_en": load_time(load), "contenido": content}


def write_drop_file(drop_dir: Path, name: str, content: bytes, load: int = 1) -> None:
    """Write a file to the given load's partition of the drop directory."""
    path = drop_dir / f"carga={load_time(load):%Y%m%dT%H%M%SZ}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def make_edge_case_rows(
    rng: random.Random, count: int, loads: range, days: Sequence[date]
) -> list[dict]:
    """Generate rows with low-cardinality values to force frequent ties and key collisions."""
    tax_ids = ["444"] * 8 + [
        None,
        "",
        "0801",
        "801",
        "801 ",
        "802",
        "803",
        "804",
        "805",
        "é",
        "Z",
        "😀",
    ]
    names = [
        None,
        "",
        "...",
        "Ñandú SAS",
        "NANDU S.A.S.",
        "Ñandú SAS",
        "ﬁno",
        "FINO",
        "😀",
    ]
    amounts = [
        None,
        0.0,
        -119.0,
        119.0,
        119.0,
        119.0,
        0.1,
        1e-10,
        500019.0,
        10000019.0,
        9.87654321e14,
    ]
    rows_by_key = {}
    while len(rows_by_key) < count:
        day = rng.choice(days)
        received_at = datetime(day.year, day.month, day.day) + timedelta(
            hours=rng.randrange(-24, 120, 12)
        )
        row = make_document(
            f"id{rng.randrange(600):03}",
            rng.choice([*KINDS, "sale", "sale", "purchase"]),
            day.isoformat(),
            nit=rng.choice(tax_ids) if rng.random() < 0.8 else str(rng.randrange(40)),
            name=rng.choice(names),
            total=rng.choice(amounts),
            iva=rng.choice([None, 0.0, 19.0, 19.0, 19.0, -19.0, 0.595]),
            load=rng.choice(loads),
            _archivo_origen=rng.choice(["a.xlsx", "B.xlsx"]),
            folio=rng.choice(
                [None, "7a", "7\n", "007", "9" * 18, "9" * 19, str(rng.randrange(60))]
            ),
            prefijo=rng.choice([None, "FE", " "]),
            forma_de_pago=rng.choice([None, "1", "2", "2", "02"]),
            estado=rng.choice([None, "Aprobado", "Rechazado"]),
            inc=rng.choice([None, 0.0, 8.5]),
            rete_iva=rng.choice([None, 2.85]),
            fecha_recepcion=rng.choice(
                [received_at.isoformat()] * 6 + [None, "2026-02-30T08:00:00"]
            ),
        )
        if rng.random() < 0.1:
            row[
                rng.choice(["grupo", "tipo_de_documento", "nit_emisor", "nit_receptor"])
            ] = None
        rows_by_key[row["cufe_cude"], row["_fecha_carga"], row["_archivo_origen"]] = row
    versions = list(rows_by_key.values())
    return versions + rng.choices(versions, k=count // 10)


def with_pseudonyms(row: dict) -> dict:
    if row["tipo_de_documento"] not in PERSON_TYPES:
        return row
    return row | {
        column: pseudonymize(row[column])
        for column in ("nit_receptor", "nombre_receptor")
    }


def write_edge_case_dataset(dataset_dir: Path, seed: int = 5) -> str:
    """Write a skewed dataset with missing months, where a third of bronze duplicates one row."""
    rng = random.Random(seed)
    start_dates = [
        date(2024, 2, 26),
        date(2024, 12, 28),
        date(2025, 2, 25),
        date(2025, 7, 3),
    ]
    days = [
        start + timedelta(days=offset)
        for start in start_dates
        for offset in (0, 1, 3, 4, 8)
    ]
    bronze = [
        with_pseudonyms(row) for row in make_edge_case_rows(rng, 900, range(1, 5), days)
    ]
    landing = make_edge_case_rows(
        rng, 150, range(3, 7), [*days[12:17], date(2025, 11, 30)]
    )

    exports = [
        row
        | {
            "archivo": f"f{i % 9}.xlsx",
            "fila": i + 2,
            "cargado_en": load_time(i % 9 // 2),
        }
        for i, row in enumerate(make_edge_case_rows(rng, 60, range(1), days))
    ]
    for row, invalid_date in zip(
        exports, [None, "31-02-2025", "1-1-2025 "], strict=False
    ):
        row.update(fecha_emision=invalid_date, cufe_cude=None)
    return write_dataset(
        dataset_dir,
        bronze_rows=bronze + bronze[:1] * 500,
        landing_rows=landing,
        export_rows=exports,
    )
