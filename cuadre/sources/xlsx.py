"""Minimal .xlsx parser that reads cell values from the first sheet of an exported workbook."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

CellValue = str | int | float

# Exceptions the standard library raises for a file that is truncated, corrupt or not a workbook.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
    OSError,
)

# The .xlsx row limit, which bounds the work a task does for a single file.
MAX_ROWS = 1_048_576

# Characters that are invalid in XML are escaped as ``_xHHHH_``; surrogates never are.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, CellValue]]]:
    """Stream the first sheet as pairs of row number and non-empty cells keyed by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive)
        shared_strings = []
        if strings_part:
            shared_strings = [
                _parse_rich_text(item, ns)
                for item, ns in _iter_elements(archive, strings_part, "si")
            ]
        row_number = 0
        for count, (row, ns) in enumerate(
            _iter_elements(archive, sheet_part, "row"), start=1
        ):
            row_number = int(row.get("r", row_number + 1))
            if count > MAX_ROWS or not 1 <= row_number <= MAX_ROWS:
                raise ValueError("A row lies outside the sheet")
            cells, column = {}, 0
            for cell in row.findall(f"{ns}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                value = _parse_cell_value(cell, ns, shared_strings)
                if value is not None and value != "":
                    cells[column] = value
            yield row_number, cells


def as_text(value: CellValue | None) -> str | None:
    """Convert a cell value to a string, with numbers in plain notation (``1``, not ``1.0``)."""
    if value is None or isinstance(value, str):
        return value
    return format(Decimal(repr(value)), "f").removesuffix(".0")


def as_amount(value: CellValue | None) -> float | None:
    """Convert a cell value to a float, returning None for text or empty cells."""
    return None if value is None or isinstance(value, str) else float(value)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    targets = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the paths of the first sheet (not always ``sheet1.xml``) and the shared strings."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook)
    first_sheet = ElementTree.fromstring(archive.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (
        value for key, value in first_sheet.attrib.items() if key.endswith("}id")
    )
    return rels[rel_id], rels.get("sharedStrings")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each ``tag`` element with its namespace, clearing it after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number


def _parse_rich_text(item: ElementTree.Element, ns: str) -> str:
    text = "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell_value(
    cell: ElementTree.Element, ns: str, shared_strings: list[str]
) -> CellValue | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline = cell.find(f"{ns}is")
        return None if inline is None else _parse_rich_text(inline, ns)
    raw = cell.findtext(f"{ns}v")
    if not raw or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw)]
    if cell_type == "n":
        number = float(raw)
        if not math.isfinite(number):
            return None
        return int(raw) if raw.isdigit() else number
    if cell_type == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return raw
