"""Read the stored cell values of an XLSX workbook."""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Cell values keyed by row and then column index, both 0-based. Empty cells are omitted.
Cells = dict[int, dict[int, str | float]]

# Maximum sheet dimensions in the XLSX format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    EOFError,
    RuntimeError,
    OSError,
)


def read_sheets(content: bytes) -> list[tuple[str, Cells]]:
    """Return each sheet's name and cells, in workbook order. Raise ValueError for an invalid or truncated workbook."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_iter_sheets(archive))
    except _CORRUPT_FILE_ERRORS as error:
        raise ValueError("not a readable workbook") from error


def _iter_sheets(archive: zipfile.ZipFile) -> Iterator[tuple[str, Cells]]:
    def read_part(target: str) -> Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/"))
        )

    relationships = [rel.attrib for rel in read_part("_rels/workbook.xml.rels")]
    targets = {rel["Id"]: rel["Target"] for rel in relationships}
    string_tables = [
        read_part(rel["Target"])
        for rel in relationships
        if rel["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_text(item)
        for table in string_tables
        for item in table.iterfind("{*}si")
    ]
    for sheet in read_part("workbook.xml").iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield attributes["name"], _parse_cells(
            read_part(targets[attributes["id"]]), shared_strings
        )


def _extract_text(item: Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )


def _parse_cells(sheet: Element, shared_strings: list[str]) -> Cells:
    cells: Cells = {}
    row_no = -1
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        # A row or cell without an explicit reference directly follows the previous one.
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.iterfind("{*}c"):
            col_no = _column_index(cell.get("r")) if "r" in cell.attrib else col_no + 1
            if not (0 <= row_no < _MAX_ROWS and 0 <= col_no < _MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            value = _parse_cell_value(cell, shared_strings)
            if value != "":
                cells.setdefault(row_no, {})[col_no] = value
    return cells


def _column_index(cell_ref: str) -> int:
    letters = cell_ref.rstrip("0123456789")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**position
            for position, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | float:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and math.isfinite(float(raw_value)):
        return float(raw_value)
    return raw_value
