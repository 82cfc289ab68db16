"""Parse machine-generated PDF reports that use rectangles for table cells and one positioned string per text line.

Reports with any other structure need a full PDF library; `port_reports.decode_reports` accepts any function
that returns pages in the same schema.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from itertools import groupby
from typing import NamedTuple

PAGES_SCHEMA = "array<struct<text: string, tables: array<array<array<string>>>>>"

# Edges within this distance, in points, are treated as the same edge.
_COORDINATE_TOLERANCE = 0.01

_NUMBER = rb"(?<![\d.+-])([+-]?[\d.]+)\s+"
_DRAWING_OPERATORS = re.compile(
    _NUMBER * 2 + rb"Td\s*\(((?:\\.|[^\\])*?)\)\s*Tj|" + _NUMBER * 4 + rb"re\b",
    re.DOTALL,
)
# Operators that show or position text, or draw a form XObject, in ways this parser does not support.
_UNSUPPORTED_OPERATORS = re.compile(rb"""T[jJmD*]|\b(?:cm|Do)\b|['"]""")
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


class _TextLine(NamedTuple):
    y: float
    x: float
    text: str


class _Cell(NamedTuple):
    left: float
    right: float
    bottom: float
    top: float


def read_pages(content: bytes) -> list[dict]:
    """Return each page's `text` and `tables` (rows of cell text) in reading order. Raises ValueError if unreadable."""
    if not (content.startswith(b"%PDF-") and content.rstrip().endswith(b"%%EOF")):
        raise ValueError("not a complete PDF")
    try:
        return [_parse_page(stream) for stream in _extract_page_streams(content)]
    except (KeyError, zlib.error) as error:
        raise ValueError("damaged PDF") from error


def _find_required(pattern: bytes, data: bytes) -> bytes:
    match = re.search(pattern, data, re.DOTALL)
    if match is None:
        raise ValueError(f"PDF lacks {pattern!r}")
    return match[1]


def _extract_page_streams(content: bytes) -> list[bytes]:
    xref = content[int(_find_required(rb"startxref\s+(\d+)\s+%%EOF\s*\Z", content)) :]
    offsets, entry_number = {}, 0
    for first_field, _, entry_type in re.findall(
        rb"(\d+) (\d+)(?: ([nf]))?", _find_required(rb"\Axref(.*?)trailer", xref)
    ):
        if entry_type == b"n":
            offsets[entry_number] = int(first_field)
        entry_number = entry_number + 1 if entry_type else int(first_field)

    def match_object(object_number: bytes) -> re.Match:
        pattern = re.compile(
            rb"(\d+)\s+\d+\s+obj(.*?)(?:stream\r?\n|endobj)", re.DOTALL
        )
        match = pattern.match(content, offsets[int(object_number)])
        if match is None or int(match[1]) != int(object_number):
            raise ValueError("PDF index is out of step")
        return match

    def resolve_reference(key: bytes, entries: bytes) -> re.Match:
        return match_object(
            _find_required(rb"/%b\s*\[?\s*(\d+)\s+\d+\s+R" % key, entries)
        )

    def read_content_stream(page: bytes) -> bytes:
        if b"/Contents" not in page:
            return b""
        contents_match = resolve_reference(b"Contents", page)
        entries = contents_match[2]
        indirect_length = re.search(rb"/Length\s+\d+\s+\d+\s+R", entries)
        length = int(
            resolve_reference(b"Length", entries)[2]
            if indirect_length
            else _find_required(rb"/Length\s+(\d+)", entries)
        )
        data = content[contents_match.end() : contents_match.end() + length]
        filters = re.findall(rb"/(\w+Decode)\b", entries)
        if filters not in ([], [b"FlateDecode"]):
            raise ValueError("unsupported PDF filter")
        return zlib.decompress(data) if filters else data

    page_tree = resolve_reference(b"Pages", resolve_reference(b"Root", xref)[2])[2]
    pages = [
        match_object(kid)[2]
        for kid in re.findall(
            rb"(\d+)\s+\d+\s+R", _find_required(rb"/Kids\s*\[(.*?)\]", page_tree)
        )
    ]
    if any(b"/Kids" in page for page in pages):
        raise ValueError("nested PDF page tree")
    return [read_content_stream(page) for page in pages]


def _unescape(match: re.Match) -> bytes:
    octal, escaped_char = match.groups()
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _ESCAPE_SEQUENCES.get(escaped_char, escaped_char)
    )


def _parse_page(stream: bytes) -> dict:
    lines, cells = [], set()

    def consume_operator(match: re.Match) -> bytes:
        x, y, text, *rectangle = match.groups()
        if x:
            lines.append(
                _TextLine(
                    float(y),
                    float(x),
                    _ESCAPE_PATTERN.sub(_unescape, text).decode("cp1252", "replace"),
                )
            )
        else:
            x, y, width, height = map(float, rectangle)
            cells.add(
                _Cell(
                    *sorted((x, round(x + width, 4))),
                    *sorted((y, round(y + height, 4))),
                )
            )
        return b" "

    unparsed = _DRAWING_OPERATORS.sub(consume_operator, stream)
    # Require one text object (BT) per line: a second position in the same object would be relative to the first.
    if _UNSUPPORTED_OPERATORS.search(unparsed) or unparsed.count(b"BT") < len(lines):
        raise ValueError("PDF text of another make-up")
    lines.sort(key=lambda line: (-line.y, line.x))
    lines_by_y = lines[::-1]

    def get_cell_text(cell: _Cell) -> str:
        row_lines = lines_by_y[
            bisect_left(lines_by_y, cell.bottom, key=_y_position) : bisect_left(
                lines_by_y, cell.top, key=_y_position
            )
        ]
        return "\n".join(
            line.text
            for line in reversed(row_lines)
            if cell.left <= line.x < cell.right
        )

    return {
        "text": "\n".join(
            " ".join(line.text for line in row_lines)
            for _, row_lines in groupby(lines, _y_position)
        ),
        "tables": [
            [
                [get_cell_text(cell) for cell in row]
                for _, row in groupby(table, lambda cell: cell.top)
            ]
            for table in _group_adjacent_cells(cells)
        ],
    }


def _y_position(line: _TextLine) -> float:
    return line.y


def _group_adjacent_cells(cells: set[_Cell]) -> list[list[_Cell]]:
    """Group adjacent cells using union-find. Groups and their cells are ordered top to bottom, then left to right."""
    parent: dict[_Cell, _Cell] = {}

    def find_root(cell: _Cell) -> _Cell:
        while parent[cell] != cell:
            parent[cell] = parent[parent[cell]]
            cell = parent[cell]
        return cell

    active_cells: list[_Cell] = []
    for cell in sorted(cells, key=lambda cell: (-cell.top, cell.left)):
        parent[cell] = cell
        active_cells = [
            other
            for other in active_cells
            if other.bottom <= cell.top + _COORDINATE_TOLERANCE
        ]
        for other in active_cells:
            if (
                other.left <= cell.right + _COORDINATE_TOLERANCE
                and cell.left <= other.right + _COORDINATE_TOLERANCE
            ):
                parent[find_root(cell)] = find_root(other)
        active_cells.append(cell)

    groups: dict[_Cell, list[_Cell]] = {}
    for cell in parent:
        groups.setdefault(find_root(cell), []).append(cell)
    return list(groups.values())
