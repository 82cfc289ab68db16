"""Builders for the small PDF and XLSX files used in decoding tests."""

import io
import zipfile
import zlib
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from tests.helpers import HEADER, TITLE


def draw_text(x, y, text):
    escaped = b"".join(
        b"\\%03o" % byte if byte > 127 else b"\\" * (byte in b"()\\") + bytes([byte])
        for byte in text.encode("cp1252")
    )
    return b"BT /F1 6 Tf %g %g Td (%b) Tj ET\n" % (x, y, escaped)


def draw_ruled_table(table, left=20, top=800):
    """Return PDF drawing operations for rows of cell text, deliberately out of reading order."""
    operations = []
    for row_no, cells in enumerate(table):
        for col_no, cell in enumerate(cells):
            x, y = left + 60.1 * col_no, top - 20.1 * (row_no + 1)
            operations.append(b"%g %g 60.1 20.1 re S\n" % (x, y))
            operations += [
                draw_text(x + 2, y + 13 - 6 * line_no, line)
                for line_no, line in enumerate(cell.splitlines())
            ]
    return b"".join(reversed(operations))


def pdf(*pages, compress=False):
    """Build a PDF whose objects are numbered in reverse page order."""
    kids = b" ".join(
        b"%d 0 R" % (1 + 2 * number) for number in range(len(pages), 0, -1)
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%b] >>" % kids,
    ]
    for page in reversed(pages):
        data, stream_filter = (
            (zlib.compress(page), b"/Filter /FlateDecode") if compress else (page, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %b >>\nstream\n%b\nendstream"
            % (len(data), stream_filter, data)
        )
    body = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for number, content in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%b\nendobj\n" % (number, content)
    return (
        body
        + xref
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(body)
    )


def workbook(sheets):
    """Build an XLSX from {name: {address: value}}. Text is stored as shared strings; bytes are raw cell markup."""
    shared_strings = []
    parts = {}
    relationships = []
    sheet_entries = []
    for position, (name, cells) in enumerate(sheets.items()):
        cells_by_row = {}
        for address, value in cells.items():
            if isinstance(value, str):
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
                markup = f't="s"><v>{len(shared_strings) - 1}</v>'
            else:
                markup = (
                    value.decode() if isinstance(value, bytes) else f"><v>{value}</v>"
                )
            cells_by_row.setdefault(address.lstrip(ascii_uppercase), []).append(
                f'<c r="{address}" {markup}</c>'
            )
        target = f"worksheets/sheet{len(sheets) - position}.xml"
        body = "".join(
            f'<row r="{row}">{"".join(row_cells)}</row>'
            for row, row_cells in cells_by_row.items()
        )
        parts[target] = (
            f'<worksheet xmlns="urn:sheets"><sheetData>{body}</sheetData></worksheet>'
        )
        relationships.append(
            f'<Relationship Id="r{position}" Type="x/worksheet" Target="{target}"/>'
        )
        sheet_entries.append(
            f'<sheet name={quoteattr(name)} sheetId="9" r:id="r{position}"/>'
        )
    relationships.append(
        '<Relationship Id="strings" Type="x/sharedStrings" Target="/xl/strings.xml"/>'
    )
    parts["strings.xml"] = f"<sst>{''.join(shared_strings)}</sst>"
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns:r="urn:links"><sheets>{"".join(sheet_entries)}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()


# Page content of a synthetic report that passes both circuit breakers.
REPORT_CONTENT = draw_text(20, 820, TITLE) + draw_ruled_table(
    [HEADER, ["", "Soja", "-", "1.000"], ["TOTAL GERAL", "", "", "1.000"]]
)
