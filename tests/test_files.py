"""Test that raw files round-trip exactly. All corrupt files here are synthetic."""

import contextlib
import hashlib
import io
import json
import os
import random
import re
import zipfile
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.documents import REPORT_CONTENT, pdf, draw_ruled_table, draw_text, workbook
from tests.helpers import (
    FEB,
    JAN,
    LATE,
    OUT,
    crosswalk,
    doc,
    documents,
    rows,
    run_sql,
    table,
    values,
)
from tradelake.plans.queries import silver_crop_from_workbooks, silver_port_from_pdfs
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import PORT
from tradelake.sources import files, port_reports, queries, workbooks
from tradelake.sources.downloads import scan_binary_documents
from tradelake.sources.inputs import RawDocuments
from tradelake.sources.pdf import read_pages
from tradelake.sources.xlsx import read_sheets

TABLE = [
    ["GRUPO", "Soja em\nGrãos", ""],
    ["Veículos (leves) \\ –", "1 2 3 4 re S", ") Tj endstream"],
]


def downloads(spark, contents):
    return table(
        spark,
        "binary_files",
        *(dict(path=path, content=content) for path, content in contents.items()),
    )


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_tables_are_extracted_in_reading_order(compress):
    page = (
        draw_ruled_table([["low"]], top=300)
        + draw_ruled_table([["right"]], left=400)
        + draw_ruled_table(TABLE)
    )
    cover_page, table_page = read_pages(
        pdf(draw_text(9, 5, "b") + draw_text(9, 50, "a"), page, compress=compress)
    )
    assert cover_page == {"text": "a\nb", "tables": []}
    assert table_page["tables"] == [TABLE, [["right"]], [["low"]]]


@pytest.mark.parametrize(
    ("read", "intact"),
    [
        (read_pages, pdf(REPORT_CONTENT)),
        (read_pages, pdf(REPORT_CONTENT, compress=True)),
        (read_sheets, workbook({"A": {"A2": "x"}})),
    ],
    ids=["plain pdf", "flate pdf", "workbook"],
)
def test_corrupt_input_only_raises_value_error(read, intact):
    rng = random.Random(6)
    for _ in range(2000):
        start = rng.randrange(len(intact))
        with contextlib.suppress(ValueError):
            read(
                intact[:start]
                + rng.randbytes(2)
                + intact[start + rng.choice([0, 2, 2, 40]) :]
            )


def test_unreadable_pdf_yields_one_row_without_failing_job(spark, lake):
    valid_pdf = pdf(b"", draw_ruled_table(TABLE))
    corrupt_files = {
        "cut.pdf": valid_pdf[:-20],
        "empty.pdf": b"",
        "html.pdf": b"<html>",
        "null.pdf": None,
    }
    files_df = downloads(
        spark,
        {"z.pdf": valid_pdf, "blank.pdf": pdf(b""), "other.PDF": valid_pdf}
        | corrupt_files,
    )
    assert rows(port_reports.store_decoded_reports(files_df, lake)) == [
        *((path, None, None, None, None, False) for path in corrupt_files),
        *(("z.pdf", 2, 1, row_no, cells, True) for row_no, cells in enumerate(TABLE)),
    ]
    pages = spark.read.parquet(lake.path("bronze/report_pages"))
    assert rows(pages, "path", "page_no") == [
        ("blank.pdf", 1),
        ("z.pdf", 1),
        ("z.pdf", 2),
    ]


def test_workbook_conversion_returns_cells_and_writes_bronze_json(spark, lake):
    cells = {
        "B1": "Var.",
        "C1": "Var.",
        "D1": 2025,
        "A2": " MT ",
        "B2": b"><f>1+1</f><v>2.5</v>",
        "C2": b't="inlineStr"><is><r><t>Gr</t></r><r><t>\xc3\xa3os</t></r></is>',
        "A3": b">",
        "D4": b't="e"><v>#REF!</v>',
    }
    valid_xlsx = workbook({"Capa": {}, "Soja": cells})
    files_df = downloads(
        spark,
        {
            "a/x.xlsx": valid_xlsx,
            "cut.xlsx": valid_xlsx[:99],
            "bare.xlsx": workbook({"Capa": {"A1": "Only"}}),
        },
    )
    assert rows(workbooks.store_converted_workbooks(files_df, lake)) == [
        ("a/x.xlsx", 2, 1, 0, "Soja", "Unnamed: 0", " MT ", None, True),
        ("a/x.xlsx", 2, 1, 1, "Soja", "Var.", None, 2.5, True),
        ("a/x.xlsx", 2, 1, 2, "Soja", "Var.", "Grãos", None, True),
        ("a/x.xlsx", 2, 3, 3, "Soja", "2025", "#REF!", None, True),
        ("cut.xlsx", *[None] * 7, False),
    ]
    (document,) = (
        json.loads(path.read_text("utf-8"))
        for path in Path(lake.path("bronze/workbooks")).iterdir()
    )
    assert document["source_url"] == "a/x.xlsx"
    assert list(document["sheets"].items()) == [
        ("Capa", []),
        (
            "Soja",
            [
                {"Unnamed: 0": " MT ", "Var.": 2.5, "Var..1": "Grãos", "2025": None},
                {"Unnamed: 0": None, "Var.": None, "Var..1": None, "2025": "#REF!"},
            ],
        ),
    ]


def test_downloads_are_loaded_into_silver(spark, tmp_path):
    survey = workbook({"Soja": {"A2": "Estimativa", "A3": "MT", "I3": "1.200,5"}})
    contents = {
        "p/r_2025_jan_id_1.pdf": pdf(REPORT_CONTENT),
        "q/r_2025_jan_id_2.pdf": b"",
        "c/s_2025_fev.xlsx": survey,
    }
    downloads(spark, contents).write.parquet(str(tmp_path / "binary_files.parquet"))
    table(spark, "port_sites", dict(folder="p", port_id=1)).write.parquet(
        str(tmp_path / "port_sites.parquet")
    )
    tonnages, production = (
        job(spark, str(tmp_path))
        for job in (silver_port_from_pdfs, silver_crop_from_workbooks)
    )
    assert rows(tonnages, "period", "commodity", "direction", "tonnes") == [
        (JAN, "Soja", OUT, 1000.0)
    ]
    assert rows(production, "period", "crop", "state", "production_kt") == [
        (FEB, "Soja em Grãos", "MT", 1200.5)
    ]


@pytest.mark.parametrize(
    ("query", "suffix", "end_mark"),
    [
        (queries.decode_port_pdfs, ".pdf", b"%%EOF"),
        (queries.convert_crop_workbooks, ".xlsx", b"PK\x05\x06"),
    ],
)
def test_unreadable_files_match_incomplete_downloads(
    spark, folder, query, suffix, end_mark
):
    source_files = [
        file
        for file in run_sql(folder, "FROM binary_files").to_pylist()
        if file["path"].endswith(suffix)
    ]
    incomplete_paths = [
        file["path"]
        for file in source_files
        if end_mark not in (file["content"] or b"")[-22:]
    ]
    assert values(query(spark, folder).filter("NOT readable"), "path") == sorted(
        incomplete_paths
    )


def test_json_files_round_trip_byte_for_byte(spark, tmp_path):
    bodies = {
        -1: '{\r\n "é": null,\n "Z": {"x": 1}, "Z": 2\n}\n',
        2: '{"a": NaN}',
        3: "{",
        4: "",
        5: None,
    }
    responses = documents(
        spark, *(doc(doc_id, body) for doc_id, body in bodies.items())
    )
    export_dir = str(tmp_path / "an export")
    assert (
        files.write_json_files(
            responses.withColumn("source", F.explode(F.lit(["fx", "crop"]))), export_dir
        )
        == 6
    )
    scanned = files.read_json_files(spark, export_dir)
    for row in scanned.collect():
        assert (row.period, row.body, row.size_bytes) == (
            JAN,
            bodies[row.doc_id],
            len(bodies[row.doc_id].encode()),
        )
    assert rows(scanned.filter("readable"), "source", "doc_id", "top_keys") == [
        ("crop", -1, ["Z", "é"]),
        ("crop", 2, ["a"]),
        ("fx", -1, ["Z", "é"]),
    ]


def test_crosswalk_round_trips_through_csv(spark, tmp_path):
    crosswalk_df = crosswalk(
        spark,
        (' Soja, "a" \\ granel ', "Soja"),
        ("a\nb", None),
        (None, ""),
        ("", "Milho"),
        ("#1", "Trigo"),
    )
    files.write_crosswalk(crosswalk_df, str(tmp_path / "map"))
    assert rows(files.read_crosswalk(spark, str(tmp_path / "map"))) == rows(
        crosswalk_df
    )


def test_blank_crop_in_hand_edited_crosswalk_is_read_as_null(spark, tmp_path):
    (tmp_path / "map.csv").write_text(
        "commodity,crop\r\nFeijão,Feijão\r\nSal,\r\n", "utf-8"
    )
    assert rows(files.read_crosswalk(spark, str(tmp_path / "map.csv"))) == [
        ("Feijão", "Feijão"),
        ("Sal", None),
    ]


def test_latest_report_is_selected_even_if_corrupt(spark):
    files_df = table(
        spark,
        "binary_files",
        dict(path="a/r_2025_jan_id_99.pdf", content=b"old"),
        dict(path="a/r_2025_jan_id_10.pdf", content=b"tie", modified_at=LATE),
        dict(path="a/r_2025_jan_id_9.pdf.pdf", modified_at=LATE),
        dict(path="a/r_2025_jan_id_x.PDF", modified_at=LATE),
        dict(path="b_2025_jan_id_1/r.pdf"),
    )
    assert rows(files.get_latest_reports(files_df)) == [
        ("a", JAN, "a/r_2025_jan_id_9.pdf.pdf", "9.pdf", None, 3)
    ]


@pytest.mark.parametrize(
    "drawing",
    [
        b"BT /F1 6 Tf 22 790 Td [(So) -20 (ja)] TJ ET",
        b"BT /F1 6 Tf 22 790 Td <536f6a61> Tj ET",
        b"BT /F1 6 Tf 1 0 0 1 22 790 Tm (Soja) Tj ET",
        b"BT /F1 6 Tf 22 790 Td (So) Tj 0 -6 Td (ja) Tj ET",
    ],
)
def test_unsupported_pdf_text_operators_raise_instead_of_dropping_text(drawing):
    with pytest.raises(ValueError, match="make-up"):
        read_pages(pdf(draw_ruled_table([["", ""]]) + drawing))


def test_out_of_range_cell_fails_only_its_own_workbook(spark):
    sheets = {"far.xlsx": {"A9999999999": 1}, "wide.xlsx": {"A2": "MT", "XFD3": 1}}
    converted = workbooks.convert_workbooks(
        downloads(spark, {path: workbook({"S": sheets[path]}) for path in sheets})
    )
    (_, out_of_range_body), (_, wide_body) = rows(converted, "path", "body")
    assert out_of_range_body is None
    assert json.loads(wide_body)["sheets"]["S"][0] == {
        "Unnamed: 0": "MT",
        "Unnamed: 16383": None,
    }


def test_value_overflow_fails_only_its_own_file(spark):
    decoded = files.decode_files(
        downloads(spark, {"large": b"9" * 30, "small": b"9"}), int, "int"
    )
    assert rows(decoded, "path", "decoded") == [("large", None), ("small", 9)]


def test_folders_with_same_basename_map_to_different_ports(spark):
    paths = [
        f"{coast}/reports/report_2025_jan_id_1.pdf" for coast in ("north", "south")
    ]
    decoded = port_reports.decode_reports(
        downloads(spark, dict.fromkeys(paths, pdf(REPORT_CONTENT)))
    )
    assert len(set(values(port_reports.to_report_tables(decoded)[0], "port_id"))) == 2

    sites = table(spark, "port_sites", dict(folder="south/reports", port_id=4))
    reports, grid = port_reports.to_report_tables(decoded, sites)
    verdicts = validate_source(RawDocuments({"port": reports}, grid), PORT).verdicts()
    assert rows(verdicts, "port_id", "verdict", "published") == [
        (None, "unknown_port", False),
        (4, "passed", True),
    ]


def test_decoded_report_cells_match_source_pdf_strings(spark, folder):
    decoded = (
        queries.decode_port_pdfs(spark, folder).filter("readable").toArrow().to_pylist()
    )
    contents = dict(
        zip(
            *run_sql(folder, "SELECT path, content FROM binary_files")
            .to_pydict()
            .values()
        )
    )
    for path in {row["path"] for row in decoded}:
        streams = re.findall(rb"(?s)stream\r?\n(.*?)endstream", contents[path])
        page_content = b"".join(
            zlib.decompressobj().decompress(stream) if stream[:1] == b"x" else stream
            for stream in streams
        )
        cells = [
            cell for row in decoded if row["path"] == path for cell in row["cells"]
        ]
        number_counts = Counter(
            number.decode()
            for number in re.findall(rb"\(([0-9]+[.,][0-9.,]+)\) Tj", page_content)
        )
        assert len(cells) == len(re.findall(rb" re\s+S", page_content))
        assert number_counts <= Counter(
            line for cell in cells for line in cell.split("\n")
        )
    assert decoded


def test_decoded_workbook_cells_match_source_xml_numbers(spark, folder):
    cells = queries.convert_crop_workbooks(spark, folder).filter(
        "number_value IS NOT NULL"
    )
    contents = dict(
        zip(
            *run_sql(folder, "SELECT path, content FROM binary_files")
            .to_pydict()
            .values()
        )
    )
    decoded = cells.groupBy("path").agg(F.collect_list("number_value")).collect()
    for path, numbers in decoded:
        with zipfile.ZipFile(io.BytesIO(contents[path])) as archive:
            sheet_xml = "".join(
                archive.read(name).decode()
                for name in archive.namelist()
                if "worksheets/" in name
            )
        raw_values = re.findall(
            r'<c r="[A-Z]+(?!1")[0-9]+"(?: t="n")?><v>([^<]+)</v>', sheet_xml
        )
        assert sorted(numbers) == sorted(map(float, raw_values))
    assert decoded


def test_scan_finds_reports_and_workbooks_with_unusual_paths(spark, tmp_path):
    expected_paths = [
        "a.pdf",
        "_new/.b.xlsx",
        "deep/er/c d:1 %20 ção [x].pdf",
        "folder.pdf/e.pdf",
    ]
    for path in [*expected_paths, "F.PDF", "g.pdf.tmp"]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode())
        os.utime(tmp_path / path, (86_400, 86_400))
    scanned = scan_binary_documents(spark, str(tmp_path))
    expected = [
        (path, datetime(1970, 1, 2), hashlib.sha256(path.encode()).hexdigest())
        for path in sorted(expected_paths)
    ]
    assert rows(scanned, "path", "modified_at", "content_sha256") == expected
