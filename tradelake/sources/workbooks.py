"""Convert downloaded crop survey workbooks into the JSON documents used as input to validation."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, stage
from tradelake.functions.periods import period_from_file_name
from tradelake.sources import xlsx
from tradelake.sources.files import decode_files, file_version_id, write_files
from tradelake.sources.lake import Lake
from tradelake.sources.tables import save

_CELL_SCHEMA = "sheet_no int, row_no int, col_no int, sheet string, column_name string, text_value string, number_value double"
_CONVERTED_SCHEMA = f"struct<cells: array<struct<{_CELL_SCHEMA}>>, sheets_json: string>"


def convert_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse each '.xlsx' file into its `cells`, excluding header rows, and a JSON `body` with the same data.

    `cells` is null for an unreadable file. `body` is null for an unreadable file or a workbook without cells.
    """
    converted_df = decode_files(
        files_df.filter(F.col("path").endswith(".xlsx")),
        _convert_workbook,
        _CONVERTED_SCHEMA,
    )
    source_url = F.to_json(F.col("path").cast("variant"))
    body = F.concat(
        F.lit('{"source_url": '),
        source_url,
        F.lit(', "sheets": '),
        "decoded.sheets_json",
        F.lit("}"),
    )
    return converted_df.withColumns(
        {"cells": F.col("decoded.cells"), "body": body}
    ).drop("decoded")


def workbook_cells(converted_df: DataFrame) -> DataFrame:
    """Return one row per cell, and one row of nulls for each unreadable file."""
    cells_df = converted_df.withColumn("readable", F.col("cells").isNotNull())
    return cells_df.select("path", F.inline_outer("cells"), "readable").filter(
        "row_no IS NOT NULL OR NOT readable"
    )


def store_converted_workbooks(files_df: DataFrame, lake: Lake) -> DataFrame:
    """Convert each workbook once, land a JSON file for each one that has cells, and return the stored cells."""
    # Workbooks in different folders can share a name, so add a hash of the full path to avoid collisions.
    output_name = F.format_string(
        "%s_%s.json", F.regexp_extract("path", r"([^/]*)\.xlsx\z", 1), F.md5("path")
    )
    converted_df = stage(convert_workbooks(files_df.select("path", "content")))
    documents_df = converted_df.filter(F.col("body").isNotNull()).select(
        output_name.alias("name"), "body"
    )
    cells_df, _ = run_concurrently(
        lake.spark,
        [
            lambda: save(
                workbook_cells(converted_df), lake.path("bronze/workbook_cells")
            ),
            lambda: write_files(documents_df, lake.path("bronze/workbooks")),
        ],
    )
    return cells_df


def filter_workbook_files(files_df: DataFrame) -> DataFrame:
    """Keep workbooks named like '..._2025_mai.xlsx', and add the `period` parsed from the name."""
    with_period_df = files_df.withColumn(
        "period", period_from_file_name(F.substring_index("path", "/", -1))
    )
    return with_period_df.filter(
        F.col("path").endswith(".xlsx") & F.col("period").isNotNull()
    )


def to_crop_documents(converted_df: DataFrame) -> DataFrame:
    """Build the `crop_docs` table from converted workbooks. The month is parsed from the file name."""
    return filter_workbook_files(converted_df).select(
        file_version_id().alias("doc_id"),
        "period",
        F.col("modified_at").alias("fetched_at"),
        F.col("path").alias("file_name"),
        "body",
    )


def _convert_workbook(content: bytes) -> tuple[list[tuple], str | None]:
    cells, sheets = [], {}
    for sheet_no, (sheet, rows) in enumerate(xlsx.read_sheets(content), start=1):
        # Only non-empty columns become keys, so an isolated cell far to the right adds just one key.
        used_columns = sorted({col_no for row in rows.values() for col_no in row})
        header = rows.pop(0, {})
        column_names = {
            col_no: _column_name(header.get(col_no), col_no) for col_no in used_columns
        }
        keys = dict(
            zip(used_columns, _deduplicate_headers(list(column_names.values())))
        )
        sheets[sheet] = [
            {key: row.get(col_no) for col_no, key in keys.items()}
            for _, row in sorted(rows.items())
        ]
        for row_no, row in rows.items():
            for col_no, value in row.items():
                typed_values = (
                    (value, None) if isinstance(value, str) else (None, value)
                )
                cells.append(
                    (
                        sheet_no,
                        row_no,
                        col_no,
                        sheet,
                        column_names[col_no],
                        *typed_values,
                    )
                )
    return cells, json.dumps(sheets, ensure_ascii=False) if cells else None


def _column_name(header: str | float | None, col_no: int) -> str:
    if header is None:
        return f"Unnamed: {col_no}"
    return header if isinstance(header, str) else repr(header).removesuffix(".0")


def _deduplicate_headers(names: list[str]) -> list[str]:
    """Return unique record keys by suffixing duplicate headers ('Var.', 'Var..1'), so that no column is lost."""
    keys: dict[str, None] = {}
    for name in names:
        key, suffix = name, 0
        while key in keys:
            suffix += 1
            key = f"{name}.{suffix}"
        keys[key] = None
    return list(keys)
