"""Parse downloaded port report PDFs into the page texts and table rows used as input to validation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, stage
from tradelake.sources import pdf
from tradelake.sources.files import (
    decode_files,
    file_version_id,
    parent_folder,
    filter_report_files,
)
from tradelake.sources.lake import Lake
from tradelake.sources.tables import save


def decode_reports(
    files: DataFrame, read_pages: Callable[[bytes], list[dict]] = pdf.read_pages
) -> DataFrame:
    """Decode each '.pdf' file into a `pages` column, which is null if the file is unreadable."""
    pdf_files_df = files.filter(F.col("path").endswith(".pdf"))
    return decode_files(pdf_files_df, read_pages, pdf.PAGES_SCHEMA).withColumnRenamed(
        "decoded", "pages"
    )


def page_texts(decoded_df: DataFrame) -> DataFrame:
    """Return the text of every page, including pages without tables. Page numbers are 1-based."""
    pages_df = decoded_df.select(
        "path", F.posexplode("pages.text").alias("page_index", "text")
    )
    return pages_df.select("path", (F.col("page_index") + 1).alias("page_no"), "text")


def explode_table_rows(
    decoded_df: DataFrame, key: Sequence[str] = ("path",)
) -> DataFrame:
    """Explode all ruled tables into rows, with one row of nulls for each unreadable file.

    Page and table numbers are 1-based; row numbers are 0-based.
    """
    file_columns = (*key, "readable")
    return (
        decoded_df.withColumn("readable", F.col("pages").isNotNull())
        .select(
            *file_columns,
            F.posexplode_outer("pages.tables").alias("page_index", "tables"),
        )
        .select(
            *file_columns,
            "page_index",
            F.posexplode_outer("tables").alias("table_index", "rows"),
        )
        .select(
            *file_columns,
            "page_index",
            "table_index",
            F.posexplode_outer("rows").alias("row_no", "cells"),
        )
        .filter("row_no IS NOT NULL OR NOT readable")
        .selectExpr(
            *key,
            "page_index + 1 AS page_no",
            "table_index + 1 AS table_no",
            "row_no",
            "cells",
            "readable",
        )
    )


def store_decoded_reports(files: DataFrame, lake: Lake) -> DataFrame:
    """Decode each report once, write its page texts and table rows to bronze, and return the stored rows."""
    decoded_df = stage(decode_reports(files.select("path", "content")))
    table_rows_df, _ = run_concurrently(
        lake.spark,
        [
            lambda: save(
                explode_table_rows(decoded_df), lake.path("bronze/report_rows")
            ),
            lambda: save(page_texts(decoded_df), lake.path("bronze/report_pages")),
        ],
    )
    return table_rows_df


def to_report_tables(
    decoded_df: DataFrame, port_sites: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the `port_reports` and `port_grid` tables from decoded files. Grid rows include their `period`.

    The month is parsed from the file name. `port_sites` maps each `folder` to its `port_id` by exact match; a report
    from an unmapped folder gets a null `port_id` and is blocked as a result. Without a mapping, each folder is treated
    as a port whose id is the hash of the full folder path. An unreadable file becomes a report without pages, so that
    it still gets a validation verdict.
    """
    report_files_df = filter_report_files(decoded_df).withColumn(
        "doc_id", file_version_id()
    )
    reports = report_files_df.select(
        "doc_id",
        "period",
        F.col("modified_at").alias("fetched_at"),
        F.col("path").alias("file_name"),
        F.col("pages.text").alias("page_texts"),
    )
    grid_df = (
        explode_table_rows(report_files_df, ("doc_id", "period"))
        .filter("readable")
        .drop("readable")
    )
    if port_sites is None:
        return (
            reports.withColumn("port_id", F.xxhash64(parent_folder("file_name"))),
            grid_df,
        )
    return with_port_id(reports, port_sites), grid_df


def with_port_id(reports: DataFrame, port_sites: DataFrame) -> DataFrame:
    """Add `port_id` by looking up the parent folder of each report's `file_name`. Unmapped folders get null."""
    with_folder_df = reports.withColumn("folder", parent_folder("file_name"))
    return with_folder_df.join(
        port_sites.select("folder", "port_id"), "folder", "left"
    ).drop("folder")
