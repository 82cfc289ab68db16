"""Extraction jobs over an input folder. Jobs that write output use a new scratch lake in the shared folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, ensure_min_partitions
from tradelake.sources import (
    availability,
    bronze,
    files,
    listings,
    port_reports,
    responses,
    workbooks,
)
from tradelake.sources.inputs import JSON_SOURCES, InputDatasets, union_with_tag
from tradelake.sources.lake import Lake


def land_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Land each month's latest usable responses in bronze, and return the stored documents with their SHA-256."""
    landed = InputDatasets(spark, folder).landed()
    lake = Lake.scratch(spark)
    run_concurrently(
        spark, [partial(bronze.land, landed, source, lake) for source in JSON_SOURCES]
    )
    stored_df = union_with_tag(
        {source: lake.bronze(source).read() for source in JSON_SOURCES}
    )
    return stored_df.select(
        "source", "doc_id", "period", F.sha2("body", 256).alias("body_sha256")
    )


def payload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response as non-empty, empty or unparseable, and count its items."""
    inspected_df = responses.inspect_responses(
        _load_json_documents(spark, folder), F.col("source")
    )
    return inspected_df.select("source", "doc_id", "period", "outcome", "items")


def port_report_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the URL and document id of each month's port report from every saved listing page."""
    return listings.extract_report_links(
        InputDatasets(spark, folder).spread_table("listing_pages")
    )


def crop_workbook_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the URL of each month's crop workbook from every saved listing page."""
    return listings.extract_workbook_links(
        InputDatasets(spark, folder).spread_table("listing_pages")
    )


def convert_crop_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Land every downloaded workbook as JSON, and return its cells."""
    return workbooks.store_converted_workbooks(
        InputDatasets(spark, folder).spread_table("binary_files"), Lake.scratch(spark)
    )


def decode_port_pdfs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the page texts and ruled tables of every downloaded PDF, and return the table rows."""
    return port_reports.store_decoded_reports(
        InputDatasets(spark, folder).spread_table("binary_files"), Lake.scratch(spark)
    )


def scan_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export each response to its own file, then scan the export and report which files are readable."""
    export_path = Lake.scratch(spark).path("export")
    files.write_json_files(_load_json_documents(spark, folder), export_path)
    return files.read_json_files(spark, export_path).drop("body")


def latest_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each month's report file in each download folder."""
    return files.get_latest_reports(InputDatasets(spark, folder).table("binary_files"))


def discover_history_start(spark: SparkSession, folder: str) -> DataFrame:
    """Find the first month from which all four sources have history."""
    return availability.find_history_start(
        InputDatasets(spark, folder).history().by_source()
    )


def fetch_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source's documents fetched on time, late or early relative to the publication lag."""
    return availability.compute_fetch_timeliness(
        InputDatasets(spark, folder).landed().fetches()
    )


def _load_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    documents = InputDatasets(spark, folder).landed().documents
    return ensure_min_partitions(
        union_with_tag({source: documents[source] for source in JSON_SOURCES}), "doc_id"
    )
