"""Ingest raw documents into bronze by source and month, so that a month can be reprocessed without refetching."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently, ensure_min_partitions, stage
from tradelake.operators.timeline import join_by_month
from tradelake.sources.inputs import RawDocuments, get_grid_with_period
from tradelake.sources.lake import Lake
from tradelake.sources.responses import HAS_ITEMS, UNREADABLE, inspect_responses


def land(landed: RawDocuments, source: str, lake: Lake) -> None:
    """Write one source's raw documents to the bronze layer."""
    if source == "port":
        land_reports(landed.documents[source], landed.port_grid, lake)
    else:
        land_responses(landed.documents[source], source, lake)


def land_responses(documents: DataFrame, source: str, lake: Lake) -> None:
    """For each month, write the usable documents from the latest fetch that has any to bronze, unmodified.

    A document is usable if it is JSON with at least one record; the records are not validated. Empty or
    corrupt responses and fetches older than the stored one never overwrite existing data.
    Corrupt customs pages are recorded separately so that a partial fetch is not mistaken for a complete one.
    """
    table = lake.bronze(source)
    table.recover()
    columns = table.read().columns
    outcome = F.col("outcome")
    inspected = inspect_responses(
        ensure_min_partitions(documents, "doc_id") if source == "trade" else documents,
        source,
    )
    inspected = stage(inspected.select(*columns, outcome))
    if source == "trade":
        lake.corrupt_pages().upsert(
            inspected.filter(outcome == UNREADABLE), ("period", "doc_id")
        )
    candidates = inspected.filter(outcome == HAS_ITEMS).select(columns)
    latest_versions = (
        candidates.unionByName(table.read())
        .groupBy("period")
        .agg(F.max(_version_key(source)).alias("newest"))
    )
    table.replace_partitions(
        join_by_month(candidates, latest_versions).filter(
            _version_key(source) == F.col("newest")
        )
    )


def land_reports(reports: DataFrame, grid: DataFrame, lake: Lake) -> None:
    """Upsert parsed port reports and their tables by period and document ID, retaining earlier versions."""
    writes = (
        (lake.bronze("port"), reports),
        (lake.bronze_grid(), get_grid_with_period(reports, grid)),
    )
    run_concurrently(
        lake.spark,
        [partial(table.upsert, df, ("period", "doc_id")) for table, df in writes],
    )


def _version_key(source: str) -> Column:
    """Return the sort key for a month's fetches. Customs pages with the same fetch timestamp form one version."""
    return (
        F.struct("fetched_at")
        if source == "trade"
        else F.struct("fetched_at", "doc_id")
    )
