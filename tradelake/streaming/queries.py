"""Run the streaming jobs by replaying an input folder's tables in several micro-batches, restarting between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.timeline import distinct_months
from tradelake.plans.build import with_lake_totals
from tradelake.sources.inputs import DOCUMENT_TABLES, InputDatasets
from tradelake.sources.lake import Lake
from tradelake.streaming.ingest import LakeIngest
from tradelake.streaming.ports import MonthReadiness, PortReportVersions
from tradelake.streaming.replay import replay
from tradelake.streaming.trade import BreakerAlerts, LaneRegistry, TradeSummary


def stream_lake_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all documents into a new lake and return the final row counts and totals per month."""
    inputs = InputDatasets(spark, folder)
    lake = Lake.scratch(spark)
    job = LakeIngest(lake, lambda: inputs.table("port_grid"), inputs.table("crosswalk"))
    replay(inputs, list(DOCUMENT_TABLES.values()), job.writer)
    totals_df = with_lake_totals(distinct_months(inputs.landed().fetches()), lake)
    count_cols = [f"{source}_count" for source in DOCUMENT_TABLES]
    return totals_df.select(
        "period", *count_cols, "quarantined", "gold_rows", "fob_brl", "est_tonnes"
    )


def stream_port_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all port reports and return the active version for each port and month."""
    inputs = InputDatasets(spark, folder)
    job = PortReportVersions(Lake.scratch(spark), lambda: inputs.table("port_grid"))
    replay(inputs, ["port_reports"], job.writer)
    return job.table.read()


def stream_breaker_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all customs pages and return the reject rate and alert flag for each fetch."""
    job = BreakerAlerts(Lake.scratch(spark))
    replay(InputDatasets(spark, folder), ["trade_docs"], job.writer, aggregates=True)
    return job.table.read()


def stream_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all customs rows and return the monthly totals in USD and BRL."""
    inputs = InputDatasets(spark, folder)
    job = TradeSummary(Lake.scratch(spark), inputs.table("fx_quotes"))
    replay(inputs, ["trade_rows"], job.writer, aggregates=True)
    return job.table.read()


def stream_month_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each port and month became ready to build, or which input is still missing."""
    inputs = InputDatasets(spark, folder)
    job = MonthReadiness(Lake.scratch(spark), inputs.table("fx_quotes"))
    replay(inputs, ["port_moves", "trade_rows"], job.writer, aggregates=True)
    return job.table.read()


def stream_new_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry of trade lanes (product and partner combinations) with their first-seen timestamps."""
    job = LaneRegistry(Lake.scratch(spark))
    replay(InputDatasets(spark, folder), ["trade_rows"], job.writer)
    return job.table.read()
