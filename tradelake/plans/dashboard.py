"""Build the five dashboard extracts, which are related only through the month calendar dimension."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently
from tradelake.functions.amounts import exact_sum
from tradelake.gold.views import VIEWS
from tradelake.operators.timeline import join_by_month
from tradelake.sources.lake import Lake
from tradelake.sources.tables import save
from tradelake.vocabulary import EXPORT, IMPORT


def refresh_extracts(
    facts: dict[str, DataFrame], calendar: DataFrame, lake: Lake
) -> dict[str, DataFrame]:
    """Overwrite the calendar, the four views and the port fact under `dashboard/`, and return the saved tables."""
    extracts = {name: view.over(facts[view.fact]) for name, view in VIEWS.items()}
    extracts |= {"fact_port": facts["fact_port"], "calendar": calendar}
    writes = [
        partial(save, df, lake.path(f"dashboard/{name}"))
        for name, df in extracts.items()
    ]
    return dict(zip(extracts, run_concurrently(lake.spark, writes)))


def build_overview(extracts: dict[str, DataFrame]) -> DataFrame:
    """Return summary metrics from every extract for each calendar month.

    Each extract is aggregated to one row per month before joining, to avoid join fan-out.
    """
    metrics_by_extract = {
        "trade_monthly_summary": [
            F.sum(F.when(F.col("flow") == flow, F.col("fob_usd"))).alias(f"{flow}_usd")
            for flow in (EXPORT, IMPORT)
        ],
        "country_rank": [F.count_distinct("country").alias("partners")],
        "trade_by_chapter": [F.count_distinct("chapter").alias("chapters")],
        "fact_port": [exact_sum("tonnes").alias("port_tonnes")],
        "origin_exports": [exact_sum("est_tonnes").alias("est_tonnes")],
    }
    monthly_dfs = (
        extracts[name].groupBy("period").agg(*metrics)
        for name, metrics in metrics_by_extract.items()
    )
    months = extracts["calendar"].select("period", "year_month")
    return reduce(partial(join_by_month, how="left"), monthly_dfs, months).fillna(
        0, ["partners", "chapters"]
    )
