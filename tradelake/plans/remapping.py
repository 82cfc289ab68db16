"""Apply a revised commodity-to-crop crosswalk and reallocate the stored origin fact table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize
from tradelake.functions.amounts import sum_to_cents
from tradelake.gold.crosswalk import unmapped
from tradelake.gold.facts import build_origin_fact
from tradelake.operators.timeline import collect_months
from tradelake.sources.inputs import SilverTables
from tradelake.sources.lake import Lake, JobRun


def find_affected_commodities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return commodities whose crops differ between two crosswalks. Duplicates count because they allocate twice."""
    old, new = (
        crosswalk.select("commodity", "crop").dropna() for crosswalk in (old, new)
    )
    return old.exceptAll(new).union(new.exceptAll(old)).select("commodity").distinct()


def apply_crosswalk_revision(
    lake: Lake, silver: SilverTables, new_crosswalk: DataFrame, run: JobRun
) -> DataFrame:
    """Restate the origin fact table with `new_crosswalk` and log unmapped commodities.

    The revision may add, change or remove entries. Only months with port movements of an affected commodity are
    rewritten. Returns the row counts and tonnes of those commodities per state, before and after. The new version is
    stored last, so an interrupted revision can be rerun. All later fact builds in this lake use the new version.
    """
    versions = lake.crosswalks()
    table = lake.fact("fact_origin")
    table.recover()
    affected = find_affected_commodities(versions.read(), new_crosswalk)
    if not versions.latest():
        # The crosswalk used to build the existing rows is unknown, so any of them may be affected.
        affected = affected.union(table.read().select("commodity")).distinct()
    affected = broadcast_if_small(affected)
    months = collect_months(silver.port.join(affected, "commodity", "left_semi"))
    group_keys = ["period", "commodity", "state"]

    def compute_totals(prefix: str) -> DataFrame:
        grouped = (
            table.read(months)
            .join(affected, "commodity", "left_semi")
            .groupBy(group_keys)
        )
        aggregations = F.count("*").alias(f"{prefix}_rows"), sum_to_cents(
            "est_tonnes"
        ).alias(f"{prefix}_tonnes")
        return materialize(grouped.agg(*aggregations))

    old_totals = compute_totals("old")
    if not affected.isEmpty():
        silver_subset = silver.in_months(months)
        # Unchanged rows come from single-month files; affected rows are clustered by month before the join fans them out.
        movements = silver_subset.by_month(
            silver_subset.port.join(affected, "commodity", "left_semi")
        )
        unchanged_rows = table.read(months).join(affected, "commodity", "left_anti")
        table.rewrite(
            unchanged_rows.unionByName(
                build_origin_fact(replace(silver_subset, port=movements), new_crosswalk)
            ),
            months,
            clustered=True,
        )
    if versions.differs(new_crosswalk):
        versions.add(new_crosswalk)
    lake.report("unmapped_commodities", unmapped(silver.port, new_crosswalk), run)
    comparison = old_totals.join(compute_totals("new"), group_keys, "full").fillna(
        0, ["old_rows", "new_rows"]
    )
    return comparison.select(
        *group_keys, "old_rows", "new_rows", "old_tonnes", "new_tonnes"
    )


def summarize_origin_by_commodity(lake: Lake) -> DataFrame:
    """Return origin fact row counts and estimated tonnes by month and commodity, as allocated by the current crosswalk."""
    by_commodity = lake.fact("fact_origin").read().groupBy("period", "commodity")
    return by_commodity.agg(
        F.count("*").alias("row_count"), sum_to_cents("est_tonnes").alias("est_tonnes")
    )
