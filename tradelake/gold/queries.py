"""Queries that build facts, views and dimensions from the historical data in an input folder.

Queries that write tables use a scratch lake in the shared folder. Views are computed directly from the input.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import ensure_min_partitions
from tradelake.gold import crosswalk, facts, views
from tradelake.gold.calendar import calendar
from tradelake.gold.star import TradeStarSchema
from tradelake.gold.store import store_facts
from tradelake.sources.inputs import InputDatasets
from tradelake.sources.lake import Lake


def gold_trade_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trade fact partitioned by month and read it back."""
    return _write_and_read_fact("fact_trade", InputDatasets(spark, folder))


def gold_port_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the port fact partitioned by month and read it back."""
    return _write_and_read_fact("fact_port", InputDatasets(spark, folder))


def gold_origin_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the origin fact partitioned by month and read it back."""
    return _write_and_read_fact("fact_origin", InputDatasets(spark, folder))


def monthly_fx_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean buy and sell rates for each month."""
    return facts.compute_monthly_rates(InputDatasets(spark, folder).table("fx_quotes"))


def production_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's share of national production by crop and survey month."""
    return facts.compute_production_shares(
        InputDatasets(spark, folder).table("crop_output")
    )


def trade_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return customs value in USD and BRL, and the applied exchange rate, by month and flow."""
    return views.MONTHLY_SUMMARY.over(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def country_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all partner countries by USD value within each month and flow."""
    return views.COUNTRY_RANK.over(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def trade_by_chapter(spark: SparkSession, folder: str) -> DataFrame:
    """Return customs value and weight by month, flow and product chapter."""
    return views.BY_CHAPTER.over(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def origin_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return estimated export tonnage by month, state of origin and commodity."""
    return views.ORIGIN_EXPORTS.over(
        build_origin_fact_from_inputs(InputDatasets(spark, folder))
    )


def soy_export_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time export tonnage and the maximum applied exchange rate for each soy commodity."""
    return views.commodity_export_totals(
        facts.build_port_fact(InputDatasets(spark, folder).history()), "Soja"
    )


def origin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all origin allocations by estimated tonnage, descending."""
    inputs = InputDatasets(spark, folder)
    history = replace(
        inputs.history(),
        port=ensure_min_partitions(
            inputs.table("port_moves"), "port_id", "period", "tonnes"
        ),
    )
    return views.rank_allocations(
        facts.build_origin_fact(history, inputs.table("crosswalk"))
    )


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap-free monthly calendar with Portuguese labels and crop years."""
    return calendar(InputDatasets(spark, folder).table("trade_rows"))


def trade_star_schema(
    spark: SparkSession, folder: str, incremental_start: date = date(2023, 1, 1)
) -> DataFrame:
    """Build the trade star schema with an initial and an incremental load, and return usage per dimension member."""
    trade_df = InputDatasets(spark, folder).table("trade_rows")
    star = TradeStarSchema(Lake.scratch(spark))
    is_initial = F.col("loaded_at") < F.lit(incremental_start).cast("timestamp_ntz")
    star.load(trade_df.filter(is_initial), 1)
    star.load(trade_df.filter(~is_initial), 2)
    return star.usage()


def unmapped_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Return port commodities that may be agricultural but have no crop mapping in the crosswalk."""
    inputs = InputDatasets(spark, folder)
    return crosswalk.unmapped(inputs.table("port_moves"), inputs.table("crosswalk"))


def crosswalk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crosswalk crops missing from each month's survey."""
    inputs = InputDatasets(spark, folder)
    return crosswalk.find_orphaned_crops(
        inputs.table("crosswalk"), inputs.table("crop_output")
    )


def crosswalk_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest crosswalk entries for unmapped labels that fuzzy-match a mapped label."""
    inputs = InputDatasets(spark, folder)
    return crosswalk.suggest_mappings(
        inputs.table("port_moves"), inputs.table("crosswalk")
    )


def commodity_label_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the spelling variants of each port commodity under a canonical label."""
    return crosswalk.cluster_labels(InputDatasets(spark, folder).table("port_moves"))


def build_origin_fact_from_inputs(inputs: InputDatasets) -> DataFrame:
    """Build the origin fact from the historical input data without writing it."""
    return facts.build_origin_fact(inputs.history(), inputs.table("crosswalk"))


def _write_and_read_fact(name: str, inputs: InputDatasets) -> DataFrame:
    lake = Lake.scratch(inputs.spark)
    store_facts(inputs.history(), inputs.table("crosswalk"), lake, names=[name])
    return lake.fact(name).read()
