"""Query entry points for measures, analyses and audits over the historical data in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.analytics import (
    audits,
    crops,
    currency,
    lanes,
    measures,
    ports,
    selections,
    sketches,
)
from tradelake.execution import materialize
from tradelake.gold import facts, views
from tradelake.gold.queries import build_origin_fact_from_inputs
from tradelake.sources.inputs import InputDatasets
from tradelake.sources.lake import Lake
from tradelake.sources.tables import save


def trade_balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trade balance in USD and BRL, with its month-on-month and year-on-year change."""
    return measures.balance_trend(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def country_balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly USD balance per partner country, with its month-on-month and year-on-year change."""
    return measures.country_balance_trend(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def yearly_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's balance and mean exchange rate, comparing the balance with the same months a year earlier."""
    return measures.yearly_overview(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def top_countries_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten partner countries per month and flow, with their share of total trade."""
    return measures.top_countries(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def trade_slicer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customs value and weight for every combination of the year, country and chapter filters."""
    return measures.slicer_totals(
        facts.build_trade_fact(InputDatasets(spark, folder).history())
    )


def port_volume_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate total, export and import tonnes by port and month."""
    return measures.port_volume(
        facts.build_port_fact(InputDatasets(spark, folder).history())
    )


def port_volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-on-month change in tonnes per port and commodity."""
    return measures.volume_change(
        facts.build_port_fact(InputDatasets(spark, folder).history())
    )


def top_volume_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest month-on-month changes in volume at each port."""
    return measures.top_movers(
        facts.build_port_fact(InputDatasets(spark, folder).history())
    )


def selection_balance_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the trade balance of each quarter and month of the year with the same selection shifted back."""
    trade_df = facts.build_trade_fact(InputDatasets(spark, folder).history())
    return selections.balance_change(
        trade_df, materialize(selections.build_period_selections(trade_df))
    )


def selection_volume_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each port's commodities by their change in tonnes for each quarter and month of the year."""
    port_df = facts.build_port_fact(InputDatasets(spark, folder).history())
    return selections.volume_movers(
        port_df, materialize(selections.build_period_selections(port_df))
    )


def state_export_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each state's share of a commodity's estimated exports per year."""
    return measures.state_shares(
        views.ORIGIN_EXPORTS.over(
            build_origin_fact_from_inputs(InputDatasets(spark, folder))
        )
    )


def rolling_product_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trailing twelve-month and year-to-date trade value per product and partner."""
    return lanes.compute_rolling_totals(
        InputDatasets(spark, folder).table("trade_rows")
    )


def trade_lane_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the runs of consecutive months in which a product was traded with a partner."""
    return lanes.find_active_spells(InputDatasets(spark, folder).table("trade_rows"))


def partner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each product's yearly trade is across partners."""
    return lanes.compute_partner_concentration(
        InputDatasets(spark, folder).table("trade_rows")
    )


def approx_active_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Save monthly HyperLogLog sketches, then estimate monthly and trailing distinct lane counts from them."""
    sketches_df = sketches.lane_sketches(
        InputDatasets(spark, folder).table("trade_rows")
    )
    return sketches.estimate_active_lanes(
        save(sketches_df, Lake.scratch(spark).path("gold/lane_sketches"))
    )


def approx_unit_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unit value (USD per kg) quantiles per product chapter, for use as plausibility bounds."""
    return sketches.estimate_unit_value_quantiles(
        InputDatasets(spark, folder).table("trade_rows")
    )


def approx_heavy_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the product and partner combinations that account for at least 0.2% of a flow's value."""
    return sketches.find_heavy_hitter_lanes(
        InputDatasets(spark, folder).table("trade_rows")
    )


def repeated_trade_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys and exact duplicate rows in the customs history, and the value they add."""
    return audits.repeated_keys(InputDatasets(spark, folder).table("trade_rows"))


def unit_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customs records whose unit value (USD per kg) is far from their product's median."""
    return audits.find_unit_value_outliers(
        InputDatasets(spark, folder).table("trade_rows")
    )


def fx_quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly FX quote coverage and the effect of stray and duplicate quotes on the mean rate."""
    return audits.compute_quote_coverage(
        InputDatasets(spark, folder).table("fx_quotes")
    )


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants that split a country's trade in the rankings, with the value under each variant."""
    return audits.find_country_variants(
        InputDatasets(spark, folder).table("trade_rows")
    )


def origin_allocation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where the origin allocation preserves, drops or overcounts exported tonnes."""
    inputs = InputDatasets(spark, folder)
    history = inputs.history()
    crosswalk_df = inputs.table("crosswalk")
    return audits.audit_allocations(
        facts.build_port_fact(history),
        facts.build_origin_fact(history, crosswalk_df),
        history.crop,
        crosswalk_df,
    )


def port_customs_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile port tonnage with the weight and value recorded by customs."""
    inputs = InputDatasets(spark, folder)
    return audits.reconcile_port_and_customs(
        inputs.table("port_moves"), inputs.table("trade_rows")
    )


def export_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a commodity's exports in each calendar month with its average month."""
    return ports.export_seasonality(InputDatasets(spark, folder).table("port_moves"))


def port_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port's yearly share of a commodity's traffic and its rank among the ports."""
    return ports.market_shares(InputDatasets(spark, folder).table("port_moves"))


def crop_survey_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revisions to each state's production estimate within a harvest year."""
    return crops.compute_survey_revisions(
        InputDatasets(spark, folder).table("crop_output")
    )


def origin_with_latest_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each port's yearly agricultural exports to states, using the latest survey for months without one."""
    inputs = InputDatasets(spark, folder)
    return crops.allocate_origin_by_latest_survey(
        *map(inputs.table, ("port_moves", "crop_output", "crosswalk"))
    )


def fx_effect_on_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each chapter's year-on-year change in BRL into USD value and exchange rate effects."""
    inputs = InputDatasets(spark, folder)
    return currency.fx_effect(inputs.table("trade_rows"), inputs.table("fx_quotes"))
