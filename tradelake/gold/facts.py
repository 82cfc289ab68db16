"""Build the fact tables: port tonnage and customs value with monthly exchange rates, and farm export origins.

A month is ready, and gets facts, only if it has port, exchange-rate and customs data. No fact shuffles
its large input: rates have one row per month, and Spark broadcasts the crosswalk and the crop survey
as long as their files stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import materialize
from tradelake.functions.amounts import divide_by_positive, exact_sum, round_scaled
from tradelake.functions.products import product_code
from tradelake.operators.timeline import join_by_month, distinct_months
from tradelake.sources.inputs import SilverTables, union_with_tag
from tradelake.vocabulary import PORT_EXPORT

# User-facing label for the source of the exchange rates in the fact tables.
FX_SOURCE = "Bacen API - Média Mensal"

RATE_DECIMALS = 4
PRODUCTION_DECIMALS = 6


def compute_monthly_rates(
    quotes_df: DataFrame, by: Sequence[str] = ("period",)
) -> DataFrame:
    """Compute unweighted, unrounded monthly mean rates. Quotes are not deduplicated and missing days are not filled."""
    quote_count = F.count("*")
    return quotes_df.groupBy(*by).agg(
        quote_count.alias("quotes"),
        F.count_distinct("quote_date").alias("quote_days"),
        (exact_sum("buy", RATE_DECIMALS) / quote_count).alias("mean_buy"),
        (exact_sum("sell", RATE_DECIMALS) / quote_count).alias("mean_sell"),
    )


def get_rates_for_common_months(quotes_df: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Return the mean rates for the months present in all of `dfs`."""
    rates_df = compute_monthly_rates(quotes_df).select(
        "period", "mean_buy", "mean_sell"
    )
    for df in dfs:
        rates_df = join_by_month(rates_df, distinct_months(df), "left_semi")
    return rates_df


def get_rates_for_ready_months(silver: SilverTables) -> DataFrame:
    """Return the mean rates for the ready months, materialized for reuse by all three facts."""
    return materialize(
        get_rates_for_common_months(silver.fx, silver.port, silver.trade)
    )


def check_source_readiness(silver: SilverTables) -> DataFrame:
    """Return each month's source availability flags and build `status`. Only the crop survey is optional."""
    sources = silver.by_source()
    source_periods_df = union_with_tag(
        {name: df.select("period") for name, df in sources.items()}
    )
    status = (
        F.when(~(F.col("has_port") & F.col("has_fx") & F.col("has_trade")), "aborted")
        .when(F.col("has_crop"), "built")
        .otherwise("built_without_origin")
    )
    flags = [
        F.bool_or(F.col("source") == name).alias(f"has_{name}") for name in sources
    ]
    return source_periods_df.groupBy("period").agg(*flags).withColumn("status", status)


def value_in_brl() -> Column:
    """Convert `fob_usd` to BRL at the unrounded mean sell rate and round to two decimal places."""
    return round_scaled(F.col("fob_usd") * F.col("mean_sell"), 2)


def build_trade_fact(
    silver: SilverTables, rates_df: DataFrame | None = None
) -> DataFrame:
    """Build the trade fact: the customs rows of ready months, with a coalesced product code and BRL value.

    As with the other facts, pass `rates_df` to reuse precomputed rates for the ready months.
    """
    rates_df = (
        get_rates_for_common_months(silver.fx, silver.port)
        if rates_df is None
        else rates_df
    )
    return join_by_month(silver.trade, rates_df).select(
        "period",
        "flow",
        "country",
        product_code().alias("product_code"),
        "fob_usd",
        "weight_kg",
        round_scaled("mean_sell", RATE_DECIMALS).alias("fx_sell"),
        value_in_brl().alias("fob_brl"),
        F.lit(FX_SOURCE).alias("fx_source"),
    )


def build_port_fact(
    silver: SilverTables, rates_df: DataFrame | None = None
) -> DataFrame:
    """Build the port fact: the port movements of ready months, joined to the monthly mean rates."""
    rates_df = (
        get_rates_for_common_months(silver.fx, silver.trade)
        if rates_df is None
        else rates_df
    )
    return join_by_month(silver.port, rates_df).select(
        "period",
        "port_id",
        "commodity",
        "direction",
        "tonnes",
        round_scaled("mean_buy", RATE_DECIMALS).alias("fx_buy"),
        round_scaled("mean_sell", RATE_DECIMALS).alias("fx_sell"),
        F.lit(FX_SOURCE).alias("fx_source"),
    )


def aggregate_national_production(
    survey_df: DataFrame, by: Sequence[str] = ("period",)
) -> DataFrame:
    """Sum state production into `national_kt` by month and crop."""
    return survey_df.groupBy(*by, "crop").agg(
        exact_sum("production_kt", PRODUCTION_DECIMALS).alias("national_kt")
    )


def state_share() -> Column:
    """Return a survey row's unrounded share of national production, or zero if the total is not positive."""
    return divide_by_positive("production_kt", "national_kt", 0.0)


def estimated_tonnes() -> Column:
    """Return the export tonnage allocated to a state, rounded to two decimal places, or null for imports."""
    return F.when(
        F.col("direction") == PORT_EXPORT,
        round_scaled(F.col("tonnes") * F.col("state_share"), 2),
    )


def compute_production_shares(survey_df: DataFrame) -> DataFrame:
    """Return each survey row with the crop's national total and the state's share of it."""
    production_df = survey_df.select("period", "crop", "state", "production_kt")
    return _with_national_share(production_df, survey_df)


def build_origin_fact(
    silver: SilverTables, crosswalk_df: DataFrame, rates_df: DataFrame | None = None
) -> DataFrame:
    """Build the origin fact: farm commodity movements allocated to states by that month's production share.

    `tonnes` is repeated on every state's row, so only `est_tonnes` is additive. Imports have no domestic
    origin, so their `est_tonnes` is null. Rounding remainders are not redistributed.
    """
    rates_df = (
        get_rates_for_common_months(silver.fx, silver.trade)
        if rates_df is None
        else rates_df
    )
    state_movements_df = (
        join_by_month(silver.port, rates_df.select("period"), "left_semi")
        .join(crosswalk_df, "commodity")
        .join(
            silver.crop.select("period", "crop", "state", "production_kt"),
            ["period", "crop"],
        )
    )
    return _with_national_share(state_movements_df, silver.crop).select(
        "period",
        "port_id",
        "commodity",
        "direction",
        "tonnes",
        "state",
        "production_kt",
        "national_kt",
        "state_share",
        estimated_tonnes().alias("est_tonnes"),
    )


def build_all_facts(
    silver: SilverTables, crosswalk: DataFrame, rates: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all three facts, keyed by table name."""
    return {
        "fact_port": build_port_fact(silver, rates),
        "fact_trade": build_trade_fact(silver, rates),
        "fact_origin": build_origin_fact(silver, crosswalk, rates),
    }


def _with_national_share(df: DataFrame, survey_df: DataFrame) -> DataFrame:
    # Safe to broadcast: the survey covers five crops, so there are at most five totals per month.
    totals_df = F.broadcast(aggregate_national_production(survey_df))
    return df.join(totals_df, ["period", "crop"]).withColumn(
        "state_share", state_share()
    )
