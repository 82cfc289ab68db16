"""Exchange rate effects on trade values in Brazilian reais (BRL)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake.functions.amounts import exact_sum
from tradelake.functions.products import chapter, product_code
from tradelake.gold.facts import get_rates_for_common_months
from tradelake.operators.timeline import join_by_month, lagged_sums, align_to_calendar


def fx_effect(trade: DataFrame, quotes: DataFrame) -> DataFrame:
    """Decompose each chapter's year-over-year change in BRL into `usd_effect` and `fx_effect`.

    `usd_effect` is the change in USD value at the prior year's rate; `fx_effect` is the current USD value times
    the change in the rate. Only months that have customs rows and quotes in both years are compared.
    """
    series_keys = ("flow", "chapter")
    trade_with_chapter = trade.withColumn("chapter", chapter(product_code()))
    monthly = trade_with_chapter.groupBy(*series_keys, "period").agg(
        exact_sum("fob_usd").alias("fob_usd")
    )
    usd_totals = lagged_sums(
        monthly, series_keys, "fob_usd", {"usd": 0, "prior_usd": 12}
    ).fillna(0.0)
    rates = (
        align_to_calendar(
            get_rates_for_common_months(quotes, trade), {"now": 0, "year_ago": 12}
        )
        .selectExpr(
            "period", "now.mean_sell AS rate", "year_ago.mean_sell AS prior_rate"
        )
        .dropna()
    )
    return join_by_month(usd_totals, rates).selectExpr(
        "period",
        *series_keys,
        "usd",
        "prior_usd",
        "(usd - prior_usd) * prior_rate AS usd_effect",
        "usd * (rate - prior_rate) AS fx_effect",
    )
