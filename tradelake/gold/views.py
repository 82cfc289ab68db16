"""Presentation views and data quality queries over the fact tables.

The views are written in SQL so that DataFrame users and the catalog share one definition. Countries are
ranked after aggregation, so each window partition has only a few hundred rows regardless of monthly volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import stage
from tradelake.functions.amounts import exact_sum, exact_sum_sql
from tradelake.operators.order_statistics import with_rank
from tradelake.vocabulary import PORT_EXPORT


@dataclass(frozen=True)
class View:
    """A SQL query over a single fact table, referenced in `sql` by the {fact} placeholder."""

    fact: str
    sql: str

    def over(self, fact_df: DataFrame) -> DataFrame:
        return fact_df.sparkSession.sql(self.sql, fact=fact_df)


MONTHLY_SUMMARY = View(
    "fact_trade",
    f"""
    SELECT period, flow, {exact_sum_sql("fob_usd")} AS fob_usd, {exact_sum_sql("fob_brl")} AS fob_brl,
           max(fx_sell) AS fx_sell
    FROM {{fact}}
    GROUP BY period, flow
    """,
)

COUNTRY_RANK = View(
    "fact_trade",
    f"""
    SELECT *, dense_rank() OVER (PARTITION BY period, flow ORDER BY rint(fob_usd * 100) DESC) AS country_rank
    FROM (
        SELECT period, flow, country, {exact_sum_sql("fob_usd")} AS fob_usd
        FROM {{fact}}
        GROUP BY period, flow, country
    )
    """,
)

BY_CHAPTER = View(
    "fact_trade",
    f"""
    SELECT period, flow, substring(product_code, 1, 2) AS chapter, {exact_sum_sql("fob_usd")} AS fob_usd,
           {exact_sum_sql("weight_kg", 3)} AS weight_kg
    FROM {{fact}}
    GROUP BY ALL
    """,
)

ORIGIN_EXPORTS = View(
    "fact_origin",
    f"""
    SELECT period, state, commodity, {exact_sum_sql("est_tonnes")} AS est_tonnes
    FROM {{fact}}
    WHERE direction = '{PORT_EXPORT}'
    GROUP BY period, state, commodity
    """,
)

VIEWS = {
    "trade_monthly_summary": MONTHLY_SUMMARY,
    "country_rank": COUNTRY_RANK,
    "trade_by_chapter": BY_CHAPTER,
    "origin_exports": ORIGIN_EXPORTS,
}


def commodity_export_totals(port_fact_df: DataFrame, substring: str) -> DataFrame:
    """Return all-time export tonnage and the maximum sell rate for each commodity whose label contains `substring`."""
    exports_df = port_fact_df.filter(
        (F.col("direction") == PORT_EXPORT) & F.col("commodity").contains(substring)
    )
    return exports_df.groupBy("commodity").agg(
        exact_sum("tonnes").alias("export_tonnes"),
        F.max("fx_sell").alias("max_fx_sell"),
    )


def rank_allocations(origin_fact_df: DataFrame) -> DataFrame:
    """Rank all allocations globally by estimated tonnage, descending, with imports last."""
    allocations_df = origin_fact_df.select(
        "commodity",
        "state",
        (F.col("state_share") * 100).alias("share_pct"),
        "est_tonnes",
        F.hash("port_id", "period", "state", "tonnes").alias("tie_breaker"),
    )
    ranked_df = with_rank(stage(allocations_df), "est_tonnes", "est_rank")
    # The tie-breaker avoids skew: all imports share one rank, so the sort would put them in a single partition.
    return ranked_df.orderBy("est_rank", "tie_breaker").drop("tie_breaker")
