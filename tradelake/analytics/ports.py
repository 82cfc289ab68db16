"""Seasonality and market share analysis of port traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize
from tradelake.functions.amounts import divide_by_positive, exact_sum, sum_to_cents
from tradelake.operators.order_statistics import with_rank
from tradelake.vocabulary import PORT_EXPORT


def export_seasonality(port_moves_df: DataFrame) -> DataFrame:
    """Compute each commodity's mean exports per calendar month and a seasonal index, where its average month is 1.

    A month with no rows is treated as missing, not zero.
    """
    exports_df = port_moves_df.filter(F.col("direction") == PORT_EXPORT)
    monthly_df = exports_df.groupBy("commodity", "period").agg(
        exact_sum("tonnes").alias("tonnes")
    )
    seasonal_df = monthly_df.groupBy(
        "commodity", F.month("period").alias("month_no")
    ).agg(
        F.count("*").cast("int").alias("years"),
        (exact_sum("tonnes") / F.count("*")).alias("mean_tonnes"),
    )
    avg_monthly_tonnes = F.avg("mean_tonnes").over(Window.partitionBy("commodity"))
    return seasonal_df.withColumn(
        "season_index", divide_by_positive("mean_tonnes", avg_monthly_tonnes)
    )


def market_shares(port_moves_df: DataFrame) -> DataFrame:
    """Compute each port's share and rank in a commodity's yearly traffic, and its share in the prior calendar year."""
    market_keys = ["year", "direction", "commodity"]
    with_year_df = port_moves_df.withColumn("year", F.year("period"))
    port_totals_df = materialize(
        with_year_df.groupBy(*market_keys, "port_id").agg(
            sum_to_cents("tonnes").alias("tonnes")
        )
    )
    market_totals_df = port_totals_df.groupBy(market_keys).agg(
        exact_sum("tonnes").alias("market_tonnes")
    )
    prior_year_window = (
        Window.partitionBy("direction", "commodity", "port_id")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        with_rank(port_totals_df, "tonnes", "place", market_keys)
        .join(broadcast_if_small(market_totals_df), market_keys)
        .withColumn("share", divide_by_positive("tonnes", "market_tonnes"))
        .select(
            *market_keys,
            "port_id",
            "tonnes",
            "share",
            F.col("place").cast("int"),
            F.max("share").over(prior_year_window).alias("prior_share"),
        )
    )
