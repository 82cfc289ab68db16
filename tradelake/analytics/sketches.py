"""Approximate aggregations that scan the customs rows once and shuffle only compact sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.analytics.lanes import with_product_code, with_unit_values
from tradelake.functions.amounts import round_scaled
from tradelake.functions.periods import month_index
from tradelake.functions.products import chapter, product_code
from tradelake.operators.heavy_hitters import find_heavy_hitters

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def lane_sketches(trade_df: DataFrame) -> DataFrame:
    """Return the exact `row_count` and a mergeable HLL `sketch` of (country, product) pairs per month and flow."""
    code = product_code()
    lane_hash = F.when(code.isNotNull(), F.xxhash64("country", code))
    return trade_df.groupBy("period", "flow").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(lane_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_lanes(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct lane counts using only the output of `lane_sketches`."""
    trailing_window = (
        Window.partitionBy("flow").orderBy(month_index("period")).rangeBetween(-11, 0)
    )
    return sketches_df.select(
        "period",
        "flow",
        "row_count",
        _estimate_cardinality(F.col("sketch")).alias("month_lanes"),
        _estimate_cardinality(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "trailing_lanes"
        ),
    )


def estimate_unit_value_quantiles(trade_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of unit value (USD per kg) by year, flow and chapter."""
    quantiles = F.percentile_approx(
        "unit_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_unit_values(trade_df)
        .groupBy(
            F.year("period").alias("year"),
            "flow",
            chapter("product_code").alias("chapter"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitter_lanes(
    trade_df: DataFrame, min_share: float = 0.002, max_error: float = 0.0002
) -> DataFrame:
    """Find lanes with at least `min_share` of their flow's value, estimated to within `max_error` of the flow total."""
    valid_df = with_product_code(trade_df).filter(
        "fob_usd > 0 AND product_code IS NOT NULL"
    )
    # Sum in cents to keep the flow total exact.
    weighted_df = valid_df.withColumn("cents", round_scaled(F.col("fob_usd") * 100, 4))
    heavy_hitters_df = find_heavy_hitters(
        weighted_df, "flow", ["country", "product_code"], "cents", min_share, max_error
    )
    return heavy_hitters_df.selectExpr(
        "flow",
        "country",
        "product_code",
        "estimate / 100 AS est_usd",
        "total / 100 AS flow_usd",
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count of an HLL sketch, independent of insertion order.

    An unmerged sketch's estimate depends on insertion order. The self-union makes it use only the registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
