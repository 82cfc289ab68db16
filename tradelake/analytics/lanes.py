"""Trade lane analytics. A lane is a combination of flow, partner country and product.

To avoid data skew, rows are pre-aggregated by lane and month, or by partner and year, before any window
function runs. Even a lane with a third of all rows is reduced to a few dozen rows in its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import exact_sum, round_scaled, sum_to_cents
from tradelake.functions.periods import month_index
from tradelake.functions.products import is_valid_product_code, product_code
from tradelake.operators.timeline import join_by_month, distinct_months

LANE_KEYS = ("flow", "country", "product_code")


def with_product_code(trade: DataFrame) -> DataFrame:
    return trade.withColumn("product_code", product_code())


def valued_products(trade: DataFrame) -> DataFrame:
    """Return the customs rows with a positive value and a valid `product_code`."""
    return with_product_code(trade).filter(
        (F.col("fob_usd") > 0) & is_valid_product_code(F.col("product_code"))
    )


def with_unit_values(trade: DataFrame) -> DataFrame:
    """Filter `valued_products` to rows with a positive weight and add `unit_value` in USD per kilogram."""
    positive_weight_rows = valued_products(trade).filter(F.col("weight_kg") > 0)
    return positive_weight_rows.withColumn(
        "unit_value", F.try_divide("fob_usd", "weight_kg")
    )


def compute_rolling_totals(trade: DataFrame) -> DataFrame:
    """Compute each lane's monthly, trailing 12-month and year-to-date value for every month it was active."""
    monthly = _aggregate_lanes_by_month(with_product_code(trade)).withColumn(
        "month", month_index("period")
    )
    trailing_window = (
        Window.partitionBy(*LANE_KEYS).orderBy("month").rangeBetween(-11, 0)
    )
    ytd_window = Window.partitionBy(*LANE_KEYS, F.year("period")).orderBy("month")
    return monthly.select(
        *LANE_KEYS,
        "period",
        round_scaled("usd", 2).alias("month_usd"),
        round_scaled(F.sum("usd").over(trailing_window), 2).alias("trailing_usd"),
        F.count("*").over(trailing_window).cast("int").alias("active_months"),
        round_scaled(F.sum("usd").over(ytd_window), 2).alias("ytd_usd"),
    )


def find_active_spells(trade: DataFrame) -> DataFrame:
    """Find each lane's spells of consecutive active months. A month missing from the whole table is not a gap."""
    reported_months = distinct_months(trade).agg(
        F.sort_array(F.collect_list("period"), asc=False).alias("months")
    )
    month_ages = reported_months.select(F.posexplode("months").alias("age", "period"))
    active_months = _aggregate_lanes_by_month(
        with_product_code(trade).filter(F.col("product_code").isNotNull())
    )
    # Gaps and islands: within a spell, `age` falls by one as the row number rises by one, so their sum identifies it.
    spell_id = F.col("age") + F.row_number().over(
        Window.partitionBy(*LANE_KEYS).orderBy("period")
    )
    return (
        join_by_month(active_months, month_ages)
        .withColumn("spell", spell_id)
        .groupBy(*LANE_KEYS, "spell")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("months"),
            sum_to_cents("usd").alias("fob_usd"),
            (F.min("age") == 0).alias("ongoing"),
        )
        .drop("spell")
    )


def compute_partner_concentration(trade: DataFrame) -> DataFrame:
    """Compute trading partner concentration by year, flow and product.

    `concentration` is the Herfindahl index of the partners' shares, and `partners_for_80` is the minimum
    number of partners that account for 80% of the value.
    """
    market_keys = ("year", "flow", "product_code")
    by_partner = (
        valued_products(trade)
        .withColumn("year", F.year("period"))
        .groupBy(*market_keys, "country")
    )
    rank_window = Window.partitionBy(*market_keys).orderBy(F.desc("cents"), "country")
    market_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Use whole cents so that floating-point error cannot affect a running total of exactly 80%.
    cents = F.col("cents")
    market_cents = F.col("market_cents")
    ranked = by_partner.agg(
        F.rint(exact_sum("fob_usd") * 100).alias("cents")
    ).withColumns(
        {
            "place": F.row_number().over(rank_window),
            "cents_ahead": F.sum(cents).over(rank_window) - cents,
            "market_cents": F.sum(cents).over(market_window),
        }
    )
    share = F.try_divide(cents, market_cents)
    return ranked.groupBy(*market_keys).agg(
        F.count("*").alias("partners"),
        (F.max(market_cents) / 100).alias("total_usd"),
        F.sum(share * share).alias("concentration"),
        F.min_by("country", "place").alias("top_country"),
        F.max(share).alias("top_share"),
        F.count_if(F.col("cents_ahead") * 5 < market_cents * 4).alias(
            "partners_for_80"
        ),
    )


def _aggregate_lanes_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy(*LANE_KEYS, "period").agg(exact_sum("fob_usd").alias("usd"))
