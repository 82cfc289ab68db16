"""Data quality audits on published data, for issues that row-level validation cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.analytics.lanes import with_unit_values
from tradelake.functions.amounts import divide_by_positive, exact_sum
from tradelake.functions.periods import month_index
from tradelake.functions.products import product_code
from tradelake.gold.facts import RATE_DECIMALS, aggregate_national_production
from tradelake.operators.order_statistics import with_median
from tradelake.operators.spelling import with_normalized_label
from tradelake.vocabulary import EXPORT, IMPORT, PORT_EXPORT


def repeated_keys(trade: DataFrame) -> DataFrame:
    """Summarize duplicate (country, product) keys, exact duplicate rows and their excess value by month and flow."""
    duplicate_count = F.col("copies") - 1
    return (
        trade.groupBy(
            "period",
            "flow",
            "country",
            "concm",
            "co_ncm",
            "ncm",
            "fob_usd",
            "weight_kg",
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("period", "flow", "country", product_code())
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(duplicate_count).alias("extra_copies"),
            exact_sum(duplicate_count * F.col("fob_usd")).alias("extra_usd"),
        )
        .groupBy("period", "flow")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.sum("extra_copies").alias("extra_copies"),
            exact_sum("extra_usd").alias("extra_usd"),
        )
    )


def find_unit_value_outliers(
    trade: DataFrame, factor: float = 20, min_peers: int = 5
) -> DataFrame:
    """Return records whose unit value (USD/kg) is more than `factor` times above or below the peer group median.

    Peer groups are defined by flow, product and year. Outliers are usually caused by a misparsed decimal point.
    """
    record_cols = (
        "period",
        "flow",
        "country",
        "product_code",
        "fob_usd",
        "weight_kg",
        "unit_value",
    )
    records = with_unit_values(trade).select(
        *record_cols, F.year("period").alias("year")
    )
    value = F.col("unit_value")
    median = F.col("median")
    return (
        with_median(records, "unit_value", ["flow", "product_code", "year"])
        .filter(
            (F.col("group_size") >= min_peers)
            & ((value > median * factor) | (value < median / factor))
        )
        .select(
            *record_cols,
            median.alias("median_value"),
            F.col("group_size").alias("peers"),
        )
    )


def compute_quote_coverage(quotes: DataFrame) -> DataFrame:
    """Compute monthly weekday coverage of FX quotes and the bias from out-of-period and duplicate quotes.

    The row-level circuit breaker does not check quote coverage. `daily_sell` is the mean with each quoted day
    of the month weighted equally, and `rate_bias` is the fraction by which the fact tables' rate exceeds it.
    """
    quote_date = F.col("quote_date")
    is_in_period = F.trunc(quote_date, "month") == F.col("period")
    daily = quotes.groupBy("period", quote_date).agg(
        F.count("*").alias("copies"), exact_sum("sell", RATE_DECIMALS).alias("sum")
    )
    weekdays = F.filter(
        F.sequence("period", F.last_day("period")), lambda day: F.weekday(day) < 5
    )
    monthly = daily.groupBy("period").agg(
        F.size(weekdays).alias("weekdays"),
        F.count_if(is_in_period & (F.weekday(quote_date) < 5))
        .cast("int")
        .alias("quoted_weekdays"),
        F.sum(F.when(is_in_period, F.col("copies") - 1).otherwise(0)).alias(
            "repeated_quotes"
        ),
        F.sum(F.when(is_in_period, 0).otherwise(F.col("copies"))).alias("stray_quotes"),
        (exact_sum("sum", RATE_DECIMALS) / F.sum("copies")).alias("mean_sell"),
        F.avg(F.when(is_in_period, F.col("sum") / F.col("copies"))).alias("daily_sell"),
    )
    return monthly.withColumn("rate_bias", F.col("mean_sell") / F.col("daily_sell") - 1)


def find_country_variants(trade: DataFrame) -> DataFrame:
    """Find country names that differ only in case, accents or whitespace from the most frequent (`canonical`) one.

    Rankings match names exactly, so a variant's `fob_usd` is excluded from the canonical country's total.
    """
    country_totals = trade.groupBy("country").agg(
        F.count("*").alias("row_count"), exact_sum("fob_usd").alias("fob_usd")
    )
    frequency_window = Window.partitionBy("folded").orderBy(
        F.desc("row_count"), "country"
    )
    return (
        with_normalized_label(country_totals, "country", "folded")
        .select(
            "country",
            F.first("country").over(frequency_window).alias("canonical"),
            "row_count",
            "fob_usd",
        )
        .filter("country != canonical")
    )


def audit_allocations(
    port_fact: DataFrame,
    origin_fact: DataFrame,
    survey: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Reconcile exported and allocated tonnes by month and commodity, with a `status` for expected mismatches."""
    keys = ["period", "commodity"]
    is_export = F.col("direction") == PORT_EXPORT
    exported = (
        port_fact.filter(is_export)
        .groupBy(keys)
        .agg(exact_sum("tonnes").alias("export_tonnes"))
    )
    allocated = (
        origin_fact.filter(is_export)
        .groupBy(keys)
        .agg(exact_sum("est_tonnes").alias("allocated_tonnes"))
    )
    mapping_counts = (
        crosswalk.dropna().groupBy("commodity").agg(F.count("*").alias("entries"))
    )
    surveyed = crosswalk.join(aggregate_national_production(survey), "crop").groupBy(
        keys
    )
    producing_counts = surveyed.agg(
        F.count_if(F.col("national_kt") > 0).alias("productive_entries")
    )
    status = (
        F.when(F.col("entries").isNull(), "unmapped")
        .when(F.col("productive_entries").isNull(), "no_survey")
        .when(F.col("productive_entries") == 0, "zero_production")
        .when(F.col("productive_entries") > 1, "multiplied")
        .otherwise("allocated")
    )
    return (
        exported.join(allocated, keys, "left")
        .join(producing_counts, keys, "left")
        .join(mapping_counts, "commodity", "left")
        .fillna(0.0, ["allocated_tonnes"])
        .select(*keys, "export_tonnes", "allocated_tonnes", status.alias("status"))
    )


def reconcile_port_and_customs(port_moves: DataFrame, trade: DataFrame) -> DataFrame:
    """Compare port tonnes with customs weight and value by month and flow, including month-over-month direction."""
    flow = F.when(F.col("direction") == PORT_EXPORT, EXPORT).otherwise(IMPORT)
    port_totals = port_moves.groupBy("period", flow.alias("flow")).agg(
        exact_sum("tonnes").alias("port_tonnes")
    )
    customs_totals = trade.groupBy("period", "flow").agg(
        (exact_sum("weight_kg", 3) / 1000).alias("customs_tonnes"),
        exact_sum("fob_usd").alias("customs_usd"),
    )
    return (
        port_totals.join(customs_totals, ["period", "flow"], "full")
        .withColumns(
            {
                "tonnes_ratio": F.try_divide("port_tonnes", "customs_tonnes"),
                "port_change": _monthly_growth("port_tonnes"),
                "usd_change": _monthly_growth("customs_usd"),
            }
        )
        .withColumn("same_direction", F.signum("port_change") == F.signum("usd_change"))
    )


def _monthly_growth(amount_col: str) -> Column:
    previous_month_window = (
        Window.partitionBy("flow").orderBy(month_index("period")).rangeBetween(-1, -1)
    )
    return (
        divide_by_positive(amount_col, F.max(amount_col).over(previous_month_window))
        - 1
    )
