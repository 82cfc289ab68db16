"""Dashboard measures.

`group_cols` and `partition_cols` are the columns that a visual groups by. Compute shares before filtering on
the members they compare, and changes before filtering on months. Changes and shares are fractions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import (
    exact_sum,
    net,
    relative_change,
    round_scaled,
    safe_divide,
    sum_to_cents,
)
from tradelake.functions.periods import month_change_label
from tradelake.functions.products import chapter
from tradelake.functions.text import percent_label
from tradelake.operators.timeline import lagged_sums, latest_month, align_to_calendar
from tradelake.vocabulary import EXPORT, IMPORT, PORT_EXPORT, PORT_IMPORT

TOP_N = 10


def trade_balance(
    trade_df: DataFrame, group_cols: Sequence[str] = ("period",)
) -> DataFrame:
    """Aggregate exports, imports and balance in USD and BRL from the customs fact or its monthly summary."""
    return trade_df.groupBy(*group_cols).agg(
        *_balance_columns("usd"), *_balance_columns("brl")
    )


def mean_rate(trade_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `mean_fx`, the average monthly exchange rate, weighting months equally regardless of row count."""
    monthly_df = trade_df.groupBy(*dict.fromkeys((*group_cols, "period"))).agg(
        F.max("fx_sell").alias("fx_sell")
    )
    return monthly_df.groupBy(*group_cols).agg(F.avg("fx_sell").alias("mean_fx"))


def balance_trend(trade_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the trade balance and its MoM and YoY change for every calendar month, including months with no data."""
    lags = {"now": 0, "month_ago": 1, "year_ago": 12}
    return align_to_calendar(
        trade_balance(trade_df, (*group_cols, "period")), lags, group_cols
    ).select(
        *group_cols,
        "period",
        "now.*",
        relative_change("now.balance_usd", "month_ago.balance_usd").alias("mom"),
        relative_change("now.balance_usd", "year_ago.balance_usd").alias("yoy"),
    )


def yearly_overview(trade_df: DataFrame) -> DataFrame:
    """Return the yearly balance and mean exchange rate. A partial year is compared with the same months a year earlier."""
    monthly_df = trade_df.groupBy("period").agg(
        *_balance_columns("usd"),
        *_balance_columns("brl"),
        F.max("fx_sell").alias("fx_sell"),
    )
    amount_cols = ("export_usd", "import_usd", "balance_usd", "balance_brl")
    return (
        align_to_calendar(monthly_df, {"now": 0, "year_ago": 12})
        .groupBy(F.year("period").alias("year"))
        .agg(
            F.count("now").cast("int").alias("months"),
            *(sum_to_cents(f"now.{name}").alias(name) for name in amount_cols),
            F.avg("now.fx_sell").alias("mean_fx"),
            sum_to_cents("year_ago.balance_usd").alias("prior_balance_usd"),
        )
        .filter("months > 0")
        .withColumn("yoy", relative_change("balance_usd", "prior_balance_usd"))
    )


def signed_fob_usd() -> Column:
    """Return a customs row's contribution to the balance: `fob_usd` for exports, negated otherwise."""
    return F.when(F.col("flow") == EXPORT, F.col("fob_usd")).otherwise(
        -F.col("fob_usd")
    )


def country_balance_trend(trade_df: DataFrame) -> DataFrame:
    """Return the monthly USD balance per country with its MoM and YoY change.

    A month is included if the country has a balance in that month, one month earlier or one year earlier.
    """
    balances_df = trade_df.groupBy("country", "period").agg(
        sum_to_cents(signed_fob_usd()).alias("balance")
    )
    lagged_df = lagged_sums(
        balances_df,
        ["country"],
        "balance",
        {"balance_usd": 0, "month_ago": 1, "year_ago": 12},
    )
    return lagged_df.filter(F.col("period") <= latest_month(trade_df)).select(
        "country",
        "period",
        "balance_usd",
        relative_change("balance_usd", "month_ago").alias("mom"),
        relative_change("balance_usd", "year_ago").alias("yoy"),
    )


def with_share(
    totals_df: DataFrame,
    amount_col: str,
    partition_cols: Sequence[str],
    default: float | None = None,
) -> DataFrame:
    """Add each member's `share` of its group total, or `default` if that total is zero.

    `totals_df` must already be summed to the cent, with one row per member (e.g. country or state).
    """
    group_total = (
        F.sum(F.rint(F.col(amount_col) * 100)).over(Window.partitionBy(*partition_cols))
        / 100
    )
    return totals_df.withColumn("share", safe_divide(amount_col, group_total, default))


def top_n(
    totals_df: DataFrame, amount_col: str, partition_cols: Sequence[str], n: int = TOP_N
) -> DataFrame:
    """Return the top `n` rows per group by `amount_col`, including ties, with their rank in `place`."""
    rank = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc(amount_col))
    )
    return totals_df.withColumn("place", rank).filter(F.col("place") <= n)


def top_countries(
    trade_df: DataFrame,
    partition_cols: Sequence[str] = ("period", "flow"),
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` partner countries by value, with their share of trade with all countries."""
    totals_df = trade_df.groupBy(*partition_cols, "country").agg(
        sum_to_cents("fob_usd").alias("fob_usd")
    )
    top_df = top_n(
        with_share(totals_df, "fob_usd", partition_cols), "fob_usd", partition_cols, n
    )
    return top_df.select(*partition_cols, "country", "place", "fob_usd", "share")


def slicer_totals(trade_df: DataFrame) -> DataFrame:
    """Aggregate customs totals per flow for every subset of year, country and chapter, labeled in `sliced_by`."""
    slicer_cols = ("year", "country", "chapter")
    sum_exprs = (
        exact_sum("fob_usd").alias("fob_usd"),
        exact_sum("weight_kg", 3).alias("weight_kg"),
    )
    # Grouping sets replicate their input once per set, so pre-aggregate to the finest grain first.
    grouped = trade_df.groupBy(
        "flow",
        F.year("period").alias("year"),
        "country",
        chapter("product_code").alias("chapter"),
    )
    preaggregated_df = grouped.agg(F.count("*").alias("row_count"), *sum_exprs)
    grouping_sets = [
        ("flow", *subset)
        for size in range(len(slicer_cols) + 1)
        for subset in combinations(slicer_cols, size)
    ]
    sliced_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in slicer_cols)
    )
    return (
        preaggregated_df.groupingSets(grouping_sets, "flow", *slicer_cols)
        .agg(
            sliced_by.alias("sliced_by"),
            F.sum("row_count").alias("row_count"),
            *sum_exprs,
        )
        .replace("", "none", ["sliced_by"])
        .select("sliced_by", "flow", *slicer_cols, "row_count", "fob_usd", "weight_kg")
    )


def port_volume(
    port_df: DataFrame, group_cols: Sequence[str] = ("port_id", "period")
) -> DataFrame:
    """Aggregate total, export and import tonnes. A direction with no rows is null, not zero."""
    direction = F.col("direction")
    tonnes = F.col("tonnes")
    return port_df.groupBy(*group_cols).agg(
        exact_sum(tonnes).alias("total_tonnes"),
        exact_sum(F.when(direction == PORT_EXPORT, tonnes)).alias("export_tonnes"),
        exact_sum(F.when(direction == PORT_IMPORT, tonnes)).alias("import_tonnes"),
    )


def volume_change(
    port_df: DataFrame, group_cols: Sequence[str] = ("port_id", "commodity")
) -> DataFrame:
    """Compute the MoM change in tonnes per series. A series with rows last month but none this month gets -1."""
    lagged_df = lagged_sums(
        port_df, group_cols, "tonnes", {"tonnes": 0, "prior_tonnes": 1}
    )
    mom = relative_change("tonnes", "prior_tonnes", signed_base=True)
    return lagged_df.filter(F.col("period") <= latest_month(port_df)).withColumn(
        "mom", mom
    )


def mover_rank(*partition_cols: str) -> Column:
    """Return the dense rank by absolute `mom`, descending. A null change is treated as zero."""
    magnitude = F.coalesce(round_scaled(F.abs("mom"), 9), F.lit(0.0))
    return F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(magnitude.desc())
    )


def top_movers(
    port_df: DataFrame, partition_cols: Sequence[str] = ("port_id",), n: int = TOP_N
) -> DataFrame:
    """Return each month's commodities with the largest relative increase or decrease.

    Commodities with no rows in the month are filtered out after ranking, so the ranks can have gaps.
    """
    rank = mover_rank(*partition_cols, "period")
    return (
        volume_change(port_df, (*partition_cols, "commodity"))
        .select(
            *partition_cols,
            "period",
            "commodity",
            rank.alias("mover_rank"),
            "tonnes",
            "prior_tonnes",
            "mom",
        )
        .filter((F.col("mover_rank") <= n) & F.col("tonnes").isNotNull())
        .withColumn("caption", month_change_label(F.col("period")))
    )


def state_shares(
    origin_exports_df: DataFrame, partition_cols: Sequence[str] = ("year", "commodity")
) -> DataFrame:
    """Return each state's share of estimated exports, with its label for the tile map."""
    with_year_df = origin_exports_df.withColumn("year", F.year("period"))
    totals_df = with_year_df.groupBy(*partition_cols, "state").agg(
        sum_to_cents("est_tonnes").alias("est_tonnes")
    )
    shares_df = with_share(totals_df, "est_tonnes", partition_cols, default=0.0)
    return shares_df.withColumn("label", percent_label(F.col("state"), F.col("share")))


def _balance_columns(currency: str) -> list[Column]:
    exports, imports = (
        sum_to_cents(F.when(F.col("flow") == flow, F.col(f"fob_{currency}")))
        for flow in (EXPORT, IMPORT)
    )
    return [
        exports.alias(f"export_{currency}"),
        imports.alias(f"import_{currency}"),
        net(exports, imports).alias(f"balance_{currency}"),
    ]
