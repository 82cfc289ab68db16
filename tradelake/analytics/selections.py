"""Period-over-period dashboard measures for an arbitrary selection of months.

`selections_df` has one row per `selection` name and `period` in that selection. A lag shifts the whole
selection: April to June is compared with March to May, not with the previous quarter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.analytics.measures import mover_rank, signed_fob_usd
from tradelake.execution import broadcast_if_small
from tradelake.functions.amounts import exact_sum, relative_change, sum_to_cents
from tradelake.functions.periods import month_change_label
from tradelake.operators.timeline import month_spine


def build_period_selections(fact_df: DataFrame) -> DataFrame:
    """Build the quarter ('2024-Q1') and month-of-year ('M03') selections covering a fact table's date range."""
    quarter_label = F.format_string("%d-Q%d", F.year("period"), F.quarter("period"))
    labels = F.array(quarter_label, F.format_string("M%02d", F.month("period")))
    return month_spine(fact_df, F.min("period"), F.max("period")).select(
        F.explode(labels).alias("selection"), "period"
    )


def balance_change(trade_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Return each selection's USD balance with its MoM and YoY change. `months` counts its months with data."""
    lags = {"balance_usd": 0, "month_back_usd": 1, "year_back_usd": 12}
    balances_df = _lagged_sums(trade_df, selections_df, (), signed_fob_usd(), lags)
    all_selections_df = (
        selections_df.select("selection")
        .distinct()
        .join(balances_df, "selection", "left")
    )
    mom, yoy = (
        relative_change("balance_usd", prior_col)
        for prior_col in ("month_back_usd", "year_back_usd")
    )
    return all_selections_df.fillna(0, ["months"]).withColumns({"mom": mom, "yoy": yoy})


def volume_movers(port_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Rank each port's commodities by their relative change against the selection shifted back one month.

    A commodity with rows only in the shifted selection still occupies a rank, but its `mover_rank` is null.
    """
    tonnes_df = _lagged_sums(
        port_df,
        selections_df,
        ("port_id", "commodity"),
        F.col("tonnes"),
        {"tonnes": 0, "prior_tonnes": 1},
    )
    changes_df = tonnes_df.drop("months").withColumn(
        "mom", relative_change("tonnes", "prior_tonnes", signed_base=True)
    )
    ranked_df = changes_df.withColumn(
        "mover_rank",
        F.when(F.col("tonnes").isNotNull(), mover_rank("selection", "port_id")),
    )
    captions_df = selections_df.groupBy("selection").agg(
        month_change_label(F.max("period")).alias("caption")
    )
    return ranked_df.join(broadcast_if_small(captions_df), "selection")


def _lagged_sums(
    df: DataFrame,
    selections_df: DataFrame,
    group_cols: Sequence[str],
    amount: Column,
    lags: Mapping[str, int],
) -> DataFrame:
    """Sum `amount` over each selection shifted back by each lag, pre-aggregating by month before the join fans out."""
    monthly_df = df.groupBy(*group_cols, "period").agg(
        exact_sum(amount).alias("amount")
    )
    shifted_df = (
        selections_df.select("selection", "period")
        .distinct()
        .withColumn("lag", F.explode(F.lit(list(lags.values()))))
    )
    shifted_df = broadcast_if_small(
        shifted_df.withColumn("period", F.add_months("period", -F.col("lag")))
    )
    sum_exprs = [
        sum_to_cents(F.when(F.col("lag") == lag, F.col("amount"))).alias(name)
        for name, lag in lags.items()
    ]
    month_count = F.count_if(F.col("lag") == 0).cast("int").alias("months")
    return (
        monthly_df.join(shifted_df, "period")
        .groupBy("selection", *group_cols)
        .agg(month_count, *sum_exprs)
    )
