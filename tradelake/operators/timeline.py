"""Monthly time series operators. Lags use calendar months rather than row offsets, so gaps are preserved.

A table with one row per month stays small regardless of data volume: a century is 1,200 rows. It is
therefore safe to broadcast such tables and to process all months of one series in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import sum_to_cents
from tradelake.functions.periods import month_sequence


def distinct_months(rows: DataFrame) -> DataFrame:
    """Return the distinct periods of `rows`. Only the `period` column is scanned."""
    return rows.select("period").distinct()


def collect_months(rows: DataFrame) -> list[date]:
    """Collect `distinct_months` into a sorted list, for use in static partition pruning."""
    return sorted(period for (period,) in distinct_months(rows).collect())


def latest_month(rows: DataFrame) -> Column:
    """Return the latest period of `rows` as a scalar subquery."""
    return rows.agg(F.max("period")).scalar()


def join_by_month(rows: DataFrame, monthly: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join a table with at most one row per period, to avoid shuffling `rows`."""
    return rows.join(F.broadcast(monthly), "period", how)


def month_spine(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Return one row per month from `start` to `end`, which are literals or aggregates over `rows`."""
    return rows.agg(month_sequence(start, end).alias("months")).select(
        F.explode("months").alias("period")
    )


def align_to_calendar(
    monthly: DataFrame, lags: Mapping[str, int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Reindex each series, which has one row per month, onto a dense calendar from its first month to its last.

    Each entry in `lags` adds a struct column with the series' measures from that many months earlier,
    or null if that month has no row.
    """
    measures = F.struct(
        *(name for name in monthly.columns if name not in (*group_cols, "period"))
    )
    series_df = monthly.groupBy(*group_cols).agg(
        month_sequence(F.min("period"), F.max("period")).alias("span"),
        F.map_from_entries(F.collect_list(F.struct("period", measures))).alias(
            "by_month"
        ),
    )
    calendar_df = series_df.select(
        *group_cols, "by_month", F.explode("span").alias("period")
    )
    lag_cols = [
        F.try_element_at("by_month", F.add_months("period", -lag)).alias(name)
        for name, lag in lags.items()
    ]
    return calendar_df.select(*group_cols, "period", *lag_cols)


def lagged_sums(
    rows: DataFrame, group_cols: Sequence[str], amount_col: str, lags: Mapping[str, int]
) -> DataFrame:
    """Return, per series and month, the monthly sum of `amount_col` at each lag, to the cent.

    A month is included if any of its sums has input, so a series that has just ended still appears.
    Each row is exploded once per lag and shifted forward, which needs a single aggregation and
    no window or dense calendar.
    """
    exploded_df = rows.select(
        *group_cols,
        "period",
        amount_col,
        F.explode(F.lit(list(lags.values()))).alias("lag"),
    )
    sums = [
        sum_to_cents(F.when(F.col("lag") == lag, F.col(amount_col))).alias(name)
        for name, lag in lags.items()
    ]
    return exploded_df.groupBy(
        *group_cols, F.add_months("period", "lag").alias("period")
    ).agg(*sums)


def forward_fill(
    monthly: DataFrame, group_cols: Sequence[str], until: Column
) -> DataFrame:
    """Forward-fill each row of a monthly series until the next row, and the last row through `until`.

    `as_of` is the month of the source row. An equi-join with the result is equivalent to an as-of join.
    """
    next_period = F.lead("period").over(
        Window.partitionBy(*group_cols).orderBy("period")
    )
    intervals_df = (
        monthly.withColumn("following", next_period)
        .withColumn("until", until)
        .withColumnRenamed("period", "as_of")
    )
    months = month_sequence(
        F.col("as_of"), F.least(F.add_months("following", -1), F.col("until"))
    )
    return intervals_df.withColumn("period", F.explode(months)).drop(
        "following", "until"
    )
