"""The monthly calendar, the only conformed dimension shared by the fact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.periods import crop_year, month_abbreviation
from tradelake.operators.timeline import join_by_month, month_spine
from tradelake.vocabulary import MIN_HISTORY_DATE


def with_month_labels(df: DataFrame) -> DataFrame:
    """Add the calendar attributes to a DataFrame with a `period` column."""
    return df.withColumns(
        {
            "year": F.date_format("period", "yyyy"),
            "month_no": F.month("period"),
            "month_abbr": month_abbreviation("period"),
            "year_month": F.date_format("period", "yyyy-MM"),
            "crop_year": crop_year("period"),
        }
    )


def calendar(
    trade_df: DataFrame, start: date = MIN_HISTORY_DATE, today: date | None = None
) -> DataFrame:
    """Return one row per month from `start` through `today`, with the month's customs record count.

    If `today` is omitted, the calendar ends at the latest `loaded_at` in `trade_df`.
    """
    months_df = month_spine(
        trade_df,
        F.lit(start),
        F.lit(today) if today else F.max("loaded_at").cast("date"),
    )
    counts_df = trade_df.groupBy("period").agg(F.count("*").alias("trade_records"))
    return join_by_month(with_month_labels(months_df), counts_df, "left").fillna(
        0, ["trade_records"]
    )
