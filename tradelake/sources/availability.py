"""Data availability and fetch timeliness metrics for each source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.periods import month_index, request_window, target_period
from tradelake.sources.inputs import union_with_tag
from tradelake.vocabulary import MIN_HISTORY_DATE

# Range of months to search for each source's earliest data.
PROBE_RANGE = (date(2015, 1, 1), date(2020, 12, 1))


def find_history_start(
    sources: dict[str, DataFrame],
    probe_range: tuple[date, date] = PROBE_RANGE,
    min_date: date = MIN_HISTORY_DATE,
) -> DataFrame:
    """Return each source's first month and the shared backfill start, `common_start`, no earlier than `min_date`.

    Sources without data in `probe_range` do not affect `common_start`. `limiting` flags those that determine it.
    """
    periods = union_with_tag(
        {name: df.select("period") for name, df in sources.items()}
    )
    first_periods = [
        F.min(F.when(F.col("source") == name, F.col("period"))).alias(name)
        for name in sources
    ]
    return (
        periods.filter(F.col("period").between(*probe_range))
        .agg(*first_periods)
        .withColumn("common_start", F.greatest(F.lit(min_date), *sources))
        .unpivot("common_start", list(sources), "source", "first_period")
        .selectExpr(
            "source",
            "first_period",
            "common_start",
            "first_period <=> common_start AS limiting",
        )
    )


def compute_fetch_timeliness(fetches: DataFrame) -> DataFrame:
    """Count on-time, late and early fetches per source and target month (the month a run on the fetch date requests)."""
    with_target_period = fetches.withColumn(
        "target_period", target_period(F.col("fetched_at"))
    )
    months_late = month_index("target_period") - month_index("period")
    request_columns = [
        column.alias(name) for name, column in request_window("target_period").items()
    ]
    return (
        with_target_period.groupBy("source", "target_period")
        .agg(
            F.count_if(months_late == 0).alias("on_time"),
            F.count_if(months_late > 0).alias("late"),
            F.count_if(months_late < 0).alias("early"),
            F.greatest(F.max(months_late), F.lit(0)).alias("max_months_late"),
        )
        .select(
            "source",
            "target_period",
            *request_columns,
            "on_time",
            "late",
            "early",
            "max_months_late",
        )
    )
