"""Seasonal models of port tonnage, one per port, commodity and direction.

Spark aggregates the rows by month and collects each series into one short array. NumPy then fits a
whole batch of series at once with Tukey's median polish, on an array of shape (series, year, month).
Medians keep outliers from distorting the level and seasonal components.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.amounts import exact_sum, round_scaled

SERIES_KEY = ("port_id", "commodity", "direction")

# Shorter series do not cover two full seasonal cycles.
MIN_MONTHS = 24
MEDIAN_POLISH_ITERATIONS = 10

# A month is abnormal if it is above or below its fitted value (level * season) by more than this factor.
ABNORMAL_FACTOR = 2.0


def monthly_tonnes(moves_df: DataFrame) -> DataFrame:
    return moves_df.groupBy(*SERIES_KEY, "period").agg(
        exact_sum("tonnes").alias("tonnes")
    )


def decompose_seasonality(
    moves_df: DataFrame, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Decompose positive monthly tonnes into the product of a yearly `level`, `season` and `irregular` residual."""
    monthly_df = (
        monthly_tonnes(moves_df)
        .withColumn("tonnes", round_scaled("tonnes", 2))
        .filter("tonnes > 0")
    )
    series_df = monthly_df.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("period", "tonnes"))).alias("months")
    )
    decompose_udf = F.arrow_udf(
        _split,
        "array<struct<period date, tonnes double, level double, season double, irregular double>>",
    )
    return (
        series_df.filter(F.size("months") >= min_months)
        .select(*SERIES_KEY, F.inline_outer(decompose_udf("months")))
        .withColumn(
            "abnormal",
            ~F.col("irregular").between(1 / ABNORMAL_FACTOR, ABNORMAL_FACTOR),
        )
    )


def forecast(moves_df: DataFrame, year: int, min_months: int = MIN_MONTHS) -> DataFrame:
    """Forecast the twelve months of `year` using only earlier data, alongside a naive baseline and the actuals.

    The forecast is the smoothed seasonal component times the recent level. The baseline is the historical mean.
    """
    observation = F.struct("period", "tonnes")
    is_past = F.col("period") < date(year, 1, 1)
    series_df = (
        monthly_tonnes(moves_df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.when(is_past, observation))).alias("past"),
            F.map_from_entries(
                F.collect_list(F.when(F.year("period") == year, observation))
            ).alias("actuals"),
            F.try_divide(
                exact_sum(F.when(is_past, F.col("tonnes"))), F.count_if(is_past)
            ).alias("baseline_tonnes"),
        )
    )
    forecast_udf = F.arrow_udf(_forecast_batch, "array<double>")
    return (
        series_df.filter(F.size("past") >= min_months)
        .select(
            "*",
            F.posexplode_outer(forecast_udf("past")).alias("month", "forecast_tonnes"),
        )
        .withColumn("period", F.add_months(F.lit(date(year, 1, 1)), "month"))
        .select(
            *SERIES_KEY,
            "period",
            "forecast_tonnes",
            "baseline_tonnes",
            F.try_element_at("actuals", "period").alias("actual_tonnes"),
        )
    )


class _Panel:
    """A batch of series, each a sorted list of (period, tonnes), fitted by median polish in log space."""

    def __init__(self, batch: pa.ListArray) -> None:
        self.periods, self.tonnes = batch.flatten().flatten()
        lengths = batch.value_lengths().to_numpy()
        self.offsets = np.concatenate([[0], lengths.cumsum()]).astype("int32")
        self.series = np.repeat(np.arange(len(batch)), lengths)
        year, self.month = np.divmod(
            self.periods.to_numpy(False).astype("datetime64[M]").astype("int64"), 12
        )
        # Index years densely within each series, so that an outlier date does not inflate the array.
        year_changes = (np.diff(year, prepend=year[:1]) != 0).cumsum()
        self.year = year_changes - year_changes[self.offsets[self.series]]

        tonnes = self.tonnes.to_numpy()
        self.rest = np.full((len(batch), self.year.max(initial=0) + 1, 12), np.nan)
        self.rest[self.series, self.year, self.month] = np.log(
            np.where(tonnes > 0, tonnes, np.nan)
        )
        self.level = np.zeros(self.rest.shape[:2])
        self.season = np.zeros((len(batch), 12))
        for _ in range(MEDIAN_POLISH_ITERATIONS):
            for effect, axis in ((self.level, 2), (self.season, 1)):
                median = _nanmedian_or_zero(self.rest, axis)
                self.rest -= median
                effect += median.squeeze(axis)


def _nanmedian_or_zero(values: np.ndarray, axis: int) -> np.ndarray:
    """Return the median along `axis`, ignoring NaNs, or zero where all values are NaN."""
    sorted_values = np.sort(values, axis)
    count = (~np.isnan(values)).sum(axis, keepdims=True)
    low, high = (
        np.take_along_axis(sorted_values, index, axis)
        for index in ((count - 1) // 2, count // 2)
    )
    return np.nan_to_num((low + high) / 2)


def _split(batch: pa.Array) -> pa.Array:
    panel = _Panel(batch)
    columns = {
        "period": panel.periods,
        "tonnes": panel.tonnes,
        "level": np.exp(panel.level[panel.series, panel.year]),
        "season": np.exp(panel.season[panel.series, panel.month]),
        "irregular": np.exp(panel.rest[panel.series, panel.year, panel.month]),
    }
    return pa.ListArray.from_arrays(
        panel.offsets, pa.record_batch(columns).to_struct_array()
    )


def _forecast_batch(batch: pa.Array) -> pa.Array:
    panel = _Panel(batch)
    # Each calendar month's effect is estimated from only a few years, so smooth it with the adjacent months.
    season = np.exp(
        (np.roll(panel.season, 1, 1) + 2 * panel.season + np.roll(panel.season, -1, 1))
        / 4
    )
    lag = panel.offsets[panel.series + 1] - 1 - np.arange(len(panel.series))
    deseasonalized = panel.tonnes.to_numpy() / season[panel.series, panel.month]
    recent = np.full((len(batch), 12), np.nan)
    recent[panel.series[lag < 12], lag[lag < 12]] = deseasonalized[lag < 12]
    tonnes = _nanmedian_or_zero(recent, 1).clip(min=0) * season
    return pa.ListArray.from_arrays(
        np.arange(0, tonnes.size + 1, 12, dtype="int32"), tonnes.ravel()
    )
