"""Regress export volume on seasonality and the exchange rate to compare how much variance each explains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import divide_by_positive, sum_to_cents
from tradelake.gold.facts import RATE_DECIMALS
from tradelake.operators.timeline import join_by_month
from tradelake.vocabulary import PORT_EXPORT


def build_export_observations(
    moves: DataFrame, quotes: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return `y` (log tonnes) and `x` (log exchange rate) for each series and month that has both exports and quotes."""
    exports = moves.filter(F.col("direction") == PORT_EXPORT)
    monthly = (
        exports.groupBy(*series_keys, "period")
        .agg(sum_to_cents("tonnes").alias("tonnes"))
        .filter("tonnes > 0")
    )
    # Sum scaled integers and divide once, so that equal means are bit-identical and a pegged rate has zero variance.
    mean_sell = F.sum(F.rint(F.col("sell") * 10**RATE_DECIMALS)) / (
        F.count("*") * 10**RATE_DECIMALS
    )
    with_rate = join_by_month(
        monthly, quotes.groupBy("period").agg(mean_sell.alias("mean_sell"))
    )
    return with_rate.select(
        *series_keys,
        "period",
        F.log("tonnes").alias("y"),
        F.log("mean_sell").alias("x"),
    )


def fit_season_and_rate(
    observations: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Fit three least-squares regressions of `y` per series: on calendar month, on `x`, and on both.

    Month fixed effects are equivalent to demeaning within each calendar month (Frisch-Waugh-Lovell), so all
    three fits have closed forms in variances and covariances and need no solver or Python UDF.
    """
    month_window = Window.partitionBy(*series_keys, F.month("period"))
    moments = {"xx": F.var_pop("x"), "yy": F.var_pop("y"), "xy": F.covar_pop("x", "y")}
    series_stats = (
        observations.repartition(*series_keys)
        .withColumns(
            {
                f"within_{name}": moment.over(month_window)
                for name, moment in moments.items()
            }
        )
        .groupBy(*series_keys)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.size(F.collect_set(F.month("period"))).alias("calendar_months"),
            *(moment.alias(name) for name, moment in moments.items()),
            *(F.avg(f"within_{name}").alias(f"within_{name}") for name in moments),
        )
    )

    def explained_by_slope(prefix: str) -> Column:
        return divide_by_positive(F.col(f"{prefix}xy") ** 2, f"{prefix}xx", 0.0)

    def r_squared(explained_variance: Column) -> Column:
        return F.when(
            F.col("yy") > 0,
            F.least(
                F.greatest(F.try_divide(explained_variance, "yy"), F.lit(0.0)),
                F.lit(1.0),
            ),
        )

    seasonal_variance = F.col("yy") - F.col("within_yy")
    r2_season = r_squared(seasonal_variance)
    r2_fx = r_squared(explained_by_slope(""))
    return series_stats.select(
        *series_keys,
        "months",
        "calendar_months",
        r2_season.alias("r2_season"),
        r2_fx.alias("r2_fx"),
        F.greatest(
            r_squared(seasonal_variance + explained_by_slope("within_")), r2_fx
        ).alias("r2_both"),
        divide_by_positive("within_xy", "within_xx").alias("fx_elasticity"),
    )


def season_versus_rate(
    moves: DataFrame, quotes: DataFrame, min_months: int = 36
) -> DataFrame:
    """Fit the three regressions for each port and commodity with at least `min_months` monthly observations."""
    series_keys = ("port_id", "commodity")
    fits = fit_season_and_rate(
        build_export_observations(moves, quotes, series_keys), series_keys
    )
    return fits.filter(F.col("months") >= min_months).drop("calendar_months")
