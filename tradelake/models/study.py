"""Hypothesis tests for the lake's two research questions, run on the full history.

Findings have one row per `hypothesis`, `subject` and `statistic`, with the sample size in `months`,
the `value` and, for a test, the `p_value`. `hypothesis_holds` is the result for the whole subject.
The tests assume independent months, which overstates significance for trending series, so treat
p-values as indicative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.analytics.audits import reconcile_port_and_customs
from tradelake.functions.amounts import divide_by_positive
from tradelake.gold.facts import aggregate_national_production
from tradelake.models.regression import build_export_observations, fit_season_and_rate
from tradelake.sources.inputs import SilverTables

SIGNIFICANCE = 0.05

# Commodities that map to no crop are tested too, as a control group.
OTHER_CARGO = "other cargo"


def season_outweighs_rate(silver: SilverTables, crosswalk_df: DataFrame) -> DataFrame:
    """Test, per crop, whether the harvest season explains more of national exports than the exchange rate.

    Each factor's incremental R-squared over the other is assessed with a partial F-test. The hypothesis
    holds if the season's gain is significant and the larger of the two. `harvest_correlation` also
    reports the correlation between seasonally adjusted exports and the surveyed harvest size.
    """
    moves_df = silver.port.join(
        crosswalk_df.dropna().distinct(), "commodity", "left"
    ).fillna(OTHER_CARGO, ["crop"])
    exports_df = build_export_observations(moves_df, silver.fx, ["crop"])
    adjusted_df = exports_df.withColumn(
        "y", F.col("y") - F.avg("y").over(Window.partitionBy("crop", F.month("period")))
    )
    harvest_stats_df = (
        adjusted_df.join(
            aggregate_national_production(silver.crop).filter("national_kt > 0"),
            ["period", "crop"],
        )
        .groupBy("crop")
        .agg(
            F.count("*").alias("surveys"),
            _correlation(F.col("y"), F.log("national_kt")).alias("harvest_r"),
        )
    )
    fits_df = (
        fit_season_and_rate(exports_df, ["crop"])
        .join(harvest_stats_df, "crop", "left")
        .fillna(0, ["surveys"])
    )

    n_months = F.col("months")
    r2_both = F.col("r2_both")
    n_seasons = F.col("calendar_months")
    season_gain = r2_both - F.col("r2_fx")
    rate_gain = r2_both - F.col("r2_season")
    season_p = _f_test(
        season_gain, n_seasons - 1, 1 - r2_both, n_months - n_seasons - 1
    )
    rate_p = _f_test(rate_gain, F.lit(1), 1 - r2_both, n_months - n_seasons - 1)
    n_surveys = F.col("surveys")
    harvest_r = F.col("harvest_r")
    statistics = {
        "variance_from_season": (n_months, season_gain, season_p),
        "variance_from_rate": (n_months, rate_gain, rate_p),
        "rate_elasticity": (n_months, F.col("fx_elasticity"), rate_p),
        "harvest_correlation": (
            n_surveys,
            harvest_r,
            _correlation_test(harvest_r, n_surveys),
        ),
    }
    is_supported = (season_p < SIGNIFICANCE) & (season_gain > rate_gain)
    return _build_findings(
        fits_df, "season_outweighs_rate", "crop", statistics, is_supported
    )


def ports_track_customs(silver: SilverTables) -> DataFrame:
    """Test, per flow, whether port tonnage correlates with the trade value recorded by customs.

    Tonnes and dollars are not directly comparable, and shared trends cause spurious correlation in levels.
    The hypothesis therefore holds only if the monthly changes correlate positively and significantly.
    """
    port_change = F.log1p("port_change")
    usd_change = F.log1p("usd_change")
    port_level = F.log("port_tonnes")
    usd_level = F.log("customs_usd")
    flows_df = (
        reconcile_port_and_customs(silver.port, silver.trade)
        .groupBy("flow")
        .agg(
            F.count(port_change + usd_change).alias("changes"),
            _correlation(port_change, usd_change).alias("change_r"),
            F.count(port_level + usd_level).alias("levels"),
            _correlation(port_level, usd_level).alias("level_r"),
            F.count("same_direction").alias("moves"),
            F.count_if("same_direction").alias("agreeing"),
            F.count("tonnes_ratio").alias("ratios"),
            F.median("tonnes_ratio").alias("ratio"),
        )
    )
    n_changes, change_r, n_levels, level_r = map(
        F.col, ("changes", "change_r", "levels", "level_r")
    )
    n_trials = F.col("moves")
    n_agree = F.col("agreeing")
    change_p = _correlation_test(change_r, n_changes)
    sign_p = F.when(
        n_agree > 0, _incomplete_beta(F.lit(0.5), n_agree, n_trials - n_agree + 1)
    ).when(n_trials > 0, 1.0)
    statistics = {
        "change_correlation": (n_changes, change_r, change_p),
        "level_correlation": (n_levels, level_r, _correlation_test(level_r, n_levels)),
        "same_direction_share": (n_trials, F.try_divide(n_agree, n_trials), sign_p),
        "median_tonnes_ratio": (
            F.col("ratios"),
            F.col("ratio"),
            F.lit(None).cast("double"),
        ),
    }
    return _build_findings(
        flows_df,
        "ports_track_customs",
        "flow",
        statistics,
        (change_p < SIGNIFICANCE) & (change_r > 0),
    )


def _build_findings(
    df: DataFrame,
    hypothesis: str,
    subject_col: str,
    statistics: dict[str, tuple[Column, ...]],
    is_supported: Column,
) -> DataFrame:
    statistic_structs = [
        F.struct(
            F.lit(name).alias("statistic"),
            n.cast("int").alias("months"),
            value.alias("value"),
            p.alias("p_value"),
        )
        for name, (n, value, p) in statistics.items()
    ]
    return df.select(
        F.lit(hypothesis).alias("hypothesis"),
        F.col(subject_col).alias("subject"),
        F.inline(F.array(*statistic_structs)),
        is_supported.eqNullSafe(True).alias("hypothesis_holds"),
    )


def _correlation(y: Column, x: Column) -> Column:
    """Return Pearson's r as an aggregate. The result is null for a constant series, where `corr` would raise."""
    return divide_by_positive(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def _correlation_test(r: Column, sample_size: Column) -> Column:
    return _f_test(r * r, F.lit(1), 1 - r * r, sample_size - 2)


def _f_test(
    explained: Column, explained_dof: Column, residual: Column, residual_dof: Column
) -> Column:
    """Return the F-test p-value for terms that add `explained` variance and leave `residual` unexplained."""
    residual_share = divide_by_positive(
        F.greatest(residual, F.lit(0.0)), explained + residual
    )
    return _incomplete_beta(residual_share, residual_dof / 2, explained_dof / 2)


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularized incomplete beta function using Commons Math, which ships with Spark."""
    args = (arg.cast("double") for arg in (F.least(x, F.lit(1.0)), a, b))
    value = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), *args
    )
    return F.when((x >= 0) & (a > 0) & (b > 0), value.cast("double"))
