"""Analyses across successive releases of the crop survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.amounts import exact_sum, round_scaled
from tradelake.functions.periods import crop_year
from tradelake.gold.facts import (
    PRODUCTION_DECIMALS,
    aggregate_national_production,
    state_share,
)
from tradelake.operators.timeline import forward_fill, latest_month
from tradelake.vocabulary import PORT_EXPORT


def aggregate_state_production(survey: DataFrame) -> DataFrame:
    """Sum `production_kt` by crop, state and month, including duplicate rows."""
    production = exact_sum("production_kt", PRODUCTION_DECIMALS).alias("production_kt")
    return survey.groupBy("crop", "state", "period").agg(production)


def compute_survey_revisions(survey: DataFrame) -> DataFrame:
    """Compute the change in each state's estimate since the previous and the first survey of the crop year."""
    crop_year_window = Window.partitionBy("crop", "state", "crop_year").orderBy(
        "period"
    )
    production = F.col("production_kt")
    return (
        aggregate_state_production(survey)
        .withColumn("crop_year", crop_year("period"))
        .select(
            "crop",
            "state",
            "period",
            "crop_year",
            production,
            F.lag("period").over(crop_year_window).alias("previous_period"),
            round_scaled(
                production - F.lag(production).over(crop_year_window),
                PRODUCTION_DECIMALS,
            ).alias("revision_kt"),
            (
                F.try_divide(production, F.first(production).over(crop_year_window)) - 1
            ).alias("since_first"),
        )
    )


def allocate_origin_by_latest_survey(
    port_moves: DataFrame, survey: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Allocate each port's yearly crop exports to states using the latest survey with positive production.

    The origin fact table excludes months without a survey. Here the previous survey is forward-filled instead,
    and `carried_tonnes` is the part of the estimate that is based on forward-filled shares.
    """
    production = aggregate_state_production(survey).join(
        aggregate_national_production(survey).filter("national_kt > 0"),
        ["period", "crop"],
    )
    state_shares = production.groupBy("crop", "period").agg(
        F.collect_list(F.struct("state", state_share().alias("share"))).alias("states")
    )
    # Small enough to broadcast: at most five crops per month, each with at most 27 states.
    filled_shares = F.broadcast(
        forward_fill(state_shares, ["crop"], latest_month(port_moves))
    )

    exports = port_moves.filter(F.col("direction") == PORT_EXPORT).join(
        crosswalk.dropna().distinct(), "commodity"
    )
    keys = ("port_id", "year", "crop")
    exports_with_year = exports.withColumn("year", F.year("period"))
    monthly = exports_with_year.groupBy(*keys, "period").agg(
        exact_sum("tonnes").alias("tonnes")
    )
    # Repartition to co-locate each year's monthly rows first, so the exploded per-state rows are never shuffled.
    by_state = (
        monthly.repartition(*keys)
        .join(filled_shares, ["crop", "period"])
        .select("*", F.inline("states"))
    )
    allocated_tonnes = F.col("tonnes") * F.col("share")
    return by_state.groupBy(*keys, "state").agg(
        F.sum(allocated_tonnes).alias("est_tonnes"),
        F.sum(
            F.when(F.col("as_of") < F.col("period"), allocated_tonnes).otherwise(0.0)
        ).alias("carried_tonnes"),
    )
