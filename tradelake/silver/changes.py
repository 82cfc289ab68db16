"""Detect schema drift and revisions to previously published figures in the customs source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize
from tradelake.functions.amounts import exact_sum, round_scaled
from tradelake.functions.payloads import json_type
from tradelake.functions.products import product_code
from tradelake.operators.timeline import join_by_month
from tradelake.silver import trade
from tradelake.silver.lines import attempts, filter_valid_rows

# Totals that differ by no more than this are treated as equal.
REVISION_TOLERANCE = 0.005


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Return each field and JSON type seen per month, with its frequency and whether it is new that month."""
    fields = attempts(records).select(
        "period", F.posexplode_outer("record").alias("position", "field", "value")
    )
    # Count each record once, at its first key (or null position if it has none), to get monthly totals in the same pass.
    counts = materialize(
        fields.groupBy(
            "period", "field", json_type(F.col("value")).alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_keys"),
        )
    )
    monthly_totals = counts.groupBy("period").agg(
        F.sum("first_keys").alias("month_records")
    )
    first_seen = F.min("period").over(Window.partitionBy("field", "json_type"))
    return join_by_month(
        counts.filter(F.col("field").isNotNull()), monthly_totals
    ).select(
        "period",
        "field",
        "json_type",
        "records",
        (F.col("records") / F.col("month_records")).alias("share"),
        F.col("field").isin(*trade.REQUIRED_KEYS, *trade.CODE_KEYS).alias("expected"),
        (F.col("period") == first_seen).alias("is_new"),
    )


def detect_revisions(lines: DataFrame) -> DataFrame:
    """Return the items (flow, country and product) added, removed or changed by each fetch of a month.

    Every fetch with valid records, published or not, is compared with the previous one.
    """
    item_keys = ("flow", "country", "product_code")
    totals = materialize(
        filter_valid_rows(lines)
        .withColumn("product_code", product_code())
        .groupBy("period", "fetched_at", *item_keys)
        .agg(exact_sum("fob_usd").alias("usd"), exact_sum("weight_kg", 3).alias("kg"))
    )
    fetch_window = Window.partitionBy("period").orderBy("fetched_at")
    fetches = (
        totals.select("period", "fetched_at")
        .distinct()
        .withColumn(
            "new_in",
            F.when(
                F.lag("fetched_at").over(fetch_window).isNotNull(), F.col("fetched_at")
            ),
        )
        .withColumn("old_in", F.lead("fetched_at").over(fetch_window))
    )
    # A fetch is the new side of one comparison and the old side of the next.
    unpivoted = totals.join(
        broadcast_if_small(fetches), ["period", "fetched_at"]
    ).unpivot(
        ["period", *item_keys, "usd", "kg"], ["old_in", "new_in"], "side", "compared_at"
    )
    aggregations = [
        F.max(F.when(F.col("side") == f"{side}_in", F.col(measure))).alias(
            f"{side}_{measure}"
        )
        for measure in ("usd", "kg")
        for side in ("old", "new")
    ]
    change_type = (
        F.when(F.col("old_usd").isNull(), "added")
        .when(F.col("new_usd").isNull(), "removed")
        .when(_exceeds_tolerance("usd") | _exceeds_tolerance("kg"), "changed")
    )
    return (
        unpivoted.filter(F.col("compared_at").isNotNull())
        .groupBy("period", F.col("compared_at").alias("fetched_at"), *item_keys)
        .agg(*aggregations)
        .select(
            "period",
            "fetched_at",
            *item_keys,
            change_type.alias("change"),
            "old_usd",
            "new_usd",
            "old_kg",
            "new_kg",
        )
        .filter(F.col("change").isNotNull())
    )


def _exceeds_tolerance(measure: str) -> Column:
    return (
        round_scaled(F.abs(F.col(f"new_{measure}") - F.col(f"old_{measure}")), 6)
        > REVISION_TOLERANCE
    )
