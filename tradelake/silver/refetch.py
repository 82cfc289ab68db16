"""Identify the missing months that the downloaders need to refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.periods import request_window
from tradelake.operators.timeline import forward_fill, latest_month
from tradelake.silver.breakers import PASSED, latest_batch_value


def plan(batches: DataFrame) -> DataFrame:
    """Return the months with no passing batch, given the validated batches of all sources.

    Each source or port is expected to have data from its own first month through the latest month across all
    sources. `reason` is the verdict of the month's latest batch, or 'never_fetched'.
    """
    source_keys = ("source", "port_id")
    monthly_status = batches.groupBy(*source_keys, "period").agg(
        F.count("*").alias("editions"),
        F.bool_or(F.col("verdict") == PASSED).alias("in_force"),
        latest_batch_value("verdict").alias("verdict"),
    )
    was_fetched = F.col("as_of") == F.col("period")
    return (
        forward_fill(monthly_status, source_keys, latest_month(batches))
        .filter(~(was_fetched & F.col("in_force")))
        .select(
            *source_keys,
            "period",
            F.when(was_fetched, F.col("verdict"))
            .otherwise("never_fetched")
            .alias("reason"),
            F.when(was_fetched, F.col("editions")).otherwise(0).alias("editions"),
        )
        .withColumns(request_window("period"))
    )
