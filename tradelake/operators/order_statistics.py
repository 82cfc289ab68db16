"""Exact ranks and medians for groups of any size.

A window function sorts each group in a single task. That is the cheapest plan for normal groups but does
not scale to one that holds a third of the table, so group sizes are measured first. Skewed groups are
reduced to their distinct values, split into range buckets (bands) of similar size, and sorted one bucket
per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import (
    broadcast_if_small,
    materialize,
    get_shuffle_partition_count,
)

ROWS_PER_TASK = 250_000

# Number of most frequent values whose ranks are broadcast, so that no hot key remains in the shuffle join.
MAX_HEAVY_VALUES = 1_000

# The rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2_000


def with_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    group_cols: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a greater `value_col`. Nulls rank last.

    `group_cols` must not contain null values. If none are given, the whole table is ranked as one group.
    """
    if not group_cols:
        return _rank_by_bands(
            df.withColumn("everything", F.lit(0)), value_col, rank_col, ["everything"]
        ).drop("everything")
    window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(value_col))
    rank = F.rank().over(window).cast("bigint")
    hot_keys_df = _find_skewed_groups(df, group_cols, rows_per_task)
    if hot_keys_df is None:
        return df.withColumn(rank_col, rank)
    unskewed_df = df.join(hot_keys_df, list(group_cols), "left_anti").withColumn(
        rank_col, rank
    )
    return unskewed_df.unionByName(
        _rank_by_bands(
            df.join(hot_keys_df, list(group_cols), "left_semi"),
            value_col,
            rank_col,
            group_cols,
        )
    )


def with_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each group's exact `median` of `value_col` and its `group_size`. Values and keys must not be null."""
    hot_keys_df = _find_skewed_groups(df, group_cols, rows_per_task)
    if hot_keys_df is None:
        return _median_by_window(df, value_col, group_cols)
    skewed_df = df.join(hot_keys_df, list(group_cols), "left_semi")
    medians_df = broadcast_if_small(_medians_by_bands(skewed_df, value_col, group_cols))
    unskewed_df = _median_by_window(
        df.join(hot_keys_df, list(group_cols), "left_anti"), value_col, group_cols
    )
    return unskewed_df.unionByName(skewed_df.join(medians_df, list(group_cols)))


def compute_value_positions(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group and distinct value, with the counts that locate it in the sort order.

    `copies` is the value's frequency, `above` the number of rows with a greater value, and `group_size` the
    group's row count. Approximate quantiles only determine the bucket boundaries; all counts are exact.
    """
    counts_df = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("copies"))
    )
    num_buckets = _band_count(df)
    quantiles = counts_df.approxQuantile(
        value_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="band"
    ).transform(counts_df)

    # This window processes only one row per bucket, regardless of group size.
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "band")
        .agg(F.sum("copies").alias("band_size"))
        .select(
            *group_cols,
            "band",
            (
                F.sum("band_size").over(group_window.orderBy(F.desc("band")))
                - F.col("band_size")
            ).alias("above_band"),
            F.sum("band_size").over(group_window).alias("group_size"),
        )
    )
    local_offset = F.sum("copies").over(
        Window.partitionBy(*group_cols, "band").orderBy(F.desc(value_col))
    ) - F.col("copies")
    return (
        bucketed_df.withColumn("in_band", local_offset)
        .join(offsets_df, [*group_cols, "band"])
        .select(
            *group_cols,
            value_col,
            "copies",
            (F.col("above_band") + F.col("in_band")).alias("above"),
            "group_size",
        )
    )


def _band_count(df: DataFrame) -> int:
    return 4 * get_shuffle_partition_count(df.sparkSession)


def _find_skewed_groups(
    df: DataFrame, group_cols: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys of groups with more than `rows_per_task` rows, or None if there are none."""
    hot_keys_df = materialize(
        df.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > rows_per_task)
        .select(*group_cols)
    )
    return broadcast_if_small(hot_keys_df) if hot_keys_df.count() else None


def _rank_by_bands(
    df: DataFrame, value_col: str, rank_col: str, group_cols: Sequence[str]
) -> DataFrame:
    keyed_df = df.withColumn(
        "sort_value", F.coalesce(F.col(value_col).cast("double"), F.lit(-math.inf))
    )
    join_keys = [*group_cols, "sort_value"]
    ranks_df = materialize(
        compute_value_positions(keyed_df, "sort_value", group_cols).withColumn(
            rank_col, F.col("above") + 1
        )
    )
    hot_ranks_df = F.broadcast(
        ranks_df.orderBy(F.desc("copies"), *join_keys)
        .limit(MAX_HEAVY_VALUES)
        .select(*join_keys, rank_col)
    )
    unskewed_df = keyed_df.join(hot_ranks_df, join_keys, "left_anti").join(
        ranks_df.select(*join_keys, rank_col), join_keys
    )
    return (
        keyed_df.join(hot_ranks_df, join_keys)
        .unionByName(unskewed_df)
        .select(*df.columns, rank_col)
    )


def _median_by_window(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            "median": F.median(value_col).over(window),
            "group_size": F.count("*").over(window),
        }
    )


def _medians_by_bands(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    # Clamping all values to a narrow range around the median preserves the median and leaves
    # very few distinct values to shuffle.
    margin = 3 / QUANTILE_ACCURACY
    bounds = F.percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], QUANTILE_ACCURACY
    )
    bounds_df = broadcast_if_small(
        df.groupBy(*group_cols).agg(bounds[0].alias("low"), bounds[1].alias("high"))
    )
    clamped_df = df.join(bounds_df, list(group_cols)).withColumn(
        value_col, F.greatest("low", F.least("high", value_col))
    )

    rows_above = F.col("above")
    group_size = F.col("group_size")
    is_middle_value = (2 * rows_above <= group_size) & (
        2 * (rows_above + F.col("copies")) >= group_size
    )
    middle_df = compute_value_positions(clamped_df, value_col, group_cols).filter(
        is_middle_value
    )
    return middle_df.groupBy(*group_cols).agg(
        F.avg(value_col).alias("median"), F.max(group_size).alias("group_size")
    )
