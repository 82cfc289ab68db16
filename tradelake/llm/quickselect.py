"""Find the k-th smallest key of a table by counting, without sorting or shuffling its rows.

This is a multi-pivot variant of Hoare's quickselect. Each round samples random keys as pivots, counts exactly how
many keys lie below, at and above each, and keeps only the range that contains the k-th. Only pivots and counts are
collected to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradelake.execution import stage


def kth_smallest(df: DataFrame, key: Column, k: int, num_pivots: int = 255) -> Column:
    """Return the `k`-th smallest value of `key` (1-based, counting duplicates) as a constant column.

    `key` must be an integer or a struct of integers, without nulls. Each round keeps about 2 / `num_pivots` of the
    keys, so a hundred billion keys take six or seven rounds. Raises `ValueError` if `k` is out of range.
    """
    keys = df.select(key.alias("key"))
    for iteration in count():
        sampled_keys = keys.orderBy(F.xxhash64("key", F.lit(iteration))).limit(
            num_pivots
        )
        pivots_json = sampled_keys.agg(
            F.to_json(F.sort_array(F.collect_set("key")))
        ).first()[0]
        pivots = F.from_json(F.lit(pivots_json), ArrayType(keys.schema["key"].dataType))
        bucketed_keys = _with_pivot_bucket(keys, pivots, num_pivots)
        for bucket, size in sorted(bucketed_keys.groupBy("part").count().collect()):
            if 1 <= k <= size:
                break
            k -= size
        else:
            raise ValueError("k must be between 1 and the number of rows")
        if bucket % 2:
            return F.get(pivots, bucket // 2)
        keys = stage(
            _filter_between(
                keys, F.get(pivots, bucket // 2 - 1), F.get(pivots, bucket // 2)
            )
        )


def _with_pivot_bucket(keys: DataFrame, pivots: Column, max_pivots: int) -> DataFrame:
    """Add `part` by binary search: 2i for keys between pivots i - 1 and i, and 2i + 1 for keys equal to pivot i."""
    key, below = F.col("key"), F.col("below")
    keys = keys.withColumn("below", F.lit(0))
    for step in (2**power for power in reversed(range(max_pivots.bit_length()))):
        keys = keys.withColumn(
            "below",
            F.when(F.get(pivots, below + (step - 1)) < key, below + step).otherwise(
                below
            ),
        )
    return keys.withColumn(
        "part", 2 * below + F.get(pivots, below).eqNullSafe(key).cast("int")
    )


def _filter_between(keys: DataFrame, low: Column, high: Column) -> DataFrame:
    return keys.filter(
        (low.isNull() | (F.col("key") > low)) & (high.isNull() | (F.col("key") < high))
    )
