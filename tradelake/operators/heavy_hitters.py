"""Weighted heavy hitters from mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize


def find_heavy_hitters(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    weight_col: str,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Return the keys with at least `min_share` of their group's weight, with an `estimate` and the group `total`.

    An estimate never exceeds the true weight and undercounts by at most `max_error` of the total, so keys
    with a share as low as `min_share - max_error` may also be returned. Weights must be positive, keys must
    not be null, and the number of groups must be small.

    The input is scanned once, and each task emits at most `1 / max_error` counters per group regardless
    of key cardinality.
    """
    max_counters = math.ceil(1 / max_error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries: dict[object, pa.Table] = {}
        dropped_weights: dict[object, float] = {}
        for batch in batches:
            for group in pc.unique(batch[group_col]).to_pylist():
                group_rows = pa.table(batch.filter(pc.equal(batch[group_col], group)))
                merged = (
                    pa.concat_tables([summaries[group], group_rows])
                    if group in summaries
                    else group_rows
                )
                summaries[group], dropped = _reduce_counters(
                    merged, weight_col, max_counters
                )
                dropped_weights[group] = dropped_weights.get(group, 0.0) + dropped
        for group, summary in summaries.items():
            yield from summary.to_batches()
            # Emit the dropped weight under a null key so that group totals stay exact.
            yield pa.RecordBatch.from_pylist(
                [{group_col: group, weight_col: dropped_weights[group]}], summary.schema
            )

    weighted_df = df.select(group_col, *key_cols, F.col(weight_col).cast("double"))
    summaries_df = weighted_df.mapInArrow(
        summarize_partition, weighted_df.schema.toNullable()
    )
    estimates_df = materialize(
        summaries_df.groupBy(group_col, *key_cols).agg(
            F.sum(weight_col).alias("estimate")
        )
    )
    totals_df = broadcast_if_small(
        estimates_df.groupBy(group_col).agg(F.sum("estimate").alias("total"))
    )
    is_heavy = F.col(key_cols[0]).isNotNull() & (
        F.col("estimate") >= (min_share - max_error) * F.col("total")
    )
    return estimates_df.join(totals_df, group_col).filter(is_heavy)


def _reduce_counters(
    table: pa.Table, weight_col: str, max_counters: int
) -> tuple[pa.Table, float]:
    """Sum `weight_col` by key and decrement all sums equally until at most `max_counters` remain.

    `weight_col` must be the last column. Returns the remaining counters and the total weight removed.
    """
    columns = table.column_names
    sums = (
        table.group_by(columns[:-1], use_threads=False)
        .aggregate([(weight_col, "sum")])
        .rename_columns(columns)
    )
    if len(sums) <= max_counters:
        return sums, 0.0
    weights = sums[weight_col].to_numpy()
    threshold = weights[weights.argpartition(-max_counters - 1)[-max_counters - 1]]
    decremented = sums.set_column(
        len(columns) - 1, weight_col, pa.array(weights - threshold)
    )
    return decremented.filter(weights > threshold), float(
        weights.clip(max=threshold).sum()
    )
