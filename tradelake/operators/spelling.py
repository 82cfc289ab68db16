"""Fuzzy string matching that uses blocking keys to avoid comparing all pairs of labels."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import with_columns_no_pushdown
from tradelake.functions.text import squeeze


def _decompose_lower(labels: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(labels, "NFD"))


def with_normalized_label(
    labels: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: `label_col` lowercased, with accents stripped and whitespace normalized.

    Spark has no Unicode decomposition, so that step runs in an Arrow UDF. Deduplicate the labels first.
    """
    decomposed = F.arrow_udf(_decompose_lower, "string")(label_col)
    return with_columns_no_pushdown(
        labels, {output_col: squeeze(F.regexp_replace(decomposed, r"\p{M}", ""))}
    )


def build_one_edit_links(labels: DataFrame, label_col: str) -> DataFrame:
    """Return edges (`node`, `peer`) with the same connected components as the graph of labels one edit apart.

    Each distinct label is split into a prefix and a suffix around a gap of zero or one character. Labels
    with the same prefix and suffix are all one edit apart, so linking each to their minimum is enough.
    The size of each such block is bounded by the alphabet size.
    """
    splits_df = (
        labels.select(F.col(label_col).alias("node"))
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("node"))))
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(F.col("cut") + F.col("width") <= F.length("node"))
    )
    block_window = Window.partitionBy(
        F.left("node", "cut"), F.substr("node", F.col("cut") + F.col("width") + 1)
    )
    return splits_df.select(
        "node", F.min("node").over(block_window).alias("peer")
    ).filter("node != peer")


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    target_df: DataFrame,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs whose labels are at most `max_distance` edits apart, with their `distance`.

    Each target is split into `max_distance + 1` segments, so any match contains at least one segment
    unchanged and near its original position (Li et al., Pass-Join, VLDB 2011). Levenshtein distance is
    computed only for candidate pairs that share such a segment.
    """
    num_segments = max_distance + 1
    segment_indices = F.lit(list(range(num_segments)))
    offsets = F.lit(list(range(-max_distance, max_distance + 1)))

    def extract_segment(label_col: str, shift: Column) -> Column:
        start, end = (
            F.floor((F.col("piece_no") + step) * F.col("target_length") / num_segments)
            for step in (0, 1)
        )
        return F.substr(
            label_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    target_segments_df = (
        target_df.withColumn("target_length", F.length(target_col))
        .withColumn("piece_no", F.explode(segment_indices))
        .withColumn("piece", extract_segment(target_col, F.lit(0)))
    )
    probe_segments_df = (
        probe_df.withColumn("growth", F.explode(offsets))
        .withColumn("shift", F.explode(offsets))
        .filter(
            F.abs("shift") + F.abs(F.col("growth") - F.col("shift")) <= max_distance
        )
        .withColumn("target_length", F.length(probe_col) - F.col("growth"))
        .withColumn("piece_no", F.explode(segment_indices))
        .withColumn("piece", extract_segment(probe_col, F.col("shift")))
    )
    return (
        probe_segments_df.join(
            target_segments_df, ["target_length", "piece_no", "piece"]
        )
        .select(
            *probe_df.columns,
            *target_df.columns,
            F.levenshtein(probe_col, target_col, max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
