"""Helpers for chat turn tables with columns `conv_id`, `turn` (the order within a conversation), `role` and `text`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import materialize
from tradelake.llm.documents import broadcast_narrow_if_small, with_exclusive_prefix_sum

# Maximum number of turns from one conversation processed in a single task.
BAND_TURNS = 2**14


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null roles and texts with empty strings, and drop rows with a null `conv_id`."""
    content_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    return turns.select(F.col("conv_id").cast("long"), "turn", *content_columns).filter(
        "conv_id IS NOT NULL"
    )


def number_turns(
    turns: DataFrame, order_by: Sequence[str], band_turns: int = BAND_TURNS
) -> DataFrame:
    """Add `depth`, the 1-based row number per conversation by `order_by` (nulls first), and the turn count `n_turns`.

    Conversations longer than `band_turns` are numbered across multiple tasks to avoid skew.
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(lengths.filter(F.col("n_turns") > band_turns))
    conversation_window = Window.partitionBy("conv_id")
    window_columns = {
        "depth": F.row_number().over(conversation_window.orderBy(*order_by)),
        "n_turns": F.count("*").over(conversation_window),
    }
    if long_conversations.isEmpty():
        return turns.withColumns(window_columns).withColumn(
            "depth", F.col("depth").cast("long")
        )
    offsets = broadcast_narrow_if_small(
        with_exclusive_prefix_sum(
            long_conversations, "start", F.col("n_turns"), F.col("conv_id")
        )
    )
    numbered = with_exclusive_prefix_sum(
        turns.join(offsets, "conv_id"),
        "depth",
        F.lit(1),
        F.struct("conv_id", *order_by),
    )
    numbered = numbered.withColumn("depth", F.col("depth") - F.col("start") + 1).drop(
        "start"
    )
    return numbered.unionByName(
        turns.join(offsets, "conv_id", "left_anti").withColumns(window_columns)
    )


def digest_turns(turns: DataFrame, band_turns: int = BAND_TURNS) -> DataFrame:
    """Return `conv_id`, `depth`, `n_turns`, a `digest` of each turn's role and text, and the text's `size` in bytes.

    Ties on `turn` are broken by role, then text. Text is only shuffled for conversations that have such ties.
    """
    turns = clean_turns(turns)
    tied_conversations = (
        turns.groupBy("conv_id", "turn")
        .count()
        .filter("count > 1")
        .select("conv_id", F.lit(True).alias("tied"))
    )
    digests = turns.join(
        broadcast_narrow_if_small(tied_conversations.distinct()), "conv_id", "left"
    ).select(
        "conv_id",
        "turn",
        F.when(F.col("tied"), F.struct("role", "text")).alias("said"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias(
            "digest"
        ),
        F.octet_length("text").cast("long").alias("size"),
    )
    return number_turns(digests, ("turn", "said"), band_turns).drop("turn", "said")
