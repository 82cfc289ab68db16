"""A trie of conversation prefixes, used to find shared prefixes and measure the savings from prefix caching.

1. Every turn visits the node whose 128-bit digest is the cumulative XOR of its conversation's turns, each hashed
   with its depth. The text is not needed after this step.
2. Conversations are sharded by id, so common prefixes and duplicates cause no skew. Each shard maps its distinct
   digests to slots with a minimal perfect hash, scatters the visits into flat arrays, and aggregates subtrees
   bottom-up through an array of parent slots.
3. All counts are sums over visits, so a node that spans shards is the sum of its partial aggregates. Anything that
   must be counted once, such as being a leaf, is counted at the visit of the node's smallest member.

Very long conversations are split into depth bands, which are sharded separately and linked by
`_build_band_boundary_entries`.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import get_shuffle_partition_count
from tradelake.llm import arrays
from tradelake.llm.documents import (
    broadcast_narrow_if_small,
    materialize_and_release_shuffles,
)
from tradelake.llm.perfect_hash import PerfectHash
from tradelake.llm.turns import BAND_TURNS, digest_turns

NODE_KEY = ("conv_id", "depth")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DIGEST_HALVES = ("high", "low")
# Ids in the same run differ only in this many low bits, which bounds the run's length.
_RUN_BITS = 12


@dataclass(frozen=True)
class Trie:
    """A trie in which each node is a distinct prefix of turns, and its members are the conversations with that prefix.

    `nodes` is keyed by `conv_id` (the smallest member) and `depth`, which also identify the turn with the node's text.
    The other columns are `parent_conv_id`, `n_convs` (member count), `n_children`, and two subtree totals:
    `n_leaves`, and `saved_tokens`, the UTF-8 bytes of text repeated by all but one member of each node.

    `ends` lists each conversation as a `member` of its terminal node. Identical conversations share that node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 2**18,
    band_turns: int = BAND_TURNS,
) -> Trie:
    """Build the trie of `turns`, with an empty root at depth 0. Each task holds about `shard_turns` turns.

    Turns are ordered by `turn`, nulls first, then by role and text; duplicate rows count as repeated turns. A null
    role or text is treated as empty, rows with a null `conv_id` are dropped, and other columns are ignored regardless
    of their names. A `conv_id` in `conversations` that has no turns ends at the root. If there are no conversations,
    the trie has no nodes, not even the root.
    """
    visits = _build_node_visits(turns, band_turns)
    root_visits = _build_root_visits(visits, conversations)
    num_visits, max_depth = (
        visits.select("depth")
        .union(root_visits.select("depth"))
        .agg(F.count("*"), F.max("depth"))
        .first()
    )
    if num_visits and max_depth > band_turns:
        visits = _chain_band_digests(visits, band_turns)
        visits = visits.unionByName(
            _build_band_boundary_entries(visits, band_turns), allowMissingColumns=True
        )
    num_shards = max(
        get_shuffle_partition_count(turns.sparkSession),
        math.ceil(num_visits / shard_turns),
    )
    entries = visits.unionByName(root_visits, allowMissingColumns=True)
    entries = entries.withColumn(
        "shard", F.pmod(F.xxhash64("conv_id", "band"), num_shards).cast("int")
    ).drop("band")
    entries = (
        entries.unionByName(
            _summarize_cross_shard_nodes(entries), allowMissingColumns=True
        )
        .fillna(0)
        .fillna(False)
    )

    node_columns = (*NODE_KEY, "parent_conv_id", *_COUNT_COLUMNS)
    schema = (
        "".join(f"{name} long, " for name in node_columns)
        + "shared boolean, ends array<long>"
    )
    by_shard = entries.repartitionById(num_shards, "shard").groupBy("shard")
    partial_nodes = materialize_and_release_shuffles(
        by_shard.applyInArrow(lambda shard: _node_table(shard, band_turns), schema)
    )
    merged_nodes = (
        partial_nodes.filter("shared")
        .groupBy(*NODE_KEY)
        .agg(F.max("parent_conv_id"), *map(F.sum, _COUNT_COLUMNS))
    )
    return Trie(
        nodes=partial_nodes.filter("NOT shared")
        .select(*node_columns)
        .union(merged_nodes),
        ends=partial_nodes.select(*NODE_KEY, F.explode("ends").alias("member")),
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-separated ids of conversations ending there.

    SHA-256 cannot be split across tasks, so the ids are first concatenated into runs and one task streams each
    node's runs.
    """

    def compute_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in (*NODE_KEY, "ids")))
        )
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                digest.update(b"," + ids)
            yield *node_key, digest.hexdigest()

    def compute_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(compute_digests(batches), 10_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows))), [*NODE_KEY, "ends_sha256"]
            )

    ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("member")).cast("array<string>")
    ).cast("binary")
    runs = trie.ends.groupBy(
        *NODE_KEY, F.shiftright("member", _RUN_BITS).alias("run")
    ).agg(ids.alias("ids"))
    sorted_runs = runs.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "run")
    end_digests = sorted_runs.mapInArrow(
        compute_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )
    nodes = trie.nodes.join(end_digests.hint("merge"), list(NODE_KEY), "left")
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _build_node_visits(turns: DataFrame, band_turns: int) -> DataFrame:
    """Return every turn with its node and parent digests, accumulated from the start of its `band`."""
    running_window = (
        Window.partitionBy("conv_id", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    visits = digest_turns(turns, band_turns).withColumn(
        "band", F.expr(f"(depth - 1) DIV {band_turns}")
    )
    for index, half in enumerate(_DIGEST_HALVES):
        turn_hash = F.xxhash64("depth", F.substring("digest", 1 + 16 * index, 16))
        visits = visits.withColumn(half, F.bit_xor(turn_hash).over(running_window))
        visits = visits.withColumn(f"parent_{half}", F.col(half).bitwiseXOR(turn_hash))
    flags = {"is_visit": F.lit(True), "goes_on": F.col("depth") < F.col("n_turns")}
    return materialize_and_release_shuffles(
        visits.withColumns(flags).drop("digest", "n_turns")
    )


def _build_root_visits(visits: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one root visit per conversation. The root's digest is 0."""
    root_visits = visits.filter("depth = 1").select(
        "conv_id", F.lit(True).alias("goes_on")
    )
    if conversations is not None:
        listed_conversations = conversations.select(
            F.col("conv_id").cast("long"), F.lit(False)
        ).dropna()
        root_visits = (
            root_visits.union(listed_conversations)
            .groupBy("conv_id")
            .agg(F.bool_or("goes_on").alias("goes_on"))
        )
    zero_columns = dict.fromkeys(
        ("depth", "band", *_DIGEST_HALVES, "leaves_below", "saved_below"),
        F.lit(0).cast("long"),
    )
    return root_visits.withColumns(zero_columns | {"is_visit": F.lit(True)})


def _filter_band_exits(visits: DataFrame, band_turns: int) -> DataFrame:
    """Return the visits after which a conversation continues into the next band."""
    return visits.filter(F.col("goes_on") & (F.col("depth") % band_turns == 0)).select(
        *NODE_KEY, "band", *_DIGEST_HALVES
    )


def _chain_band_digests(visits: DataFrame, band_turns: int) -> DataFrame:
    """Convert per-band digests into digests accumulated from the start of the conversation."""
    running_window = Window.partitionBy("conv_id").orderBy("band")
    start_digests = [
        F.bit_xor(half).over(running_window).alias(f"start_{half}")
        for half in _DIGEST_HALVES
    ]
    start_digests = (
        _filter_band_exits(visits, band_turns)
        .select("conv_id", "band", *start_digests)
        .withColumn("band", F.col("band") + 1)
    )
    full_digests = {
        name: F.col(name).bitwiseXOR(F.coalesce(f"start_{half}", F.lit(0)))
        for half in _DIGEST_HALVES
        for name in (half, f"parent_{half}")
    }
    return materialize_and_release_shuffles(
        visits.join(
            broadcast_narrow_if_small(start_digests), ["conv_id", "band"], "left"
        )
        .withColumns(full_digests)
        .select(visits.columns)
    )


def _build_band_boundary_entries(visits: DataFrame, band_turns: int) -> DataFrame:
    """Build two non-visit entries for each node at a boundary between two bands of a conversation.

    One gives the deeper band its parent node. The other gives the shallower band the totals over all deeper nodes
    keyed by this conversation.
    """
    exits = _filter_band_exits(visits, band_turns)
    band = F.col("band")
    deeper_nodes = visits.filter(band > 0).groupBy(
        *_DIGEST_HALVES, "size", (band - 1).alias("band")
    )
    deeper_nodes = deeper_nodes.agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n"),
        F.bool_or("goes_on").alias("inner"),
    )
    next_band_totals = deeper_nodes.groupBy("conv_id", "band").agg(
        F.count_if(~F.col("inner")).alias("leaves_below"),
        F.sum((F.col("n") - 1) * F.col("size")).alias("saved_below"),
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(band.desc())
    running_totals = {
        name: F.sum(name).over(bottom_up_window)
        for name in ("leaves_below", "saved_below")
    }
    exits_with_totals = exits.join(
        next_band_totals, ["conv_id", "band"], "left"
    ).withColumns(running_totals)
    return exits_with_totals.unionByName(
        exits.withColumn("band", band + 1), allowMissingColumns=True
    )


def _summarize_cross_shard_nodes(entries: DataFrame) -> DataFrame:
    """For each node that spans shards, emit one entry per shard with its smallest member and whether any continues."""
    nodes = entries.groupBy(*_DIGEST_HALVES, "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.bool_or("goes_on").alias("goes_on"),
        F.collect_set("shard").alias("shard"),
    )
    return nodes.filter(F.size("shard") > 1).withColumns(
        {"shard": F.explode("shard"), "shared": F.lit(True)}
    )


def _node_table(entries: pa.Table, band_turns: int) -> pa.Table:
    """Compute one shard's partial aggregates for every node in its entries."""
    columns = {name: entries[name].to_numpy() for name in entries.column_names}
    distinct_digests = entries.group_by(_DIGEST_HALVES).aggregate([])
    perfect_hash = PerfectHash(
        np.column_stack([distinct_digests[half].to_numpy() for half in _DIGEST_HALVES])
    )
    entry_slots = perfect_hash.slots(
        np.column_stack([columns[half] for half in _DIGEST_HALVES])
    )

    def scatter_reduce(
        values: np.ndarray,
        slots: np.ndarray = entry_slots,
        combine: np.ufunc = np.add,
        initial: int = 0,
    ) -> np.ndarray:
        result = np.full(len(perfect_hash), initial)
        combine.at(result, slots, values.astype(np.int64))
        return result

    is_visit = columns["is_visit"]
    is_turn = is_visit & (columns["depth"] > 0)
    turn_parent_slots = perfect_hash.slots(
        np.column_stack([columns[f"parent_{half}"][is_turn] for half in _DIGEST_HALVES])
    )
    parent = scatter_reduce(turn_parent_slots, entry_slots[is_turn], np.maximum, -1)
    if (parent[entry_slots[is_turn]] != turn_parent_slots).any():
        raise ValueError("two different prefixes have the same digest")

    min_conv_id = scatter_reduce(
        columns["conv_id"], combine=np.minimum, initial=np.iinfo(np.int64).max
    )
    is_min_member = is_visit & (columns["conv_id"] == min_conv_id[entry_slots])
    depth = scatter_reduce(columns["depth"], combine=np.maximum)
    is_leaf = scatter_reduce(columns["goes_on"]) == 0
    leaf_counts = scatter_reduce(
        (is_min_member & is_leaf[entry_slots]) + columns["leaves_below"]
    )
    saved_tokens = scatter_reduce(
        (is_visit & ~is_min_member) * columns["size"] + columns["saved_below"]
    )
    # Do not propagate across band boundaries: the boundary entries already include those totals.
    child_slots = np.flatnonzero(
        (parent >= 0) & ((depth == 1) | ((depth - 1) % band_turns != 0))
    )
    child_slots = child_slots[np.argsort(-depth[child_slots])]
    for level in np.split(child_slots, np.flatnonzero(np.diff(depth[child_slots])) + 1):
        for totals in (leaf_counts, saved_tokens):
            np.add.at(totals, parent[level], totals[level])

    is_end = is_visit & ~columns["goes_on"]
    ending_conv_ids = columns["conv_id"][is_end][np.argsort(entry_slots[is_end])]
    return pa.table(
        {
            "conv_id": min_conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=parent < 0),
            "n_convs": scatter_reduce(is_visit),
            "n_children": scatter_reduce(is_min_member[is_turn], turn_parent_slots),
            "n_leaves": leaf_counts,
            "saved_tokens": saved_tokens,
            "shared": scatter_reduce(columns["shared"]) > 0,
            "ends": arrays.to_list_array(
                ending_conv_ids, arrays.lengths_to_offsets(scatter_reduce(is_end))
            ),
        }
    )
