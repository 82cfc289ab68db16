"""Find connected components of similar sets with an inverted index, without enumerating all pairs in a group.

Every set is indexed under each of its keys. Two sets are linked if they share at least `min_matches` keys and their
exact Jaccard similarity reaches the threshold.

1. Prefix filtering. A linked pair also shares a key outside each set's `min_matches - 1` longest posting lists. Those
   lists are skipped, and only probed when counting a candidate's matches (Sarawagi and Kirpal, SIGMOD 2004).
2. Star pairs. Every posting list has an anchor, its most representative member. Each set is compared with the anchor
   it co-occurs with most often, which resolves a group of near duplicates in one comparison per member.
3. Remaining links. Any link that can still merge components has an endpoint outside the component of some list's
   anchor. These outsiders are compared with the other members of their lists in block pairs of bounded size,
   skipping nodes that are already connected.
4. Large groups. With many outsiders, as in documents generated from one template, block pairs would take quadratic
   time. Such sets are reindexed under their rarest shingles, which loses no links, and steps 2 and 3 run on the new
   posting lists.

Posting lists are never truncated, so the components match those of the full link graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm import arrays
from tradelake.llm.documents import (
    broadcast_narrow_if_small,
    materialize_and_release_shuffles,
    with_exclusive_prefix_sum,
)
from tradelake.llm.minhash import Shingles
from tradelake.llm.rare_shingles import build_rare_postings
from tradelake.llm.union_find import union_find

# Target size of the keys and texts in one block. Blocks are compared two at a time.
BLOCK_BYTES = 2**20
# Locality groups with more outsiders than this are reindexed by rare shingles. Both strategies give the same links.
LARGE_GROUP_THRESHOLD = 256
_ROWS_PER_SALT = 200
# Comparing fewer pairs than this takes less time than starting a Python task.
_MIN_PAIRS_PER_TASK = 100
# Posting lists up to this length are too numerous and too small for block pairs, so they are compared pairwise.
_SHORT_POSTING_LIST_LENGTH = 16


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two sets.

    A shingle set is several times larger than its text, so texts are shuffled and `shingles_of` rebuilds the sets.
    """

    shingles_of: Callable[[pa.Array], Shingles]
    min_matches: int
    min_percent: int

    def similar(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )


def find_similarity_components(
    sets: DataFrame,
    rule: LinkRule,
    pack_bytes: int = BLOCK_BYTES,
    crowd: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each `node` with the `root` of its connected component.

    `sets` is a materialized DataFrame with a unique long `node`, its `keys` and its `text`. `pack_bytes` is the
    target block size, and `crowd` is the outsider count above which a locality group is treated as large.
    """
    postings = _with_anchors(_build_prefix_postings(sets, rule.min_matches))
    roots = union_find(_confirmed(sets, _build_star_pairs(postings), rule))
    if links := _find_remaining_links(sets, postings, roots, rule, pack_bytes, crowd):
        roots = union_find(reduce(DataFrame.union, links, roots.toDF("node", "peer")))
    return (
        sets.select("node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _find_remaining_links(
    sets: DataFrame,
    postings: DataFrame,
    roots: DataFrame,
    rule: LinkRule,
    pack_bytes: int,
    crowd: int | None,
) -> list[DataFrame]:
    unresolved = _filter_unresolved_postings(postings, roots)
    if unresolved.isEmpty():
        return []
    nodes = _with_locality_groups(unresolved)
    links = []
    if crowd is not None:
        large_groups = materialize_and_release_shuffles(
            nodes.filter("outsider")
            .groupBy("area")
            .count()
            .filter(F.col("count") > crowd)
        )
        if not large_groups.isEmpty():
            links = _link_large_groups(
                sets, nodes.join(large_groups, "area", "left_semi"), rule, pack_bytes
            )
            nodes = nodes.join(large_groups, "area", "left_anti")
    return (
        links
        if nodes.isEmpty()
        else [
            *links,
            _tile_links(sets, unresolved, _assign_blocks(nodes, pack_bytes), rule),
        ]
    )


def _link_large_groups(
    sets: DataFrame, nodes: DataFrame, rule: LinkRule, pack_bytes: int
) -> list[DataFrame]:
    with_offsets = with_exclusive_prefix_sum(
        nodes, "before", F.col("weight"), F.struct("area", "home", "node")
    )
    texts = _with_sets(
        with_offsets.selectExpr("node", "root", f"before DIV {pack_bytes} AS piece"),
        sets,
    )
    postings = build_rare_postings(texts, rule.shingles_of, rule.min_percent)
    short_postings = postings.filter(
        F.col("length") <= _SHORT_POSTING_LIST_LENGTH
    ).select("key", "node", "root")
    short_pairs = short_postings.join(
        short_postings.toDF("key", "peer", "peer_root"), "key"
    ).filter("root < peer_root")
    long_postings = _with_anchors(
        postings.filter(F.col("length") > _SHORT_POSTING_LIST_LENGTH).join(
            nodes.select("node", "weight"), "node"
        )
    )
    pairs = (
        short_pairs.select("node", "peer", F.lit(0).alias("salt"))
        .distinct()
        .union(_build_star_pairs(long_postings))
    )
    roots = union_find(
        _confirmed(sets, pairs, rule).union(nodes.select("node", "root"))
    )
    return [
        roots,
        *_find_remaining_links(
            sets, long_postings.drop("root"), roots, rule, pack_bytes, crowd=None
        ),
    ]


def _build_prefix_postings(sets: DataFrame, min_matches: int) -> DataFrame:
    """Index each node under its shared keys, except the most frequent ones, with each posting list's `length`."""
    size_bytes = 8 * F.size("keys") + F.octet_length("text")
    postings = sets.select(
        "node", size_bytes.alias("weight"), F.explode("keys").alias("key")
    )
    lengths = (
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "key")))
    nodes = postings.join(broadcast_narrow_if_small(lengths), "key").groupBy(
        "node", "weight"
    )
    nodes = nodes.agg(
        sorted_lists.alias("lists"), F.sum("length").alias("typical")
    ).filter(F.size("lists") >= min_matches)
    prefix = F.slice("lists", 1, F.size("lists") - (min_matches - 1))
    return materialize_and_release_shuffles(
        nodes.select("node", "weight", "typical", F.inline(prefix))
    )


def _with_anchors(postings: DataFrame) -> DataFrame:
    anchors = postings.groupBy("key").agg(
        F.max(F.struct("typical", "node"))["node"].alias("anchor")
    )
    return materialize_and_release_shuffles(
        postings.join(broadcast_narrow_if_small(anchors), "key").drop("typical")
    )


def _build_star_pairs(postings: DataFrame) -> DataFrame:
    cooccurrences = postings.filter("node != anchor").groupBy("node", "anchor")
    cooccurrences = cooccurrences.agg(
        F.count("*").alias("collisions"), F.max("length").alias("length")
    )
    best_anchors = cooccurrences.groupBy("node").agg(
        F.max(F.struct("collisions", "length", "anchor")).alias("best")
    )
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("best.length") / _ROWS_PER_SALT))
    return best_anchors.select(
        "node", F.col("best.anchor").alias("peer"), salt.alias("salt")
    )


def _with_sets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the `keys` and `text` of each `node`. No text is shuffled if `nodes` is small enough to broadcast."""
    return broadcast_narrow_if_small(nodes).join(
        sets.select("node", "keys", "text"), "node"
    )


def _confirmed(sets: DataFrame, pairs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return the (`node`, `peer`) pairs that satisfy `rule`. A peer's text is shuffled once per `salt`."""
    pairs = materialize_and_release_shuffles(pairs)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[column]).to_numpy().astype(np.int64)
                for column in ("text", "peer_text")
            )
            for chunk in (
                batch.slice(start, end - start)
                for start, end in arrays.chunk_ranges(sizes, BLOCK_BYTES)
            ):
                node_sets, peer_sets = (
                    rule.shingles_of(chunk[column]).distinct().split()
                    for column in ("text", "peer_text")
                )
                is_linked = [
                    rule.similar(len(np.intersect1d(a, b, True)), len(a) + len(b))
                    for a, b in zip(node_sets, peer_sets)
                ]
                yield chunk.select(["node", "peer"]).filter(pa.array(is_linked))

    anchors = _with_sets(pairs.selectExpr("peer AS node", "salt").distinct(), sets)
    anchors = anchors.toDF("peer", "salt", "peer_keys", "peer_text")
    has_min_matches = F.size(F.array_intersect("keys", "peer_keys")) >= rule.min_matches
    candidates = (
        _with_sets(pairs, sets).join(anchors, ["peer", "salt"]).filter(has_min_matches)
    )
    texts = candidates.select("node", "peer", "text", "peer_text").coalesce(
        pairs.count() // _MIN_PAIRS_PER_TASK + 1
    )
    return texts.mapInArrow(verify_pairs, "node long, peer long")


def _filter_unresolved_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep the posting lists that span several components. `outsider` flags nodes outside the anchor's component."""
    roots = broadcast_narrow_if_small(roots)
    with_roots = postings.join(roots, "node", "left").join(
        roots.toDF("anchor", "anchor_root"), "anchor", "left"
    )
    is_outsider = F.coalesce("root", "node") != F.coalesce("anchor_root", "anchor")
    with_roots = with_roots.withColumns(
        {"outsider": is_outsider, "root": F.coalesce("root", "node")}
    ).drop("anchor_root")
    return materialize_and_release_shuffles(
        with_roots.join(
            broadcast_narrow_if_small(
                with_roots.filter("outsider").select("key").distinct()
            ),
            "key",
        )
    )


def _with_locality_groups(unresolved: DataFrame) -> DataFrame:
    """Return each node with its `home` and `area`.

    `home` is the anchor of the node's longest posting list. `area` identifies its locality group: the homes that are
    connected through posting lists.
    """
    nodes = unresolved.groupBy("node", "root", "weight").agg(
        F.max(F.struct("length", "anchor"))["anchor"].alias("home"),
        F.max("outsider").alias("outsider"),
        F.collect_set("anchor").alias("anchors"),
    )
    nodes = materialize_and_release_shuffles(nodes)
    locality_groups = union_find(
        nodes.select("home", F.explode("anchors")).distinct().toDF("node", "peer")
    ).toDF("home", "area")
    nodes = nodes.drop("anchors").join(locality_groups, "home", "left")
    return materialize_and_release_shuffles(
        nodes.withColumn("area", F.coalesce("area", "home"))
    )


def _assign_blocks(nodes: DataFrame, pack_bytes: int) -> DataFrame:
    """Assign each node to a block (`pack`).

    Any assignment gives the same links, but fewer, fuller blocks mean fewer block pairs. Tiny locality groups are
    not split and share blocks. In the other groups, nodes are grouped by `home`: small groups stay together and
    share blocks, while large ones are split across several.
    """
    home_groups = nodes.groupBy("area", "home", "outsider").agg(
        F.sum("weight").alias("load")
    )
    tiny_bytes = pack_bytes / 16
    home_groups = home_groups.join(
        home_groups.groupBy("area").agg((F.sum("load") <= tiny_bytes).alias("tiny")),
        "area",
    )
    is_tiny = F.col("tiny")
    is_large = F.col("load") > pack_bytes / 2
    pool_id = F.xxhash64(
        "outsider", is_large, F.when(is_large, F.col("home")).otherwise(F.col("area"))
    )
    home_groups = materialize_and_release_shuffles(
        home_groups.withColumn("pool", F.when(is_tiny, 0).otherwise(pool_id))
    )
    num_blocks = F.ceil(
        F.sum("load") / F.when(F.bool_and(is_tiny), tiny_bytes).otherwise(pack_bytes)
    )
    home_groups = home_groups.join(
        broadcast_narrow_if_small(
            home_groups.groupBy("pool").agg(num_blocks.alias("slices"))
        ),
        "pool",
    )

    partition_key = (
        F.when(is_tiny, F.col("area"))
        .when(is_large, F.col("node"))
        .otherwise(F.col("home"))
    )
    block_id = F.xxhash64("pool", F.pmod(F.xxhash64(partition_key), "slices"))
    nodes = nodes.join(
        broadcast_narrow_if_small(home_groups), ["area", "home", "outsider"]
    )
    return materialize_and_release_shuffles(
        nodes.select("node", "root", block_id.alias("pack"))
    )


def _tile_links(
    sets: DataFrame, unresolved: DataFrame, members: DataFrame, rule: LinkRule
) -> DataFrame:
    key_blocks = (
        unresolved.join(members, "node")
        .groupBy("key", "pack")
        .agg(F.max("outsider").alias("outsider"))
    )
    cooccurrences = (
        key_blocks.filter("outsider")
        .select("key", F.col("pack").alias("other"))
        .join(key_blocks, "key")
    )
    block_pairs = cooccurrences.select(
        F.least("pack", "other").alias("left"),
        F.greatest("pack", "other").alias("right"),
    )
    pair_sides = block_pairs.distinct().withColumn(
        "pack", F.explode(F.array_distinct(F.array("left", "right")))
    )
    pair_rows = pair_sides.join(_with_sets(members, sets), "pack")
    return pair_rows.groupBy("left", "right").applyInArrow(
        lambda block_pair: _link_block_pair(block_pair, rule), "node long, peer long"
    )


def _link_block_pair(block_pair: pa.Table, rule: LinkRule) -> pa.Table:
    """Return a spanning forest of the links between two blocks, omitting links between already connected nodes."""
    node_ids, roots, block_ids = (
        block_pair[name].to_numpy().copy() for name in ("node", "root", "pack")
    )
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    keys, (hashes, offsets) = (
        arrays.to_matrix(block_pair["keys"]),
        rule.shingles_of(block_pair["text"].combine_chunks()).distinct(),
    )
    shingle_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    shingle_mask = np.zeros(len(shingle_ids), bool)
    links = []

    def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = True
        hits = shingle_mask[
            shingle_ids[arrays.expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[row_shingles] = False
        intersection_sizes = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            rule.similar(intersection_sizes, sizes[row] + sizes[candidates])
        ]

    for row in left:
        # When a block is paired with itself, a processed node has already been checked against all the others.
        right = right[right != row]
        passes_size_filter = rule.similar(
            np.minimum(sizes[right], sizes[row]), sizes[right] + sizes[row]
        )
        candidates = right[passes_size_filter & (roots[right] != roots[row])]
        match_counts = (keys[candidates] == keys[row]).sum(axis=1)
        pending = candidates[
            np.argsort(-match_counts)[
                : np.count_nonzero(match_counts >= rule.min_matches)
            ]
        ]
        batch_size = 4
        # Verify the most likely candidates first: after one confirmed link, the rest of that component is skipped.
        while len(pending):
            for peer in verify_candidates(row, pending[:batch_size]):
                if roots[peer] != roots[row]:
                    roots[roots == roots[peer]] = roots[row]
                    links.append((node_ids[row], node_ids[peer]))
            pending = pending[batch_size:][roots[pending[batch_size:]] != roots[row]]
            batch_size = batch_size * 16
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "peer"])
