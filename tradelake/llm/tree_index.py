"""A hierarchical k-means tree index that scales with its table, and batch query routing through it.

The top-level tree is fitted on a bounded sample and broadcast. Each oversized leaf gets a subtree, fitted on an executor
from a sample of that leaf, and this repeats tier by tier. Subtrees are stored as DataFrame rows and never collected to
the driver: each query is shuffled to the subtrees of its highest-priority bins, where best-bin-first search continues.

A leaf's ID is the number of vectors that precede it in tree order. Neighbouring leaves therefore have close IDs,
and any task can compute a leaf's shard by integer division.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tradelake.llm import arrays
from tradelake.llm.documents import (
    broadcast_narrow_if_small,
    deduplicate_by_id,
    materialize_and_release_shuffles,
)
from tradelake.llm.kmeans_tree import TREE_COLUMNS, KMeansTree

# A leaf is split when it exceeds this multiple of the target leaf size.
MAX_LEAF_SIZE_FACTOR = 4
SHARD_ROWS = 8192
BLOCK_QUERIES = 2048

_FitFunction = Callable[[pa.Table], KMeansTree]
_ROUTED_QUERIES_SCHEMA = "vec_id long, vector array<double>, bins array<struct<promise: double, leaf: long, size: long>>"


@dataclass(frozen=True)
class Index:
    """The top-level `tree`, the vector `counts` under each of its leaves, and the `tiers` of subtrees below it.

    `leaves` has the `leaf` ID and `size` of every non-empty leaf, and `rows` has `vec_id`, `vector` and `leaf`.
    """

    tree: Broadcast[KMeansTree]
    counts: np.ndarray
    tiers: list[DataFrame]
    leaves: DataFrame
    rows: DataFrame

    @property
    def width(self) -> int:
        return self.tree.value.centres.shape[1]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id` and the `embedding` cast to a `vector` of doubles, for valid rows only.

    Drops vectors that are null, empty or all zeros, vectors that contain a null or non-finite value, and rows
    with a null ID. The remaining rows are deduplicated by ID.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return deduplicate_by_id(rows.where(is_valid), "vec_id")


def build_index(
    vectors: DataFrame,
    sample_values: int = 4_000_000,
    branching: int = 32,
    leaf_size: int = 32,
) -> Index:
    """Index all valid vectors in leaves of at most `MAX_LEAF_SIZE_FACTOR * leaf_size`, regardless of input size.

    The top-level tree is fitted on a random sample of at most `sample_values` scalars, and each subtree on about as many.
    Only a leaf of duplicate vectors can exceed the limit, since it cannot be split. Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    rows = filter_valid_vectors(vectors)
    width, num_vectors = rows.agg(
        F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count("*")
    ).first()
    sample_rows = max(sample_values // width, 1)

    def fit_tree(sample: pa.Table) -> KMeansTree:
        points = (
            arrays.to_padded_matrix(sample["vector"], width)
            if len(sample)
            else np.zeros((1, width))
        )
        return KMeansTree.fit(points, branching, leaf_size)

    sample = (
        rows.where(_deterministic_uniform() * num_vectors < 2 * sample_rows + 20)
        .orderBy(_deterministic_uniform(), "vec_id")
        .limit(sample_rows)
    )
    tree = spark.sparkContext.broadcast(fit_tree(sample.toArrow()))

    def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "node",
                pa.array(
                    tree.value.leaves_of(
                        arrays.to_padded_matrix(batch["vector"], width)
                    )
                ),
            )

    assigned = materialize_and_release_shuffles(
        rows.mapInArrow(assign_nodes, "vec_id long, vector array<double>, node long")
    )
    # Safe to collect: one row per top-level leaf, which is bounded by the sample size.
    nodes, sizes = (
        column.to_numpy()
        for column in assigned.groupBy("node").count().toArrow().columns
    )
    counts = tree.value.by_node(nodes, sizes)
    leaves = spark.createDataFrame(
        pa.table(
            {
                "node": nodes,
                "leaf": arrays.lengths_to_offsets(counts)[nodes],
                "size": sizes,
            }
        )
    )
    rows = assigned.join(F.broadcast(leaves), "node").select("vec_id", "vector", "leaf")
    top_index = Index(tree, counts, [], leaves.drop("node"), rows)
    return _split_oversized_leaves(
        top_index, fit_tree, sample_rows, MAX_LEAF_SIZE_FACTOR * leaf_size
    )


def with_bins(index: Index, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
    """Add `bins`: the priority (`promise`), `leaf` and `size` of each query's best `num_probes` leaves.

    `queries` must come from `filter_valid_vectors`. A query probes extra leaves until they hold more than `k` vectors.
    At each tier, bins that have a subtree are replaced by its best leaves, and the highest-priority bins overall are
    kept. The beam is twice as wide until the last tier, because a pruned branch cannot be revisited.
    """
    tree = index.tree
    counts = index.counts
    width = index.width
    beam_width = 2 * num_probes if index.tiers else num_probes

    def search_tree(
        subtree: KMeansTree,
        leaf_offset: int,
        sizes: np.ndarray,
        query_vectors: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        query_indices, nodes, priorities = subtree.visit(
            query_vectors, sizes, beam_width, k
        )
        return (
            query_indices,
            priorities,
            leaf_offset + arrays.lengths_to_offsets(sizes)[nodes],
            sizes[nodes],
        )

    def search_top_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield _nest_bins(
                batch,
                *search_tree(
                    tree.value,
                    0,
                    counts,
                    arrays.to_padded_matrix(batch["vector"], width),
                ),
            )

    def search_subtrees(subtrees: pa.Table, query_block: pa.Table) -> pa.Table:
        query_indices, _, leaves, _ = old_bins = flatten_bins(query_block)
        query_vectors, keep_mask, new_bins = (
            arrays.to_padded_matrix(query_block["vector"], width),
            np.ones(len(leaves), bool),
            [],
        )
        for row in range(len(subtrees)):
            leaf_offset = subtrees["leaf"][row].as_py()
            if len(matching_indices := query_indices[leaves == leaf_offset]):
                subtree = KMeansTree.of_row(subtrees, row)
                sizes = subtree.by_node(
                    *(
                        column.to_numpy()
                        for column in subtrees["filled"][row].values.flatten()
                    )
                )
                local_indices, *bins = search_tree(
                    subtree, leaf_offset, sizes, query_vectors[matching_indices]
                )
                new_bins.append((matching_indices[local_indices], *bins))
                keep_mask &= leaves != leaf_offset
        return _nest_bins(
            query_block,
            *map(
                np.concatenate,
                zip((column[keep_mask] for column in old_bins), *new_bins),
            ),
        )

    binned_queries = queries.mapInArrow(search_top_tree, _ROUTED_QUERIES_SCHEMA)
    for tier in index.tiers:
        subtrees = tier.withColumn("shard", F.floor(F.col("leaf") / SHARD_ROWS))
        cogrouped = cogroup_by_shard_block(
            subtrees,
            route_to_shards(binned_queries, SHARD_ROWS, spread=False),
            BLOCK_QUERIES,
        )
        num_bins = num_probes if tier is index.tiers[-1] else beam_width
        binned_queries = _select_top_bins(
            cogrouped.applyInArrow(search_subtrees, _ROUTED_QUERIES_SCHEMA), num_bins, k
        )
    return binned_queries


def flatten_bins(queries: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Flatten the queries' `bins` into parallel arrays of query row index, priority, leaf and size."""
    query_indices = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["bins"]).to_numpy()
    )
    return query_indices, *(
        column.to_numpy() for column in pc.list_flatten(queries["bins"]).flatten()
    )


def route_to_shards(queries: DataFrame, shard_rows: int, spread: bool) -> DataFrame:
    """Return one row per query and `shard`, with the query's `bins` in that shard.

    A leaf belongs to the shard it starts in. If `spread` is set, a large leaf spans as many shards as it can fill.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            _, _, leaves, sizes = columns = flatten_bins(batch)
            shard_counts = (
                np.maximum(sizes // shard_rows, 1) if spread else np.ones_like(sizes)
            )
            shard_ids = arrays.expand_ranges(leaves // shard_rows, shard_counts)
            order = np.argsort(shard_ids, kind="stable")
            query_indices, *bins = (
                np.repeat(column, shard_counts)[order] for column in columns
            )
            is_first = arrays.run_start_mask(query_indices) | arrays.run_start_mask(
                shard_ids[order]
            )
            routed = batch.drop_columns("bins").take(query_indices[is_first])
            routed = _nest_bins(routed, np.cumsum(is_first) - 1, *bins)
            yield routed.append_column("shard", pa.array(shard_ids[order][is_first]))

    return materialize_and_release_shuffles(
        queries.mapInArrow(route_batches, f"{_ROUTED_QUERIES_SCHEMA}, shard long")
    )


def cogroup_by_shard_block(
    index_rows: DataFrame, routed_queries: DataFrame, block_queries: int
) -> PandasCogroupedOps:
    """Cogroup each shard of `index_rows` with each block of its `routed_queries`; see `assign_query_blocks`."""
    index_rows, routed_queries = assign_query_blocks(
        index_rows, routed_queries, block_queries
    )
    return index_rows.groupBy("shard", "block").cogroup(
        routed_queries.groupBy("shard", "block")
    )


def assign_query_blocks(
    index_rows: DataFrame, routed_queries: DataFrame, block_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `block` salt to `index_rows` and `routed_queries`. Both need a `shard`, and the queries a `vec_id`.

    A shard's queries are hashed into blocks of about `block_queries`, and its rows are replicated to each block. The
    shuffle therefore scales with query load: a hot shard is split across tasks, and a shard with no queries is dropped.
    """
    block_counts = broadcast_narrow_if_small(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
    )
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    query_block = F.pmod(F.xxhash64("vec_id"), "blocks")
    return (
        index_rows.join(block_counts, "shard")
        .withColumn("block", all_blocks)
        .drop("blocks"),
        routed_queries.join(block_counts, "shard")
        .withColumn("block", query_block)
        .drop("blocks"),
    )


def _split_oversized_leaves(
    top_index: Index, fit_tree: _FitFunction, sample_rows: int, max_size: int
) -> Index:
    """Add tiers until no oversized leaf can be split. Each tier reassigns only the vectors of the leaves it splits."""
    tiers, final_leaves, final_rows = [], [], []
    leaves, rows, oversized = (
        top_index.leaves,
        top_index.rows,
        top_index.leaves.where(F.col("size") > max_size),
    )
    while not oversized.isEmpty():
        subtrees = materialize_and_release_shuffles(
            _fit_subtrees(rows, oversized, fit_tree, sample_rows)
        )
        if subtrees.isEmpty():
            break
        split_leaves = broadcast_narrow_if_small(subtrees.select("leaf"))
        final_leaves.append(leaves.join(split_leaves, "leaf", "anti"))
        final_rows.append(rows.join(split_leaves, "leaf", "anti"))

        reassigned = materialize_and_release_shuffles(
            _assign_subtree_nodes(
                rows.join(split_leaves, "leaf", "semi"), subtrees, top_index.width
            )
        )
        sizes = materialize_and_release_shuffles(
            reassigned.groupBy("leaf", "node").agg(F.count("*").alias("size"))
        )
        subtree_node_sizes = sizes.groupBy("leaf").agg(
            F.collect_list(F.struct("node", "size")).alias("filled")
        )
        tiers.append(
            materialize_and_release_shuffles(subtrees.join(subtree_node_sizes, "leaf"))
        )

        # Each window partition holds the leaves of one subtree, so it is bounded by the sample size.
        sibling_window = Window.partitionBy("leaf")
        leaf_offset = (
            F.col("leaf")
            + F.sum("size").over(sibling_window.orderBy("node"))
            - F.col("size")
        )
        child_leaves = sizes.withColumns(
            {"start": leaf_offset, "siblings": F.count("*").over(sibling_window)}
        )
        rows = reassigned.join(
            broadcast_narrow_if_small(child_leaves), ["leaf", "node"]
        ).select("vec_id", "vector", F.col("start").alias("leaf"))
        child_leaves = child_leaves.select(
            F.col("start").alias("leaf"), "size", "siblings"
        )
        leaves = child_leaves.drop("siblings")
        oversized = child_leaves.where(
            (F.col("size") > max_size) & (F.col("siblings") > 1)
        )
    if not tiers:
        return top_index
    materialized = (
        materialize_and_release_shuffles(reduce(DataFrame.unionByName, *parts))
        for parts in ((final_leaves, leaves), (final_rows, rows))
    )
    return Index(top_index.tree, top_index.counts, tiers, *materialized)


def _fit_subtrees(
    rows: DataFrame, oversized: DataFrame, fit_tree: _FitFunction, sample_rows: int
) -> DataFrame:
    """Fit a subtree for each `oversized` leaf, omitting leaves whose sample cannot be split."""

    def fit_subtree(sample: pa.Table) -> pa.Table:
        return (
            fit_tree(sample.sort_by("vec_id"))
            .as_row()
            .append_column("leaf", sample["leaf"][:1])
        )

    leaf_rows = rows.join(
        broadcast_narrow_if_small(oversized.select("leaf", "size")), "leaf"
    )
    samples = leaf_rows.where(
        _deterministic_uniform("leaf") * F.col("size") < sample_rows
    ).groupBy("leaf")
    return samples.applyInArrow(fit_subtree, f"{TREE_COLUMNS}, leaf long").where(
        F.size("fanout") > 1
    )


def _assign_subtree_nodes(
    rows: DataFrame, subtrees: DataFrame, width: int
) -> DataFrame:
    """Assign each row to a `node` in the subtree of its `leaf`. Large leaves are split across tasks."""

    def assign_nodes(subtree: pa.Table, leaf_rows: pa.Table) -> pa.Table:
        nodes = KMeansTree.of_row(subtree, 0).leaves_of(
            arrays.to_padded_matrix(leaf_rows["vector"], width)
        )
        return leaf_rows.select(["vec_id", "vector", "leaf"]).append_column(
            "node", pa.array(nodes)
        )

    cogrouped = cogroup_by_shard_block(
        *(df.withColumn("shard", F.col("leaf")) for df in (subtrees, rows)), SHARD_ROWS
    )
    return cogrouped.applyInArrow(
        assign_nodes, "vec_id long, vector array<double>, leaf long, node long"
    )


def _select_top_bins(partial_results: DataFrame, num_bins: int, k: int) -> DataFrame:
    """Merge to one row per query, keeping its top `num_bins` bins, or enough to cover more than `k` vectors."""

    def should_keep(_: Column, position: Column) -> Column:
        preceding_size = F.aggregate(
            F.slice("bins.size", 1, position),
            F.lit(0).cast("long"),
            lambda acc, size: acc + size,
        )
        return (position < num_bins) | (position <= k) & (preceding_size <= k)

    sorted_bins = F.sort_array(F.flatten(F.collect_list("bins")), asc=False)
    merged = partial_results.groupBy("vec_id").agg(
        F.first("vector").alias("vector"), sorted_bins.alias("bins")
    )
    return merged.withColumn("bins", F.filter("bins", should_keep))


def _nest_bins(
    queries: pa.Table | pa.RecordBatch, query_indices: np.ndarray, *bins: np.ndarray
) -> pa.Table | pa.RecordBatch:
    """Group flat bin arrays into a `bins` list per query; the inverse of `flatten_bins`."""
    order = np.argsort(query_indices, kind="stable")
    offsets = arrays.lengths_to_offsets(
        np.bincount(query_indices, minlength=len(queries))
    )
    structs = pa.StructArray.from_arrays(
        [column[order] for column in bins], ["promise", "leaf", "size"]
    )
    return queries.select(["vec_id", "vector"]).append_column(
        "bins", arrays.to_list_array(structs, offsets)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )


def _deterministic_uniform(*salt: str) -> Column:
    """Return a hash-based uniform value in [0, 1) for each vector, reproducible across runs."""
    return F.shiftrightunsigned(F.xxhash64("vec_id", *salt), 11) / 2.0**53
