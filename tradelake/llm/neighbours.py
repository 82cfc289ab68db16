"""Approximate nearest neighbour search by inner product, using the hierarchical k-means tree from `tree_index`.

Leaves are packed into shards of bounded size, and a leaf with many duplicate vectors is split across several. Each
query traverses the tree in best-bin-first order and is routed to the shards of the leaves it visits. The number of
leaves to visit is calibrated against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm import arrays
from tradelake.llm.documents import broadcast_narrow_if_small
from tradelake.llm.tree_index import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    Index,
    build_index,
    route_to_shards,
    flatten_bins,
    cogroup_by_shard_block,
    filter_valid_vectors,
    with_bins,
)

_log = logging.getLogger(__name__)
_HITS_SCHEMA = "query_id long, vec_id long, leaf long, score double"
_HITS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int64(),
        "score": pa.float64(),
    }
)
_MAX_SCORES_PER_BATCH = 2**21


def calibrate(
    index: Index,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_size: int = 256,
) -> int:
    """Return the number of leaves a query must visit to reach `recall` with a margin of two standard errors.

    Recall is measured on a random sample of at most `sample_size` probe queries, against brute-force search over
    all vectors.
    """
    sample = (
        filter_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    spark, width = queries.sparkSession, index.width

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            hits for batch in batches for hits in _search_top_k(batch, sample, width, k)
        )

    def is_below_target(recalls: list[float]) -> bool:
        return np.mean(recalls) - 2 * np.std(recalls) / math.sqrt(len(recalls)) < min(
            recall, 1.0
        )

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, _HITS_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 1

    # Get a lower bound from the top-level tree alone before routing the probe queries through the subtrees.
    depths, leaves_per_query = _top_tree_search_depths(index, sample, ground_truth), 1
    while is_below_target(
        recalls := [np.mean(depth < leaves_per_query) for depth in depths]
    ):
        leaves_per_query = math.ceil(leaves_per_query * 1.1)
    if index.tiers:
        sample_df = spark.createDataFrame(sample)
        ground_truth_df = spark.createDataFrame(ground_truth)
        while is_below_target(
            recalls := _recall_per_probe(
                ground_truth_df, with_bins(index, sample_df, leaves_per_query, k)
            )
        ):
            leaves_per_query = math.ceil(
                leaves_per_query * (2 if np.mean(recalls) < 0.9 * recall else 1.4)
            )
    _log.info(
        "Recall is %.3f with %d leaves for each query.",
        np.mean(recalls),
        leaves_per_query,
    )
    return leaves_per_query


def search(
    index: Index,
    queries: DataFrame,
    k: int,
    leaves_per_query: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top `k` vectors from its best `leaves_per_query` leaves.

    The output has `query_id`, a 1-based `rank`, `vec_id` and `score`. `score` is the double-precision inner product,
    and ties go to the lower `vec_id`. A query never matches the vector with its own id. It visits extra leaves until
    it has seen `k` other vectors, so it returns `k` rows, or all available vectors if there are fewer. Each task
    holds up to a few times `shard_rows` vectors and about `block_queries` queries.
    """
    width = index.width

    def search_shard(vectors: pa.Table, shard_queries: pa.Table) -> pa.Table:
        hits = (
            _search_top_k(vectors.sort_by("leaf"), shard_queries, width, k)
            if len(vectors)
            else []
        )
        return pa.Table.from_batches(hits, _HITS_ARROW_SCHEMA)

    # Use smaller shards for a small index so that every core gets one.
    shard_rows = min(
        shard_rows,
        int(index.counts.sum()) // queries.sparkSession.sparkContext.defaultParallelism
        + 1,
    )
    # Only a leaf of duplicate vectors can be large enough to fill several shards.
    shards_per_leaf = F.floor(F.col("size") / shard_rows)
    large_leaves = broadcast_narrow_if_small(
        index.leaves.filter(shards_per_leaf > 1).select(
            "leaf", shards_per_leaf.alias("fills")
        )
    )
    shard = F.floor(F.col("leaf") / shard_rows) + F.pmod(
        F.xxhash64("vec_id"), F.coalesce("fills", F.lit(1))
    )
    sharded_vectors = index.rows.join(large_leaves, "leaf", "left").select(
        *index.rows.columns, shard.alias("shard")
    )
    routed_queries = route_to_shards(
        with_bins(index, filter_valid_vectors(queries), leaves_per_query, k),
        shard_rows,
        spread=True,
    )
    cogrouped = cogroup_by_shard_block(sharded_vectors, routed_queries, block_queries)
    return _rank_top_k(cogrouped.applyInArrow(search_shard, _HITS_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index `vectors`, calibrate for `recall` and run `search`. Both inputs need `vec_id` and `embedding`.

    Extra columns are ignored regardless of their names. If either input is empty, no rows are returned.
    """
    index = build_index(vectors)
    return search(index, queries, k, calibrate(index, queries, k, recall))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _top_tree_search_depths(
    index: Index, probe_queries: pa.Table, ground_truth: pa.Table
) -> list[np.ndarray]:
    """For each probe query, count the top-level bins visited before reaching the bin of each true neighbour."""
    tree = index.tree.value
    query_ids = ground_truth["query_id"].to_numpy()
    depths = []
    top_level_bins = np.searchsorted(
        np.cumsum(index.counts), ground_truth["leaf"].to_numpy(), "right"
    )
    node_scores = tree.promises(
        arrays.to_padded_matrix(probe_queries["vector"], index.width)
    )
    for probe_id, probe_scores in zip(probe_queries["vec_id"].to_pylist(), node_scores):
        if len(neighbour_bins := top_level_bins[query_ids == probe_id]):
            visit_order = np.fromiter(tree.best_bins(probe_scores), np.int64)
            visit_order = visit_order[index.counts[visit_order] > 0]
            depths.append(
                tree.by_node(visit_order, np.arange(len(visit_order)))[neighbour_bins]
            )
    return depths


def _recall_per_probe(ground_truth: DataFrame, probe_queries: DataFrame) -> list[float]:
    """Return the fraction of each probe query's true neighbours that fall in one of its `bins`."""
    by_probe = ground_truth.join(
        probe_queries.select(F.col("vec_id").alias("query_id"), "bins"), "query_id"
    ).groupBy("query_id")
    is_found = F.array_contains("bins.leaf", F.col("leaf"))
    return [recall for _, recall in by_probe.agg(F.avg(is_found.cast("int"))).collect()]


def _search_top_k(
    rows: pa.Table | pa.RecordBatch, queries: pa.Table, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` rows.

    If the queries have `bins`, only those bins are searched and `rows` must be sorted by leaf.
    """
    vectors = arrays.to_padded_matrix(rows["vector"], width)
    vec_ids = rows["vec_id"].to_numpy()
    leaf_ids = rows["leaf"].to_numpy()
    block_size = max(_MAX_SCORES_PER_BATCH // len(vectors), 1)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    for block in (
        queries.slice(start, block_size) for start in range(0, len(queries), block_size)
    ):
        query_vectors = arrays.to_padded_matrix(block["vector"], width)
        query_ids = block["vec_id"].to_numpy()
        approx_scores = (
            _score_leaves(query_vectors, block, vectors, leaf_ids)
            if "bins" in block.column_names
            else query_vectors @ vectors.T
        )
        approx_scores[query_ids[:, None] == vec_ids] = -np.inf
        # Matrix multiplication can round equal vectors differently, so rescore each one near or above the cutoff.
        cutoff = np.partition(approx_scores, -min(k, len(vec_ids)), axis=1)[
            :, -min(k, len(vec_ids))
        ]
        cutoff = np.maximum(
            cutoff - 1e-12 * max_norm * np.linalg.norm(query_vectors, axis=1),
            np.finfo(float).min,
        )
        top_indices, scores = [], []
        for query, candidates in zip(
            query_vectors, map(np.flatnonzero, approx_scores >= cutoff[:, None])
        ):
            exact_scores = (vectors[candidates] * query).sum(axis=1)
            order = np.lexsort((vec_ids[candidates], -exact_scores))[:k]
            top_indices.append(candidates[order])
            scores.append(exact_scores[order])
        hit_indices = np.concatenate(top_indices)
        hit_query_ids = np.repeat(query_ids, [len(indices) for indices in top_indices])
        yield pa.record_batch(
            [
                hit_query_ids,
                vec_ids[hit_indices],
                leaf_ids[hit_indices],
                np.concatenate(scores),
            ],
            _HITS_ARROW_SCHEMA,
        )


def _score_leaves(
    query_vectors: np.ndarray,
    routed_queries: pa.Table,
    vectors: np.ndarray,
    leaf_ids: np.ndarray,
) -> np.ndarray:
    """Return inner products between each leaf's vectors and the queries that visit it, with -inf elsewhere."""
    scores, (query_indices, _, visited_leaves, _) = np.full(
        (len(query_vectors), len(vectors)), -np.inf
    ), flatten_bins(routed_queries)
    order = np.argsort(visited_leaves)
    unique_leaves, group_starts = np.unique(visited_leaves[order], return_index=True)
    starts = np.searchsorted(leaf_ids, unique_leaves)
    ends = np.searchsorted(leaf_ids, unique_leaves, "right")
    for start, end, leaf_queries in zip(
        starts, ends, np.split(query_indices[order], group_starts[1:])
    ):
        scores[leaf_queries, start:end] = (
            query_vectors[leaf_queries] @ vectors[start:end].T
        )
    return scores
