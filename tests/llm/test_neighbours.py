"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import make_df, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    read_input_as_dict,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tradelake.llm import queries
from tradelake.llm.kmeans_tree import KMeansTree
from tradelake.llm.neighbours import calibrate, find_nearest_neighbours, search
from tradelake.llm.tree_index import (
    MAX_LEAF_SIZE_FACTOR,
    build_index,
    assign_query_blocks,
    filter_valid_vectors,
    with_bins,
)


def table(spark, vectors):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", *vectors.items())
    )


def compute_recall(result_df, vectors, k):
    """Return the query count and mean recall@k, after validating each neighbour list's length, order and scores."""
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in rows(result_df):
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert all(
        len(hits) == k and hits == sorted(hits) for hits in hits_by_query.values()
    )
    ground_truth = brute_force.brute_force_neighbours(vectors, hits_by_query, k)
    return len(hits_by_query), np.mean(
        [
            len(dict(ground_truth[qid]).keys() & {hit for _, hit in hits_by_query[qid]})
            / k
            for qid in hits_by_query
        ]
    )


def test_embedding_neighbours_query_meets_recall_target(spark, folder):
    embeddings = read_input_as_dict(folder, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: vector
        for vec_id, vector in embeddings.items()
        if vector and None not in vector
    }
    n_queries, recall = compute_recall(
        queries.embedding_neighbours(spark, folder), vectors, 20
    )
    assert n_queries == sum(vec_id % 20 == 0 for vec_id in vectors) and recall >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + rng.normal(
        0, 0.2, (6000, 16)
    )
    vectors = dict(enumerate((points * rng.uniform(0.5, 2, (6000, 1))).tolist()))
    index = build_index(vectors_df := table(spark, vectors))
    n_probes = calibrate(index, vectors_df.filter("vec_id % 20 = 1"), k=10)
    assert n_probes < np.count_nonzero(index.counts) / 5
    assert (
        compute_recall(
            search(index, vectors_df.filter("vec_id % 20 = 0"), 10, n_probes),
            vectors,
            10,
        )[1]
        >= 0.9
    )


def test_probing_all_leaves_is_exact_across_shards_and_blocks_with_duplicates(spark):
    points = np.random.default_rng(2).normal(size=(900, 7))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    index = build_index(
        vectors_df := table(spark, vectors),
        sample_values=7 * 200,
        branching=4,
        leaf_size=8,
    )
    result_df = search(
        index,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        index.leaves.count(),
        shard_rows=50,
        block_queries=30,
    )
    assert index.counts.sum() == 900 and compute_recall(result_df, vectors, 5) == (
        90,
        1.0,
    )


def make_clustered_vectors(count):
    """Generate unit vectors in clusters of about 20, grouped around eight well-separated centres."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(8, 16))[
        rng.integers(8, size=count // 20)
    ] + rng.normal(0, 0.4, (count // 20, 16))
    points = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.05, (count, 16)
    )
    return dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


def test_leaf_size_is_bounded_and_scan_cost_is_sublinear_beyond_sample_size(spark):
    scanned_per_query = []
    for count in (4000, 32_000):
        vectors_df = table(spark, vectors := make_clustered_vectors(count))
        index = build_index(vectors_df, sample_values=16 * 200, leaf_size=16)
        queries_df = vectors_df.filter("vec_id % 100 = 0")
        leaf_sizes = dict(rows(index.leaves, "leaf", "size"))
        assert (
            leaf_sizes == dict(rows(index.rows.groupBy("leaf").count()))
            and sum(leaf_sizes.values()) == count
        )
        assert (
            max(leaf_sizes.values()) <= MAX_LEAF_SIZE_FACTOR * 16 < index.counts.max()
        )

        n_probes = calibrate(index, vectors_df.filter("vec_id % 20 = 1"), k=10)
        n_queries, recall = compute_recall(
            search(index, queries_df, 10, n_probes), vectors, 10
        )
        assert n_queries == count // 100 and recall >= 0.9
        probed_bins_df = with_bins(
            index, filter_valid_vectors(queries_df), n_probes, 10
        ).selectExpr("inline(bins)")
        scanned_per_query.append(
            probed_bins_df.groupBy().sum("size").first()[0] / n_queries
        )
    assert len(index.tiers) > 1 and scanned_per_query[1] < 3 * scanned_per_query[0]


def test_single_probe_returns_k_rows_when_subtree_leaves_are_small(spark):
    vectors_df = table(spark, vectors := make_clustered_vectors(400))
    index = build_index(vectors_df, sample_values=16 * 40, leaf_size=3)
    assert (
        index.tiers
        and compute_recall(
            search(index, vectors_df.filter("vec_id % 10 = 0"), 50, 1), vectors, 50
        )[0]
        == 40
    )


def test_tree_serialization_round_trip():
    tree = KMeansTree.fit(
        np.random.default_rng(4).normal(size=(300, 5)), branching=3, leaf_size=4
    )
    restored = KMeansTree.of_row(tree.as_row(), 0)
    assert restored.children == tree.children
    assert np.array_equal(restored.centres, tree.centres) and np.array_equal(
        restored.reach, tree.reach
    )


def test_shard_replication_depends_on_its_query_count(spark):
    indexed_df = make_df(spark, "vec_id long, shard long", (0, 0), (1, 1), (2, 2))
    probes = [*((query_id, 0) for query_id in range(300)), (7, 1)]
    indexed_df, routed_df = assign_query_blocks(
        indexed_df,
        make_df(spark, "vec_id long, shard long", *probes),
        block_queries=100,
    )
    assert rows(indexed_df, "shard", "block") == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert rows(routed_df, "vec_id", "shard") == sorted(probes)
    assert set(rows(routed_df, "shard", "block")) == set(
        rows(indexed_df, "shard", "block")
    )


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = with_duplicate_and_null_ids(
        table(
            spark, dict(enumerate([[1.0, 2.0], [-1.0], [3.0, 1.0], *invalid_vectors]))
        ),
        "vec_id",
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"), k=20
    )
    assert rows(result_df) == [(0, 1, 2, 5.0), (0, 2, 1, -1.0)]


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, vectors):
    assert (
        rows(find_nearest_neighbours(table(spark, vectors), table(spark, vectors), k=3))
        == []
    )
