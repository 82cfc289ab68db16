"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, VISAPP 2009) for inner product search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

TREE_COLUMNS = "centres array<double>, reach array<double>, fanout array<long>"


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from the root, 0. A leaf has an empty `children` range.

    `reach` holds the expected margin by which a node's best vector outscores its centre, for a unit query parallel to
    the centre and for one orthogonal to it. The two differ widely because equal-norm vectors only spread orthogonally.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        rng = np.random.default_rng(0)
        node_rows = [np.arange(len(sample))]
        children = []
        centres, max_deviations = [], []
        while len(children) < len(node_rows):
            points = sample[rows := node_rows[len(children)]]
            centres.append(points.mean(axis=0))
            max_deviations.append(_expected_max_deviation(points, centres[-1]))
            labels = _kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            clusters = [rows[labels == label] for label in np.unique(labels)]
            children.append(
                range(len(node_rows), len(node_rows) + len(clusters))
                if len(clusters) > 1
                else range(0)
            )
            node_rows += clusters[: len(children[-1])]
        return cls(np.array(centres), np.array(max_deviations), children)

    @classmethod
    def of_row(cls, trees: pa.Table, row_index: int) -> KMeansTree:
        centres, max_deviations, fanout = (
            trees[name][row_index].values.to_numpy()
            for name in ("centres", "reach", "fanout")
        )
        ends = 1 + np.cumsum(fanout)
        return cls(
            centres.reshape(len(fanout), -1),
            max_deviations.reshape(-1, 2),
            list(map(range, ends - fanout, ends)),
        )

    def as_row(self) -> pa.Table:
        """Serialize the tree to a single-row table with the `TREE_COLUMNS` schema."""
        fanout = [len(child_nodes) for child_nodes in self.children]
        return pa.table(
            {
                "centres": [self.centres.ravel()],
                "reach": [self.reach.ravel()],
                "fanout": [fanout],
            }
        )

    def by_node(self, nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum the `sizes` of the given `nodes` into a dense array indexed by node."""
        return np.bincount(nodes, sizes, len(self.children)).astype(np.int64)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_nodes := self.children[node]:
                labels = _assign_nearest_centres(
                    vectors[rows], self.centres[child_nodes.start : child_nodes.stop]
                )
                stack += [
                    (child_nodes[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
        return leaves

    def promises(self, queries: np.ndarray) -> np.ndarray:
        """Estimate each query's best score within each node's subtree."""
        scores = queries @ self.centres.T
        norms = np.linalg.norm(self.centres, axis=1)
        parallel = scores / np.where(norms > 0, norms, 1)
        orthogonal = np.sqrt(
            np.maximum((queries**2).sum(axis=1, keepdims=True) - parallel**2, 0)
        )
        return scores + np.hypot(
            parallel * self.reach[:, 0], orthogonal * self.reach[:, 1]
        )

    def best_bins(self, expected_scores: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves for one query, always expanding the queued node with the highest expected score."""
        priorities = (-expected_scores).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (child_nodes := self.children[node]):
                yield node
            for child in child_nodes:
                heapq.heappush(queue, (priorities[child], child))

    def visit(
        self, queries: np.ndarray, sizes: np.ndarray, n_probes: int, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, leaf and expected score for each query's first `n_probes` leaves.

        More leaves are probed if needed to cover more than `k` vectors. Leaves with a zero in `sizes` are skipped.
        """
        expected_scores = self.promises(queries)
        leaf_sizes = sizes.tolist()
        probe_lists = []
        for query_scores in expected_scores:
            probes, n_vectors = [], 0
            for leaf in filter(leaf_sizes.__getitem__, self.best_bins(query_scores)):
                probes.append(leaf)
                n_vectors += leaf_sizes[leaf]
                if len(probes) >= n_probes and n_vectors > k:
                    break
            probe_lists.append(np.array(probes, np.int64))
        query_indices = np.repeat(
            np.arange(len(probe_lists)), [len(probes) for probes in probe_lists]
        )
        leaves = np.concatenate(probe_lists)
        return query_indices, leaves, expected_scores[query_indices, leaves]


def _expected_max_deviation(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Estimate the maximum of `len(points)` normal deviates, parallel and orthogonal to `centre`."""
    parallel_variance = (points @ centre / (np.linalg.norm(centre) or 1)).var()
    orthogonal_variance = max(points.var(axis=0).sum() - parallel_variance, 0) / max(
        len(centre) - 1, 1
    )
    return np.sqrt(
        np.array([parallel_variance, orthogonal_variance]) * 2 * np.log(len(points))
    )


def _assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
    n_iterations: int = 10,
) -> np.ndarray:
    """Return each point's cluster label from Lloyd's algorithm, initialized with distinct random points."""
    _, distinct_indices = np.unique(
        (points * rng.normal(size=points.shape[1])).sum(axis=1), return_index=True
    )
    labels = _assign_nearest_centres(
        points, points[rng.permutation(distinct_indices)[:n_clusters]]
    )
    for _ in range(n_iterations if n_clusters > 1 else 0):
        membership = (np.unique(labels)[:, None] == labels).astype(points.dtype)
        labels = _assign_nearest_centres(
            points, membership @ points / membership.sum(axis=1, keepdims=True)
        )
    return labels
