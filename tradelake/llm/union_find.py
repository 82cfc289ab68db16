"""Distributed union-find: each task builds a spanning forest from a bounded partition of edges, then the forests are merged."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.documents import materialize_and_release_shuffles
from tradelake.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def union_find(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each `node` in the edge list (`node`, `peer`) to `root`, the smallest node in its connected component.

    Roots are omitted from the output. Edges are partitioned round-robin, so high-degree nodes do not cause skew.
    """
    links = materialize_and_release_shuffles(links.select("node", "peer"))
    num_partitions = math.ceil(links.count() / links_per_task)
    if num_partitions <= 1:
        return materialize_and_release_shuffles(
            links.coalesce(1).mapInArrow(_build_spanning_forest, "node long, peer long")
        ).toDF("node", "root")
    return connected_components(
        links.repartition(num_partitions).mapInArrow(
            _build_spanning_forest, "node long, peer long"
        )
    )


def _build_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Attach each edge's larger root to its smaller root and compress paths, until no edge connects two trees."""
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["peer"]] for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges.ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = nodes != nodes[parent]
    yield pa.record_batch(
        {"node": nodes[is_non_root], "peer": nodes[parent[is_non_root]]}
    )
