"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`node`, `peer`) to `root`, the minimum node in its component.

    Root nodes are omitted. Each iteration shortens paths by a constant factor, and neighbourhoods are only
    aggregated to their minimum, so neither long paths nor high-degree nodes become a bottleneck.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    current_df = materialize(oriented_df.filter("node != peer").distinct())
    while not _is_star_forest(current_df):
        current_df = materialize(_small_star(_large_star(current_df)))
    return current_df.withColumnRenamed("peer", "root")


def _min_peers(edges_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges_df.groupBy(F.col("node").alias("via")).agg(F.min("peer").alias("least"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its peer points to, if there is one."""
    joined_df = edges_df.join(
        _min_peers(edges_df), F.col("peer") == F.col("via"), "left"
    )
    return joined_df.select("node", F.coalesce("least", "peer").alias("peer"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its peers to the minimum of those peers."""
    joined_df = edges_df.join(_min_peers(edges_df), F.col("node") == F.col("via"))
    relinked_df = joined_df.select(
        F.explode(F.array("node", "peer")).alias("member"), "least"
    )
    return relinked_df.toDF("node", "peer").filter("node != peer").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "peer")).alias("side", "member")
    )
    degrees_df = endpoints_df.groupBy("member").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees_df.filter("side = 0 AND links > 1").isEmpty()
