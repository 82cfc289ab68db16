"""Exact prefix and positional filtering for texts that overlap but are not similar enough, such as templated texts.

MinHash makes every pair of such texts a candidate. With shingles in a global order, rarest first, the overlap of two
sets is bounded by the number of shingles each has remaining at their first common one (Xiao et al., WWW 2008).
Template shingles sort last, where too few remain, so texts that share only a template share no posting list.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm import arrays
from tradelake.llm.documents import (
    broadcast_narrow_if_small,
    materialize_and_release_shuffles,
)
from tradelake.llm.minhash import Shingles


def build_rare_postings(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], Shingles], min_percent: int
) -> DataFrame:
    """Build posting lists, each with its `length`, such that any two similar sets with different `root`s share one.

    `texts` has `node`, `root` and `text` columns and is split into bounded-size chunks by `piece`. Shingle counts are
    pre-aggregated per chunk, which avoids hot keys; the shuffle is smallest when similar texts share a chunk. A higher
    `typical` score means that more of the member's set remains at that list's shingle.
    """

    def count_shingles(group_key: tuple, chunk: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            shingle_fn(chunk["text"].combine_chunks()).distinct().hashes,
            return_counts=True,
        )
        return pa.table(
            {
                "piece": pa.repeat(group_key[0], len(keys)),
                "key": keys.view(np.int64),
                "texts": counts,
            }
        )

    def build_postings(chunk: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        hashes, offsets = shingle_fn(chunk["text"].combine_chunks()).distinct()
        sizes = np.diff(offsets)
        keys_by_rarity = shared_shingles.sort_by(
            [("texts", "ascending"), ("key", "ascending")]
        )["key"]
        rank = (
            pc.index_in(hashes.view(np.int64), keys_by_rarity.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        text_index = np.repeat(np.arange(len(chunk)), sizes)[rank >= 0]
        text_index, rank = np.divmod(
            np.sort(text_index * len(keys_by_rarity) + rank[rank >= 0]),
            max(len(keys_by_rarity), 1),
        )
        remaining = np.bincount(text_index, minlength=len(chunk))[
            text_index
        ] - arrays.positions_in_runs(text_index)
        in_prefix = 100 * remaining >= min_percent * sizes[text_index]
        text_index, rank, remaining = (
            text_index[in_prefix],
            rank[in_prefix],
            remaining[in_prefix],
        )
        max_peer_size = (
            remaining * (100 + min_percent) // min_percent - sizes[text_index]
        )
        id_columns = {name: chunk[name].take(text_index) for name in ("node", "root")}
        return pa.table(
            id_columns
            | {
                "key": keys_by_rarity.take(rank),
                "size": sizes[text_index],
                "largest_peer": max_peer_size,
            }
        )

    texts = materialize_and_release_shuffles(
        texts.select("piece", "node", "root", "text")
    )
    counts = (
        texts.select("piece", "text")
        .groupBy("piece")
        .applyInArrow(count_shingles, "piece long, key long, texts long")
    )
    shared_shingles = counts.withColumn(
        "texts", F.sum("texts").over(Window.partitionBy("key"))
    ).filter("texts > 1")
    cogrouped = texts.groupBy("piece").cogroup(shared_shingles.groupBy("piece"))
    postings = materialize_and_release_shuffles(
        cogrouped.applyInArrow(
            build_postings,
            "node long, root long, key long, size long, largest_peer long",
        )
    )

    has_multiple_roots = (F.min("root") != F.max("root")).alias("is_open")
    size_bounds = F.min("size").alias("smallest"), F.max("largest_peer").alias("widest")
    key_bounds = postings.groupBy("key").agg(has_multiple_roots, *size_bounds)
    postings = postings.join(
        broadcast_narrow_if_small(
            key_bounds.filter("is_open AND smallest <= widest").drop("is_open")
        ),
        "key",
    )
    postings = postings.filter("smallest <= largest_peer AND size <= widest")
    list_lengths = (
        postings.groupBy("key")
        .agg(has_multiple_roots, F.count("*").alias("length"))
        .filter("is_open")
        .drop("is_open")
    )
    size_slack = (F.col("largest_peer") - F.col("size")).alias("typical")
    return materialize_and_release_shuffles(
        postings.join(broadcast_narrow_if_small(list_lengths), "key").select(
            "node", "root", "key", "length", size_slack
        )
    )
