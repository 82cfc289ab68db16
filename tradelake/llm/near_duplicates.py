"""Detect near-duplicate documents with an inverted-index join on their MinHash signature coordinates."""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small
from tradelake.llm import arrays, minhash
from tradelake.llm.documents import (
    select_id_and_text,
    deduplicate_by_id,
    materialize_and_release_shuffles,
)
from tradelake.llm.linking import LinkRule, find_similarity_components
from tradelake.llm.postings import find_items_sharing_keys

_CHUNK_BYTES = 2 * 2**20


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    num_permutations: int = 128,
    miss_rate: float = 1e-8,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    A document's shingle set is its distinct n-grams of `width` words; a shorter text is one shingle. Documents are
    linked if the Jaccard similarity of their full sets is at least `min_percent`. `component_id` is the lowest id in
    the connected component, and that document is the one kept. Candidate pairs must match on enough of the
    `num_permutations` signature coordinates; a pair exactly at the threshold is missed with probability at most
    `miss_rate`.

    Null or blank texts have an empty set and are never linked. Rows are deduplicated by id, and rows with a null id
    are dropped. Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    min_matches = compute_match_threshold(
        num_permutations, min_percent / 100, miss_rate
    )
    rule = LinkRule(
        partial(minhash.word_shingles, width=width), min_matches, min_percent
    )
    signatures = texts.mapInArrow(
        lambda batches: (
            _compute_minhash_keys(chunk, rule, num_permutations)
            for chunk in arrays.split_batches(batches, _CHUNK_BYTES)
        ),
        "doc_id long, n_shingles long, digest binary, keys array<long>",
    )
    signatures = materialize_and_release_shuffles(
        signatures.withColumn("item", F.xxhash64("digest"))
    )
    nonempty_signatures = signatures.filter("n_shingles > 0")

    # Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
    items_sharing_keys = find_items_sharing_keys(
        nonempty_signatures.select("item", "keys"),
        lambda batch: arrays.to_matrix(batch["keys"]),
        postings=signatures.count() * num_permutations,
        at_least=min_matches,
    )
    exact_groups = nonempty_signatures.groupBy("item", "digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    exact_groups = materialize_and_release_shuffles(
        exact_groups.join(items_sharing_keys, "item", "left").filter(
            "copies > 1 OR shared IS NOT NULL"
        )
    )
    candidates = broadcast_if_small(
        exact_groups.filter("shared IS NOT NULL").select(F.col("node").alias("doc_id"))
    )
    sets = texts.join(candidates, "doc_id").join(
        signatures.join(candidates, "doc_id"), "doc_id"
    )
    sets = sets.select(F.col("doc_id").alias("node"), "keys", "text")
    components = exact_groups.join(
        find_similarity_components(materialize_and_release_shuffles(sets), rule),
        "node",
        "left",
    )
    components = components.select(
        F.hex("digest").alias("set"), F.coalesce("root", "node").alias("root")
    )

    component_id = F.coalesce("root", "doc_id")
    return signatures.join(
        broadcast_if_small(components), F.hex("digest") == F.col("set"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one document from each group found by `group_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        group_near_duplicates(docs, width, min_percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        docs.schema
    )


def compute_match_threshold(
    num_permutations: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest required match count that misses at most `miss_rate` of the pairs at `similarity`."""
    probabilities = (
        math.comb(num_permutations, count)
        * similarity**count
        * (1 - similarity) ** (num_permutations - count)
        for count in range(num_permutations)
    )
    return max(
        1,
        sum(
            cumulative_probability <= miss_rate
            for cumulative_probability in accumulate(probabilities)
        ),
    )


def _compute_minhash_keys(
    docs: pa.RecordBatch, rule: LinkRule, num_permutations: int
) -> pa.RecordBatch:
    """Return each document's shingle count, a digest of its shingle set, and one key per (coordinate, value) pair."""
    shingle_sets = rule.shingles_of(docs["text"]).distinct()
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(shingle_sets.offsets),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets.split())),
            "keys": arrays.matrix_to_list_array(
                minhash.band_keys(
                    minhash.compute_signatures(shingle_sets, num_permutations), rows=1
                )
            ),
        }
    )
