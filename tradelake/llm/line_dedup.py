"""Fuzzy line deduplication: MinHash bands over character shingles, exact Jaccard, then union-find."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small
from tradelake.llm import arrays, minhash
from tradelake.llm.documents import (
    deduplicate_by_id,
    materialize_and_release_shuffles,
    unique_column_name,
)
from tradelake.llm.linking import LinkRule, find_similarity_components
from tradelake.llm.postings import find_items_sharing_keys

_CHUNK_BYTES = 2**17
# A line's content is identified by two 64-bit hashes.
_CONTENT_HASH_COLUMNS = ["item", "check"]


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are near-duplicates if their shingles of `width` code points have Jaccard similarity >= `min_percent`.

    With the defaults, LSH banding has 99.8% recall for pairs at the threshold and 99.99% for pairs at 85% similarity.
    Shorter shingles would cause collisions between unrelated long lines in the same language.
    """

    width: int = 8
    min_percent: int = 80
    bands: int = 16
    rows: int = 5

    def shingles(self, texts: pa.Array) -> minhash.Shingles:
        return minhash.character_shingles(texts, self.width)

    def band_keys(self, lines: pa.RecordBatch) -> np.ndarray:
        shingle_chunks = (
            self.shingles(chunk["text"])
            for chunk in arrays.split_batches([lines], _CHUNK_BYTES)
        )
        signature_chunks = (
            minhash.compute_signatures(shingles, self.bands * self.rows, np.uint32)
            for shingles in shingle_chunks
        )
        return np.vstack(
            [
                minhash.band_keys(signatures, self.rows)
                for signatures in signature_chunks
            ]
        )


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the lines to remove as `doc_id` and 0-based `line_no`, with `kept_doc_id` and `kept_line_no`.

    Text is split on line feeds and compared without normalization. In each connected component of exact or
    near-duplicate lines, the first by id and line number is kept. Blank lines are always kept. Documents are
    deduplicated by id, and rows with a null id are ignored.
    """
    lines = deduplicate_by_id(docs).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    hashes = {"item": F.xxhash64("text"), "check": F.xxhash64(F.lit(1), "text")}
    lines = lines.filter(F.ltrim("text", F.lit(" \t\v\f\r")) != "").withColumns(hashes)
    occurrences = materialize_and_release_shuffles(lines.drop("text"))

    clusters = broadcast_if_small(
        _cluster_similar_lines(lines, occurrences.count(), similarity)
    )
    canonical_hashes = {
        name: F.coalesce(f"root_{name}", name) for name in _CONTENT_HASH_COLUMNS
    }
    occurrences = occurrences.join(clusters, _CONTENT_HASH_COLUMNS, "left").withColumns(
        canonical_hashes
    )
    first_position = F.min(F.struct("doc_id", "line_no"))
    first_occurrences = occurrences.groupBy(_CONTENT_HASH_COLUMNS).agg(
        first_position["doc_id"].alias("kept_doc_id"),
        first_position["line_no"].alias("kept_line_no"),
        F.count("*").alias("lines"),
    )
    duplicates = occurrences.join(
        broadcast_if_small(first_occurrences.filter("lines > 1")), _CONTENT_HASH_COLUMNS
    )
    duplicates = duplicates.filter("doc_id != kept_doc_id OR line_no != kept_line_no")
    return duplicates.select("doc_id", "line_no", "kept_doc_id", "kept_line_no")


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `text` and add their count as the `count_as` column.

    Other columns are unchanged, as are texts with no lines to remove, including nulls. If `count_as` collides with an
    existing column, an underscore is added to the new column's name. Empty input returns no rows.
    """
    docs, count_as = deduplicate_by_id(docs), unique_column_name(docs, count_as)
    removed_col = unique_column_name(docs, f"{count_as}_lines")
    removals = materialize_and_release_shuffles(
        find_duplicate_lines(docs, similarity)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias(removed_col))
    )
    split_col = unique_column_name(docs, f"{count_as}_split")
    joined = docs.join(removals.hint("shuffle_hash"), "doc_id", "left").withColumn(
        split_col, F.split("text", "\n")
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(split_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col(split_col)[line_no]), "\n"
    )
    updated_columns = {
        "text": F.coalesce(deduped_text, "text"),
        count_as: F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return joined.withColumns(updated_columns).drop(removed_col, split_col)


def _cluster_similar_lines(
    lines: DataFrame, n_lines: int, similarity: LineSimilarity
) -> DataFrame:
    """Map the content hashes of each near-duplicate line to those of its connected component's root."""

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "keys", arrays.matrix_to_list_array(similarity.band_keys(batch))
            )
            for batch in batches
        )

    n_postings = n_lines * similarity.bands
    colliding_items = find_items_sharing_keys(
        lines.select("item", "text"), similarity.band_keys, n_postings, at_least=1
    )
    candidates = (
        lines.join(broadcast_if_small(colliding_items.select("item")), "item")
        .select(*_CONTENT_HASH_COLUMNS, "text")
        .distinct()
    )
    nodes = candidates.mapInArrow(
        add_band_keys, "item long, check long, text string, keys array<long>"
    )
    nodes = materialize_and_release_shuffles(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )
    roots = find_similarity_components(
        nodes, LinkRule(similarity.shingles, 1, similarity.min_percent)
    ).filter("node != root")
    node_hashes = nodes.select("node", *_CONTENT_HASH_COLUMNS)
    root_hashes = node_hashes.toDF("root", "root_item", "root_check")
    return (
        roots.join(node_hashes, "node").join(root_hashes, "root").drop("node", "root")
    )
