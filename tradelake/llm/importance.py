"""Sample documents that resemble a target dataset using importance resampling (Xie et al., NeurIPS 2023).

The corpus and target are each modelled as a distribution over hashed n-grams. A document's log importance weight is
the sum of the per-bucket log ratios of its features. Taking the top weights after adding Gumbel noise samples without
replacement. Quickselect finds the cutoff, so only the sampled rows are sorted. Texts are read twice and never shuffled.

Logarithms are stored as integer thousandths, rounded down, so sums are order-independent. A null text has no features.
`docs` is deduplicated by id, rows with a null id are dropped, and empty input returns no rows. The target only needs a
`text` column and is not deduplicated; an empty target is treated as the uniform distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.execution import run_concurrently
from tradelake.llm import arrays
from tradelake.llm.documents import (
    select_id_and_text,
    broadcast_narrow_if_small,
    deduplicate_by_id,
    materialize_and_release_shuffles,
    with_exclusive_prefix_sum,
)
from tradelake.llm.hashed_ngrams import HashedNgrams
from tradelake.llm.quickselect import kth_smallest

_UNITS_PER_NAT = 1000
_CHUNK_BYTES = 2**19


def count_bucket_features(texts: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    """Count features per bucket across all texts. Each task pre-aggregates, so frequent words do not cause skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ngrams.buckets, np.int64)
        for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
            counts += np.bincount(ngrams.of(chunk["text"])[0], minlength=ngrams.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
        )

    partial_counts = (
        texts.select("text")
        .dropna()
        .mapInArrow(count_partition, "bucket long, features long")
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log ratio of target to corpus probability, with add-one smoothing."""
    corpus_counts = corpus_counts + 1.0
    target_counts = target_counts + 1.0
    return np.floor(
        _UNITS_PER_NAT
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return `n_words`, `n_features` and `weight` (the sum of the features' log ratios) for each `doc_id`."""
    spark, docs = docs.sparkSession, select_id_and_text(deduplicate_by_id(docs))
    counts = run_concurrently(
        spark,
        [
            lambda: count_bucket_features(docs, ngrams),
            lambda: count_bucket_features(target, ngrams),
        ],
    )
    # The broadcast holds one value per bucket, regardless of corpus size.
    log_ratios = spark.sparkContext.broadcast(compute_log_ratios(*counts))

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.split_batches(batches, _CHUNK_BYTES):
            buckets, text_indices, n_words = ngrams.of(chunk["text"])
            weights = np.bincount(
                text_indices, log_ratios.value.take(buckets), len(chunk)
            ).astype(np.int64)
            columns = [
                chunk["doc_id"],
                n_words,
                np.bincount(text_indices, minlength=len(chunk)),
                weights,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.mapInArrow(
        compute_partition_weights,
        "doc_id long, n_words long, n_features long, weight long",
    )


def draw(
    weights: DataFrame, percent: int, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add `score` (the weight plus Gumbel noise) and `rank` (1-based for sampled rows, null otherwise).

    `weights` is the output of `compute_importance_weights`. Among rows with at least `min_words` words, the top
    `percent` percent by score are sampled, rounding down and breaking ties by lowest id. The noise depends only on
    `seed` and the id.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    scored = materialize_and_release_shuffles(
        weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    sort_key = F.struct((-F.col("score")).alias("shortfall"), "doc_id")
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    sample_size = scored.filter(is_eligible).count() * percent // 100
    if not sample_size:
        return unranked
    is_sampled = is_eligible & (
        sort_key <= kth_smallest(scored.filter(is_eligible), sort_key, sample_size)
    )
    sampled = with_exclusive_prefix_sum(
        scored.filter(is_sampled), "rank", F.lit(1), sort_key
    )
    return sampled.withColumn("rank", F.col("rank") + 1).unionByName(
        unranked.filter(~is_sampled)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    ngrams: HashedNgrams = HashedNgrams(),
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of `docs` sampled by `draw`, preserving all input columns regardless of their names."""
    sampled = draw(
        compute_importance_weights(docs, target, ngrams), percent, min_words, seed
    ).filter("rank IS NOT NULL")
    return (
        deduplicate_by_id(docs)
        .join(
            broadcast_narrow_if_small(sampled.select("doc_id")), "doc_id", "left_semi"
        )
        .select(docs.columns)
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform)))
