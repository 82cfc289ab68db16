"""Queries that run the corpus operators with production parameters on the tables in an input directory.

Vocabulary files are read from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import create_scratch_dir, ensure_min_partitions
from tradelake.llm import arrays, bpe, token_store
from tradelake.llm.documents import materialize_and_release_shuffles
from tradelake.llm.exact_search import exact_top_k
from tradelake.llm.hashed_ngrams import HashedNgrams
from tradelake.llm.html_text import extract_pages
from tradelake.llm.identifiers import KINDS
from tradelake.llm.importance import draw, compute_importance_weights
from tradelake.llm.line_dedup import dedup_lines
from tradelake.llm.mixing import build_mixing_plan
from tradelake.llm.near_duplicates import group_near_duplicates
from tradelake.llm.neighbours import find_nearest_neighbours
from tradelake.llm.personal_data import find_personal_data
from tradelake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 2

# Brute-force reference query for `exact_neighbours`, in DuckDB SQL.
EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 20
"""


def read_table(
    spark: SparkSession, input_dir: str, name: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read a Parquet table with enough partitions to use all cores."""
    return ensure_min_partitions(
        spark.read.parquet(f"{input_dir}/{name}.parquet"), id_column
    )


def load_byte_vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(_tokenizer_file("byte_bpe_50k.tiktoken"))


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out a third for evaluation."""
    docs, labels = (
        spark.read.parquet(f"{input_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    vocabulary = load_byte_vocabulary()
    decode = bpe.make_decoder(spark, vocabulary)

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": batch["ids"].value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids).hexdigest()
                    for ids in _to_little_endian(batch["ids"])
                ],
                "decoded_sha256": [
                    hashlib.sha256(text).hexdigest()
                    for text in decode(batch["ids"]).to_pylist()
                ],
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.map_encoded(
        read_table(spark, input_dir, "documents"), vocabulary, compute_digests, schema
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with at least 75% similarity on five-word shingles, and keep the first of each group."""
    return group_near_duplicates(read_table(spark, input_dir, "documents"))


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and locate each document's e-mail addresses, IP addresses, card numbers and phone numbers."""

    def format_spans(spans_column: str) -> Column:
        return F.array_join(
            F.transform(
                spans_column,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter("validated", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    doc_spans = find_personal_data(read_table(spark, input_dir, "documents"))
    digest = F.sha2(format_spans("validated"), 256)
    return doc_spans.select(
        "doc_id",
        *map(count_validated, KINDS),
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is a multiple of 20."""
    vectors = read_table(spark, input_dir, "embeddings", "vec_id")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words to take from each document when source weights cycle through 5, 2 and 1."""
    return build_mixing_plan(
        spark.read.parquet(f"{input_dir}/documents.parquet"), SOURCE_WEIGHTS
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    return extract_pages(read_table(spark, input_dir, "pages", "page_id"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the offending words."""
    scored = score_toxicity(
        read_table(spark, input_dir, "documents"),
        train_toxicity_model(spark, input_dir),
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def stored_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the documents' token ids as ORC, then read them back and return each document's offset and checksum."""
    path = create_scratch_dir(spark, "tokens")
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    token_store.write_tokens(
        docs, path, _tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    stored = materialize_and_release_shuffles(
        token_store.read_tokens(spark, path).select("doc_id", "n_tokens", checksum)
    )
    return token_store.with_start_offsets(stored).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def exact_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact top 20 by inner product for every embedding whose id is a multiple of 20, quantized to 64ths."""
    vectors = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20, scale=64)


def importance_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight every document by how closely its words match the benchmark's, and sample 10% by those weights."""
    target = spark.read.parquet(f"{input_dir}/benchmark.parquet")
    weights = compute_importance_weights(
        read_table(spark, input_dir, "documents"), target, HashedNgrams(1, 10_000)
    )
    return draw(weights, percent=10, min_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _to_little_endian(lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of token ids to a buffer of little-endian 32-bit integers."""
    values, offsets = arrays.flat(lists)
    return np.split(values.astype("<i4", copy=False), offsets[1:-1])


def _compute_checksums(lists: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _to_little_endian(lists)), pa.int64())
