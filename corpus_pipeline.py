"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's output and the input directory. All stages but the last preserve
their input columns. Null text is treated as empty, rows with the same id count as one document from the second stage
on, and rows with a null id do not get past the first stage. Extra columns may have any name, texts are never
truncated, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.execution import broadcast_if_small, ensure_min_partitions
from tradelake.llm import bpe
from tradelake.llm.documents import materialize_and_release_shuffles, unique_column_name
from tradelake.llm.line_dedup import dedup_lines
from tradelake.llm.mixing import mix
from tradelake.llm.near_duplicates import drop_near_duplicates
from tradelake.llm.queries import (
    SOURCE_WEIGHTS,
    load_byte_vocabulary,
    train_toxicity_model,
)
from tradelake.llm.toxicity import score_toxicity


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    scores = score_toxicity(
        ensure_min_partitions(docs, "doc_id"), train_toxicity_model(spark, sf_dir)
    )
    toxic_ids = broadcast_if_small(scores.filter("predicted = 1").select("doc_id"))
    return docs.join(toxic_ids, "doc_id", "left_anti").to(docs.schema)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each group of similar lines, and drop documents that become blank as a result.

    A near-duplicate document retains only its unique lines. These match nothing else, so the next stage keeps them.
    """
    n_removed_col = unique_column_name(docs, "n_removed")
    deduped_df = dedup_lines(docs, count_as=n_removed_col).filter(
        (F.col(n_removed_col) == 0) | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(F.col(n_removed_col) > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return deduped_df.to(docs.schema)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (at least 75% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` for every input row, including repeats of upsampled documents."""
    return bpe.encode(docs, load_byte_vocabulary()).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
