"""Predict a product's chapter from its description, for customs records with no product code.

Each word in a description votes for the chapters it occurs in, weighted by frequency. A word that is common
across chapters gives little weight to any one of them, so no stop-word list is needed. The model is a DataFrame,
and training and prediction are both distributed, so neither the vocabulary nor the descriptions must fit in memory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.execution import (
    broadcast_if_small,
    materialize,
    get_shuffle_partition_count,
)
from tradelake.functions.products import chapter, is_valid_product_code

# Pseudocount added to each word's total count, which down-weights rare words.
SMOOTHING = 1.0


def fit_word_votes(examples: DataFrame) -> DataFrame:
    """Fit the model (`word`, `chapter`, `vote`) from the count of `rows` for each `description` and `chapter` pair.

    Each description has a total weight of 1, regardless of how heavily its product is traded.
    """
    weight = F.col("rows") / F.sum("rows").over(Window.partitionBy("description"))
    words = examples.withColumn("weight", weight).select(
        F.explode(_words()).alias("word"), "chapter", "weight"
    )
    word_counts = words.groupBy("word", "chapter").agg(
        F.sum("weight").alias("sightings")
    )
    vote = F.col("sightings") / (
        F.sum("sightings").over(Window.partitionBy("word")) + SMOOTHING
    )
    return word_counts.select("word", "chapter", vote.alias("vote"))


def predict(descriptions: DataFrame, votes: DataFrame, fallback: Column) -> DataFrame:
    """Add `predicted_chapter` to distinct descriptions, using `fallback` when every word is out of vocabulary."""
    # Descriptions can be thousands of characters long, so key the exploded words by a digest instead.
    # As long as the model can be broadcast, votes are aggregated within each partition with no further shuffle.
    keyed = descriptions.withColumn("digest", F.sha1("description"))
    keyed = keyed.repartition(get_shuffle_partition_count(keyed.sparkSession), "digest")
    top_chapters = (
        keyed.select("digest", F.explode(_words()).alias("word"))
        .join(broadcast_if_small(votes), "word")
        .groupBy("digest", "chapter")
        .agg(F.sum(F.rint(F.col("vote") * 1e9)).alias("score"))
        .groupBy("digest")
        .agg(_most_frequent_chapter("score").alias("winner"))
    )
    predicted = keyed.join(top_chapters, "digest", "left").withColumn(
        "predicted_chapter", F.coalesce("winner", fallback)
    )
    return predicted.drop("digest", "winner")


def classify_descriptions(trade: DataFrame, train_before: date) -> DataFrame:
    """Predict a chapter for every distinct description, training on the coded rows before `train_before`.

    `known_chapter` is the most frequent chapter among a description's coded rows across all months. For
    descriptions not `seen` in training, comparing it with the prediction measures out-of-sample accuracy.
    """
    product_code = F.coalesce("concm", "co_ncm")
    pair_counts = materialize(
        trade.groupBy(
            F.col("ncm").alias("description"),
            F.when(is_valid_product_code(product_code), chapter(product_code)).alias(
                "chapter"
            ),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("period") < train_before).alias("earlier_rows"),
        )
        .filter(F.col("description").rlike(r"\p{L}"))
    )
    is_coded = F.col("chapter").isNotNull()
    is_training_example = is_coded & (F.col("earlier_rows") > 0)
    examples = pair_counts.filter(is_training_example).select(
        "description", "chapter", F.col("earlier_rows").alias("rows")
    )
    descriptions = pair_counts.groupBy("description").agg(
        F.bool_or(is_training_example).alias("seen"),
        _most_frequent_chapter("rows").alias("known_chapter"),
        F.sum(F.when(is_coded, 0).otherwise(F.col("rows"))).alias("uncoded_rows"),
    )
    fallback_chapter = (
        examples.groupBy("chapter")
        .count()
        .agg(_most_frequent_chapter("count"))
        .scalar()
    )
    return predict(descriptions, fit_word_votes(examples), fallback_chapter)


def _words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def _most_frequent_chapter(count_column: str) -> Column:
    """Return an aggregate that selects the chapter with the highest `count_column`, breaking ties by lowest chapter."""
    return F.min_by(
        "chapter",
        F.when(F.col("chapter").isNotNull(), F.struct(-F.col(count_column), "chapter")),
    )
