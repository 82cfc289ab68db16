import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows, values
from tests.llm.brute_force import reference_importance_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_as_dict,
    random_text,
    with_duplicate_and_null_ids,
)
from tradelake.llm import queries
from tradelake.llm.hashed_ngrams import HashedNgrams
from tradelake.llm.importance import draw, compute_importance_weights, resample
from tradelake.llm.quickselect import kth_smallest

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def test_importance_sample_query_matches_brute_force(spark, folder):
    targets = values(spark.read.parquet(f"{folder}/benchmark.parquet"), "text")
    expected = reference_importance_sample(
        read_input_as_dict(folder, "documents", "doc_id", "text"), targets, 10, 2024
    )
    result_df = queries.importance_sample(spark, folder)
    assert rows(result_df) == expected and {dtype for _, dtype in result_df.dtypes} == {
        "bigint"
    }


@pytest.mark.parametrize("max_words", [1, 3])
def test_handles_edge_case_texts_and_duplicate_or_null_ids(spark, max_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "Snake_case [x]@y`z{ ÀB" * 3,
        "w" * 48 + " " + "w" * 49,
        "x" * 2_000_000,
        random_text(1, 200_000),
    ]
    targets = [None, "the SAME words", "the SAME words", random_text(1, 50)]
    docs = with_duplicate_and_null_ids(documents(spark, texts))
    ngrams = HashedNgrams(max_words, 97)
    result_df = draw(
        compute_importance_weights(docs, documents(spark, targets), ngrams),
        60,
        min_words=2,
        seed=5,
    )
    assert rows(result_df, *RESULT_COLUMNS) == reference_importance_sample(
        dict(enumerate(texts)), targets, 60, 5, 2, max_words, 97
    )


@pytest.mark.parametrize(
    ("texts", "targets", "percent"),
    [([], ["a"], 5), (["a", "", None], [], 100), (["a"], [], 99)],
)
def test_handles_empty_inputs_and_empty_samples(spark, texts, targets, percent):
    result_df = draw(
        compute_importance_weights(documents(spark, texts), documents(spark, targets)),
        percent,
        min_words=0,
    )
    assert rows(result_df, *RESULT_COLUMNS) == reference_importance_sample(
        dict(enumerate(texts)), targets, percent, 0, 0
    )


def test_score_ties_are_broken_by_lowest_id(spark):
    weights_df = spark.range(40).selectExpr(
        "id AS doc_id", "20L AS n_words", "0L AS weight"
    )
    noise_cancelled_df = draw(weights_df, 0).selectExpr(
        "doc_id", "n_words", "-score AS weight"
    )
    assert rows(draw(noise_cancelled_df, 10).dropna(), "doc_id", "score", "rank") == [
        (i, 0, i + 1) for i in range(4)
    ]


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    topics = [random_text(seed, 300).split() for seed in range(4)]
    rng = random.Random(0)
    docs = documents(
        spark, [" ".join(rng.choices(topics[i % 4], k=40)) for i in range(400)]
    )
    sampled_df = resample(docs, documents(spark, [" ".join(topics[3])] * 5), percent=20)
    assert sampled_df.columns == docs.columns and set(rows(sampled_df)) <= set(
        rows(docs)
    )
    assert [doc_id % 4 for doc_id in values(sampled_df, "doc_id")] == [3] * 80


@pytest.mark.parametrize(
    ("k", "pivots"), [(1, 7), (700, 1), (1500, 7), (2345, 30), (3000, 255)]
)
def test_quickselect_handles_many_duplicate_keys(spark, k, pivots):
    rng = random.Random(3)
    keys = [(0, 0)] * 1000 + [
        (rng.randint(-9, 9), rng.randint(-(2**63), 2**63 - 1)) for _ in range(2000)
    ]
    keys_df = make_df(spark, "major long, minor long", *keys)
    kth_key = kth_smallest(keys_df, F.struct("major", "minor"), k, pivots)
    assert tuple(keys_df.select(kth_key).first()[0]) == sorted(keys)[k - 1]


@pytest.mark.parametrize(("size", "k"), [(0, 1), (3, 0), (3, 4)])
def test_quickselect_rejects_out_of_range_k(spark, size, k):
    with pytest.raises(ValueError, match="k must"):
        kth_smallest(spark.range(size), F.col("id"), k)
