"""Tests for fingerprints against a sliding-window reference, and for their similarity against known overlaps."""

import base64
import math
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_as_dict, documents, random_text
from tradelake.llm import fingerprints
from tradelake.llm.fingerprints import (
    WINDOW_BYTES,
    compute_entropy_ranks,
    fingerprint,
    fingerprint_similarity,
)

TEXT = random_text(1, 3000)


@pytest.fixture(scope="module")
def ranks(spark):
    return compute_entropy_ranks(documents(spark, [*EDGE_CASE_TEXTS, TEXT]))


def reference_features(data, ranks):
    def rank_window(start):
        counts = Counter(data[start : start + WINDOW_BYTES]).values()
        entropy_deficit = sum(round(64 * count * math.log2(count)) for count in counts)
        return ranks[(64 * 32 * 5 - entropy_deficit) * 999 // (64 * 32 * 5)], start

    ranked_windows = [
        rank_window(start) for start in range(len(data) - WINDOW_BYTES + 1)
    ]
    popularity = Counter(
        min(ranked_windows[max(i, 0) : i + WINDOW_BYTES])[1]
        for i in range(1 - WINDOW_BYTES, len(ranked_windows))
    )
    return [
        start
        for start, count in popularity.items()
        if count >= fingerprints.MIN_POPULARITY
    ]


def test_feature_selection_matches_per_text_reference(ranks):
    texts = [
        random_text(2, 200),
        "=" * 300 + "é" * 40,
        random_text(3, 7),
        random_text(4, 90),
    ]
    data, offsets = fingerprints._to_padded_bytes(pa.array(texts))
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for start in reference_features(text.encode(), ranks)
    ]
    assert fingerprints._select_features(data, offsets, ranks).tolist() == expected


def splitmix64(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def reference_bloom_filters(data, ranks):
    """Return a text's sequence of Bloom filters, each represented as a set of bit positions."""

    def bit_positions(start):
        words = [
            int.from_bytes(data[offset : offset + 8], "little")
            for offset in range(start, start + WINDOW_BYTES, 8)
        ]
        window_hash = splitmix64(
            sum(splitmix64(word) * (splitmix64(i) | 1) for i, word in enumerate(words))
        )
        return {window_hash >> 11 * i & 2047 for i in range(5)}

    return [
        set().union(*map(bit_positions, starts))
        for starts in batched(reference_features(data, ranks), 128)
    ]


def reference_similarity(left, right):
    def score_overlap(query, candidate):
        expected_overlap = len(query) * len(candidate) / 2048
        overlap = len(query & candidate)
        is_noise = overlap <= expected_overlap + 4 * math.sqrt(
            expected_overlap * (1 - max(len(query), len(candidate)) / 2048)
        )
        return (
            0
            if is_noise
            else len(query)
            * (overlap - expected_overlap)
            / (len(query) - expected_overlap)
        )

    best_scores = [
        max(score_overlap(query, candidate) for candidate in target)
        for source, target in ((left, right), (right, left))
        for query in source
    ]
    return min(sum(best_scores) / sum(map(len, left + right)), 1)


def test_bloom_filters_and_similarity_match_reference(ranks):
    texts = [TEXT[:9000], TEXT[2000:7000] + random_text(7, 500), random_text(8, 30)]
    digests = fingerprints._compute_digests(pa.array(texts), ranks)
    filter_chains = [reference_bloom_filters(t.encode(), ranks) for t in texts]
    for digest, filter_chain in zip(digests, filter_chains):
        filters = (
            sum(1 << 2047 - bit for bit in bits).to_bytes(256) for bits in filter_chain
        )
        assert base64.b64decode(digest) == b"".join(filters)
        assert fingerprints._digest_similarity(digests[0], digest) == pytest.approx(
            reference_similarity(filter_chains[0], filter_chain)
        )


def test_equal_texts_have_equal_fingerprints_regardless_of_row_position(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, TEXT, "x" * 100_000, random_text(5, 200_000)]
    docs = documents(spark, texts + texts[::-1]).coalesce(1)
    digests = collect_as_dict(
        docs.withColumn("print", fingerprint(F.col("text"), ranks)), "print"
    )
    assert list(digests.values()) == list(digests.values())[::-1]
    assert len(set(digests.values())) == len({text or "" for text in texts})
    assert digests[0] == "" and len(base64.b64decode(digests[3])) == 256 < len(
        base64.b64decode(digests[10])
    )


def test_similarity_is_symmetric_and_proportional_to_overlap(spark, ranks):
    other = random_text(6, 3000)
    midpoint = len(TEXT) // 2
    pairs = [
        (TEXT, TEXT),
        (TEXT, "A new start. " + TEXT),
        (TEXT, TEXT[:midpoint] + other[:midpoint]),
        (TEXT, other),
    ]
    pairs += [("short", TEXT), ("", TEXT), ("", None)]
    pairs_df = make_df(spark, "one string, other string", *pairs)
    one = fingerprint(F.col("one"), ranks)
    other = fingerprint(F.col("other"), ranks)
    similarity_df = pairs_df.select(
        fingerprint_similarity(one, other).alias("forward"),
        fingerprint_similarity(other, one).alias("backward"),
    )
    forward, backward = similarity_df.toArrow().to_pydict().values()
    assert forward == pytest.approx(
        [1, 1, 0.5, 0, 0, 0, 1], abs=0.06
    ) and forward == pytest.approx(backward)


def test_empty_corpus_ranks_all_entropy_classes(spark):
    ranks = compute_entropy_ranks(empty_df := documents(spark, []))
    assert np.array_equal(np.sort(ranks), np.arange(fingerprints.ENTROPY_CLASSES))
    assert empty_df.select(fingerprint(F.col("text"), ranks)).collect() == []
