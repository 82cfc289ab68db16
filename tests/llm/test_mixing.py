"""Tests for source mixing: target sizes against an iterative reference, and dependent rounding guarantees."""

import math
from collections import Counter, defaultdict

import pytest

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dict,
    documents,
    read_input_as_dict,
    with_duplicate_and_null_ids,
)
from tradelake.llm import queries
from tradelake.llm.mixing import mix, build_mixing_plan


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_plan(plan_df, texts):
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    targets = reference_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    assert sorted(
        row.doc_id for source_rows in rows_by_source.values() for row in source_rows
    ) == sorted(texts)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            assert row.size == len(brute_force.words(texts[row.doc_id]))
            assert row.target == pytest.approx(targets[source])
            expected_copies = row.target / row.source_size if row.size else 0
            assert (
                row.taken
                in (
                    math.floor(expected_copies) * row.size,
                    math.ceil(expected_copies) * row.size,
                )
                and row.copies <= 3
            )


def test_source_mix_query_meets_targets(spark, folder):
    assert_valid_plan(
        queries.source_mix(spark, folder),
        read_input_as_dict(folder, "documents", "doc_id", "text"),
    )


def test_handles_skew_capped_sources_and_edge_case_rows(spark):
    texts = (
        EDGE_CASE_TEXTS
        + ["word " * (1 + i**2 % 37) for i in range(6000)]
        + ["long " * 100_000]
    )
    sources = ["blank", "blank", None, None, "", "Z", "é", "🙂", "\uffff", "a"]
    sources += ["hot" if i % 4 else f"s{i % 7}" for i in range(6000)] + ["long"]
    docs = documents(spark, texts, source=sources)
    plan_df = build_mixing_plan(with_duplicate_and_null_ids(docs), (5, 2, 1))
    assert_valid_plan(plan_df, dict(enumerate(texts)))
    assert rows(plan_df) == rows(build_mixing_plan(docs.repartition(5), (5, 2, 1)))


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = documents(
        spark, ["word " * (1, 30)[i % 2] for i in range(8000)], source=["one"] * 8000
    )
    sampling_rates = (
        build_mixing_plan(docs, (1,), share=0.3).groupBy("size").avg("copies").collect()
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3, 0.3], abs=0.03)


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b", "c d", "e f", "g h"]])
def test_mix_replicates_rows_according_to_plan(spark, texts):
    docs = documents(spark, texts, source=["x", "y", "y", "y"][: len(texts)])
    copies = collect_as_dict(build_mixing_plan(docs, (3, 1)), "copies")
    assert Counter(rows(mix(docs, (3, 1)))) == +Counter(
        {row: copies[row[0]] for row in rows(docs)}
    )
    assert sorted(filter(None, copies.values())) == ([1, 3] if any(texts) else [])


def test_rounding_matches_sequential_pivotal_sampling(spark):
    sizes = [1 + i * 7 % 23 for i in range(50)]
    random_bits = dict(
        rows(
            spark.range(len(sizes)).selectExpr(
                "id", "shiftrightunsigned(xxhash64(0, 0, id), 11)"
            )
        )
    )
    pivot, *remaining_ids = sorted(
        range(len(sizes)), key=lambda doc_id: (sizes[doc_id], doc_id), reverse=True
    )
    mass = [size * 0.375 for size in sizes]
    for current in remaining_ids:
        pair_mass = mass[pivot] + mass[current]
        pivot_gain, current_gain = (
            min(sizes[doc_id], pair_mass) - mass[doc_id] for doc_id in (pivot, current)
        )
        recipient, donor = (
            (pivot, current)
            if random_bits[current] / 2**53 * (pivot_gain + current_gain) < current_gain
            else (current, pivot)
        )
        mass[recipient] = min(sizes[recipient], pair_mass)
        mass[donor] = pair_mass - mass[recipient]
        pivot = donor if mass[recipient] == sizes[recipient] else recipient
    plan_df = build_mixing_plan(
        documents(spark, ["w " * size for size in sizes], source=["s"] * 50),
        [1],
        share=0.375,
    )
    assert collect_as_dict(plan_df, "copies") == {
        doc_id: int(2 * mass[doc_id] >= size) for doc_id, size in enumerate(sizes)
    }
