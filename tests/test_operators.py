"""Tests of the DataFrame operators against brute-force results, on skewed data and other edge cases."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, groups_of
from tests.helpers import APR, FEB, JAN, MAR, MAY, make_df, rows
from tradelake.operators import timeline
from tradelake.operators.components import connected_components
from tradelake.operators.heavy_hitters import find_heavy_hitters
from tradelake.operators.order_statistics import with_median, with_rank
from tradelake.operators.spelling import (
    fuzzy_join,
    build_one_edit_links,
    with_normalized_label,
)


@pytest.fixture(scope="module")
def skewed():
    """Return (id, group, value) rows in which one group and one value each account for about a third of the rows."""
    rng = random.Random(2)
    return [
        (
            row_id,
            rng.choice([0, 1 + row_id % 5, 10 + row_id % 200]),
            rng.choice([0.0, rng.randrange(9), rng.gauss(0, 1e6)]),
        )
        for row_id in range(1200)
    ] + [(-1, 0, -0.0)]


@pytest.mark.parametrize(
    ("within", "rows_per_task"), [([], 1), (["part"], 50), (["part"], 10_000)]
)
def test_rank(spark, skewed, within, rows_per_task):
    data = [
        (row_id, part, None if row_id % 7 == 0 else value)
        for row_id, part, value in skewed
    ]
    ranked_df = with_rank(
        make_df(spark, "id int, part int, value double", *data),
        "value",
        "rank",
        within,
        rows_per_task,
    )

    def expected_rank(part, value):
        partition_values = [
            other
            for _, group, other in data
            if other is not None and (not within or group == part)
        ]
        return 1 + sum(value is None or other > value for other in partition_values)

    assert rows(ranked_df, "id", "rank") == sorted(
        (row_id, expected_rank(part, value)) for row_id, part, value in data
    )


@pytest.mark.parametrize("rows_per_task", [0, 50, 10_000])
def test_median(spark, skewed, rows_per_task):
    group_values = defaultdict(list)
    for _, part, value in skewed:
        group_values[part].append(value)
    result = with_median(
        make_df(spark, "id int, part int, value double", *skewed),
        "value",
        ["part"],
        rows_per_task,
    )
    expected = [
        (row_id, statistics.median(group_values[part]), len(group_values[part]))
        for row_id, part, _ in skewed
    ]
    assert rows(result, "id", "median", "group_size") == sorted(expected)


def test_rank_on_empty_input(spark):
    assert rows(with_rank(make_df(spark, "value double"), "value", "rank")) == []


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (9999, 9999),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ] * 2
    components = groups_of({node for edge in edges for node in edge}, edges)
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )
    assert (
        rows(connected_components(make_df(spark, "node int, peer int", *edges)))
        == expected
    )


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return sorted(
        {"".join(rng.choices("abç😀", k=rng.randrange(9))) for _ in range(260)}
    )


def test_one_edit_links_give_same_components_as_brute_force(spark, words):
    links = rows(
        build_one_edit_links(
            make_df(spark, "word string", *((word,) for word in words)), "word"
        )
    )
    one_edit_pairs = [
        (a, b) for a, b in product(words, words) if edit_distance(a, b) == 1
    ]
    assert groups_of(words, links) == groups_of(words, one_edit_pairs)


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_matches_brute_force(spark, words, max_distance):
    probes, targets = words[::2], words[::3]
    join_args = (
        make_df(spark, "a string", *zip(probes)),
        "a",
        make_df(spark, "b string", *zip(targets)),
        "b",
    )
    expected = [
        (a, b, edit_distance(a, b))
        for a, b in product(probes, targets)
        if edit_distance(a, b) <= max_distance
    ]
    assert rows(fuzzy_join(*join_args, max_distance)) == expected


def test_label_normalization(spark):
    labels_df = make_df(
        spark,
        "label string",
        (" RAÇÃO\xa0 Mista\n",),
        ("Ração Mista",),
        ("",),
        (None,),
    )
    assert rows(with_normalized_label(labels_df, "label", "folded"), "folded") == [
        (None,),
        ("",),
        ("racao mista",),
        ("racao mista",),
    ]


def test_heavy_hitters_error_bounds_hold_with_far_more_keys_than_counters(spark):
    rng = random.Random(5)
    data = [
        (rng.choice("ab"), str(int(rng.paretovariate(0.3))), rng.uniform(1, 9))
        for _ in range(45_000)
    ]
    exact_weights, totals = Counter(), Counter()
    for part, key, weight in data:
        exact_weights[part, key] += weight
        totals[part] += weight
    weighted_df = make_df(
        spark, "part string, key string, weight double", *data
    ).coalesce(2)
    actual = rows(
        find_heavy_hitters(
            weighted_df, "part", ["key"], "weight", min_share=0.03, max_error=0.01
        )
    )
    assert {row[:2] for row in actual} >= {
        key for key, weight in exact_weights.items() if weight >= 0.03 * totals[key[0]]
    }
    for part, key, estimate, total in actual:
        assert total == pytest.approx(totals[part])
        assert (
            0.02 * total
            <= estimate
            <= exact_weights[part, key]
            <= estimate + 0.01 * total
        )


def test_lags_use_calendar_months_across_gaps(spark):
    series_df = make_df(
        spark,
        "key string, period date, amount double",
        (None, JAN, 1.0),
        (None, MAR, 3.0),
    )
    lags = {"now": 0, "before": 1}
    expected = [(JAN, 1.0, None), (FEB, None, 1.0), (MAR, 3.0, None)]
    assert (
        rows(
            timeline.align_to_calendar(series_df, lags, ["key"]),
            "period",
            "now.amount",
            "before.amount",
        )
        == expected
    )
    assert rows(
        timeline.lagged_sums(series_df, ["key"], "amount", lags).drop("key")
    ) == [*expected, (APR, None, 3.0)]


def test_forward_fill_stops_at_next_row_and_end_period(spark):
    series_df = make_df(
        spark, "key int, period date", (1, JAN), (1, MAR), (1, MAY), (2, APR)
    )
    filled_df = timeline.forward_fill(series_df, ["key"], F.lit(APR))
    expected = [
        (1, JAN, JAN),
        (1, FEB, JAN),
        (1, MAR, MAR),
        (1, APR, MAR),
        (2, APR, APR),
    ]
    assert rows(filled_df, "key", "period", "as_of") == expected


def test_rank_excludes_nulls_and_hot_values_from_shuffle_join(spark):
    amounts_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0.0d WHEN 1 THEN double(id) END AS amount"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        ranked_df = with_rank(amounts_df, "amount", "place")
        assert Counter(rank for _, rank in ranked_df.collect()) == Counter(
            [*range(1, 3001), *[3001, 6001] * 3000]
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    def count_sort_merge_join_rows(plan):
        children = plan.children()
        subplans = (
            [plan.plan()]
            if "QueryStage" in plan.nodeName()
            else map(children.apply, range(children.size()))
        )
        node_rows = (
            plan.metrics().apply("numOutputRows").value()
            if plan.nodeName() == "SortMergeJoin"
            else 0
        )
        return node_rows + sum(map(count_sort_merge_join_rows, subplans))

    assert (
        0
        < count_sort_merge_join_rows(
            ranked_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 3000
    )
