"""Tests for the conversation prefix trie. All chat turns in this module are synthetic."""

import random

import numpy as np
import pytest

from tests.helpers import make_df, rows
from tests.llm.brute_force import group_conversations, build_trie_nodes
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tradelake.llm import prefix_trie
from tradelake.llm.perfect_hash import PerfectHash
from tradelake.llm.prefix_trie import build_trie, with_end_digests


def make_turns_df(spark, turns):
    return with_conflicting_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", *turns)
    )


def to_turn_rows(conversations):
    return [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]


def test_small_trie_matches_hand_computed_result(spark):
    turns = to_turn_rows(
        {4: ["hi", "é"], 2: ["hi", "é"], 3: ["hi", "no", "why"], 1: ["hi"]}
    )
    trie = build_trie(
        make_turns_df(spark, turns), make_df(spark, "conv_id long", (9,), (2,), (None,))
    )
    assert rows(trie.nodes) == [
        (1, 0, None, 5, 1, 2, 8),
        (1, 1, 1, 4, 2, 2, 8),
        (2, 2, 1, 2, 0, 1, 2),
        (3, 2, 1, 1, 1, 1, 0),
        (3, 3, 3, 1, 0, 1, 0),
    ]
    assert rows(trie.ends) == [(1, 0, 9), (1, 1, 1), (2, 2, 2), (2, 2, 4), (3, 3, 3)]


def test_trie_of_input_dataset_matches_brute_force(spark, folder):
    turns_df = spark.read.parquet(f"{folder}/conversations.parquet")
    assert rows(with_end_digests(build_trie(turns_df))) == build_trie_nodes(
        group_conversations(rows(turns_df))
    )


@pytest.mark.parametrize("band_turns", [1, 3, 1000])
def test_highly_branched_trie_matches_brute_force_across_shards_and_bands(
    spark, band_turns
):
    rng = random.Random(band_turns)
    conv_ids = rng.sample(range(-20_000, 20_000), 600)
    conversations = {
        conv_id: rng.choices(["a", "bb", ""], [8, 2, 1], k=rng.randint(1, 12))
        for conv_id in conv_ids
    }
    turns = to_turn_rows(conversations | dict.fromkeys(conv_ids[:200], ["a", "bb"] * 3))
    trie = build_trie(
        make_turns_df(spark, turns), shard_turns=300, band_turns=band_turns
    )
    assert rows(with_end_digests(trie)) == build_trie_nodes(group_conversations(turns))


@pytest.mark.parametrize("band_turns", [2, 1000])
def test_handles_nulls_ties_duplicates_and_long_texts(spark, band_turns):
    turns = [(1, None, None, text) for text in EDGE_CASE_TEXTS] + [
        (2, 5, "", text) for text in reversed(EDGE_CASE_TEXTS)
    ]
    turns += [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (5, -1, "z", "first"),
        (5, None, "z", "x" * 3_000_000),
    ]
    turns += [
        (6, 7, "z", "x" * 3_000_000),
        (2**63 - 1, 1, "b", "a"),
        (2**63 - 1, 1, "a", "b"),
        (-(2**63), 0, "a", "b"),
    ]
    trie = build_trie(
        make_turns_df(spark, [*turns, (None, 0, "user", "nobody's")]),
        band_turns=band_turns,
    )
    assert rows(with_end_digests(trie)) == build_trie_nodes(group_conversations(turns))


def test_handles_empty_input(spark):
    empty_df = make_turns_df(spark, [])
    assert rows(with_end_digests(build_trie(empty_df))) == []
    root_only_trie = build_trie(empty_df, make_df(spark, "conv_id long", (10,), (9,)))
    assert rows(with_end_digests(root_only_trie)) == build_trie_nodes({9: [], 10: []})


def test_duplicate_or_very_long_conversations_do_not_skew_shards(spark, monkeypatch):
    original_node_table = prefix_trie._node_table

    def size_checked_node_table(entries, band_turns):
        assert len(entries) < 3000
        return original_node_table(entries, band_turns)

    monkeypatch.setattr(prefix_trie, "_node_table", size_checked_node_table)
    conv_id_expr = "if(id < 10000, -1, id DIV 2) AS conv_id"
    text_expr = "string(if(id < 20000, id % 2, id)) AS text"
    turns_df = spark.range(30_000).selectExpr(
        conv_id_expr, "id AS turn", "'user' AS role", text_expr
    )
    nodes_df = build_trie(turns_df, shard_turns=2000, band_turns=100).nodes.filter(
        "conv_id = -1 AND depth IN (0, 2, 9999)"
    )
    assert rows(nodes_df, "depth", "n_convs", "n_leaves", "saved_tokens") == [
        (0, 10_001, 5001, 10_000),
        (2, 5001, 1, 5000),
        (9999, 1, 1, 0),
    ]


@pytest.mark.parametrize("size", [1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_or_duplicate_keys(size):
    keys = np.column_stack([np.arange(size) // 3, np.arange(size) % 3 - 1])
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    for unknown_key in range(5, 25):
        with pytest.raises(KeyError):
            perfect_hash.slots(np.array([[0, unknown_key]]))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(np.vstack([keys, keys[:1]]))
