"""Tests for near-duplicate document and line detection against a brute-force all-pairs comparison."""

import random
import re
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import make_df, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_as_dict,
    documents,
    read_input_as_dict,
    random_text,
    with_duplicate_and_null_ids,
)
from tradelake.llm import arrays, linking, minhash, queries
from tradelake.llm.line_dedup import dedup_lines, find_duplicate_lines
from tradelake.llm.linking import LinkRule, find_similarity_components
from tradelake.llm.near_duplicates import (
    drop_near_duplicates,
    compute_match_threshold,
    group_near_duplicates,
)
from tradelake.llm.postings import find_items_sharing_keys
from tradelake.llm.union_find import union_find


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def expected_groups(texts):
    shingle_sets = {
        doc_id: brute_force.word_shingles(text)
        for doc_id, text in sorted(texts.items())
    }
    roots = brute_force.jaccard_components(shingle_sets, 75)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_groups_match_brute_force_for_varied_cluster_shapes(spark):
    chain_words = random_text(1, 400).split()
    base_text = random_text(2, 120)
    long_text = random_text(3, 150_000)
    chain = [" ".join(chain_words[start : start + 64]) for start in range(0, 330, 8)]
    near_threshold = [
        apply_random_edits(base_text, 1 + seed % 5, seed) for seed in range(300)
    ]
    shared_passage = [
        f"{random_text(4, 60)} {random_text(100 + seed, 2 + seed % 25)}"
        for seed in range(100)
    ]
    exactly_75_percent = ["A b c d e f g h", "a B c d e f g", "É x", "é x"]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *chain,
        *near_threshold,
        *shared_passage,
        *exactly_75_percent,
    ]
    texts += [random_text(5, 30)] * 200 + [
        long_text,
        apply_random_edits(long_text, 50, 0),
    ]
    random.Random(0).shuffle(texts)
    groups = group_near_duplicates(with_duplicate_and_null_ids(documents(spark, texts)))
    assert rows(groups) == expected_groups(dict(enumerate(texts)))


def test_near_duplicates_query_matches_brute_force(spark, folder):
    assert rows(queries.near_duplicates(spark, folder)) == expected_groups(
        read_input_as_dict(folder, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([None, "a copy", "", "A  copy"], [0, 1, 2])]
)
def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_group(
    spark, texts, kept
):
    docs = documents(spark, texts)
    assert rows(drop_near_duplicates(with_duplicate_and_null_ids(docs))) == [
        row for row in rows(docs) if row[0] in kept
    ]


@pytest.mark.parametrize("crowd", [0, 1000])
def test_similarity_components_include_links_across_packs(spark, crowd):
    rng = random.Random(1)
    sets = {node: set(rng.sample(ascii_lowercase[:21], 17)) for node in range(150)}
    keyed_rows = ((node, [0], " ".join(members)) for node, members in sets.items())
    df = make_df(spark, "node long, keys array<long>, text string", *keyed_rows)
    expected = brute_force.jaccard_components(sets, 85)
    rule = LinkRule(partial(minhash.word_shingles, width=1), 1, 85)
    assert 1 < len(set(expected.values())) < len(sets)
    assert (
        collect_as_dict(
            find_similarity_components(df, rule, pack_bytes=700, crowd=crowd),
            "root",
            "node",
        )
        == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    original_confirmed = linking._confirmed
    pair_counts = []
    rng = random.Random(4)

    def confirmed_spy(sets, pairs, rule):
        pair_counts.append(pairs.count())
        return original_confirmed(sets, pairs, rule)

    monkeypatch.setattr(linking, "_confirmed", confirmed_spy)
    monkeypatch.delattr(linking, "_tile_links")
    codes = [f"{rng.getrandbits(72):018x}" for _ in range(6000)]
    codes += [f"z{code[1:]}" for code in codes[:40]]
    lines = [f"{random_text(1, 9)} {code} {random_text(2, 9)}" for code in codes]
    removed = rows(
        find_duplicate_lines(documents(spark, lines)), "doc_id", "kept_doc_id"
    )
    assert removed == [(6000 + i, i) for i in range(40)] and sum(pair_counts) < 2 * len(
        lines
    )


def test_only_candidate_texts_are_shuffled(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keyed_rows = ((node, [0], random_text(node % 50, 9)) for node in range(99))
    sets = make_df(session, "node long, keys array<long>, text string", *keyed_rows)
    pairs = make_df(session, "node long, peer long, salt long", (1, 51, 0), (2, 51, 0))
    links = linking._confirmed(
        sets, pairs, LinkRule(partial(minhash.word_shingles, width=1), 1, 85)
    )
    links.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )
    assert shuffle_keys == ["peer, salt"] * 2 and rows(links) == [(1, 51)]


def test_dedup_lines_preserves_input_column_colliding_with_count_column(spark):
    result = dedup_lines(documents(spark, ["a", "a"], N_removed=["x", "y"]))
    assert rows(result, "N_removed", "n_removed_") == [("x", 0), ("y", 1)]


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_union_find_merges_chains_and_hubs_across_tasks(spark, links_per_task):
    chain = random.Random(2).sample(range(100), 100)
    links = make_df(
        spark,
        "node long, peer long",
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 501)),
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(401, 501), 400)
    assert (
        collect_as_dict(union_find(links, links_per_task), "root", "node") == expected
    )


def test_find_items_sharing_keys_handles_hot_keys_and_ignores_duplicate_rows(spark):
    keyed_rows = [(item, [-7, item]) for item in range(100)] + [
        (200, [200, 5]),
        (300, [300, 301]),
        (300, [300, 301]),
    ]
    df = make_df(spark, "item long, keys array<long>", *keyed_rows).repartition(40)
    result = find_items_sharing_keys(
        df, lambda batch: arrays.to_matrix(batch["keys"]), postings=206, at_least=1
    )
    assert set(collect_as_dict(result, "shared", "item")) == {*range(100), 200}


@pytest.mark.parametrize("dtype", [np.uint32, np.uint64])
def test_minhash_values_collide_independently_with_jaccard_probability(dtype):
    pairs = [(random_text(seed, 44), random_text(seed, 34)) for seed in range(2000)]
    left, right = (
        minhash.compute_signatures(minhash.word_shingles(pa.array(side), 5), 128, dtype)
        for side in zip(*pairs)
    )
    matches = (left == right).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.75, abs=0.4)
    assert matches.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.1)
    assert matches.min() > compute_match_threshold(128, 0.75, 1e-8) == 67


def test_dedup_lines_keeps_first_of_similar_lines(spark):
    line = random_text(1, 40)
    long_line = random_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"own\n\n{line}\n \n{line}\n",
        f"{apply_random_edits(line, 1, 1)}\n\nOwn\nown",
        apply_random_edits(line, 12, 2),
    ]
    texts += [
        long_line,
        f"{apply_random_edits(long_line, 100, 3)}\nend",
        *(f"{line} {i}\n{random_text(i, 3)}" for i in range(300)),
    ]
    result = (
        dedup_lines(with_duplicate_and_null_ids(documents(spark, texts)))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert result["text"][9:12] == ["", f"own\n\n{line}\n \n", "\nOwn"]
    assert result["text"] == list(
        brute_force.remove_duplicate_lines(dict(enumerate(texts))).values()
    )
    assert result["n_removed"][:13] == [0] * 9 + [1, 1, 2, 0]
    assert all(set(result[name]) == {"theirs"} for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), (["a\nb", "b\nb"], [(1, 0, 0, 1), (1, 1, 0, 1)])]
)
def test_duplicate_lines_reference_the_retained_line(spark, texts, expected):
    assert rows(find_duplicate_lines(documents(spark, texts))) == expected


def test_deduplicated_lines_query_matches_brute_force(spark, folder):
    small_input_dir = folder.replace("sf0.01", "sf0.001")
    expected = brute_force.remove_duplicate_lines(
        read_input_as_dict(small_input_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_as_dict(queries.deduplicated_lines(spark, small_input_dir), "text")
        == expected
    )
