import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df, rows, run_sql
from tests.llm.brute_force import top_k_inner_products
from tests.llm.corpus import with_conflicting_columns, with_duplicate_and_null_ids
from tradelake.llm import queries
from tradelake.llm.approximations import VectorPage, TopKAccumulator
from tradelake.llm.exact_search import (
    build_approximation_file,
    exact_top_k,
    to_fixed_point,
    search,
)


def embeddings(spark, vectors):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", *vectors.items())
    )


def scan_top_k(vectors, query_ids, k, bits=4, page_rows=4096):
    """Run a top-k scan over `vectors` (ids start at 0), round-tripping each page through serialization."""
    ids = np.arange(len(vectors))
    accumulator = TopKAccumulator(np.array(query_ids), vectors[query_ids], k)
    n_pages = math.ceil(len(vectors) / page_rows)
    for page_no in range(n_pages):
        (row,) = (
            VectorPage.of(ids[page_no::n_pages], vectors[page_no::n_pages], bits)
            .to_row(bits)
            .to_struct_array()
        )
        accumulator.scan(VectorPage.from_row(row, bits))
    return accumulator


def test_exact_neighbours_query_matches_reference_sql(spark, folder):
    create_view_sql = f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet';"
    expected = run_sql(folder, create_view_sql + queries.EXACT_NEIGHBOURS_SQL)
    assert_same_rows(queries.exact_neighbours(spark, folder).toArrow(), expected)


def test_search_matches_brute_force_across_tiles_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(0, 0.1, (900, 8))
    points[::3] = 0.4
    vectors = dict(enumerate(points.tolist()))
    df = to_fixed_point(embeddings(spark, vectors), 64)
    approximation_file = build_approximation_file(df, bits=2, page_values=1000)
    result = search(
        approximation_file,
        df.filter("vec_id % 5 = 0"),
        7,
        stripe_pages=3,
        block_values=500,
    )
    assert approximation_file.n_pages == 8 and rows(result) == top_k_inner_products(
        vectors, range(0, 900, 5), 7
    )


def test_handles_edge_case_vectors_and_ids(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-0.001],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = dict(
        enumerate([*edge_cases, [1e9, -1e9], [1e300, 1.0], [-1e300], [0.01] * 3000], -3)
    )
    df = with_duplicate_and_null_ids(embeddings(spark, vectors), "vec_id")
    for k in (2, 50):
        assert rows(exact_top_k(df, df, k)) == top_k_inner_products(
            vectors, vectors.keys(), k
        )


def test_handles_empty_inputs_and_rejects_zero_k(spark):
    empty_df = embeddings(spark, {})
    single_df = embeddings(spark, {0: [1.0]})
    assert [
        rows(exact_top_k(*dfs, 3))
        for dfs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [[], [], []]
    with pytest.raises(ValueError, match="k must"):
        exact_top_k(single_df, single_df, 0)


@settings(max_examples=200, deadline=None)
@given(
    st.data(),
    st.sampled_from([2, 2**11, 2**27, 2**32, 2**63 - 1]),
    st.integers(1, 8),
    st.integers(1, 4),
)
def test_bound_pruning_is_exact_at_any_magnitude(data, max_value, bits, k):
    vector_strategy = st.lists(
        st.integers(-max_value, max_value) | st.just(max_value), min_size=3, max_size=3
    )
    vectors = data.draw(st.lists(vector_strategy, min_size=1, max_size=30))
    hits = scan_top_k(
        np.array(vectors), range(len(vectors)), k, bits, page_rows=12
    ).hits()
    expected = top_k_inner_products(
        dict(enumerate(vectors)), range(len(vectors)), k, scale=1
    )
    assert list(zip(*map(pa.Array.to_pylist, hits.columns))) == [
        (query_id, *hit) for query_id, _, *hit in expected
    ]


def test_exact_vector_reads_are_few_and_decrease_with_finer_quantization():
    vectors = np.floor(np.random.default_rng(2).normal(0, 8, (24_000, 64))).astype(
        np.int64
    )
    vectors[::3] = vectors[0]
    query_ids = range(30)
    coarse_reads, fine_reads = (
        scan_top_k(vectors, query_ids, 20, bits).reads / len(query_ids)
        for bits in (4, 6)
    )
    assert 20 <= fine_reads < coarse_reads < 0.02 * len(vectors)
