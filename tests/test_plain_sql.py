"""Tests that compare query results with their reference SQL statements on full tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, run_sql
from tradelake.gold.queries import trade_star_schema
from tradelake.plain_sql import load_statement, find_statement_files
from tradelake.silver.queries import quarantine_rejects

QUERY_MODULES = {
    name: import_module(f"tradelake.{path.parts[-3]}.queries")
    for name, path in find_statement_files().items()
}
QUERIES = {
    name: getattr(module, name)
    for name, module in QUERY_MODULES.items()
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries in a thread pool, since a single query on small tables leaves most cores idle."""
    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_query_equals_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    names = [item.callspec.params["name"] for item in selected]
    yield {
        name: pool.submit(lambda query: query(spark, folder).toArrow(), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def test_quarantine_contains_rejected_rows(spark, folder):
    actual = quarantine_rejects(spark, folder).toArrow()
    expected = run_sql(folder, load_statement("rejected_rows"))
    assert_same_rows(actual.select(expected.column_names), expected)
    assert all(
        actual[name].null_count == 0
        for name in ("raw_json", "message", "run_id", "processed_at")
    )


def test_star_schema_assigns_unique_surrogate_key_to_every_member(spark, folder):
    members = trade_star_schema(spark, folder).toArrow()
    assert_same_rows(
        members.drop_columns("member_key"),
        run_sql(folder, load_statement("star_members")),
    )
    assert members["member_key"].null_count == 0
    assert (
        members.group_by(["dimension", "member_key"]).aggregate([]).num_rows
        == members.num_rows
    )
