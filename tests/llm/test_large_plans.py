"""Tests that force large-corpus query plans on a small corpus. All email addresses are synthetic."""

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import collect_as_dict, documents, random_text
from tests.llm.test_duplicates import apply_random_edits, expected_groups
from tests.llm.test_mixing import assert_valid_plan
from tradelake import execution
from tradelake.llm import documents as helpers
from tradelake.llm.line_dedup import dedup_lines
from tradelake.llm.mixing import build_mixing_plan
from tradelake.llm.near_duplicates import group_near_duplicates
from tradelake.llm.personal_data import find_personal_data
from tradelake.llm.union_find import union_find


def test_results_are_correct_without_broadcast_joins_and_with_distributed_union_find(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(execution.broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(helpers, "_MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(union_find, "__defaults__", (10,))
    identifiers = [f"user{i}@example.org" for i in range(39)] + ["PG77120"]
    texts = {
        i: f"{apply_random_edits(random_text(i % 4, 150), i % 2, i)}\nreach {identifier}"
        for i, identifier in enumerate(identifiers)
    }
    docs = documents(
        session, list(texts.values()), source=["abc"[doc_id % 3] for doc_id in texts]
    )
    groups, deduplicated_texts, spans, _ = execution.run_concurrently(
        session,
        [
            lambda: rows(group_near_duplicates(docs)),
            lambda: collect_as_dict(dedup_lines(docs), "text"),
            lambda: collect_as_dict(find_personal_data(docs), "spans"),
            lambda: assert_valid_plan(build_mixing_plan(docs, (5, 2, 1)), texts),
        ],
    )
    assert (groups, deduplicated_texts) == (
        expected_groups(texts),
        brute_force.remove_duplicate_lines(texts),
    )
    assert [
        text[span["start"] : span["end"]]
        for doc_id, text in texts.items()
        for span in spans[doc_id]
    ] == identifiers
