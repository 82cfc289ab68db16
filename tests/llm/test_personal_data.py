"""Tests for PII detection. All addresses, numbers and handles in this module are synthetic."""

import hashlib

from hypothesis import given as for_all
from hypothesis import settings, strategies

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_as_dict,
    documents,
    read_input_as_dict,
    random_text,
    with_duplicate_and_null_ids,
)
from tradelake.llm import queries
from tradelake.llm.identifiers import KINDS, find_validated_spans
from tradelake.llm.personal_data import find_personal_data

PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    "1",
    "255.",
    "256.",
    "+",
    " ",
    "-",
    "(",
    "4111 1111 1111 1111",
    "5550100",
    "é",
    "٣",
]


def detect_pii(spark, texts):
    spans = collect_as_dict(
        find_personal_data(with_duplicate_and_null_ids(documents(spark, texts))),
        "spans",
    )
    assert len(spans) == len(texts)
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


@settings(max_examples=3000, deadline=None)
@for_all(
    strategies.lists(strategies.sampled_from(PII_FRAGMENTS), max_size=16).map("".join)
)
def test_validated_spans_match_reference_regexes(text):
    assert [
        f"{kind}:{start}:{end}" for start, end, kind in find_validated_spans(text)
    ] == brute_force.find_pii_spans(text)


def test_handles_edge_case_and_very_long_texts(spark):
    long_texts = [
        "a" * 300_000 + "1",
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "@",
        "0" * 9000 + ".1.2.3",
    ]
    detected = detect_pii(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *long_texts,
            "🙂 a@b.c_d@e.f 1.2.3.256, 4111 1111 1111 1112",
        ],
    )
    assert detected[-2:] == [
        [("ip", long_texts[-1])],
        [("email", "a@b.c"), ("email", "_d@e.f")],
    ]
    assert not any(detected[:-2])
    assert detect_pii(spark, []) == []


def test_bootstrapping_finds_identifiers_over_two_iterations_without_false_positives(
    spark,
):
    seeds = [
        f"{random_text(n, 4)} call me on +1 202 555 01{n:02} {random_text(n + 50, 4)}"
        for n in range(20)
    ]
    first_context = [
        f"{random_text(n + 100, 4)} Call me on 202-555-02{n:02}" for n in range(8)
    ]
    second_context = [
        f"{random_text(n + 200, 4)} pager: 202-555-02{n:02}" for n in range(8)
    ]
    common_word = [
        f"the user{n}@example.org and the {random_text(n + 300, 1)} of the {random_text(n + 400, 1)}"
        for n in range(20)
    ]
    unrelated = [f"order number 55512{n:04}" for n in range(20)]
    test_cases = [
        "pager: PG77120",
        "the model AB12345",
        "call me on monday",
        "202-555-0203 or a@example.org",
    ]
    detected = detect_pii(
        spark,
        test_cases + unrelated + seeds + first_context + second_context + common_word,
    )
    assert detected[:4] == [
        [("phone", "PG77120")],
        [],
        [],
        [("phone", "202-555-0203"), ("email", "a@example.org")],
    ]
    assert [len(spans) for spans in detected[4:]] == [0] * 20 + [1] * 56


def test_pattern_confidence_weighs_seed_unknown_and_negative_matches(spark):
    n_seeds, n_unknown, n_negative = 24, 6, 3
    identifiers = [f"user{n}@example.org" for n in range(n_seeds)] + [
        f"PG7712{n}" for n in range(n_unknown)
    ]
    texts = [f"reach {token}" for token in identifiers + ["out"] * n_negative]
    (span,) = collect_as_dict(find_personal_data(documents(spark, texts)), "spans")[
        n_seeds
    ]
    assert (
        span["kind"] == "email"
        and abs(
            span["confidence"] - n_seeds / (n_seeds + n_unknown / 5 + n_negative + 1)
        )
        < 1e-9
    )


def test_personal_data_query_includes_all_validated_spans(spark, folder):
    texts = read_input_as_dict(folder, "documents", "doc_id", "text")
    results = rows(queries.personal_data(spark, folder))
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        expected = brute_force.find_pii_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
