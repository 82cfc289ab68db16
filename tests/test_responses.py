"""Tests for parsing JSON responses of any size and structure. All malformed and oversized bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    doc,
    documents,
    make_df,
    landed,
    make_quote,
    record,
    rows,
    make_state_row,
    values,
)
from tradelake.execution import stage
from tradelake.functions import payloads
from tradelake.silver import changes, quarantine, trade
from tradelake.silver.breakers import validate_source
from tradelake.silver.feeds import CROP, FX, TRADE
from tradelake.sources import boundaries, bronze, files
from tradelake.sources.lake import JobRun
from tradelake.sources.responses import EMPTY, HAS_ITEMS, UNREADABLE, inspect_responses

# Valid JSON object members that each exceed a limit of the Spark or Python parser.
OVERSIZED_MEMBERS = {
    "string": '"note": "' + "x" * 21_000_000 + '"',
    "number": '"note": ' + "9" * 5000,
    "nesting": '"note": ' + '[{"a": ' * 550 + "1" + "}]" * 550,
    "recursion": '"note": ' + "[" * 200_000 + "]" * 200_000,
    "key": '"' + "k" * 60_000 + '": 1',
}
JSON_TOKENS = [
    *'{}[],: \n"\\',
    '"a"',
    '"a":',
    '"\\u00e9\\""',
    "1",
    "-0.5e3",
    "01",
    "true",
    "null",
    "NaN",
    "x",
    "\xa0",
    "[]",
]
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('"\\[]{},:é\n'),
    lambda children: st.lists(children) | st.dictionaries(st.text('a"}'), children),
    max_leaves=8,
)


def dump_with_member(item, member):
    return f"{json.dumps(item)[:-1]}, {member}}}"


def make_export_body(*items):
    return '{"export": {"data": [' + ", ".join(items) + "]}}"


def parses_as_object(parse, text):
    try:
        return isinstance(parse(text), dict)
    except ValueError:
        return False


@settings(max_examples=1500, deadline=None)
@given(
    JSON_VALUES,
    st.lists(st.sampled_from(JSON_TOKENS), max_size=3),
    st.integers(0, 40),
    st.integers(0, 2),
)
def test_syntax_check_matches_json_loads(value, inserted_tokens, offset, num_removed):
    valid_json = json.dumps({"a": value})
    text = (
        valid_json[:offset]
        + "".join(inserted_tokens)
        + valid_json[offset + num_removed :]
    )
    expected = parses_as_object(lambda body: json.loads(body, parse_constant=int), text)
    assert [
        parses_as_object(lambda body: boundaries.outline(body, depth), text)
        for depth in (1, 50)
    ] == [expected] * 2


@pytest.mark.parametrize(
    "core",
    [
        "1",
        "{}",
        '{"a": [1, 2], "b": 0}',
        "1,",
        "1 2",
        "{1: 2}",
        '{"a"}',
        "[}",
        "]",
        "NaN",
    ],
)
def test_syntax_check_handles_nesting_beyond_recursion_limit(core):
    nested_json = '{"a": ' + "[" * 30_000 + core + "]" * 30_000 + "}"
    expected = parses_as_object(
        lambda body: json.loads(body, parse_constant=int), f'{{"a": [{core}]}}'
    )
    assert (
        parses_as_object(lambda body: boundaries.outline(body, 1), nested_json)
        == expected
    )


@settings(deadline=None)
@given(st.lists(JSON_VALUES), st.sampled_from([None, 1]))
def test_item_spans_round_trip(items, indent):
    text = json.dumps(
        {"before": items, "value": items}, indent=indent, ensure_ascii=False
    )
    spans = boundaries.outline(text, 1)["value"]
    assert [
        json.loads(text[start:end]) for start, end in zip(spans[::3], spans[1::3])
    ] == items


def test_bodies_are_classified_as_has_items_empty_or_unreadable(spark):
    unreadable = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{}, 2",
        "{}]",
        '{"a": NaN}',
    ]
    expected = dict.fromkeys(
        [*unreadable, "{'a': 1}", '{"value": [1]', '{"value": [1], "a": "\t"}'],
        UNREADABLE,
    )
    expected |= dict.fromkeys(
        ["{}", ' \n{"a": [1]}\n', '{"a": 1, "a": 2}', '{"value": "[1]"}'], EMPTY
    )
    expected |= {
        '{"\\ud800": 1}': EMPTY,
        '{"value": [1], "value": []}': EMPTY,
        '{"v\\u0061lue": [null]}': HAS_ITEMS,
    }
    bodies_df = make_df(spark, "body string", *((body,) for body in expected))
    assert (
        dict(inspect_responses(bodies_df, "fx").select("body", "outcome").collect())
        == expected
    )


def test_oversized_files_are_readable_and_malformed_files_are_not(spark, lake):
    bodies = [f"{{{member}}}" for member in OVERSIZED_MEMBERS.values()] + [
        '{},{"end": true}] junk',
        f"{{{OVERSIZED_MEMBERS['key']}",
    ]
    responses_df = documents(spark, *(doc(i, body) for i, body in enumerate(bodies)))
    files.write_json_files(responses_df.withColumn("source", F.lit("trade")), lake.root)
    scanned_df = files.read_json_files(spark, lake.root).select(
        "doc_id", "readable", F.length(F.get("top_keys", 0))
    )
    assert [row[1:] for row in rows(scanned_df)] == [
        *[(True, 4)] * 4,
        (True, 60_000),
        (False, None),
        (False, None),
    ]


@pytest.mark.parametrize("feed", [FX, TRADE, CROP], ids=lambda feed: feed.name)
def test_oversized_unused_field_does_not_drop_records(spark, lake, feed):
    item, template = {
        "fx": (make_quote(), '{"value": [%s, %s, %s], "other": [%s]}'),
        "trade": (
            record(),
            '{"export": {"data": {"list": [%s, %s]}}, "import": {"data": [%s, [%s]]}}',
        ),
        "crop": (
            make_state_row("MT", float("nan")),
            '{"sheets": {"Soja": [%s, %s], "Milho": [%s], "Notas": [%s]}}',
        ),
    }[feed.name]
    bodies = [
        template % ((json.dumps(item), dump_with_member(item, member)) * 2)
        for member in OVERSIZED_MEMBERS.values()
    ]
    raw_docs = landed(
        spark, **{feed.name: [doc(-i, body) for i, body in enumerate(bodies)]}
    )
    validation = validate_source(raw_docs, feed)
    assert rows(validation.lines, "doc_id", "row_no", "fault") == [
        (doc_id, row_no, None) for doc_id in range(-4, 1) for row_no in (1, 2, 3)
    ]
    assert set(values(validation.batches, "verdict")) == {"passed"}
    bronze.land(raw_docs, feed.name, lake)
    assert values(
        lake.bronze(feed.name).read().filter("doc_id = 0"), F.length("body")
    ) == [len(bodies[0])]


def test_oversized_schema_field_is_loaded_or_quarantined_without_truncation(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(payloads, "MAX_VALUE_BYTES", 22_000_000)
    members = [
        OVERSIZED_MEMBERS["string"].replace("note", "country"),
        '"metricFOB": 1.' + "0" * 5000 + "1",
        '"country": "' + "x" * 23_000_000 + '"',
        OVERSIZED_MEMBERS["number"].replace("note", "metricKG"),
        OVERSIZED_MEMBERS["nesting"].replace("note", "ncm"),
        '"ncm": {"a": 1, "a": 2}',
        OVERSIZED_MEMBERS["string"] + ', "coNcm": 1019000',
    ]
    items = [dump_with_member(record(), member) for member in members]
    validated_df = stage(
        trade.check(documents(spark, doc(1, make_export_body(*items))))
    )
    assert rows(
        validated_df.filter("fault IS NULL"), F.length("country"), "fob_usd"
    ) == [(5, 1.0), (21_000_000, 10.0)]
    quarantine.quarantine(validated_df, "trade", lake, JobRun())
    rejected_df = lake.quarantine("trade").read()
    fields = ["country", "metricKG", "ncm", "ncm", "coNcm"]
    assert [
        row[1:] for row in rows(rejected_df, "row_no", "field", "raw_json")
    ] == list(zip(fields, items[2:]))
    assert values(rejected_df.filter("row_no = 6"), "raw_value") == ['{"a":2}']
    assert rows(quarantine.replay_trade_rejects(lake), "row_no", "concm") == [
        (7, "01019000")
    ]


def test_schema_drift_reports_json_types_of_oversized_members(spark):
    page = doc(
        1, make_export_body(*(f"{{{member}}}" for member in OVERSIZED_MEMBERS.values()))
    )
    drift_df = changes.detect_schema_drift(trade.records(documents(spark, page)))
    assert rows(drift_df, F.length("field"), "json_type", "records") == [
        (4, "array", 2),
        (4, "number", 1),
        (4, "string", 1),
        (60_000, "number", 1),
    ]


def test_large_page_is_validated_in_parallel_with_sequential_row_numbers(spark):
    items = [
        json.dumps(record(metricFOB=row_no, note="x" * 200))
        for row_no in range(1, 40_001)
    ]
    pages_df = documents(
        spark, doc(1, make_export_body(*items)), doc(2, make_export_body(*items[:3000]))
    )
    grouped = (
        trade.check(pages_df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("doc_id")
    )
    counts_df = grouped.agg(
        F.count_if(F.col("row_no") == F.col("fob_usd")),
        F.count("*"),
        F.count_distinct("task") > 4,
    )
    assert rows(counts_df) == [(1, 40_000, 40_000, True), (2, 3000, 3000, False)]


def test_parsing_does_not_modify_session_conf(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    trade.check(
        documents(session, doc(1, make_export_body('{"a": 1, "a": 2}')))
    ).collect()
    assert session.conf.getAll == original_conf
